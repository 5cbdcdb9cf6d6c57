"""Structured Streaming jobs that keep stored tables up to date.

Each ``start_`` function takes a streaming DataFrame and an output folder, and returns the running
query. The folder holds the job's tables (see :class:`caseload.sources.store.TableStore`) and its
checkpoint; restarting with the same folder resumes without losing or duplicating rows. Extra
keyword arguments are passed to ``DataStreamWriter.trigger``. If none are given, the query processes
all available input and stops.
"""
