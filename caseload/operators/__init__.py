"""Analyses implemented as DataFrame transformations.

Unless documented otherwise, ``patients`` and ``disease_groups`` are the typed tables from
:mod:`caseload.sources`. Strings are compared exactly and rows are not deduplicated. Nulls form their
own group in aggregations but never match as join keys.
"""
