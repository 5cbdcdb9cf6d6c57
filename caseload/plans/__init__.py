"""Skew-tolerant query patterns shared across jobs."""
