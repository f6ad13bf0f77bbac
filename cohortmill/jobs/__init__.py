"""Batch jobs that write tables.

Every job is safe to rerun or restart. When called with only a session and a source, a job does a
trial run in shared scratch storage and returns the written data or a report on it.
"""
