"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function takes streaming DataFrames, a source for the static tables and an output
directory, and returns the running query. Restarting with the same directory resumes from its checkpoint.

Corrections arrive weeks late, so no job uses a watermark or drops late rows. Unbounded state
is kept in stored tables rather than in executor state stores.
"""
