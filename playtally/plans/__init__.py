"""Batch jobs that modify stored tables: the nightly run, its individual steps, and repair jobs."""
