"""Structured Streaming jobs that incrementally update stored tables as requests arrive.

Requests can arrive days late and must still be counted, so no watermarks are used. Keyed state is
kept in Spark's state store, and each micro-batch appends only the rows it changes. Every
``start_*`` function resumes from its checkpoint with exactly-once semantics.
"""
