"""Structured Streaming versions of the cleaning, counting, change-feed and matrix jobs.

Every stream runs with a checkpoint folder, so a stopped query resumes where it committed. Sinks are either
Spark's exactly-once Parquet file sink (append) or a ``BatchLog`` that stores each micro-batch's output under its
batch id, which makes a replayed batch rewrite its own rows instead of applying them twice.
"""
