"""Structured Streaming jobs that process Parquet captures as they arrive in a directory.

Each job has a ``start_*`` function that takes ``StreamSettings`` and returns the running query,
and a ``read_*`` function for its output. All jobs resume after a shutdown or crash without data
loss or duplication. The ``stream_*`` functions replay a recorded table through a job.
"""
