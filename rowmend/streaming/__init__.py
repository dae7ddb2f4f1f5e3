"""Structured Streaming jobs.

Each takes a streaming DataFrame from any source and returns a ``DataStreamWriter``, to which the caller
adds a checkpoint and a trigger. None uses a watermark, so late rows are never dropped, and micro-batch
processing is idempotent, so replays after a restart are safe. Static DataFrames passed to a job, such as
keys, keep their file listing from when the job started; restart it to pick up new files.
"""
