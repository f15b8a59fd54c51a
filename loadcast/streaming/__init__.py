"""Structured Streaming jobs that incrementally update stored tables as files land.

These jobs must accept arbitrarily late data, so they cannot use watermarks. To avoid unbounded streaming state, they
merge each micro-batch into the affected partitions of the stored table. Every merge is idempotent, so replaying a
batch after a restart has no effect.
"""
