"""Structured Streaming jobs that update tables incrementally.

Each module builds a ``DataStreamWriter`` from any streaming DataFrame and leaves the trigger and
checkpoint location to the caller. Functions decorated with ``@job`` replay a stored table through it.

Late data must never be dropped, so state cannot be bounded by a watermark. It is kept in tables
maintained by ``foreachBatch``, because a state store would grow indefinitely and stateful queries
run without adaptive (AQE) skew join optimization.
"""
