"""Structured Streaming jobs that update tables incrementally as files land.

Rows can arrive arbitrarily late and must not be dropped, which rules out watermarks. Because state
never expires, each job keeps it in a sharded table rather than in executor memory.
A batch looks up only its own keys and appends deltas, which are merged periodically rather than per batch.
"""
