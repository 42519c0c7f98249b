"""Structured Streaming jobs that update tables incrementally, with exactly-once semantics across restarts.

The jobs do not use watermarks, so late-arriving data is processed regardless of the delay.
"""
