"""Structured Streaming jobs over the message topic: ingestion with quarantine, drained
and resumable runs, a queryable message table, keyed upserts and per-symbol state
(streaming RSI, latest close, hourly volume).

Every job writes to a checkpointed sink and is restartable; results are read back from
what the sink wrote.
"""
