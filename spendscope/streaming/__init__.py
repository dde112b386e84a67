"""Structured Streaming versions of the incremental jobs.

Sources are folders that receive Parquet files (ownership rows, membership rows, dump
lines).  Progress lives in each query's checkpoint folder, so a stopped query restarts
where it left off: the offsets of a batch are logged before it runs, its state is
versioned with it, and a replayed batch produces the same rows.
"""
