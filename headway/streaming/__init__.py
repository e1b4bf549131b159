"""Incremental Structured Streaming forms of the parse, dedup and trip-progress jobs.

Each stream reads new archive files as they land, processes them in
micro-batches with ``foreachBatch``, and keeps its progress in a checkpoint
below the session's shared ``spark.checkpoint.dir``, so a restart resumes where
it stopped. Every batch writes into its own ``batch_id`` partition with dynamic
overwrite: a batch replayed after a failure replaces its earlier attempt, and
readers combine batches so the final result does not depend on how the input was
split into batches.
"""
