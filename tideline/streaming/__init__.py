"""Structured Streaming forms of the jobs, with checkpointed progress and state.

Streams read folders of Parquet files; each run with ``availableNow`` takes
every file not yet processed and stops, so a job can be stopped after any
increment and resumed from its checkpoint.  Sinks are Spark's file sink
(exactly once through its commit log) or ``foreachBatch`` writers that
overwrite the partition of their batch id, so a replayed batch leaves no
duplicates.
"""
