"""Structured Streaming jobs that keep the attribution tables current as raw rows arrive.

Sources are folders where raw touch and CRM rows land as Parquet files (in
arrival order). Progress lives in checkpoint folders on shared storage, so a
job stopped at any point resumes where it left off. Sinks are either Spark's
file sink (exactly once through its commit log) or ``foreachBatch`` writers
into the versioned store, which tag every version with the micro-batch id and
skip a batch already applied when Spark replays it after a failure.
"""
