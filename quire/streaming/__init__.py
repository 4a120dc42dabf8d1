"""Structured Streaming versions of the jobs.

Sources read folders of Parquet files under a declared schema with a bounded
number of files per trigger. Stateful results are written as an upsert log:
each micro-batch writes the rows it changed under ``batch_id=N`` (overwritten
if the batch is replayed after a failure), and the table a reader sees is the
latest row per key. Queries checkpoint to a folder the caller names, so a stop
and restart resumes where it left off without losing or doubling rows.
"""
