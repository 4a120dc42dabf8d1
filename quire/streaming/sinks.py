"""Idempotent micro-batch sinks: append logs and upsert logs keyed by batch id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import join_path
from quire.sources.tables import read_batches


def write_epoch(df: DataFrame, table_dir: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to ``table_dir/batch_id=epoch``; a replay overwrites them."""
    df.write.mode("overwrite").parquet(join_path(table_dir, f"batch_id={epoch_id}"))


def read_log(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows of an epoch log with their batch_id (empty if nothing was written)."""
    return read_batches(spark, table_dir, schema)


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of an upsert log (the one from the highest batch_id)."""
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*cols), "batch_id")
    return log.groupBy(*keys).agg(newest.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
