"""Part registry jobs: monitoring views and the insert-only publish step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire import sources
from quire.operators import registry as reg
from quire.plans.ingest import run_time
from quire.session import join_path


def flag_enqueued(spark: SparkSession, root: str) -> DataFrame:
    """Whether each registered part is enqueued or processing."""
    return reg.flag_enqueued(sources.read_part_registry(spark, root))


def registry_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Registered parts per status with their oldest and newest registration."""
    return reg.registry_status_summary(sources.read_part_registry(spark, root))


def publish(part_keys: DataFrame, registry: DataFrame, run_ts, out_dir: str) -> DataFrame:
    """Append the run's new parts to the registry table and one outbox row per part.

    Writes ``registry_additions.parquet`` and ``outbox.parquet`` (both
    append-only) under out_dir; a write failure fails the run, so no part is
    announced without being recorded. Returns the additions.
    """
    added = reg.register_parts(part_keys, registry, run_ts)
    added.write.mode("append").parquet(join_path(out_dir, "registry_additions.parquet"))
    announce(part_keys, out_dir)
    return added


def announce(part_keys: DataFrame, out_dir: str) -> DataFrame:
    """Append one notification for each part to the outbox table and return them with their parts."""
    notices = reg.notify_parts(part_keys)
    notices.select("body").write.mode("append").parquet(join_path(out_dir, "outbox.parquet"))
    return notices


# Reference SQL (DuckDB) stating what the registry views return; tests compare the jobs with it.
FLAG_ENQUEUED_SQL = """
SELECT s3_key, coalesce(status IN ('enqueued', 'processing'), false) AS enqueued FROM part_registry
"""

REGISTRY_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS parts, min("timestamp") AS oldest, max("timestamp") AS newest
FROM part_registry GROUP BY status
"""


def part_backlog_age(spark: SparkSession, root: str, run_ts: str | None = None) -> DataFrame:
    """Registered parts still enqueued or processing, by status and age at the run time."""
    return reg.part_backlog_age(sources.read_part_registry(spark, root), run_time(run_ts))
