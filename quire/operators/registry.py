"""The part registry and its notifications.

The registry is insert-only: a part key is added as 'enqueued' with the run's
epoch seconds only when no row has that key, whatever that row's status.
Every part of a run is announced with a JSON message ``{"s3_key": part}``,
whether or not registration inserted it; consumers deduplicate on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.joins import restrict

ENQUEUED = "enqueued"
ACTIVE_STATUSES = ("enqueued", "processing")


def register_parts(part_keys: DataFrame, registry: DataFrame, run_ts: Column) -> DataFrame:
    """Rows to append: one per distinct new key not already in the registry.

    A run's part keys are few next to the registry, so they are broadcast into
    the registry scan (after a size check) to find the ones already present;
    the registry itself is not shuffled.
    """
    keys = part_keys.select("s3_key").distinct()
    present = restrict(registry.select("s3_key"), keys, "s3_key")
    new = keys.join(present, "s3_key", "left_anti")
    return new.select(
        "s3_key", F.lit(ENQUEUED).alias("status"), F.unix_timestamp(run_ts).cast("bigint").alias("timestamp")
    )


def notify_parts(part_keys: DataFrame) -> DataFrame:
    """One outbox message per distinct part key."""
    k = part_keys.select("s3_key").distinct()
    return k.select("s3_key", F.to_json(F.struct("s3_key")).alias("body"))


def flag_enqueued(part_keys: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Whether the registry shows each part enqueued or processing (exact status)."""
    if registry is None:
        r = part_keys
    else:
        r = part_keys.select("s3_key").join(registry.select("s3_key", "status"), "s3_key", "left")
    return r.select("s3_key", F.coalesce(F.col("status").isin(*ACTIVE_STATUSES), F.lit(False)).alias("enqueued"))


def registry_status_summary(registry: DataFrame) -> DataFrame:
    """Parts per exact status (null its own group) with oldest and newest registration."""
    return registry.groupBy("status").agg(
        F.count("*").alias("parts"), F.min("timestamp").alias("oldest"), F.max("timestamp").alias("newest")
    )


# Age buckets of the part backlog: upper bound in seconds (exclusive) and label.
AGE_BUCKETS = ((3600, "<1h"), (86400, "1h-1d"), (7 * 86400, "1d-7d"))


def part_backlog_age(registry: DataFrame, run_ts: Column) -> DataFrame:
    """Parts still enqueued or processing, by status and age at ``run_ts``."""
    active = registry.where(F.col("status").isin(*ACTIVE_STATUSES))
    age = F.unix_timestamp(run_ts) - F.col("timestamp")
    bucket = F.when(F.col("timestamp").isNull(), F.lit("unknown"))
    for bound, label in AGE_BUCKETS:
        bucket = bucket.when(age < bound, F.lit(label))
    bucket = bucket.otherwise(F.lit(">7d"))
    return active.groupBy("status", bucket.alias("age")).agg(
        F.count("*").alias("parts"), F.min("timestamp").alias("oldest")
    )
