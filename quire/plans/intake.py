"""Jobs over work messages, the object listing and stored objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import sources
from quire.operators import messages as ops
from quire.operators import objects as obj
from quire.operators import ledger as led
from quire.operators.enqueue import pack_keys
from quire.operators.joins import materialize
from quire.session import join_path, run_folder


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery as stored, under the declared schema."""
    return sources.read_messages(spark, root)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Kind of each delivery's body: object, raw or invalid."""
    return ops.decode_messages(sources.read_messages(spark, root))


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    """Resolved key list and validity per message."""
    return ops.resolve_keys(sources.read_messages(spark, root))


def explode_keys(spark: SparkSession, root: str) -> DataFrame:
    """One work row per key position of each valid message."""
    return ops.explode_keys(sources.read_messages(spark, root))


def quarantine_invalid_messages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write a dead letter for each message that names no usable keys and return them."""
    rows = ops.quarantine_invalid_messages(sources.read_messages(spark, root))
    out = join_path(out_dir or run_folder(spark, "quarantine"), "dead_letters.parquet")
    rows.write.mode("append").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def dedupe_batch_keys(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct key of the batch with its message count and first delivery."""
    return ops.dedupe_batch_keys(sources.read_messages(spark, root))


def split_uris(spark: SparkSession, root: str) -> DataFrame:
    """The distinct requested keys split as URIs into bucket and key."""
    return ops.split_uris(ops.explode_keys(sources.read_messages(spark, root)))


def source_uris(spark: SparkSession, root: str) -> DataFrame:
    """Source URI of every distinct (bucket, key) stored or listed."""
    return obj.source_uris(sources.read_source_objects(spark, root), sources.read_inventory(spark, root))


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The object listing under its declared schema."""
    return sources.read_inventory(spark, root)


def missing_objects(spark: SparkSession, root: str) -> DataFrame:
    """Requested keys that name no stored object."""
    work = materialize(ops.explode_keys(sources.read_messages(spark, root)), "work")
    return obj.missing_objects(work, sources.read_source_objects(spark, root))


def fetch_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored bytes of every requested key, or found=false."""
    keys = materialize(ops.requested_keys(sources.read_messages(spark, root)), "keys")
    return obj.fetch_documents(keys, sources.read_source_objects(spark, root))


def listing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Keys listed but not stored, and stored but not listed."""
    return obj.listing_gaps(sources.read_inventory(spark, root), sources.read_source_objects(spark, root))


def lookup_state(spark: SparkSession, root: str) -> DataFrame:
    """Ledger snapshot state of every requested key."""
    keys = materialize(ops.requested_keys(sources.read_messages(spark, root)), "keys")
    return led.lookup_state(keys, sources.read_ledger_snapshot(spark, root))


def skip_done(spark: SparkSession, root: str) -> DataFrame:
    """Requested keys split into those to process and those already done."""
    keys = materialize(ops.requested_keys(sources.read_messages(spark, root)), "keys")
    return led.skip_done(keys, sources.read_ledger_snapshot(spark, root))


def enqueue_inventory(
    spark: SparkSession, root: str, queue: str = "inventory", max_keys: int = 10_000, max_bytes: int = 256_000,
    out_dir: str | None = None,
) -> DataFrame:
    """Write work messages for all listed keys that are not done, and list them.

    The messages are JSON Lines under ``messages``, which ingestion reads with format json.
    """
    listed = sources.read_inventory(spark, root).select(F.col("key").alias("s3_key"))
    todo = listed.join(led.done_keys(sources.read_ledger_snapshot(spark, root)), "s3_key", "left_anti")
    packed = materialize(pack_keys(todo, max_keys, max_bytes), "enqueue")
    body = F.to_json(F.struct("s3_keys"))
    now = F.current_timestamp()
    packed.select(
        F.sha2(body, 256).alias("message_id"), F.lit(queue).alias("queue"), body.alias("body"),
        F.lit(1).alias("receive_count"), now.alias("sent_at"), now.alias("received_at"),
    ).write.json(join_path(out_dir or run_folder(spark, "enqueued"), "messages"))
    return packed


# Reference SQL (DuckDB) for the jobs over plain columns; tests compare the jobs with it.
READ_MESSAGES_SQL = "SELECT message_id, queue, body, receive_count, sent_at, received_at FROM work_messages"

READ_INVENTORY_SQL = "SELECT bucket, key, size_bytes, last_modified, etag, storage_class FROM inventory"

LISTING_GAPS_SQL = """
WITH listed AS (SELECT key, count(*) AS listings FROM inventory GROUP BY key),
stored AS (SELECT DISTINCT s3_key AS key FROM source_objects)
SELECT l.key, 'listed_only' AS gap, CAST(l.listings AS BIGINT) AS listings FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.key = l.key)
UNION ALL
SELECT s.key, 'stored_only' AS gap, CAST(0 AS BIGINT) AS listings FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.key = s.key)
"""

SOURCE_URIS_SQL = """
WITH p AS (SELECT bucket, s3_key AS key FROM source_objects UNION SELECT bucket, key FROM inventory)
SELECT bucket, key,
       's3://' || CASE WHEN starts_with(bucket, 's3://') THEN replace(bucket, 's3://', '') ELSE bucket END
       || '/' || key AS s3_source
FROM p
"""
