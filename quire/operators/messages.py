"""Operators over work message deliveries: decode, resolve, explode, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import messages as mf
from quire.functions.uris import uri_bucket_key

INVALID_REASON = "invalid_message"


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per delivery with the kind of its body: object, raw or invalid."""
    return mf.with_kind(messages).select("message_id", "receive_count", "received_at", "kind")


def message_bodies(messages: DataFrame) -> DataFrame:
    """One row per message_id: the body of its earliest delivery (least body on ties).

    Also carries the first and last delivery times of the message. Partial
    aggregation runs before the shuffle, so redeliveries cost one row each.
    """
    first = F.min(F.struct("received_at", "body"))
    return messages.groupBy("message_id").agg(
        first.getField("body").alias("body"),
        F.min("received_at").alias("first_received"),
    )


def resolve_keys(messages: DataFrame) -> DataFrame:
    """One row per message_id with its resolved key list and validity."""
    return resolved_bodies(messages).select("message_id", "keys", "valid")


def resolved_bodies(messages: DataFrame) -> DataFrame:
    """One row per message_id: body, first delivery time, keys and validity."""
    return mf.with_resolved(message_bodies(messages))


def work_rows(resolved: DataFrame, *keep: str) -> DataFrame:
    """One row per (message_id, pos) of resolved bodies; invalid messages give none.

    Invalid messages have null keys and valid keys are never null, so an outer
    explode followed by a null filter gives exactly the work rows. The filter
    sits above the generator, which keeps the optimizer from copying the whole
    key resolution into a pushed-down size check.
    """
    x = resolved.select("message_id", *keep, F.posexplode_outer("keys").alias("pos", "s3_key"))
    return x.where(F.col("s3_key").isNotNull()).select(
        "message_id", F.col("pos").cast("int").alias("pos"), "s3_key", *keep
    )


def explode_keys(messages: DataFrame) -> DataFrame:
    """One work row per (message_id, pos) of each valid message; duplicates kept."""
    return work_rows(resolved_bodies(messages))


def explode_keys_with_time(messages: DataFrame) -> DataFrame:
    """explode_keys plus the message's earliest delivery time."""
    return work_rows(resolved_bodies(messages), "first_received")


def requested_keys(messages: DataFrame) -> DataFrame:
    """The distinct keys named by valid messages (exact strings)."""
    return explode_keys(messages).select("s3_key").distinct()


def quarantine_invalid_messages(messages: DataFrame) -> DataFrame:
    """Dead-letter rows for undecodable messages: no keys, reason invalid_message."""
    return quarantine_rows(resolved_bodies(messages))


def quarantine_rows(resolved: DataFrame) -> DataFrame:
    """Dead-letter rows of the invalid messages among resolved bodies."""
    rb = resolved.where(~F.col("valid"))
    return rb.select(
        "message_id",
        F.array().cast("array<string>").alias("failed_keys"),
        F.lit(INVALID_REASON).alias("reason"),
        "body",
    )


def dedupe_batch_keys(messages: DataFrame) -> DataFrame:
    """One row per distinct key of a batch, so concurrent duplicates run once.

    ``messages`` counts the distinct messages naming the key; ``first_received``
    is the earliest delivery of any of them.
    """
    ek = explode_keys_with_time(messages)
    return ek.groupBy("s3_key").agg(
        F.count_distinct("message_id").alias("messages"),
        F.min("first_received").alias("first_received"),
    )


def split_uris(keys: DataFrame, col: str = "s3_key") -> DataFrame:
    """Distinct URI-style keys split into bucket and key."""
    u = keys.select(F.col(col).alias("uri")).distinct()
    bk = uri_bucket_key(F.col("uri"))
    return u.select("uri", bk.getField("bucket").alias("bucket"), bk.getField("key").alias("key"))
