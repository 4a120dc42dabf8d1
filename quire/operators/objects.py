"""Operators that match keys against stored objects and the object listing.

Objects are keyed by key alone (the bucket is not part of the identity), and
keys compare exactly: case, white space, a leading '/' and Unicode all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.uris import source_uri
from quire.operators.joins import restrict


def fetch_documents(keys: DataFrame, objects: DataFrame) -> DataFrame:
    """(s3_key, found, content) for each distinct requested key.

    Objects are first narrowed to the requested keys (the key list is broadcast
    when small), so only requested bytes move.
    """
    k = keys.select("s3_key").distinct()
    hits = restrict(objects.select("s3_key", "content"), k, "s3_key").withColumn("_found", F.lit(True))
    j = k.join(hits, "s3_key", "left")
    return j.select("s3_key", F.coalesce(F.col("_found"), F.lit(False)).alias("found"), "content")


def missing_objects(work_rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Requested keys that name no stored object, with the number of messages naming them."""
    per_key = work_rows.groupBy("s3_key").agg(F.count_distinct("message_id").alias("messages"))
    stored = restrict(objects.select("s3_key"), per_key, "s3_key")
    return per_key.join(stored, "s3_key", "left_anti")


def listing_gaps(inventory: DataFrame, objects: DataFrame) -> DataFrame:
    """Keys listed without an object ('listed_only') and objects not listed ('stored_only')."""
    listed = inventory.groupBy(F.col("key")).agg(F.count("*").alias("listings"))
    stored = objects.select(F.col("s3_key").alias("key"), F.lit(True).alias("_stored"))
    j = listed.join(stored, "key", "full")
    gap = F.when(F.col("_stored").isNull(), F.lit("listed_only")).when(
        F.col("listings").isNull(), F.lit("stored_only")
    )
    return j.select("key", gap.alias("gap"), F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings")).where(
        F.col("gap").isNotNull()
    )


def source_uris(objects: DataFrame, inventory: DataFrame | None = None) -> DataFrame:
    """Distinct (bucket, key) pairs with their s3_source URI."""
    pairs = objects.select("bucket", F.col("s3_key").alias("key"))
    if inventory is not None:
        pairs = pairs.unionByName(inventory.select("bucket", "key"))
    pairs = pairs.distinct()
    return pairs.select("bucket", "key", source_uri(F.col("bucket"), F.col("key")).alias("s3_source"))
