"""Jobs over the parts of a page store: reading those that wait, and merging small ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import packing as pk
from quire.operators import pages as pg
from quire.operators import registry as reg
from quire.operators.joins import broadcastable, materialize
from quire.plans.ingest import run_time
from quire.session import temporary_tables
from quire.store import Store

PLACE = ("batch_id", "lane", "part_seq")


def _placed(parts: DataFrame) -> DataFrame:
    """Parts (s3_key, ...) with the numbers in their keys, which name the folders to read."""
    def number(name: str) -> Column:
        return F.regexp_extract("s3_key", f"/{name}=([0-9]+)", 1).cast("bigint").alias(name)

    return parts.select("*", *map(number, PLACE))


def _rows_of(store: Store, parts: DataFrame) -> DataFrame:
    """Page rows that readers find in the given parts, with the parts' columns. Only their batches are read."""
    placed = materialize(_placed(parts), "parts")
    batches = [r[0] for r in placed.select("batch_id").distinct().collect()]
    placed = placed.withColumnRenamed("s3_key", "part_key")
    pages = store.pages(batches)
    return pages.join(F.broadcast(placed) if broadcastable(placed) else placed, "part_key")


def consume_parts(spark: SparkSession, out_root: str, run_ts: str | None = None) -> DataFrame:
    """Turn the pages of all enqueued parts into page text records, and mark each part done or, without its file, failed.

    Returns every registered part with its status afterwards and the records and
    characters that this run wrote from it. A page whose text cannot be read gives
    a record with a null text. Records and marks are shown together, so a run
    that stops leaves its parts enqueued.
    """
    store, ts = Store(spark, out_root), run_time(run_ts)
    batch = store.begin()
    with temporary_tables(spark):
        before = materialize(store.registry(), "registry")
        waiting = before.where(F.col("status") == reg.ENQUEUED)
        texts = materialize(pg.stored_page_texts(_rows_of(store, waiting.select("s3_key"))), "texts")
        batch.write("page_texts", texts.select("s3_key", "page_num", "text"))
        read = texts.groupBy(F.col("part_key").alias("s3_key")).agg(
            F.count(F.lit(1)).alias("pages"), F.sum(F.coalesce(F.char_length("text"), F.lit(0))).cast("bigint").alias("characters")
        )
        found = waiting.join(read, "s3_key", "left")
        status = F.when(F.col("pages").isNull(), "failed").otherwise("done")
        found = batch.write("consumed", found.select(
            "s3_key", status.alias("status"), F.coalesce("pages", F.lit(0)).alias("pages"), F.coalesce("characters", F.lit(0)).alias("characters"),
        ))
        batch.write("registry", found.withColumn("timestamp", F.unix_timestamp(ts)))
        batch.commit("consumption")
    now = store.registry().select("s3_key", "status").join(found.drop("status"), "s3_key", "left")
    return now.select("s3_key", "status", F.coalesce("pages", F.lit(0)).alias("pages"), F.coalesce("characters", F.lit(0)).alias("characters"))


def merge_small_parts(spark: SparkSession, out_root: str, limit_bytes: int = pk.DEFAULT_LIMIT, run_ts: str | None = None) -> DataFrame:
    """Merge consumed parts under the limit, in the order they were written, into parts that reach it.

    A small part joins the open one whole, which closes once its size reaches the
    limit. Parts that are not done stay as they are. Readers find the merged parts
    from the moment the batch is committed and the old ones until then; folders
    of the old ones are listed in ``retired`` and can then be deleted. Returns
    all parts afterwards: (s3_key, first_key, merged, rows, est_bytes), with the
    first old part in each and their number.
    """
    store, ts = Store(spark, out_root), run_time(run_ts)
    batch = store.begin()
    with temporary_tables(spark):
        retired = store.read("retired").select("s3_key").distinct()
        parts = store.read("part_list").drop("batch_id").join(retired, "s3_key", "left_anti")
        parts = materialize(_placed(parts.join(store.registry().select("s3_key", "status"), "s3_key", "left")), "parts")
        small = parts.where((F.col("status") == "done") & (F.col("est_bytes") < limit_bytes))
        # Keys that sort like the numbers in them.
        order = F.format_string("%019d/%010d/%019d", *PLACE)
        sizes = small.select(order.alias("doc_id"), F.lit(0).cast("bigint").alias("page_number"), "est_bytes")
        joined = pk.assign_parts(sizes, limit_bytes).select("doc_id", F.col("part_seq").alias("into"))
        joined = materialize(small.withColumn("doc_id", order).join(joined, "doc_id"), "joined")
        groups = joined.groupBy("into").agg(
            F.min_by("s3_key", "doc_id").alias("first_key"), F.count(F.lit(1)).alias("merged"),
            F.sum("rows").cast("bigint").alias("rows"), F.sum("est_bytes").cast("bigint").alias("est_bytes"),
        )
        groups = materialize(groups.where("merged > 1"), "groups")
        moved = materialize(joined.join(groups.select("into"), "into", "left_semi").select("s3_key", "into"), "moved")
        merged = groups.select(batch.part_key(F.lit(0), F.col("into")).alias("s3_key"), "first_key", "merged", "rows", "est_bytes")
        if not groups.isEmpty():
            rows = _rows_of(store, moved).select("doc_id", "page_number", "s3_source", "page_bytes", F.lit(0).alias("lane"), F.col("into").alias("part_seq"), F.col("into").alias("part_no"))
            pk.write_parts(rows, f"{store.root}/parts", batch.id, groups.count())
            batch.tables.append("parts")
            batch.write("part_list", merged)
            batch.write("registry", merged.select("s3_key", F.lit("done").alias("status"), F.unix_timestamp(ts).alias("timestamp")))
            batch.write("retired", moved)
        stayed = parts.join(moved, "s3_key", "left_anti").select("s3_key", F.col("s3_key").alias("first_key"), F.lit(1).cast("bigint").alias("merged"), "rows", "est_bytes")
        result = batch.write("merged_parts", merged.unionByName(stayed))
        batch.commit("merge")
    return result
