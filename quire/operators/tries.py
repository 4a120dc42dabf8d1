"""Processing tries of documents, from the ledger's event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.joins import materialize
from quire.operators.ledger import KINDS, dedupe_events


def document_tries(events: DataFrame) -> DataFrame:
    """One row per try: it starts with a start event and ends with the next done or fail, or stays open.

    Every event gets the number of start, done and fail events up to it in its
    document's history. A try is then a start with the pages of the same number
    and the done or fail of the next one, so plain aggregation finds it. The
    numbers are counted inside ranges of the ordered log and continued from
    range to range; no task needs a document's whole history.
    """
    known = dedupe_events(events.where(F.col("kind").isin(*KINDS))).drop("error")
    ranged = known.repartitionByRange("s3_key", "ts", "seq").withColumn("range", F.spark_partition_id())
    log = materialize(ranged, "tries")

    mark, start = F.col("kind") != "page", F.col("kind") == "start"
    totals = log.groupBy("s3_key", "range").agg(F.count_if(mark).alias("marks"), F.count_if(start).alias("starts"))
    earlier = Window.partitionBy("s3_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # Only documents that a range's border cuts have earlier counts: fewer rows than ranges.
    before = totals.select(
        "s3_key", "range", F.sum("marks").over(earlier).alias("marks_before"), F.sum("starts").over(earlier).alias("starts_before")
    ).where("marks_before is not null")

    so_far = Window.partitionBy("s3_key", "range").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    numbered = log.withColumns({"marks": F.count_if(mark).over(so_far), "starts": F.count_if(start).over(so_far)})
    numbered = numbered.join(F.broadcast(before), ["s3_key", "range"], "left")
    number = F.col("marks") + F.coalesce("marks_before", F.lit(0))
    ends = F.col("kind").isin("done", "fail")
    tries = numbered.groupBy("s3_key", F.when(ends, number - 1).otherwise(number).alias("mark")).agg(
        F.max(F.when(start, F.col("starts") + F.coalesce("starts_before", F.lit(0)))).alias("try_no"),
        F.max(F.when(start, F.col("ts"))).alias("started_at"),
        F.max(F.when(ends, F.col("ts"))).alias("ended_at"),
        F.max(F.when(ends, F.col("kind"))).alias("end"),
        F.coalesce(F.sum(F.when(F.col("kind") == "page", F.col("n"))), F.lit(0)).alias("pages"),
    )
    result = F.when(F.col("end") == "fail", "failed").otherwise(F.coalesce("end", F.lit("open")))
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    return tries.where("try_no is not null").select(
        "s3_key", "try_no", "started_at", "ended_at", result.alias("result"), "pages", seconds.alias("seconds")
    )
