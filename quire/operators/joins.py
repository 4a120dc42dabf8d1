"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import run_folder

# Largest row count we broadcast for a key list (keys are short strings).
MAX_BROADCAST_ROWS = 500_000


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write df once as a Parquet table in the shared checkpoint folder and read it back.

    The result is computed exactly once (an eager RDD checkpoint would compute
    it twice), later stages read it instead of recomputing its lineage, and a
    lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Largest estimated payload of a broadcast side, in bytes.
MAX_BROADCAST_BYTES = 128 << 20


def broadcastable(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when df is proven small: at most ``max_rows`` rows and ``max_bytes`` of string data.

    Only ``max_rows + 1`` rows are ever read, so the check is cheap even when
    df is huge. String columns count their UTF-8 bytes, other columns 8 bytes.
    """
    sizes = [
        F.octet_length(F.col(f.name)) if f.dataType.simpleString() in ("string", "binary") else F.lit(8)
        for f in df.schema.fields
    ]
    row_bytes = sum((F.coalesce(c, F.lit(0)) for c in sizes), F.lit(16))
    got = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).collect()[0]
    return got["n"] <= max_rows and (got["b"] or 0) <= max_bytes


# Keys that are written into a filter, which Parquet holds against each row group's range and Bloom filter.
FEW_KEYS = 100


def restrict(big: DataFrame, keys: DataFrame, on: str, max_rows: int = MAX_BROADCAST_ROWS, few: int = 0) -> DataFrame:
    """Rows of ``big`` whose ``on`` value is among ``keys``.

    When the key list is small enough it is broadcast, so the wide rows of
    ``big`` (object bytes) are filtered in the scan stage and never shuffled.
    Otherwise both sides are shuffled on the key. Up to ``few`` keys go into the
    scan itself, which then skips files that hold none of them. The key list is
    evaluated up to three times; callers materialise it first when it is costly.
    """
    k = keys.select(on).distinct()
    if few:
        values = [r[0] for r in k.where(F.col(on).isNotNull()).limit(few + 1).collect()]
        if len(values) <= few:
            return big.where(reduce(or_, (F.col(on) == v for v in values), F.lit(False)))
    if broadcastable(k, max_rows):
        return big.join(F.broadcast(k), on, "left_semi")
    return big.join(k, on, "left_semi")
