"""A global shuffle into shards, larger than memory, in two passes.

The first pass scatters the rows into buckets by a seeded hash; each bucket fits
into memory. Rows of a bucket that many equal keys have overfilled are scattered
over all buckets by their other values. The second pass shuffles each bucket by Fisher-Yates and writes it.
Buckets follow each other in one sequence, which is cut into shards of equal row
counts, so a shard is a run of whole or cut buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ship_package

# Bytes of rows in a bucket: their texts, and so many for the rest of each row.
BUCKET_BYTES, ROW_BYTES = 32 << 20, 64
# Bytes of one batch on its way to the writer.
BATCH_BYTES = 4 << 20


def shuffle_into_shards(df: DataFrame, out: str, shards: int = 8, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """Write all rows of ``df`` to ``out/shard=N`` in random order and return them as a table.

    The columns shard and slot (the place in the shard, from 0) are added;
    columns of those names are replaced. Shards differ by one row at most. The
    same rows, seed and shard count give the same order. Rows are scattered by
    ``key``; where so many share one that their bucket holds twice its bytes, they
    are scattered by key, text and their number among rows equal in both.
    """
    spark = df.sparkSession
    ship_package(spark)
    df = df.drop("shard", "slot", "_bucket", "_order")
    names = df.columns
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES).cast("bigint")
    size = df.agg(F.sum(row_bytes)).collect()[0][0] or 0
    buckets = int(size // BUCKET_BYTES) + 1

    def bucket(*values: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(buckets)).cast("int")

    placed = df.withColumn("_bucket", bucket(key))
    tally = placed.groupBy("_bucket").agg(F.count(F.lit(1)), F.sum(row_bytes)).collect()
    full = [b for b, _, held in tally if held > 2 * BUCKET_BYTES] if buckets > 1 else []
    if full:
        crowded = F.col("_bucket").isin(full)
        # Rows that tie here are equal in all columns, so it does not matter which gets which number.
        alike = Window.partitionBy(key, "text").orderBy(F.xxhash64(F.to_json(F.struct(*names))))
        spread = placed.where(crowded).withColumn("_number", F.row_number().over(alike))
        spread = spread.withColumn("_bucket", bucket(key, "text", "_number")).drop("_number")
        placed = placed.where(~crowded).unionByName(spread)
        tally = placed.groupBy("_bucket").agg(F.count(F.lit(1)), F.sum(row_bytes)).collect()
    # One number for each bucket.
    counts = np.zeros(buckets + 1, np.int64)
    for b, n, _ in tally:
        counts[b + 1] = n
    first = spark.sparkContext.broadcast(np.cumsum(counts))
    cuts = np.array([-(-i * int(counts.sum()) // shards) for i in range(shards + 1)], np.int64)

    def shuffled(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        number = rows["_bucket"][0].as_py()
        order = np.random.default_rng([seed, number]).permutation(len(rows))
        rows = rows.select(names).take(pa.array(order)).combine_chunks()
        place = first.value[number] + np.arange(len(rows))
        shard = np.searchsorted(cuts, place, "right") - 1
        rows = rows.append_column("shard", pa.array(shard.astype(np.int32)))
        rows = rows.append_column("slot", pa.array(place - cuts[shard]))
        yield from rows.to_batches(max_chunksize=max(1, len(rows) * BATCH_BYTES // max(rows.nbytes, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                number = np.asarray(batch.column(batch.num_columns - 1))
                if held and held[0].column(batch.num_columns - 1)[0].as_py() != number[0]:
                    yield from shuffled(pa.Table.from_batches(held))
                    held = []
                same = int(np.searchsorted(number, number[0], "right"))
                held.append(batch.slice(0, same))
                batch = batch.slice(same)
        if held:
            yield from shuffled(pa.Table.from_batches(held))

    others = [F.col(f"`{c}`") for c in names if c not in (key, "text")]
    order = F.xxhash64(key, "text", *([F.to_json(F.struct(*others))] if others else []))
    scattered = (
        placed.select(*names, order.alias("_order"), "_bucket")
        .repartitionById(buckets, "_bucket")
        .sortWithinPartitions("_bucket", key, "_order")
        .drop("_order")
    )
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields), "shard int, slot bigint"])
    shards_of_rows = scattered.mapInArrow(run, schema).sortWithinPartitions("shard", "slot")
    shards_of_rows.write.partitionBy("shard").mode("errorifexists").parquet(out)
    return spark.read.schema(shards_of_rows.schema).parquet(out)
