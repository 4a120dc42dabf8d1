"""Packing page rows into size-bounded Parquet parts.

Greedy packing (a row joins the open part, and the part closes once its
estimated total reaches the limit) is a sequential scan. It is computed here
exactly, without sending a lane's rows through one task:

1. Rows are range-partitioned in (lane, doc_id, page_number) order and each
   partition computes local prefix sums; a small table of partition totals
   turns them into global byte offsets.
2. Rows are grouped into blocks of ``block_bytes`` in offset space. Each
   block is summarised by pieces: for every carry (bytes already open at its
   start) how many parts close inside it and what carry it hands on. A block
   is at least limit + largest row wide, so every block but the last closes a
   part and its pieces cover all carries.
3. The carry each block receives and the parts closed before it follow from
   the pieces: a small pieces table (checked row count) is walked in order on
   the driver; a larger one is resolved by pointer doubling, log2(blocks)
   joins, so the work stays distributed.
4. Each block assigns its rows' part numbers independently.

Only per-partition totals (one row per range partition and lane) reach the
driver. Intermediate tables are written once to the shared checkpoint folder
and read back, so lineage stays short and lost executors recompute little.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from quire import schemas
from quire.functions import packing as kern
from quire.operators.joins import broadcastable, materialize
from quire.session import join_path, ship_package
from quire.sources.tables import number_table

MIB = 1 << 20
DEFAULT_LIMIT = 128 * MIB
ROW_FIXED_BYTES = 8
BLOCK_FACTOR = 16
MAX_BROADCAST_BLOCKS = 200_000
# Largest pieces table resolved by a walk on the driver; beyond it, pointer doubling.
MAX_DRIVER_PIECES = 100_000


def estimate_sizes(records: DataFrame, row_overhead: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Byte weight of each page row: key, source URI and payload bytes, plus 8 and an overhead.

    ``records`` are page records with ``payload_bytes``, so no payload is read.
    """
    est = (
        F.octet_length("doc_id")
        + F.octet_length("s3_source")
        + F.col("payload_bytes")
        + F.lit(ROW_FIXED_BYTES + row_overhead)
    )
    return records.select("doc_id", "page_number", est.cast("bigint").alias("est_bytes"), *keep)


def lane_of(doc_id, lanes: int):
    """Lane of a document: a stable hash, so all pages of a document share a lane."""
    if lanes <= 1:
        return F.lit(0)
    return F.pmod(F.xxhash64(doc_id), F.lit(lanes)).cast("int")


def _prefix_rows(batches):
    """Per partition: exclusive byte prefix within each lane, plus the partition id."""
    pid = TaskContext.get().partitionId()
    current_lane = None
    running = 0
    for pdf in batches:
        if pdf.empty:
            continue
        lanes = pdf["lane"].to_numpy()
        sizes = pdf["est_bytes"].to_numpy(dtype=np.int64)
        starts = np.empty(len(pdf), dtype=np.int64)
        i = 0
        n = len(pdf)
        while i < n:
            if lanes[i] != current_lane:
                current_lane = lanes[i]
                running = 0
            j = i + 1
            while j < n and lanes[j] == current_lane:
                j += 1
            csum = np.cumsum(sizes[i:j])
            starts[i:j] = running + csum - sizes[i:j]
            running += int(csum[-1])
            i = j
        yield pdf.assign(pid=pid, local_start=starts)


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df, "packing")


def assign_parts(
    sizes: DataFrame,
    limit_bytes: int = DEFAULT_LIMIT,
    lanes: int = 1,
    block_bytes: int | None = None,
    partitions: int | None = None,
    driver_pieces: int = MAX_DRIVER_PIECES,
) -> DataFrame:
    """Greedy size-bounded packing: (doc_id, page_number, lane, part_seq, est_bytes).

    Rows are visited in (doc_id, page_number) order within each lane; a row
    joins the open part and adds est_bytes; when the total reaches
    ``limit_bytes`` the part closes and the next one starts empty. part_seq
    counts parts from 0 within a lane. The result is exact for any number of
    executors.
    """
    spark = sizes.sparkSession
    ship_package(spark)
    s = sizes.select(
        lane_of(F.col("doc_id"), lanes).alias("lane"), "doc_id", "page_number", "est_bytes"
    )
    order = ("lane", "doc_id", "page_number")
    # Without a number given, Spark joins neighbouring partitions that are small.
    ranged = s.repartitionByRange(partitions, *order) if partitions else s.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    local = ordered.mapInPandas(
        _prefix_rows,
        "lane int, doc_id string, page_number bigint, est_bytes bigint, pid int, local_start bigint",
    )
    local = _checkpoint(local)

    # One row per (lane, partition): small and bounded by the partition count,
    # so the running offsets are computed on the driver.
    totals = (
        local.groupBy("lane", "pid")
        .agg(F.sum("est_bytes").alias("total"), F.max("est_bytes").alias("largest"))
        .collect()
    )
    running: dict[int, int] = {}
    offset_rows = []
    lane_total: dict[int, int] = {}
    for r in sorted(totals, key=lambda r: (r["lane"], r["pid"])):
        start = running.get(r["lane"], 0)
        offset_rows.append((r["lane"], r["pid"], start))
        running[r["lane"]] = start + int(r["total"])
    lane_total = dict(running)
    largest = max((int(r["largest"]) for r in totals), default=0)
    biggest_lane = max(lane_total.values(), default=0)
    offsets = number_table(spark, offset_rows, "lane int, pid int, offset bigint")
    lane_totals = number_table(spark, list(lane_total.items()), "lane int, lane_total bigint")

    width = max(block_bytes or BLOCK_FACTOR * limit_bytes, limit_bytes + largest)
    limit = int(limit_bytes)
    if biggest_lane < width:
        # Every lane fits in one block: no carries to resolve.
        single = local.join(F.broadcast(offsets), ["lane", "pid"]).select(
            "lane",
            "doc_id",
            "page_number",
            "est_bytes",
            (F.col("offset") + F.col("local_start")).alias("start"),
            F.lit(0).cast("bigint").alias("block"),
            F.lit(0).cast("bigint").alias("closes_before"),
            F.lit(0).cast("bigint").alias("carry_in"),
        )
        return _assign_blocks(single, limit)
    rows = local.join(F.broadcast(offsets), ["lane", "pid"]).select(
        "lane",
        "doc_id",
        "page_number",
        "est_bytes",
        (F.col("offset") + F.col("local_start")).alias("start"),
        F.floor((F.col("offset") + F.col("local_start")) / F.lit(width)).cast("bigint").alias("block"),
    )
    # rows derive deterministically from the checkpointed prefixes; no second checkpoint.

    def pieces_of_block(key, pdf):
        pdf = pdf.sort_values("start")
        sizes_np = pdf["est_bytes"].to_numpy(dtype=np.int64)
        pcs = kern.block_pieces(sizes_np, limit)
        end = int(pdf["start"].iloc[-1] + sizes_np[-1])
        return pd.DataFrame(
            {
                "lane": np.int32(key[0]),
                "block": np.int64(key[1]),
                "lo": pcs[:, 0],
                "hi": pcs[:, 1],
                "closes": pcs[:, 2],
                "out_carry": pcs[:, 3],
                "end_offset": np.int64(end),
            }
        )

    pieces = rows.groupBy("lane", "block").applyInPandas(
        pieces_of_block,
        "lane int, block bigint, lo bigint, hi bigint, closes bigint, out_carry bigint, end_offset bigint",
    )
    pieces = pieces.join(F.broadcast(lane_totals), "lane").withColumn(
        "next_block",
        F.when(F.col("end_offset") < F.col("lane_total"), F.floor(F.col("end_offset") / F.lit(width)).cast("bigint")),
    )
    small = pieces.select("lane", "block", "lo", "hi", "closes", "out_carry").limit(driver_pieces + 1).collect()
    if len(small) <= driver_pieces:
        starts = _walk_small(spark, small)
        keyed = rows.join(F.broadcast(starts), ["lane", "block"], "left")
        return _assign_blocks(keyed, limit)
    pieces = _checkpoint(pieces)

    # Successor of each piece: the piece of the next block holding its carry.
    queries = pieces.where(F.col("next_block").isNotNull() & (F.col("out_carry") >= 0)).select(
        "lane",
        F.col("next_block").alias("tblock"),
        F.col("out_carry").alias("value"),
        F.lit(1).alias("is_query"),
        F.col("block").alias("src_block"),
        F.col("lo").alias("src_lo"),
        "closes",
        F.lit(None).cast("bigint").alias("tgt_lo"),
    )
    targets = pieces.select(
        "lane",
        F.col("block").alias("tblock"),
        F.col("lo").alias("value"),
        F.lit(0).alias("is_query"),
        F.lit(None).cast("bigint").alias("src_block"),
        F.lit(None).cast("bigint").alias("src_lo"),
        F.lit(None).cast("bigint").alias("closes"),
        F.col("lo").alias("tgt_lo"),
    )
    wq = Window.partitionBy("lane", "tblock").orderBy("value", "is_query").rowsBetween(
        Window.unboundedPreceding, 0
    )
    jump = (
        queries.unionByName(targets)
        .withColumn("hit", F.last("tgt_lo", ignorenulls=True).over(wq))
        .where(F.col("is_query") == 1)
        .select(
            "lane",
            F.col("src_block").alias("block"),
            F.col("src_lo").alias("lo"),
            F.col("tblock").alias("nblock"),
            F.col("hit").alias("nlo"),
            "closes",
            F.col("value").alias("carry"),
        )
    )
    jump = _checkpoint(jump)

    blocks_per_lane = rows.groupBy("lane").agg(F.count_distinct("block").alias("n")).agg(F.max("n")).collect()[0][0]
    levels = max(0, math.ceil(math.log2(max(1, int(blocks_per_lane or 1)))))
    jumps = [jump]
    for _ in range(levels):
        a = jumps[-1].alias("a")
        b = jumps[-1].alias("b")
        nxt = a.join(
            b,
            (F.col("a.lane") == F.col("b.lane"))
            & (F.col("a.nblock") == F.col("b.block"))
            & (F.col("a.nlo") == F.col("b.lo")),
        ).select(
            F.col("a.lane").alias("lane"),
            F.col("a.block").alias("block"),
            F.col("a.lo").alias("lo"),
            F.col("b.nblock").alias("nblock"),
            F.col("b.nlo").alias("nlo"),
            (F.col("a.closes") + F.col("b.closes")).alias("closes"),
            F.col("b.carry").alias("carry"),
        )
        jumps.append(_checkpoint(nxt))

    # Walk from each lane's first block (carry 0) using the jumps, largest first.
    first = pieces.groupBy("lane").agg(F.min("block").alias("block"))
    path = first.select(
        "lane",
        "block",
        F.lit(0).cast("bigint").alias("lo"),
        F.lit(0).cast("bigint").alias("closes_before"),
        F.lit(0).cast("bigint").alias("carry_in"),
    )
    for jt in reversed(jumps):
        step = path.alias("p").join(
            jt.alias("j"),
            (F.col("p.lane") == F.col("j.lane"))
            & (F.col("p.block") == F.col("j.block"))
            & (F.col("p.lo") == F.col("j.lo")),
        ).select(
            F.col("p.lane").alias("lane"),
            F.col("j.nblock").alias("block"),
            F.col("j.nlo").alias("lo"),
            (F.col("p.closes_before") + F.col("j.closes")).alias("closes_before"),
            F.col("j.carry").alias("carry_in"),
        )
        path = _checkpoint(path.unionByName(step))

    starts = path.select("lane", "block", "closes_before", "carry_in")
    if broadcastable(starts, MAX_BROADCAST_BLOCKS):
        starts = F.broadcast(starts)
    keyed = rows.join(starts, ["lane", "block"], "left")
    return _assign_blocks(keyed, limit)


def _walk_small(spark, pieces: list) -> DataFrame:
    """Resolve block carries by walking a small, collected pieces table in order on the driver."""
    by_block: dict = {}
    for r in pieces:
        by_block.setdefault((r["lane"], r["block"]), []).append((r["lo"], r["hi"], r["closes"], r["out_carry"]))
    starts = []
    lane_state: dict = {}
    for lane, block in sorted(by_block):
        carry, closes = lane_state.get(lane, (0, 0))
        starts.append((lane, block, closes, carry))
        hit = [p for p in by_block[(lane, block)] if p[0] <= carry < p[1]]
        if len(hit) != 1:
            raise RuntimeError("packing: block pieces do not cover the carry")
        _, _, n, out = hit[0]
        lane_state[lane] = (out, closes + n)
    return number_table(spark, starts, "lane int, block bigint, closes_before bigint, carry_in bigint")


def _assign_blocks(keyed: DataFrame, limit: int) -> DataFrame:
    """Part numbers within each block, given its carry and the parts closed before it."""

    def assign(pdf):
        if pdf["carry_in"].isna().any():
            raise RuntimeError("packing: a block was not reached from its lane's start")
        pdf = pdf.sort_values("start")
        parts = kern.assign_block(
            pdf["est_bytes"].to_numpy(dtype=np.int64),
            limit,
            int(pdf["carry_in"].iloc[0]),
            int(pdf["closes_before"].iloc[0]),
        )
        return pd.DataFrame(
            {
                "doc_id": pdf["doc_id"].to_numpy(),
                "page_number": pdf["page_number"].to_numpy(dtype=np.int64),
                "lane": pdf["lane"].to_numpy(dtype=np.int32),
                "part_seq": parts,
                "est_bytes": pdf["est_bytes"].to_numpy(dtype=np.int64),
            }
        )

    return keyed.groupBy("lane", "block").applyInPandas(
        assign, "doc_id string, page_number bigint, lane int, part_seq bigint, est_bytes bigint"
    )


MAX_WRITE_TASKS = 100_000
# Largest number of parts whose start keys are shipped to tasks to label rows.
MAX_SHIPPED_PARTS = 2_000_000
MAX_SHIPPED_BYTES = 256 << 20


def attach_parts(records: DataFrame, assigned: DataFrame, lanes: int = 1) -> tuple[DataFrame, int]:
    """Page records with lane, part_seq and part_no from an assignment; part_no numbers all parts from 0.

    A part is a contiguous run of (doc_id, page_number) within its lane, so
    its first key identifies it. When the parts are few enough (one row each,
    size-checked) their first keys are shipped to the tasks as Arrow arrays and
    each record finds its part by binary search where it is read, so the payload
    is shuffled only once, by the writer. Otherwise the assignment is joined.
    Returns the labelled records and the number of parts.
    """
    ship_package(records.sparkSession)
    first = F.min(F.struct("doc_id", "page_number"))
    firsts = assigned.groupBy("lane", "part_seq").agg(first.alias("first")).select("lane", "part_seq", "first.*")
    if not broadcastable(firsts, MAX_SHIPPED_PARTS, MAX_SHIPPED_BYTES):
        # Numbers may leave gaps here; they only deal parts to tasks.
        number = F.col("part_seq") * lanes + F.col("lane")
        return records.join(assigned.drop("est_bytes").withColumn("part_no", number), ["doc_id", "page_number"]), part_count(assigned)
    borders = firsts.orderBy("lane", "part_seq").toArrow().combine_chunks()
    shipped = records.sparkSession.sparkContext.broadcast(borders)
    out_schema = StructType(list(records.schema.fields)).add("lane", IntegerType()).add("part_seq", LongType()).add("part_no", LongType())
    names = list(records.columns)

    def label(batches):
        parts = kern.PartBorders(shipped.value)
        for batch in batches:
            # Only the key columns are read in Python; the payload column is passed on as it is.
            keys = (batch.column(n).to_pylist() for n in ("_lane", "doc_id", "page_number"))
            found = pa.array([parts.find(*key) for key in zip(*keys)], pa.int64())
            cols = [batch.column(n) for n in names]
            cols += [parts.table.column(n).take(found).combine_chunks() for n in ("lane", "part_seq")]
            yield pa.RecordBatch.from_arrays([*cols, found], names=[*names, "lane", "part_seq", "part_no"])

    with_lane = records.withColumn("_lane", lane_of(F.col("doc_id"), lanes))
    return with_lane.mapInArrow(label, out_schema), borders.num_rows


def part_count(assigned: DataFrame) -> int:
    """Number of parts an assignment produced (one small aggregation)."""
    row = assigned.groupBy("lane").agg(F.max("part_seq").alias("m")).agg(F.sum(F.col("m") + 1)).collect()[0][0]
    return int(row or 0)


def write_parts(parts: DataFrame, out_dir: str, batch_id: int = 0, num_parts: int | None = None) -> str:
    """Write each (lane, part_seq) as one Snappy Parquet file of the four page columns.

    ``parts`` holds page records plus lane, part_seq and part_no. Files land under
    ``{out_dir}/batch_id={batch_id}/lane=L/part_seq=S/``, so names are fixed
    by batch, lane and sequence; rewriting a batch replaces only that batch's
    folder. Empty input writes no part. With ``num_parts`` given, part_no deals
    the parts to as many write tasks, one each. Returns the batch folder.
    """
    path = join_path(out_dir, f"batch_id={batch_id}")
    rows = parts.select("doc_id", "page_number", "s3_source", "page_bytes", "lane", "part_seq", *["part_no"] * bool(num_parts))
    if num_parts:
        tasks = min(num_parts, MAX_WRITE_TASKS)
        shuffled = rows.repartitionById(tasks, F.pmod("part_no", F.lit(tasks)).cast("int")).drop("part_no")
    else:
        shuffled = rows.drop("part_no").repartition("lane", "part_seq")
    (
        shuffled
        .sortWithinPartitions("lane", "part_seq", "doc_id", "page_number")
        .write.mode("overwrite")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", 0)
        .partitionBy("lane", "part_seq")
        .parquet(path)
    )
    return path


def read_parts(spark, batch_dir: str) -> DataFrame:
    """Page rows of a written batch with lane, part_seq and the file of each row."""
    schema = StructType(list(schemas.PAGE_ROWS.fields)).add("lane", IntegerType()).add("part_seq", LongType())
    return spark.read.schema(schema).parquet(batch_dir).withColumn("part_key", F.col("_metadata.file_path"))


def list_parts(spark, batch_dir: str, assigned: DataFrame) -> DataFrame:
    """One row per written part: its file, rows, estimated bytes, documents, first and last page.

    ``assigned`` is the assignment that the parts were written by. Of the part
    files only names are read.
    """
    files = read_parts(spark, batch_dir).select("lane", "part_seq", "part_key").distinct()
    page = F.struct("doc_id", "page_number")
    parts = assigned.groupBy("lane", "part_seq").agg(
        F.count("*").alias("rows"),
        F.sum("est_bytes").cast("bigint").alias("est_bytes"),
        F.count_distinct("doc_id").alias("docs"),
        F.min(page).alias("first"),
        F.max(page).alias("last"),
    )
    return files.join(parts, ["lane", "part_seq"])


def page_faults(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Finished documents whose pages are not exactly those that the ledger counts, each once.

    ``missing`` names expected pages that are nowhere, ``repeated`` pages found
    more than once, ``unexpected`` pages beyond the document's total; each list
    ascends. A null total counts as 0. Documents without a fault give no row.
    """
    found = pages.groupBy(F.col("doc_id").alias("s3_key"), "page_number").count()
    found = found.groupBy("s3_key").agg(
        F.collect_list("page_number").alias("found"),
        F.collect_list(F.when(F.col("count") > 1, F.col("page_number"))).alias("repeated"),
    )
    none = F.array().cast("array<bigint>")
    total = F.coalesce("total_pages", F.lit(0))
    expected = F.when(total > 0, F.sequence(F.lit(0).cast("bigint"), total - 1)).otherwise(none)
    done = ledger.where("status = 'done'").select("s3_key", "total_pages").distinct()
    seen = F.coalesce("found", none)
    faults = done.join(found, "s3_key", "left").select(
        "s3_key",
        "total_pages",
        F.sort_array(F.array_except(expected, seen)).alias("missing"),
        F.sort_array(F.coalesce("repeated", none)).alias("repeated"),
        F.sort_array(F.array_except(seen, expected)).alias("unexpected"),
    )
    return faults.where(F.size("missing") + F.size("repeated") + F.size("unexpected") > 0)
