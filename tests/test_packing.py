import random

import numpy as np
import pyarrow as pa
import pytest

from quire.functions import packing as kern
from quire.operators import packing as pk


def assign_sequential(sizes, limit: int) -> list[int]:
    """Plain sequential greedy packing of a whole sequence."""
    out, part, open_bytes = [], 0, 0
    for s in sizes:
        out.append(part)
        open_bytes += s
        if open_bytes >= limit:
            part += 1
            open_bytes = 0
    return out


@pytest.mark.parametrize(
    "sizes,parts", [([6] * 6, [0, 0, 1, 1, 2, 2]), ([5, 5, 1], [0, 0, 1]), ([1, 25, 1], [0, 0, 1]), ([], [])]
)
def test_greedy_examples(sizes, parts):
    assert assign_sequential(sizes, 10) == parts
    assert kern.assign_block(np.array(sizes, dtype=np.int64), 10, 0, 0).tolist() == parts


def test_blocks_compose_to_the_sequential_scan():
    rng = random.Random(7)
    for _ in range(500):
        limit = rng.randint(5, 60)
        sizes = np.array([rng.randint(1, 30) for _ in range(rng.randint(1, 50))], dtype=np.int64)
        cuts = sorted(rng.sample(range(1, len(sizes)), min(len(sizes) - 1, 4))) if len(sizes) > 1 else []
        bounds = [0, *cuts, len(sizes)]
        carry, closes, got = 0, 0, []
        for a, b in zip(bounds[:-1], bounds[1:]):
            block = sizes[a:b]
            got += kern.assign_block(block, limit, carry, closes).tolist()
            (piece,) = [p for p in kern.block_pieces(block, limit) if p[0] <= carry < p[1]]
            carry = carry + int(block.sum()) if piece[3] == -1 else int(piece[3])
            closes += int(piece[2])
        assert got == assign_sequential(sizes.tolist(), limit)


def sizes_frame(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for d in range(n):
        for p in range(rng.randint(1, 8)):
            rows.append((f"doc-{d:04d}-é" if d % 7 == 0 else f"doc-{d:04d}", p, rng.randint(10, 400)))
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, "doc_id string, page_number bigint, est_bytes bigint")


@pytest.mark.parametrize("limit,block", [(1000, None), (1000, 1500), (700, 1200), (10**9, None)])
@pytest.mark.parametrize("driver_pieces", [0, 100_000])
def test_distributed_packing_is_exact(spark, limit, block, driver_pieces):
    rows, df = sizes_frame(spark, 120, limit)
    ordered = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    expected = dict(zip([(r[0], r[1]) for r in ordered], assign_sequential([r[2] for r in ordered], limit)))
    parts = pk.assign_parts(df, limit, block_bytes=block, partitions=5, driver_pieces=driver_pieces)
    got = {(r["doc_id"], r["page_number"]): r["part_seq"] for r in parts.collect()}
    assert got == expected


def test_lanes_pack_independently(spark):
    rows, df = sizes_frame(spark, 60, 3)
    got = pk.assign_parts(df, 900, lanes=3, block_bytes=1400, partitions=4, driver_pieces=0).collect()
    by_lane = {}
    for r in got:
        by_lane.setdefault(r["lane"], []).append(r)
    sizes = {(r[0], r[1]): r[2] for r in rows}
    for lane, rs in by_lane.items():
        rs.sort(key=lambda r: (r["doc_id"].encode("utf-8"), r["page_number"]))
        expected = assign_sequential([sizes[(r["doc_id"], r["page_number"])] for r in rs], 900)
        assert [r["part_seq"] for r in rs] == expected
        assert len({r["doc_id"] for r in rs} & {r["doc_id"] for l2, x in by_lane.items() if l2 != lane for r in x}) == 0


@pytest.mark.parametrize("lanes", [1, 3])
def test_attach_parts_matches_join(spark, lanes):
    rows, df = sizes_frame(spark, 80, 11)
    records = df.withColumn("s3_source", df.doc_id).withColumn("page_bytes", df.doc_id.cast("binary"))
    assigned = pk.assign_parts(df, 900, lanes=lanes, partitions=3)
    want = sorted((r["doc_id"], r["page_number"], r["lane"], r["part_seq"]) for r in assigned.collect())
    labelled, count = pk.attach_parts(records, assigned, lanes)
    got = sorted((r["doc_id"], r["page_number"], r["lane"], r["part_seq"]) for r in labelled.collect())
    assert count == len({(w[2], w[3]) for w in want})
    assert got == want


def test_sizes_come_from_lengths_not_payloads(spark, workdir):
    # made-up page rows for the test; keys count their UTF-8 bytes
    rows = [("año/é.pdf", 0, "s3://b/año/é.pdf", b"x" * 7, 7), ("受.pdf", 1, "s3://b/受.pdf", b"", 0)]
    spark.createDataFrame(rows, "doc_id string, page_number bigint, s3_source string, page_bytes binary, payload_bytes bigint").write.parquet(
        f"{workdir}/pages"
    )
    sizes = pk.estimate_sizes(spark.read.parquet(f"{workdir}/pages"), row_overhead=1)
    want = {d: len(d.encode()) + len(s.encode()) + len(p) + 9 for d, _, s, p, _ in rows}
    assert {r["doc_id"]: r["est_bytes"] for r in sizes.collect()} == want
    assert "page_bytes" not in sizes._jdf.queryExecution().executedPlan().toString()


def test_lost_and_doubled_pages_are_named(spark):
    # made-up page lists for the test
    pages = {"whole": [0, 1], "lost": [2, 0], "twice": [0, 1, 1, 0], "more": [0, 7], "open": [5, 5]}
    rows = spark.createDataFrame([(d, n) for d, ns in pages.items() for n in ns], "doc_id string, page_number bigint")
    ledger = spark.createDataFrame(
        [("whole", "done", 2), ("lost", "done", 4), ("twice", "done", 2), ("more", "done", None), ("open", "failed", 1),
         ("gone", "done", 2), ("empty", "done", 0)],
        "s3_key string, status string, total_pages bigint",
    )
    assert {r[0]: tuple(r)[1:] for r in pk.page_faults(rows, ledger).collect()} == {
        "lost": (4, [1, 3], [], []), "twice": (2, [], [0, 1], []), "more": (None, [], [], [0, 7]), "gone": (2, [0, 1], [], []),
    }


def test_part_borders_in_little_memory():
    rng = random.Random(3)
    pages = sorted({(lane, "é" * rng.randint(0, 2) + str(rng.randint(0, 40)), rng.randint(0, 30)) for lane in range(3) for _ in range(600)})
    starts = sorted({0, *(i for i in range(1, len(pages)) if pages[i][0] != pages[i - 1][0]), *rng.sample(range(len(pages)), 200)})
    lanes, docs, numbers = zip(*(pages[i] for i in starts))
    borders = kern.PartBorders(pa.table({"lane": pa.array(lanes, pa.int32()), "part_seq": starts, "doc_id": docs, "page_number": numbers}))
    for order in (range(len(pages)), rng.sample(range(len(pages)), len(pages))):
        assert all(borders.find(*pages[i]) == sum(s <= i for s in starts) - 1 for i in order)


def test_packing_makes_its_small_tables_without_python_workers(spark):
    sizes = spark.range(200).selectExpr("'a' as doc_id", "id as page_number", "10L as est_bytes")
    for block_bytes in (None, 150):
        parts = pk.assign_parts(sizes, 50, block_bytes=block_bytes)
        assert "ExistingRDD" not in parts._jdf.queryExecution().executedPlan().toString()
        assert {(r["page_number"], r["part_seq"]) for r in parts.collect()} == {(n, n // 5) for n in range(200)}
