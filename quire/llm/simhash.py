"""Near-duplicate texts by SimHash, found with unequal parts of the fingerprint.

Two fingerprints within ``distance`` bits must agree closely on some part of
their bits. Bits that go together are put into the same part, and each part gets
its own tolerance: a part whose values crowd together is searched strictly or
not at all, one whose values spread may differ more. The tolerances add up to
``distance - parts + 1``, which is what makes the search complete. They are
chosen by dynamic programming over the number of comparisons each would cost.
Every pair that meets is then compared over all bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import smallest_keys
from quire.llm.text import map_texts
from quire.operators.joins import materialize
from quire.session import ship_package

BITS = 64
# Fingerprints of one bucket that are compared in one piece; larger buckets are compared block by block.
BLOCK = 4096


def fingerprint(text: str, words: int = 3) -> int:
    """The SimHash of a text: each bit by majority over the XXH64 hashes (seed 42) of its runs of ``words`` words.

    A-Z count as a-z; a text with fewer words is one run; one without words has fingerprint 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    n = max(1, len(found) - words + 1)
    runs = map(joined.__getitem__, map(slice, starts[:n], ends[min(words, len(found)) - 1 :].tolist()))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, runs, repeat(42))), np.uint8)
    # One byte for each bit; up to 255 rows are added eight bytes at a time without overflow.
    bits = np.unpackbits(hashes).view(np.uint64).reshape(n, 8)
    sums = np.add.reduceat(bits, np.arange(0, n, 255), axis=0).view(np.uint8).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * sums > n).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, words: int = 3, key: str = "doc_id") -> DataFrame:
    """(key, bits): the fingerprint of every whole text as a signed 64-bit integer; null texts count as empty."""
    return map_texts(df, [key], "bits bigint", lambda _: lambda texts: [[fingerprint(t, words) for t in texts]])


def bit_counts(distinct: DataFrame) -> np.ndarray:
    """How often each two bits are both set, over all rows (a 64 x 64 table)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            both += (x := bit_table(np.asarray(batch.column(0)))).T @ x
        cells = np.flatnonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(both.ravel()[cells].astype(np.int64))], ["cell", "n"])

    out = np.zeros(BITS * BITS)
    for cell, n in distinct.select("bits").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        out[cell] = n
    return out.reshape(BITS, BITS)


def bit_table(values: np.ndarray) -> np.ndarray:
    """A row for each value and a column for each bit, the lowest first."""
    raw = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)


def group_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Parts of nearly equal size, each started by a free bit and filled with the bits that go with it most."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for i in range(parts):
        size = len(free) // (parts - i)
        part = [free.pop(0)]
        while len(part) < size:
            best = max(free, key=lambda b: (alike[b, part].sum(), -b))
            free.remove(best)
            part.append(best)
        out.append(sorted(part))
    return out


def signed(bits: Iterable[int]) -> int:
    """The integer with these bits set, as a signed one."""
    m = sum(1 << b for b in bits)
    return m - (1 << BITS) if m >> (BITS - 1) else m


def masks(part: list[int], tolerance: int) -> list[int]:
    """The changes of up to ``tolerance`` of a part's bits, none first."""
    return [signed(bits) for k in range(tolerance + 1) for bits in combinations(part, k)]


def plan_search(both: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """The parts to search with their tolerances, for the least expected work.

    A search costs its rows (a row for each fingerprint and change) and the
    comparisons in its buckets, estimated from how often two fingerprints agree
    on each bit.
    """
    share = np.diag(both) / max(total, 1)
    agree = share**2 + (1 - share) ** 2
    best: tuple[float, list] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = group_bits(both, total, parts)
        # cheapest[s]: the least cost of the parts so far with tolerances that add up to s; -1 leaves a part out.
        cheapest: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            meet = float(np.prod(agree[group]))
            step: dict[int, tuple[float, list]] = {}
            for s, (cost, chosen) in cheapest.items():
                for t in range(-1, distance + 1):
                    changes = len(masks(group, t)) if t >= 0 else 0
                    new = cost + total * changes + (total * changes) ** 2 / 2 * meet
                    if new < step.get(s + t, (np.inf,))[0]:
                        step[s + t] = (new, [*chosen, *([(group, t)] if t >= 0 else [])])
            cheapest = step
        best = min(best, cheapest[distance - parts + 1], key=lambda x: x[0])
    return best[1]


def link_sorted(bucket: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``distance`` bits inside each bucket, fewer than there are rows.

    Rows of a bucket stand together. All buckets are compared at once: each row
    with the next, then with the one after that, until no bucket reaches so far.
    """
    root = np.arange(len(values))
    live = np.arange(len(values))
    step = 0
    while True:
        step += 1
        live = live[live + step < len(values)]
        live = live[bucket[live] == bucket[live + step]]
        if not len(live):
            break
        a, b = live, live + step
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        near = np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= distance
        if near.any():
            for x, y in zip(a[near].tolist(), b[near].tolist()):
                x, y = _top(root, x), _top(root, y)
                root[max(x, y)] = min(x, y)
            while (root != root[root]).any():
                root = root[root]
    other = np.flatnonzero(root != np.arange(len(root)))
    return values[root[other]], values[other]


def _top(root: np.ndarray, x: int) -> int:
    while root[x] != x:
        x = int(root[x])
    return x


def find_links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` has each fingerprint once, in ``bits``. Only as many links are
    made as connect a bucket, not every pair.
    """
    ship_package(distinct.sparkSession)
    both = bit_counts(distinct)
    searches = plan_search(both, distinct.count(), distance)
    keys = [
        F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(signed(part)).bitwiseXOR(m).alias("value"))
        for i, (part, tolerance) in enumerate(searches)
        for m in masks(part, tolerance)
    ]
    rows = distinct.select("bits", F.explode(F.array(*keys)).alias("k")).select("bits", "k.part", "k.value")
    sizes = rows.groupBy("part", "value").count().where("count > 1")
    rows = rows.join(sizes, ["part", "value"])
    # A bucket of several blocks is compared as pairs of blocks.
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    split = (
        rows.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bits", F.xxhash64("part", "value", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in [*batches, None]:
            ready = len(bucket)
            if batch is not None:
                bucket = np.concatenate([bucket, np.asarray(batch.column(1))])
                bits = np.concatenate([bits, np.asarray(batch.column(0))])
                ready = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            a, b = link_sorted(bucket[:ready], bits[:ready], distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            bucket, bits = bucket[ready:], bits[ready:]

    return split.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a bigint, b bigint")


def group_near_duplicates(df: DataFrame, words: int = 3, distance: int = 2, key: str = "doc_id") -> DataFrame:
    """Per row of ``df`` (key, text): its fingerprint (16 hex digits) and its component.

    Fingerprints within ``distance`` bits are linked; component_id is the
    smallest key that links lead to, the row's own included. Equal texts share a
    fingerprint, so copies are one node however many there are. Texts without
    words have fingerprint 0 and link like any other. Rows with a null key take
    part and never name a component. Other columns are not read.
    """
    prints = materialize(fingerprints(df, words, key), "fingerprints")
    classes = materialize(prints.groupBy("bits").agg(F.min(key).alias("first")), "fingerprint-classes")
    members = classes.withColumnRenamed("bits", "node")
    named = smallest_keys(members, find_links(classes, distance)).withColumnRenamed("node", "bits")
    return prints.join(named, "bits").select(
        key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
