"""Numpy kernels for greedy size-bounded packing inside one block of rows.

Greedy packing visits rows in order; each row joins the open part and adds its
size; once the open total reaches the limit the part closes and the total
resets to 0 (the overshoot is not carried). Inside a block the only unknown is
the carry: the bytes already in the open part when the block starts. These
kernels describe a block as a function of that carry, and assign parts once
the carry is known.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa


def fresh_chains(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For every start k (0..m), parts closed and bytes left open at the block end
    when packing rows k..m-1 from an empty part.

    Uses pointer jumping, so the work is O(m log m) in vector operations.
    """
    m = len(sizes)
    prefix = np.zeros(m + 1, dtype=np.int64)
    np.cumsum(sizes, out=prefix[1:])
    # A part opened at row k closes after row i-1, where i is the first index
    # with prefix[i] >= prefix[k] + limit; the next part opens at row i.
    nxt = np.searchsorted(prefix, prefix + limit, side="left")
    ends = nxt <= m
    ends[m] = False
    idx = np.arange(m + 1)
    hop = np.where(ends, nxt, idx)
    count = ends.astype(np.int64)
    while True:
        further = hop[hop]
        if np.array_equal(further, hop):
            break
        count = count + count[hop]
        hop = further
    left = prefix[m] - prefix[hop]
    return count, left


def _prefix(sizes: np.ndarray) -> np.ndarray:
    prefix = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=prefix[1:])
    return prefix


def block_pieces(sizes: np.ndarray, limit: int) -> np.ndarray:
    """The block's behaviour for every carry in [0, limit), as pieces.

    Returns an int64 array of rows (lo, hi, closes, out_carry): for a carry t
    with lo <= t < hi, ``closes`` parts close inside the block and
    ``out_carry`` bytes stay open at its end. Adjacent carries with the same
    outcome are merged. A piece with out_carry -1 closes nothing (the block
    holds less than ``limit`` bytes); its carry out is t + the block total.
    """
    m = len(sizes)
    prefix = _prefix(sizes)
    total = int(prefix[m])
    count, left = fresh_chains(sizes, limit)
    # Row j closes the first part for carries in [limit - prefix[j+1], limit - prefix[j]).
    n = min(int(np.searchsorted(prefix, limit, side="left")), m)
    js = np.arange(n - 1, -1, -1)
    lo = np.maximum(0, limit - prefix[js + 1])
    hi = limit - prefix[js]
    closes = 1 + count[js + 1]
    out = left[js + 1]
    pieces = np.stack([lo, hi, closes, out], axis=1) if n else np.zeros((0, 4), dtype=np.int64)
    if total < limit:
        pieces = np.vstack([np.array([[0, limit - total, 0, -1]], dtype=np.int64), pieces])
    if len(pieces) > 1:
        same = (pieces[1:, 2] == pieces[:-1, 2]) & (pieces[1:, 3] == pieces[:-1, 3])
        starts = np.concatenate([[True], ~same])
        first = np.flatnonzero(starts)
        last = np.concatenate([first[1:] - 1, [len(pieces) - 1]])
        pieces = np.stack([pieces[first, 0], pieces[last, 1], pieces[first, 2], pieces[first, 3]], axis=1)
    return pieces.astype(np.int64)


def assign_block(sizes: np.ndarray, limit: int, carry_in: int, closes_before: int) -> np.ndarray:
    """Part number of every row of a block, given the bytes already open at its start."""
    m = len(sizes)
    prefix = _prefix(sizes)
    nxt = np.searchsorted(prefix, prefix + limit, side="left")
    # The open part closes after row j-1, where prefix[j] first reaches limit - carry.
    j = int(np.searchsorted(prefix, limit - carry_in, side="left"))
    boundaries = []
    while j <= m:
        boundaries.append(j)
        if j >= m:
            break
        j = int(nxt[j])
    rows = np.arange(m)
    return closes_before + np.searchsorted(np.asarray(boundaries, dtype=np.int64), rows, side="right")


class PartBorders:
    """Finds the part of a page by the first page of each part: rows (lane, part_seq, doc_id, page_number) in order."""

    def __init__(self, table: pa.Table):
        self.table = table
        self._lanes = table.column("lane").to_numpy()
        self._pages = table.column("page_number").to_numpy()
        self._docs = table.column("doc_id").combine_chunks() if table.num_rows else None
        self._held: tuple = (None, None, 0, -1, 0)

    def find(self, lane: int, doc: str, page: int) -> int:
        """The row of the part that holds a page. Pages that follow each other in a document mostly share it."""
        held_lane, held_doc, first, last, row = self._held
        if lane == held_lane and doc == held_doc and first <= page <= last:
            return row
        low, high = np.searchsorted(self._lanes, [lane, lane + 1])
        row = bisect_right(range(high), (doc, page), int(low), key=self._key) - 1
        following = self._key(row + 1) if row + 1 < high else None
        # Up to the next part's first page, if that lies in the same document.
        last = following[1] - 1 if following and following[0] == doc else np.inf
        self._held = (lane, doc, page, last, row)
        return row

    def _key(self, row: int) -> tuple[str, int]:
        return self._docs[row].as_py(), int(self._pages[row])
