"""Work messages made from a list of object keys, within a queue's size limits.

Keys join the open message in order; one that would take it above a limit
starts the next. Where a message starts depends on all keys before it, so the
ordered keys are cut into ranges, and each range says what it would do for
every state of the message that is open when it begins. One walk over these
short answers gives every range its real state, and the ranges then number
their messages side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.joins import materialize
from quire.session import ship_package

# Bytes of a message body beside its keys, and beside each key's own bytes.
BODY_BYTES, KEY_BYTES = 13, 3
# Keys of a range.
RANGE_KEYS = 500_000


def _next_starts(sizes: np.ndarray, max_keys: int, max_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes before each key, and for each key where the message after one that starts there would start."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(len(sizes))
    fits = np.searchsorted(before, before[:-1] + max_bytes, side="right") - 1
    return before, np.minimum(np.maximum(fits, at + 1), at + max_keys)


def range_answers(sizes: np.ndarray, max_keys: int, max_bytes: int) -> pd.DataFrame:
    """What a range does if its first new message starts at key ``first``: messages started, and keys and bytes left open.

    ``reach`` is the size of the keys up to and with ``first``. The last row, with no
    messages, holds for an open message that takes in the whole range.
    """
    n = len(sizes)
    before, after = _next_starts(sizes, max_keys, max_bytes)
    last = np.where(after < n, after, np.arange(n))
    count = np.where(after < n, 2, 1)
    while True:
        further = last[last]
        if np.array_equal(further, last):
            break
        count, last = count + count[last] - 1, further
    first = np.arange(min(n, max_keys + 1, int(np.searchsorted(before, max_bytes, side="right"))))
    rows = {"first": first, "reach": before[first + 1], "messages": count[first]}
    rows |= {"open_keys": n - last[first], "open_bytes": before[n] - before[last[first]]}
    whole = {"first": [n], "reach": [before[n]], "messages": [0], "open_keys": [n], "open_bytes": [before[n]]}
    return pd.concat([pd.DataFrame(rows), pd.DataFrame(whole)]).astype("int64")


def number_messages(sizes: np.ndarray, first: int, messages_before: int, max_keys: int, max_bytes: int) -> np.ndarray:
    """Message number of every key of a range whose first new message starts at ``first``."""
    _, after = _next_starts(sizes, max_keys, max_bytes)
    starts = np.zeros(len(sizes), np.int64)
    while first < len(sizes):
        starts[first] = 1
        first = int(after[first])
    return messages_before - 1 + np.cumsum(starts)


def pack_keys(keys: DataFrame, max_keys: int, max_bytes: int) -> DataFrame:
    """(message_seq, s3_keys, size_bytes): the distinct keys in code point order, greedily packed.

    A message has at most ``max_keys`` keys and ``max_bytes`` bytes as a JSON
    body; a key too long for that has a message of its own. No keys, no messages.
    """
    ship_package(keys.sparkSession)
    room = max_bytes - BODY_BYTES
    distinct = materialize(keys.select("s3_key").where("s3_key is not null").distinct(), "keys")
    ranges = distinct.count() // RANGE_KEYS + 1
    size = (F.octet_length("s3_key") + KEY_BYTES).cast("bigint")
    ranged = distinct.repartitionByRange(ranges, "s3_key")
    ranged = materialize(ranged.select("s3_key", size.alias("size"), F.spark_partition_id().alias("range")), "ranges")

    def answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows.sort_values("s3_key", key=_utf8)["size"].to_numpy()
        return range_answers(sizes, max_keys, room).assign(range=key[0])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # At first no message is open: as if it were full.
        open_keys, open_bytes, messages, settled = max_keys, 0, 0, -1
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False):
                whole = r.messages == 0
                if r.range == settled or not (whole or open_keys + r.first >= max_keys or open_bytes + r.reach > room):
                    continue
                found.append((r.range, r.first, messages))
                settled, messages = r.range, messages + r.messages
                open_keys, open_bytes = r.open_keys + whole * open_keys, r.open_bytes + whole * open_bytes
            yield pd.DataFrame(found, columns=["range", "first", "messages_before"])

    columns = "first bigint, reach bigint, messages bigint, open_keys bigint, open_bytes bigint, range int"
    answers = ranged.groupBy("range").applyInPandas(answer, columns)
    in_order = answers.repartition(1).sortWithinPartitions("range", "first")
    # One row for each range.
    states = materialize(in_order.mapInPandas(walk, "range int, first bigint, messages_before bigint"), "states")

    def number(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("s3_key", key=_utf8)
        first, before = int(rows["first"].iloc[0]), int(rows["messages_before"].iloc[0])
        rows["message_seq"] = number_messages(rows["size"].to_numpy(), first, before, max_keys, room)
        return rows[["message_seq", "s3_key", "size"]]

    numbered = ranged.join(F.broadcast(states), "range").groupBy("range").applyInPandas(
        number, "message_seq bigint, s3_key string, size bigint"
    )
    return numbered.groupBy("message_seq").agg(
        F.sort_array(F.collect_list("s3_key")).alias("s3_keys"), (F.sum("size") + BODY_BYTES).alias("size_bytes")
    )


def _utf8(keys: pd.Series) -> pd.Series:
    return keys.str.encode("utf-8")
