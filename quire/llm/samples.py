"""Bounded samples of labelled rows, for models that are fitted on a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, bound: int, key: str = "doc_id", by: str | None = None) -> DataFrame:
    """About ``bound`` rows (for each value of ``by``), all of them if there are fewer.

    A row is taken if the hash of its key is small, so the same rows are taken
    every time and by every task. Only ``key`` and ``by`` are read to count.
    """
    group = F.col(by) if by else F.lit("")
    total = {r[0]: r[1] for r in rows.groupBy(group).agg(F.count(F.lit(1))).collect()}
    if not total:
        return rows
    share = F.create_map(*(F.lit(x) for g, n in total.items() if g is not None for x in (g, min(1.0, bound / n))))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)
    return rows.where(draw < share[group])
