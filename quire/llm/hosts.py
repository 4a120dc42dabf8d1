"""Quality rules judged by host: a document goes if it fails itself, or if its host mostly fails.

Every text is measured and held against simple rules. The failures of a host's
documents give its failure rate, drawn towards the rate of all hosts as far as
hosts resemble each other, so that a host with few documents is not judged by
chance. Documents of a host beyond the bound go with it.

Null and empty texts have no words and fail. Documents without a host are judged
by themselves alone. Repeated rows count as often as they stand in the table.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.text import BLANKS, map_texts
from quire.operators.joins import broadcastable, materialize

SYMBOLS = "#*$%&|<>"
PIECE = 1 << 20
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
GAP = re.compile(rb"[\x20\x09-\x0d]")
# Share of failing documents from which a host is rejected.
WORST_RATE = 0.5
SLICES = 32


def _words(text: bytes) -> list[pa.Array]:
    """The words of a text, piece by piece, so that no list holds all words of a very long one."""
    out, at = [], 0
    while at < len(text):
        gap = GAP.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        out.append(pa.array(text[at:end].split(), pa.large_binary()))
        at = end
    return out


def _repeated(words: list[pa.Array], owner: np.ndarray) -> np.ndarray:
    """Which words stand in a run of three words that their text holds more than once."""
    covered = np.zeros(len(owner), bool)
    if len(owner) < 3:
        return covered
    number = np.asarray(pa.chunked_array(words).combine_chunks().dictionary_encode().indices).astype(np.int64)
    runs = owner[:-2]
    for k in range(3):
        # A run's number so far and its next word make its next number; both stay below the number of words.
        runs = np.unique(runs * (number.max() + 1) + number[k : len(number) - 2 + k], return_inverse=True)[1]
    whole = owner[:-2] == owner[2:]
    twice = whole & (np.bincount(runs[whole], minlength=len(runs))[runs] > 1)
    for k in range(3):
        covered[k : len(covered) - 2 + k] |= twice
    return covered


def measure(texts: list[str]) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for some texts."""
    words, counts, lines = [], [], []
    for text in texts:
        found = _words(text.encode())
        words.extend(found)
        counts.append(sum(map(len, found)))
        filled = [line for line in text.split("\n") if line.strip(BLANKS)]
        lines.append(len(filled) - len(set(filled)))
    owner = np.repeat(np.arange(len(texts)), counts)
    repeats = np.bincount(owner, _repeated(words, owner), len(texts)).astype(np.int64)
    chars = [len(t) - sum(map(t.count, BLANKS)) for t in texts]
    symbols = [sum(map(t.count, SYMBOLS)) for t in texts]
    return [np.array(c, np.int64) for c in (counts, chars, symbols, lines, repeats)]


def base_failed() -> Column:
    """Under 50 words, or over half of the words in repeated runs of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_failed() -> Column:
    """The base rules; and a symbol for every five words, mostly repeated lines, or words that no language has."""
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return (
        base_failed()
        | (5 * F.col("n_symbols") > F.col("n_words"))
        | (20 * F.col("n_dup_lines") > F.col("n_words"))
        | (length < 2)
        | (length > 20)
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """(host, documents, failures, rate): the failure rate of each host under a beta prior fitted to all hosts.

    The prior has the mean of all documents. Its weight, in documents, follows
    from how much more the hosts' rates differ than chance explains.
    """
    failed = F.count_if("failed")
    hosts = materialize(
        measured.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("documents"), failed.alias("failures")),
        "hosts",
    )
    n, f = F.col("documents").cast("double"), F.col("failures").cast("double")
    k, total, bad, squares, spread = hosts.agg(F.count(F.lit(1)), F.sum(n), F.sum(f), F.sum(n * n), F.sum(f * f / n)).collect()[0]
    mean, weight = prior(k, total or 0.0, bad or 0.0, squares or 0.0, spread or 0.0)
    return hosts.withColumn("rate", (f + weight * mean) / (n + weight))


def prior(hosts: int, total: float, bad: float, squares: float, spread: float) -> tuple[float, float]:
    """Mean and weight of the beta prior, from the hosts' counts n and failures f: sums of n, f, n * n and f * f / n.

    One host, or hosts without failures, say nothing of how hosts differ; they get the weight of one document.
    """
    mean = bad / total if total else 0.0
    chance = mean * (1 - mean)
    if hosts < 2 or chance == 0 or total == squares / total:
        return mean, 1.0
    between = spread - total * mean * mean - chance * (hosts - 1)
    alike = between / (chance * (total - squares / total - (hosts - 1))) if total > squares / total + hosts - 1 else 1.0
    alike = min(max(alike, 1e-4), 0.5)
    return mean, (1 - alike) / alike


def judge_hosts(docs: DataFrame, host: str = "source", worst: float = WORST_RATE) -> DataFrame:
    """(doc_id, measures, base_failed, host_rate, kept) for every document.

    ``kept`` is false if the document fails a rule or its host fails in ``worst`` or more of its documents.
    """
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    measured = map_texts(rows, ["doc_id", "host"], MEASURES, lambda _: measure)
    measured = measured.withColumns({"base_failed": base_failed(), "failed": rule_failed()})
    measured = materialize(measured, "measured")
    rates = materialize(host_rates(measured).select("host", F.col("rate").alias("host_rate")), "rates")
    if broadcastable(rates):
        judged = measured.join(F.broadcast(rates), "host", "left")
    else:
        # A host with a large share of all documents is spread over slices.
        part = F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(SLICES)).cast("int")
        sliced = rates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
        judged = measured.withColumn("part", part).join(sliced, ["host", "part"], "left")
    kept = ~F.col("failed") & (F.coalesce("host_rate", F.lit(0.0)) < worst)
    measures = [c.split()[0] for c in MEASURES.split(", ")]
    return judged.select("doc_id", *measures, "base_failed", kept.alias("kept"), "host_rate")
