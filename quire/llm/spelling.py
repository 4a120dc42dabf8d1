"""Spelling variants: words that differ by one letter, each led to the form that people use most.

A word with an end mark has one rotation for each of its letters and one for the
mark. Two words that differ in one letter have rotations that are alike but for
their last letter; a word with one letter more has a rotation that is a rotation
of the shorter word and one letter. So all rotations are sorted by what stands
before their last letter, and the words that meet there are neighbours. At most
one word for each letter can meet in one place, whatever the corpus holds.

Null and empty texts hold no words. Columns other than ``text`` are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.joins import materialize
from quire.session import ship_package

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# Characters of a text that are searched at a time, and distinct words that a task counts before it hands them on.
PIECE = 1 << 20
HELD_WORDS = 500_000
END = "$"
# Rotations of more characters than this are named by a digest.
SPELT = 64
PRIME = 2**127 - 1
BASE = 0x5DEECE66D2B7E151628AED2A6ABF715


def words_of(text: str) -> Iterator[list[str]]:
    """The words of a text in lists: runs of Latin letters, A-Z as a-z. No word is cut."""
    at = 0
    while at < len(text):
        end = min(at + PIECE, len(text))
        if end < len(text) and (rest := RUN.match(text, end)):
            end = rest.end()
        yield RUN.findall(text[at:end].encode().lower().decode())
        at = end


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word stands in all texts together."""
    ship_package(docs.sparkSession)

    def table(found: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for words in words_of(text.as_py() or ""):
                    found.update(words)
                if len(found) > HELD_WORDS:
                    yield table(found)
                    found.clear()
        yield table(found)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(word: str) -> Iterator[tuple[str, bool | None]]:
    """(stem, edited) for each rotation of a word and its end mark.

    A null ``edited`` stands for the whole rotation. Otherwise the stem lacks the
    rotation's last letter, and ``edited`` says whether that letter differs from
    the one before it: of equal neighbouring letters, only the first counts as added.
    """
    if len(word) >= SPELT:
        yield from _digests(word)
        return
    for i in range(len(word) + 1):
        before, after = word[:i], word[i:]
        yield f"{after}{END}{before}", None
        if after:
            yield f"{after[1:]}{END}{before}", i == 0 or word[i - 1] != word[i]


def _digests(word: str) -> Iterator[tuple[str, bool | None]]:
    """``rotations`` of a long word: digests of 127 bits, each from two running sums instead of the whole rotation."""
    n = len(word)
    head, power = [0], [1]
    for c in word:
        head.append((head[-1] * BASE + ord(c)) % PRIME)
        power.append(power[-1] * BASE % PRIME)

    def stem(after: int, before: int) -> str:
        size = n - after + 1 + before
        if size <= SPELT:
            return f"{word[after:]}{END}{word[:before]}"
        tail = head[n] - head[after] * power[n - after]
        return f"{size}:{((tail * BASE + ord(END)) * power[before] + head[before]) % PRIME:x}"

    for i in range(n + 1):
        yield stem(i, i), None
        if i < n:
            yield stem(i + 1, i), i == 0 or word[i - 1] != word[i]


def _rotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["stem", "edited", "id", "n"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.bool_(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    for batch in batches:
        rows: list[tuple] = []
        for word, n, number in zip(*(c.to_pylist() for c in batch.columns)):
            for stem, edited in rotations(word):
                rows.append((stem, edited, number, n))
                if len(rows) >= 50_000:
                    yield table(rows)
                    rows = []
        if rows:
            yield table(rows)


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, form): the number of near words, and (n, -id) of the most frequent one, smallest id first on ties.

    ``words`` has word, n and id. A word without a near word gives no row.
    """
    ship_package(words.sparkSession)
    stems = words.select("word", "n", "id").mapInArrow(_rotated, "stem string, edited boolean, id bigint, n bigint")
    ranked = Window.partitionBy("stem").orderBy(F.desc("n"), "id")
    here = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct("n", (-F.col("id")).alias("minus_id"))
    shorter = F.col("edited").isNull()

    def count(rows: Column) -> Column:
        return F.count(F.when(rows, F.lit(1))).over(here)

    # Letters replaced here, and one letter added or taken away.
    near = F.when(shorter, count(F.col("edited"))).otherwise(
        count(~shorter) - 1 + F.when(F.col("edited"), count(shorter)).otherwise(0)
    )
    met = stems.select(
        "id",
        near.alias("near"),
        F.when(F.row_number().over(ranked) == 1, F.lead(row).over(ranked)).otherwise(F.first(row).over(here)).alias("form"),
    )
    met = met.where(F.col("form").isNotNull())
    return met.groupBy("id").agg(F.sum("near").cast("bigint").alias("n_near"), F.max("form").alias("form"))


def group_spellings(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts that is long and frequent enough.

    ``form`` is the most frequent word that differs by one letter put in, taken
    out or replaced, if it is at least ``ratio`` times as frequent as the word
    itself; else null. ``root`` is where the forms of forms lead to.
    """
    counted = count_words(docs).where((F.col("n") >= least_count) & (F.char_length("word") >= least_length))
    # Numbers follow the order of code points, so they settle ties and stand for the words until the end.
    words = materialize(counted.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    chosen = F.when(F.col("form.n") >= ratio * F.col("n"), F.col("form"))
    found = words.join(near_words(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        chosen.getField("n").alias("form_n"), (-chosen.getField("minus_id")).alias("form_id"),
    )
    found = materialize(found, "forms")
    roots = _roots(found, ratio)
    spelt = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    ends = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    rows = found.join(roots, "id", "left").join(spelt, "form_id", "left").join(ends, "root_id", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame, ratio: int) -> DataFrame:
    """(id, root_id) of every word with a form. Each round doubles the steps taken.

    Counts grow by ``ratio`` at each step, which bounds the number of steps.
    """
    links = found.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    low, high = found.agg(F.min("n"), F.max("n")).collect()[0]
    steps, span = 1, (high or 1) // (low or 1)
    while ratio**steps <= span:
        steps += 1
    for _ in range((steps - 1).bit_length()):
        on = links.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        links = materialize(links.join(on, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id")), "roots")
    return links
