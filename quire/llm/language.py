"""Language identification with n-gram filters that hold one bit for each language.

Every slot of the filter is a mask of languages. A letter n-gram goes into a few
slots; the masks found there, and-ed together, name all languages that use it.
A text is counted against all languages at once: for each language, how many of
its n-grams it knows, less those that a filter so full would claim by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.samples import bounded_sample
from quire.llm.text import LETTER, char_classes, map_texts, slices
from quire.session import ship_package

# Characters of an n-gram. The first and the last may be a word's edge.
GRAM = 4
# Slots of the filter as a power of two, and slots of each n-gram.
SLOT_BITS, PROBES = 20, 3
# Texts of each language that are read to learn from.
LEARN_TEXTS = 4000
# A language holds an n-gram that is at least this common in it, compared with the language that uses it most.
SHARE_OF_MOST = 0.2
# Occurrences that an n-gram needs.
LEAST_COUNT = 3


def grams(text: str, classes: np.ndarray) -> tuple[np.ndarray, bool]:
    """64-bit hashes of a text's letter n-grams, repeats included, and whether it has a letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letter = classes[codes] == LETTER
    n = len(codes) - GRAM + 1
    if n < 1 or not letter.any():
        return np.zeros(0, np.uint64), bool(letter.any())
    inside = letter[1:n + 1].copy()
    for k in range(2, GRAM - 1):
        inside &= letter[k : n + k]
    codes = np.where(letter, codes, np.uint32(32)).astype(np.uint64)
    at = np.flatnonzero(inside)
    out = codes[at]
    for k in range(1, GRAM):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[at + k]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32)), True


def probe_slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(SLOT_BITS * i)) & np.uint64((1 << SLOT_BITS) - 1) for i in range(PROBES)]


def learn_filters(df: DataFrame, lang: str = "lang", key: str = "doc_id", texts: int = LEARN_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages, the most frequent first, and the filter: a row of 64-bit masks for each slot.

    ``df`` (key, lang, text) are the texts to learn from; at most about ``texts``
    of each language are read. Rows without a language or a text teach nothing.
    """
    ship_package(df.sparkSession)
    known = df.where(F.col(lang).isNotNull() & F.col("text").isNotNull())
    sample = bounded_sample(known, texts, key, lang).select(F.col(lang).alias("lang"), "text")
    classes = df.sparkSession.sparkContext.broadcast(char_classes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, found in slices(batch, "text"):
                names = piece.column(0).to_pylist()
                for name in sorted(set(names)):
                    own = [grams(t, classes.value)[0] for t, x in zip(found, names) if x == name]
                    hashes, n = np.unique(np.concatenate(own), return_counts=True)
                    columns = [pa.array([name] * len(n), pa.string()), pa.array(hashes.view(np.int64)), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").collect()
    names = [r["lang"] for r in totals]
    words = max(1, -(-len(names) // 64))
    table = np.zeros((1 << SLOT_BITS, words), np.uint64)
    if names:
        total = F.create_map(*(F.lit(x) for r in totals for x in (r["lang"], float(r["n"]))))
        number = F.create_map(*(F.lit(x) for i, name in enumerate(names) for x in (name, i)))
        rate = counts.select("gram", "n", number[F.col("lang")].alias("i"), (F.col("n") / total[F.col("lang")]).alias("rate"))
        most = rate.groupBy("gram").agg(F.max("rate").alias("most"), F.collect_list(F.struct("i", "rate", "n")).alias("langs"))
        held = most.select("gram", "most", F.explode("langs").alias("l")).where(
            (F.col("l.rate") >= SHARE_OF_MOST * F.col("most")) & (F.col("l.n") >= LEAST_COUNT)
        )
        slots = F.array(*(F.shiftrightunsigned("gram", SLOT_BITS * i).bitwiseAND((1 << SLOT_BITS) - 1) for i in range(PROBES)))
        bit = F.expr("shiftleft(1L, cast(l.i % 64 as int))")
        rows = held.select(F.explode(slots).alias("slot"), F.floor(F.col("l.i") / 64).alias("word"), bit.alias("bit"))
        masks = rows.groupBy("slot", "word").agg(F.bit_or("bit").alias("mask")).toPandas()
        table[masks["slot"].to_numpy(), masks["word"].to_numpy()] = masks["mask"].to_numpy().view(np.uint64)
    counts.unpersist()
    return names, table


def known_grams(table: np.ndarray, languages: int, hashes: np.ndarray) -> np.ndarray:
    """For each language, how many of the n-grams all their slots claim to know."""
    out = np.zeros(languages, np.int64)
    slots = probe_slots(hashes)
    for word in range(table.shape[1]):
        column = table[:, word]
        masks = column[slots[0]]
        for slot in slots[1:]:
            masks &= column[slot]
        for i in range(64 * word, min(languages, 64 * word + 64)):
            out[i] = np.count_nonzero(masks & np.uint64(1 << i % 64))
    return out


def chance_rates(table: np.ndarray, languages: int) -> np.ndarray:
    """For each language, the share of unknown n-grams that its bits claim all the same."""
    full = [np.count_nonzero(table[:, i // 64] & np.uint64(1 << i % 64)) / len(table) for i in range(languages)]
    return np.array(full) ** PROBES


def identify_language(
    df: DataFrame, filters: tuple[list[str], np.ndarray], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The columns ``keep``, lang_pred and score for every whole text.

    The score is the language's share of all n-grams known to any language,
    corrected for chance. Texts that are null or have no letter are ``und`` with
    score 0; letters that no language knows give the most frequent language with
    score 0. Ties go to the more frequent language.
    """
    names, table = filters
    classes = char_classes()

    def make(state):
        table, classes = state
        chance = chance_rates(table, len(names))

        def judge(text):
            hashes, worded = grams(text, classes)
            if not worded or not names:
                return "und", 0.0
            known = np.maximum(known_grams(table, len(names), hashes) - chance * len(hashes), 0) / (1 - chance)
            best = int(known.argmax())
            return names[best], float(known[best] / total) if (total := known.sum()) else 0.0

        def work(texts):
            return [list(x) for x in zip(*map(judge, texts))]

        return work

    return map_texts(df, [*keep], "lang_pred string, score double", make, (table, classes))
