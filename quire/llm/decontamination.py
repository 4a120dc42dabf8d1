"""Benchmark decontamination: test items found in training texts, copied or edited.

An alignment with few edits keeps a known number of an item's short word runs
intact. Leaving out as many of its most frequent runs therefore leaves at least
one intact among the others: these rare runs are the item's seeds. A text that
holds a seed is looked at more closely, and where enough runs of the item stand
together, the passage is aligned with the item word by word.

Items of a few words are too short for that, since chance alone repeats most of
their words: only exact copies of them count. In scripts that set no blanks
between words, each character is a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.text import chain, map_texts, plain_words

# Words of a run, and words that an item needs for edited copies to count.
RUN, LEAST_WORDS = 3, 8
# Words of test items that are searched for in one pass over the texts.
BLOCK_WORDS = 2_000_000
_TABLE_BITS = 22
# Tibetan, Thai, Lao, Burmese, Khmer, other scripts of the region, kana and Chinese characters.
_UNSPACED = (
    (0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0x2FDF), (0x3005, 0x3007),
    (0x3021, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9FF), (0xAA60, 0xAA7F),
    (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x18DFF), (0x1AFF0, 0x1B2FF), (0x20000, 0x3FFFF),
)


def _char_kinds() -> np.ndarray:
    """For each code point: 1 if it is a word of its own, 2 if it parts words, else 0."""
    kinds = np.zeros(0x110000, np.uint8)
    for a, b in _UNSPACED:
        kinds[a : b + 1] = 1
    kinds[[c for c in range(0x80, 0x20000) if unicodedata.category(chr(c))[0] in "PZ"]] = 2
    return kinds


_KINDS = _char_kinds()


def part_words(text: str) -> str:
    """The text with blanks for punctuation beyond ASCII, and around each character of a script without blanks."""
    if text.isascii():
        return text
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = _KINDS[codes]
    if not kinds.any():
        return text
    codes = np.where(kinds == 2, np.uint32(32), codes)
    alone = kinds == 1
    edge = np.flatnonzero(alone[1:] | alone[:-1]) + 1
    return np.insert(codes, edge, 32).tobytes().decode("utf-32-le")


def leak_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the number of words before each text, with the total at the end."""
    words, _, _, first = plain_words([part_words(t) for t in texts])
    return words, first


def least_intact(words: int, similarity: float) -> int:
    """Runs that survive in every alignment of an item with at least this similarity."""
    matched = int(np.ceil(words * similarity - 1e-9))
    edits = int(matched / similarity - matched + 1e-9)
    return max(1, matched - (RUN - 1) * (edits + 1))


class Items:
    """Test items and an index of their word runs."""

    def __init__(self, ids: list, texts: list[str], similarity: float):
        words, first = leak_words(texts)
        self.ids, self.similarity = ids, similarity
        self.words = [words[a:b] for a, b in zip(first, first[1:])]
        self.least = np.array([least_intact(len(w), similarity) for w in self.words], np.int64)
        runs = [chain(w, RUN) for w in self.words]
        # One entry for each distinct run of each item, ordered by run.
        item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        entries = np.unique(np.rec.fromarrays([np.concatenate([*runs, np.zeros(0, np.uint64)]), item], names="run,item"))
        self.item = entries["item"]
        self.runs, self.first = np.unique(entries["run"], return_index=True)
        self.first = np.append(self.first, len(entries))
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.runs >> np.uint64(64 - _TABLE_BITS)] = True
        self.repeats = np.array([len(r) for r in runs], np.int64) - np.bincount(self.item, minlength=len(runs))
        self.seed = np.ones(len(self.item), bool)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` where a run of any item begins, and the run's number."""
        runs = chain(words, RUN)
        at = np.flatnonzero(self.table[runs >> np.uint64(64 - _TABLE_BITS)])
        if not len(at):
            return at, at
        number = np.minimum(np.searchsorted(self.runs, runs[at]), len(self.runs) - 1)
        ok = self.runs[number] == runs[at]
        return at[ok], number[ok]

    def choose_seeds(self, frequency: np.ndarray) -> None:
        """Leave out each item's most frequent runs, one fewer than survive in any alignment sought (repeats count too)."""
        often = frequency[np.repeat(np.arange(len(self.runs)), np.diff(self.first))]
        order = np.lexsort((-often, self.item))
        starts = np.searchsorted(self.item[order], np.arange(len(self.ids)))
        rank = np.arange(len(order)) - starts[self.item[order]]
        self.seed[order] = rank >= np.maximum(self.least - 1 - self.repeats, 0)[self.item[order]]

    def passages(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, from word, to word) wherever enough runs of an item stand together in a text."""
        at, number = self.find(words)
        of = np.searchsorted(first, at, "right") - 1
        inside = at + RUN <= first[of + 1]
        at, number, of = at[inside], number[inside], of[inside]
        count = np.diff(self.first)[number]
        entry = np.repeat(self.first[number] - np.cumsum(count) + count, count) + np.arange(count.sum())
        at, of, item = np.repeat(at, count), np.repeat(of, count), self.item[entry]
        pair = of * len(self.ids) + item
        seeded = np.isin(pair, np.unique(pair[self.seed[entry]]))
        order = np.lexsort((at[seeded], pair[seeded]))
        at, pair = at[seeded][order], pair[seeded][order]
        item = pair % max(len(self.ids), 1)
        last = np.arange(len(at)) + self.least[item] - 1
        ok = last < len(at)
        last = np.minimum(last, len(at) - 1)
        sizes = np.array([len(w) for w in self.words], np.int64)
        reach = (sizes / self.similarity).astype(np.int64) + 1
        ok &= (pair[last] == pair) & (at[last] - at <= reach[item])
        begin, end, key = None, None, None
        for i in np.flatnonzero(ok).tolist():
            of, k = divmod(int(pair[i]), len(self.ids))
            a = max(int(at[last[i]]) + RUN - int(reach[k]), int(first[of]))
            b = min(int(at[i]) + int(reach[k]), int(first[of + 1]))
            if key == (of, k) and a <= end:
                end = max(end, b)
                continue
            if key:
                yield *key, begin, end
            key, begin, end = (of, k), a, b
        if key:
            yield *key, begin, end


class ShortItems:
    """Items of fewer than LEAST_WORDS words, found where all their words stand in order."""

    def __init__(self, ids: list, texts: list[str]):
        words, first = leak_words(texts)
        self.ids = ids
        size = np.diff(first)
        # For each length: the items' hashes in order, and the items.
        self.of_length = {}
        for n in np.unique(size[size > 0]).tolist():
            item = np.flatnonzero(size == n)
            whole = chain(words, n)[first[item]]
            order = np.argsort(whole, kind="stable")
            self.of_length[n] = whole[order], item[order]

    def copies(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, from word, to word) for the first copy of each item in each text."""
        for n, (whole, item) in self.of_length.items():
            runs = chain(words, n)
            at = np.flatnonzero(whole[np.minimum(np.searchsorted(whole, runs), len(whole) - 1)] == runs)
            of = np.searchsorted(first, at, "right") - 1
            inside = at + n <= first[of + 1]
            at, of = at[inside], of[inside]
            # The first place of each hash in each text.
            begin = np.searchsorted(whole, runs[at])
            _, earliest = np.unique(of * len(whole) + begin, return_index=True)
            end = np.searchsorted(whole, runs[at], "right")
            for i in earliest.tolist():
                a = int(at[i] - first[of[i]])
                for k in item[begin[i] : end[i]].tolist():
                    yield int(of[i]), k, a, a + n


def _scores(above: np.ndarray, words: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Rows of the alignment's score table for some words of the item, below the row ``above``, which comes first."""
    steps = np.arange(len(passage) + 1, dtype=np.int32)
    score = np.empty((len(words) + 1, len(passage) + 1), np.int32)
    score[0] = above
    for i, word in enumerate(words, 1):
        row = np.maximum(score[i - 1] - 1, 0)
        row[1:] = np.maximum(row[1:], score[i - 1, :-1] + np.where(passage == word, 1, -1))
        score[i] = np.maximum.accumulate(row + steps) - steps
    return score


def align(item: np.ndarray, passage: np.ndarray, rows: int = 256) -> tuple[float, int, int]:
    """Smith-Waterman: the best local alignment's similarity and its word range in the passage.

    A match earns 1; a change, a missing or an added word costs 1. Similarity is
    the matches' share of the alignment or of the item, whichever is longer.
    Only ``rows`` rows of the score table are held at a time, or the root of
    their number if that is more, and the first row of each such stretch; the
    way back computes the stretches that it crosses again.
    """
    rows = max(rows, isqrt(len(item)))
    borders = [np.zeros(len(passage) + 1, np.int32)]
    best, i, j, top = 0, 0, 0, 0
    for a in range(0, len(item), rows):
        score = _scores(borders[-1], item[a : a + rows], passage)
        borders.append(score[-1].copy())
        k = int(score.argmax())
        if score.flat[k] > best:
            best, i, j = int(score.flat[k]), a + k // score.shape[1], k % score.shape[1]
        top = a
    end, matches, columns = j, 0, 0
    while i > 0:
        if not top < i <= top + rows:
            top = (i - 1) // rows * rows
            score = _scores(borders[top // rows], item[top : top + rows], passage)
        k = i - top
        if score[k, j] == 0:
            break
        columns += 1
        same = item[i - 1] == passage[j - 1]
        if score[k, j] == score[k - 1, j - 1] + (1 if same else -1):
            matches += same
            i, j = i - 1, j - 1
        elif score[k, j] == score[k - 1, j] - 1:
            i -= 1
        else:
            j -= 1
    return float(matches / max(columns, len(item), 1)), j, end


def _blocks(items: DataFrame, key: str) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for row in items.where("text is not null").select(key, "text").orderBy(key, "text").toLocalIterator():
        ids.append(row[key]), texts.append(row["text"])
        size += len(part_words(row["text"]).split())
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _chosen(ids: list, texts: list[str], choice: np.ndarray) -> tuple[list, list[str]]:
    places = np.flatnonzero(choice).tolist()
    return [ids[i] for i in places], [texts[i] for i in places]


def find_leaks(
    df: DataFrame, items: DataFrame, similarity: float = 0.8, key: str = "doc_id", item_key: str = "item_id"
) -> DataFrame:
    """(key, item key, similarity, start_word, end_word): the best copy of each test item in each text that holds one.

    Case, that of accented letters included, and punctuation are ignored. Each
    character of a script without blanks is a word. Of items (key, text) with
    fewer than eight words only exact copies count, since chance alone repeats
    most of their words; null texts and items without a word hold nothing. Items are taken in blocks of bounded size, each in two passes
    over the texts: one counts how often their runs occur, one finds the copies.
    Repeated rows are reported as often as they occur.
    """
    out = None
    item_type = items.schema[item_key].dataType.simpleString()
    for ids, texts in _blocks(items, item_key):
        long = np.diff(leak_words(texts)[1]) >= LEAST_WORDS
        index = Items(*_chosen(ids, texts, long), similarity)
        short = ShortItems(*_chosen(ids, texts, ~long))

        def count(index):
            def work(texts):
                runs, n = np.unique(index.find(leak_words(texts)[0])[1], return_counts=True)
                rest = [[]] * (len(texts) - 1)
                return [[runs.tolist(), *rest], [n.tolist(), *rest]]

            return work

        lists = map_texts(df, [], "runs array<bigint>, counts array<bigint>", count, index)
        found = lists.select(F.explode(F.arrays_zip("runs", "counts")).alias("r")).groupBy("r.runs").agg(F.sum("r.counts").alias("n"))
        frequency = np.zeros(len(index.runs), np.int64)
        for run, n in found.collect():
            frequency[run] = n
        index.choose_seeds(frequency)

        def search(state):
            index, short = state

            def work(texts):
                words, first = leak_words(texts)
                hits: list[dict] = [{} for _ in texts]
                for of, item, a, b in index.passages(words, first):
                    same, begin, end = align(index.words[item], words[a:b])
                    shift = a - int(first[of])
                    if same >= index.similarity and same > hits[of].get(item, (0,))[0]:
                        hits[of][item] = (same, shift + begin, shift + end)
                leaks = [[{"item": index.ids[i], "similarity": s, "a": a, "b": b} for i, (s, a, b) in h.items()] for h in hits]
                for of, item, a, b in short.copies(words, first):
                    leaks[of].append({"item": short.ids[item], "similarity": 1.0, "a": a, "b": b})
                return [[found or None for found in leaks]]

            return work

        schema = f"leaks array<struct<item:{item_type},similarity:double,a:bigint,b:bigint>>"
        leaks = map_texts(df, [key], schema, search, (index, short)).where("leaks is not null")
        block = leaks.select(key, F.explode("leaks").alias("l")).select(
            key, F.col("l.item").alias(item_key), "l.similarity", F.col("l.a").alias("start_word"), F.col("l.b").alias("end_word")
        )
        out = block if out is None else out.unionByName(block)
    if out is None:
        empty = F.lit(None)
        return df.limit(0).select(
            key, empty.cast(item_type).alias(item_key), empty.cast("double").alias("similarity"),
            empty.cast("bigint").alias("start_word"), empty.cast("bigint").alias("end_word"),
        )
    return out
