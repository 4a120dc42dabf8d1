"""Byte-pair encoding through a minimal acyclic transducer of frequent words.

The words of the whole corpus are counted, and the most frequent ones are
compiled into an automaton in which words share their prefixes and their
suffixes. Each arc carries a number; their sum along a word is the word's place
in a table of token ids. The automaton is a handful of flat arrays in one file,
which Spark sends to every executor and all its Python workers map into memory.
Words outside the lexicon are merged pair by pair under the same vocabulary, so
the lexicon decides how fast a word is encoded and never how.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.text import SPACE, char_classes, map_texts, segments, split_words
from quire.llm.token_counts import byte_names
from quire.operators.joins import materialize
from quire.session import run_folder

# Words compiled into the lexicon; it takes about 60 bytes for each.
LEXICON_WORDS = 65_536
# Other words that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
# Letters from which a word's merges are kept in a heap.
LONG_WORD = 200
# The rank of two neighbours that never merge.
NEVER = 1 << 30


class WordMerger:
    """Token ids of single words under a byte-level vocabulary whose words end in a suffix (a tokenizer's JSON text)."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        self.vocab = spec["model"]["vocab"]
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.specials.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {tuple(m): i for i, m in enumerate(pairs)}
        self.letter = {b: c for c, b in byte_names().items()}

    def encode(self, word: str) -> list[int]:
        parts = [self.letter[b] for b in word.encode()]
        parts[-1] += self.suffix
        if len(parts) > LONG_WORD:
            return self._encode_long(parts)
        rank = self.rank.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return [self.vocab[p] for p in parts if p in self.vocab]

    def _encode_long(self, parts: list[str | None]) -> list[int]:
        """The same merges in the same order, by a heap of pairs and linked neighbours: n log n steps for n letters."""
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.rank.get(pair)) is not None]
        heapify(pairs)
        while pairs:
            least, i = heappop(pairs)
            j = after[i]
            # The pair may have changed since it was noted.
            if parts[i] is None or j == n or self.rank.get((parts[i], parts[j])) != least:
                continue
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := self.rank.get((parts[a], parts[b]))) is not None:
                    heappush(pairs, (r, a))
        return [self.vocab[p] for p in parts if p is not None and p in self.vocab]


def normal(text: str) -> str:
    """Composed characters in lower case, each character by itself (so a final sigma is an ordinary one)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def compile_lexicon(entries: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """The minimal automaton of some non-empty words, each with its ids, as flat arrays.

    Words are added in sorted order. A state is final once no later word can
    pass through it; then an equal state that exists already takes its place.
    """
    states: dict[tuple, int] = {}
    words_below: list[int] = []

    def settle(node: list) -> int:
        ends, arcs = node
        key = (ends, *arcs)
        if key not in states:
            states[key] = len(words_below)
            words_below.append(ends + sum(words_below[to] for _, to in arcs))
        return states[key]

    # A node is [ends a word, [(byte, state), ...]]; open nodes are those on the last word's path.
    path: list[list] = [[0, []]]
    before = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            done = settle(path.pop())
            path[-1][1].append((before[len(path) - 1], done))

    ordered = sorted(entries)
    for word in ordered:
        same = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        close(same)
        path += [[0, []] for _ in word[same:]]
        path[-1][0] = 1
        before = word
    close(0)
    root = settle(path[0])

    arcs = []
    final = np.zeros(len(words_below), bool)
    for (ends, *out), state in states.items():
        final[state] = bool(ends)
        passed = ends
        for byte, to in out:
            arcs.append((state * 256 + byte, to, passed))
            passed += words_below[to]
    table = np.array(sorted(arcs), np.int64).reshape(-1, 3)
    sizes = [len(entries[w]) for w in ordered]
    return {
        "arc": table[:, 0].copy(),
        "target": table[:, 1].astype(np.int32),
        "passed": table[:, 2].astype(np.int32),
        "final": final,
        "root": np.array([root]),
        "first_id": np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
        "ids": np.array([i for w in ordered for i in entries[w]], np.uint32),
    }


def look_up(lexicon: dict[str, np.ndarray], words: pa.Array) -> np.ndarray:
    """The place of each word in the lexicon's table, -1 for absent words. All words advance together, byte by byte."""
    n = len(words)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + n + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    place = np.full(n, -1, np.int64)
    live = np.arange(n)
    state = np.full(n, lexicon["root"][0], np.int64)
    passed = np.zeros(n, np.int64)
    arcs = lexicon["arc"]
    at = offsets[:-1].copy()
    while len(live):
        over = at == offsets[live + 1]
        ended = over & lexicon["final"][state]
        place[live[ended]] = passed[ended]
        go = ~over
        live, state, passed, at = live[go], state[go], passed[go], at[go]
        if not len(live) or not len(arcs):
            break
        key = state * 256 + data[at]
        found = np.minimum(np.searchsorted(arcs, key), len(arcs) - 1)
        ok = arcs[found] == key
        live, found = live[ok], found[ok]
        state, passed, at = lexicon["target"][found].astype(np.int64), passed[ok] + lexicon["passed"][found], at[ok] + 1
    return place


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays in one buffer: a header line of names, types and places, then the data, each part on a 64-byte boundary."""
    at, parts, head = 0, [], {}
    for name, x in arrays.items():
        head[name] = [x.dtype.str, len(x), at]
        raw = x.tobytes()
        raw += bytes(-len(raw) % 64)
        parts.append(raw)
        at += len(raw)
    first = json.dumps(head).encode() + b"\n"
    return b"".join([first, bytes(-len(first) % 64), *parts])


def map_file(path: str) -> dict[str, np.ndarray]:
    """The arrays of a packed file, mapped into memory and read only where they are used."""
    with open(path, "rb") as f:
        first = f.readline()
    begin = len(first) + -len(first) % 64
    return {
        name: np.memmap(path, dtype, "r", begin + at, (n,)) if n else np.zeros(0, dtype)
        for name, (dtype, n, at) in json.loads(first).items()
    }


def count_words(df: DataFrame, text: str = "text") -> DataFrame:
    """How often each word (as the vocabulary splits normalised text) occurs over all rows."""
    classes = char_classes()

    def make(state):
        def work(texts):
            full = [t for t in map(normal, texts) if t]
            if not full:
                return [[[]] * len(texts)] * 2
            words, codes, _ = split_words(full, state, False)
            counts = np.bincount(codes, minlength=len(words))
            # One list for the slice, on its first row.
            rest = [[]] * (len(texts) - 1)
            return [[words.to_pylist(), *rest], [counts.tolist(), *rest]]

        return work

    lists = map_texts(df, [], "words array<string>, counts array<bigint>", make, classes, text)
    pairs = lists.select(F.explode(F.arrays_zip("words", "counts")).alias("p"))
    return pairs.groupBy(F.col("p.words").alias("word")).agg(F.sum("p.counts").alias("n"))


def publish(spark: SparkSession, data: bytes) -> str:
    """Put a file into the shared work folder and have Spark copy it to each executor; returns its name there."""
    folder = run_folder(spark, "lexicon")
    name = f"{folder.rsplit('/', 1)[-1]}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(str(path.toString()))
    return name


def build_lexicon(df: DataFrame, merger: WordMerger, size: int = LEXICON_WORDS, text: str = "text") -> bytes:
    """The packed lexicon of the most frequent words of ``df``: all above a frequency that at most ``size`` words exceed."""
    # Frequencies in steps of one percent, so that their table stays short.
    counts = materialize(count_words(df, text).withColumn("step", F.floor(F.log("n") * 100).cast("int")), "word-counts")
    least, total = 1 << 30, 0
    for step, words in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        if (total := total + words) > size:
            break
        least = step
    top = [r["word"] for r in counts.where(F.col("step") >= least).select("word").collect()]
    return pack(compile_lexicon({w.encode(): merger.encode(w) for w in top if not w[0].isspace()}))


@lru_cache(maxsize=2)
def _merger(tokenizer: str) -> tuple[WordMerger, dict[str, tuple[bytes, bytes]]]:
    return WordMerger(tokenizer), {}


class Coder:
    """Encodes and decodes batches of texts with a lexicon and, for other words, by merging."""

    def __init__(self, tokenizer: str, classes: np.ndarray, lexicon: dict[str, np.ndarray]):
        self.merger, self.known = _merger(tokenizer)
        self.classes = classes
        self.lexicon = lexicon

    def _forms(self, ids: list[int]) -> tuple[bytes, bytes]:
        return np.array(ids, "<u4").tobytes(), " ".join(self.merger.names[i] for i in ids).encode()

    def word_forms(self, words: pa.Array) -> list[tuple[bytes, bytes] | None]:
        """For each word its ids and its decoded tokens, as bytes; None for white space."""
        place = look_up(self.lexicon, words).tolist()
        known, first, ids = self.known, self.lexicon["first_id"], self.lexicon["ids"]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        out = []
        for word, at in zip(words.to_pylist(), place):
            form = known.get(word)
            if form is None:
                if at >= 0:
                    form = self._forms(ids[first[at] : first[at + 1]].tolist())
                elif self.classes[ord(word[0])] == SPACE:
                    form = (b"", b"")
                else:
                    form = self._forms(self.merger.encode(word))
                known[word] = form
            out.append(form)
        return out

    def code(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids (little-endian, 4 bytes each) and the decoded text in UTF-8."""
        pieces, owners, after = segments(texts, list(self.merger.specials))
        pieces = [normal(p) for p in pieces]
        full = [p for p in pieces if p]
        ids, names, codes, first = [], [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        if full:
            words, codes, first = split_words(full, self.classes, False)
            forms = self.word_forms(words)
            ids, names = [f[0] for f in forms], [f[1] for f in forms]
            worded = np.array([bool(x) for x in ids])[codes]
            first = np.concatenate([[0], np.cumsum(worded)])[np.append(first, len(codes))]
            codes = codes[worded]
        k, owner = 0, 0
        one, other = [], []
        for i, piece in enumerate(pieces):
            if owners[i] != owner:
                yield b"".join(one), b" ".join(other)
                one, other, owner = [], [], owners[i]
            if piece:
                part = codes[first[k] : first[k + 1]].tolist()
                k += 1
                one += map(ids.__getitem__, part)
                other += map(names.__getitem__, part)
            if after[i]:
                a, b = self._forms([self.merger.specials[after[i]]])
                one.append(a), other.append(b)
        if pieces:
            yield b"".join(one), b" ".join(other)


def encode_texts(
    df: DataFrame, tokenizer_file: str, with_ids: bool = False, key: str = "doc_id", lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Encode each whole text and decode it again: tokens, digests of both forms and, on request, the ids.

    Returns key, n_tokens, ids_sha256 (ids as little-endian 32-bit integers),
    decoded_sha256 (the decoded text in UTF-8) and, ``with_ids``, token_ids.
    Null and empty texts have no ids. The vocabulary ignores case and white
    space, so the decoded text is the tokens joined by blanks. Repeated keys and
    rows stay as they are; columns other than key and text are not read.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    name = publish(df.sparkSession, build_lexicon(df, WordMerger(spec), lexicon_words))

    def make(state):
        coder = Coder(state[0], np.frombuffer(state[1], np.uint8), map_file(SparkFiles.get(state[2])))

        def work(texts):
            forms = list(coder.code(texts))
            columns = [
                np.array([len(a) // 4 for a, _ in forms], np.int64),
                [hashlib.sha256(a).hexdigest() for a, _ in forms],
                [hashlib.sha256(b).hexdigest() for _, b in forms],
            ]
            return columns + [[np.frombuffer(a, "<i4") for a, _ in forms]] * with_ids

        return work

    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return map_texts(df, [key], columns, make, (spec, char_classes().tobytes(), name))
