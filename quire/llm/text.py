"""Helpers for Arrow batches of text: bounded slices, pre-token splitting, word hashes.

The Python stages of this package work on many texts at once. A batch is cut
into slices of about a million characters, so a task's memory follows the slice
and the longest single text, not the batch. Inside a slice everything is array
work; no Python loop runs per word.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quire.session import ship_package

# Characters of one slice.
SLICE_CHARS = 1_000_000

LETTER, NUMBER, SPACE, OTHER = range(4)


def map_texts(
    df: DataFrame, keep: list[str], schema: str, make: Callable, state: object = None, text: str = "text"
) -> DataFrame:
    """Run ``make(state)`` once per task and its result on every slice of texts.

    ``make`` returns a function from a list of texts (null as empty) to one
    list or array for each column of ``schema``. Columns named
    in ``keep`` are passed through in front of them. ``state`` is broadcast.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(state)
    at = keep.index(text) if text in keep else len(keep)
    kept = df.select(*keep, *[F.col(text)] * (text not in keep))
    out_schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[: len(keep)]), schema])
    made = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make(shared.value)
        for batch in batches:
            for piece, texts in slices(batch, at):
                rest = [piece.column(i) for i in range(len(keep))]
                columns = [pa.array(x, field.type) for x, field in zip(work(texts), made)]
                yield pa.RecordBatch.from_arrays([*rest, *columns], names=[*keep, *made.names])

    return kept.mapInArrow(run, out_schema)


def slices(batch: pa.RecordBatch, column: int | str, chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The batch in pieces of about ``chars`` bytes of text, each with its texts (null as empty)."""
    if not batch.num_rows:
        return
    col = batch.column(column)
    size = np.asarray(pc.fill_null(pc.binary_length(col), 0), dtype=np.int64)
    part = (np.cumsum(size) - size) // chars
    at = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
    for a, b in zip(at, at[1:]):
        piece = batch.slice(a, b - a)
        yield piece, [t or "" for t in col.slice(a, b - a).to_pylist()]


def char_classes() -> np.ndarray:
    """For each code point: letter, number, white space or other, as the tokenizers library's patterns see it."""
    from tokenizers import Regex, pre_tokenizers

    # No letter, number or white space is assigned from 0x34000 on.
    points = [*range(0xD800), *range(0xE000, 0x34000)]
    every = "".join(map(chr, points))
    kinds = np.full(len(points), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for _, (a, b) in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            kinds[a:b] = kind
    out = np.full(0x110000, OTHER, np.uint8)
    out[points] = kinds
    return out


def token_starts(codes: np.ndarray, firsts: np.ndarray, classes: np.ndarray, join_space: bool) -> np.ndarray:
    """Where the words of a byte-pair tokenizer begin, for texts laid end to end.

    ``codes`` are code points and ``firsts`` the index at which each text starts
    (no text is empty). Words are runs of letters, of numbers, of white space or
    of other characters, and the English endings 's 't 're 've 'm 'll 'd. With
    ``join_space`` the last blank before a word belongs to it; without it each
    number character is a word of its own.
    """
    n = len(codes)
    kind = classes[codes]
    first = np.zeros(n + 1, bool)
    first[firsts] = True
    first[n] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    if join_space:
        blank = kind == SPACE
        last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~first[1:n])
        start[last] = True
        start[last + 1] = codes[last] != 32
    else:
        start |= kind == NUMBER
    quote = np.flatnonzero((codes == 39) & start)
    quote = quote[~first[quote + 1]]
    if len(quote):
        one = codes[quote + 1]
        two = np.where(first[quote + 2], 0, codes[np.minimum(quote + 2, n - 1)])
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
        for a, b in ("re", "ve", "ll"):
            size[(one == ord(a)) & (two == ord(b))] = 3
        quote, size = quote[size > 0], size[size > 0]
        start[quote + 1] = False
        after = quote + size
        start[after[after < n]] = True
    return start


def split_words(texts: list[str], classes: np.ndarray, join_space: bool) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some non-empty texts, the word number at each place, and each text's first place."""
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    data = joined.encode()
    firsts = np.zeros(len(texts), np.int64)
    np.cumsum([len(t) for t in texts[:-1]], out=firsts[1:])
    start = token_starts(codes, firsts, classes, join_space)
    places = np.flatnonzero(start)
    at = places
    if len(data) != len(codes):
        width = 1 + (codes >= 0x80).astype(np.uint8) + (codes >= 0x800) + (codes >= 0x10000)
        at = (np.cumsum(width, dtype=np.int64) - width)[places]
    offsets = np.append(at, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices), np.searchsorted(places, firsts)


def segments(texts: list[str], specials: list[str], longest: int = SLICE_CHARS) -> tuple[list[str], list[int], list[str]]:
    """Texts in the pieces that a tokenizer treats apart: (pieces, owner of each piece, special string or '' after it).

    Special strings end a piece. A piece over ``longest`` is also cut where white
    space follows a word, which changes no token.
    """
    pieces, owners, after = [], [], []
    for i, text in enumerate(texts):
        rest = text
        while specials and (found := [(k, -len(s), s) for s in specials if (k := rest.find(s)) >= 0]):
            k, _, s = min(found)
            pieces.append(rest[:k]), owners.append(i), after.append(s)
            rest = rest[k + len(s) :]
        while len(rest) > longest and (k := _safe_cut(rest, longest)):
            pieces.append(rest[:k]), owners.append(i), after.append("")
            rest = rest[k:]
        pieces.append(rest), owners.append(i), after.append("")
    return pieces, owners, after


def _safe_cut(text: str, at: int) -> int:
    """The first place from ``at`` on where a blank follows a letter; 0 if there is none."""
    while (at := text.find(" ", at)) > 0:
        if text[at - 1].isalpha():
            return at
        at += 1
    return 0


def _byte_codes(gaps: str) -> tuple[np.ndarray, np.ndarray]:
    """A random odd number for each byte (A-Z as a-z), 0 for those of ``gaps``; and whether a byte is one of them."""
    code = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    code[65:91] = code[97:123]
    gap = np.zeros(256, bool)
    gap[list(gaps.encode())] = True
    code[gap] = 0
    return code, gap


BLANKS = " \t\n\v\f\r"
# Words end at white space only, or at ASCII punctuation too.
SPACED = _byte_codes(BLANKS)
PLAIN = _byte_codes(BLANKS + string.punctuation)
BASE = np.uint64(0x9E3779B97F4A7C15)
# The inverse of BASE modulo 2**64.
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_power = {"up": _powers(BASE, 1 << 16), "down": _powers(UNBASE, 1 << 16)}


def hash_words(texts: list[str], bytes_: tuple = SPACED, chars: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, ASCII case ignored.

    ``bytes_`` says where words end (SPACED or PLAIN). Returns the hashes, each word's byte range in its text (start, end), and the number of
    words before each text, with the total at the end.
    """
    parts, counts = [], []
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text.encode())
        size += len(group[-1]) + 1
        if size >= chars:
            parts.append(_hash_group(group, counts, bytes_))
            group, size = [], 0
    if group:
        parts.append(_hash_group(group, counts, bytes_))
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.uint64)] + [np.zeros(0, np.int64)] * 2
    return columns[0], columns[1], columns[2], np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(np.int64)


def plain_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``hash_words`` without ASCII punctuation and without regard to case, that of accented letters included."""
    return hash_words([t.lower() for t in texts], PLAIN)


def _hash_group(group: list[bytes], counts: list[int], bytes_: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([*group, b""]), np.uint8)
    if len(data) > len(_power["up"]):
        _power.update(up=_powers(BASE, 2 * len(data)), down=_powers(UNBASE, 2 * len(data)))
    gap = bytes_[1][data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(bytes_[0][data] * _power["up"][: len(data)], dtype=np.uint64)])
    value = (total[end] - total[start]) * _power["down"][start]
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(32)
    begin = np.zeros(len(group) + 1, np.int64)
    np.cumsum([len(g) + 1 for g in group], out=begin[1:])
    first = np.searchsorted(start, begin)
    counts.extend(np.diff(first).tolist())
    shift = np.repeat(begin[:-1], np.diff(first))
    return value, start - shift, end - shift


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each run of ``n`` neighbouring word hashes, in order of their first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = (out ^ hashes[k : len(hashes) - n + 1 + k]) * BASE
        out ^= out >> np.uint64(31)
    return out
