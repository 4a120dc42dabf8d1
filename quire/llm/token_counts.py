"""Exact token counts at every prefix of a text, by dynamic programming.

For a byte-pair vocabulary the last token of each prefix is unique: it is the
token that ends there and may follow the last token of the rest. So a prefix
needs one more token than the prefix in front of its last token, and one pass
over a word gives the count of all its prefixes. Words are independent of each
other, which lets the counts of a text be running sums over its words. Whether
a text fits a budget, and where it must be cut to fit, is then a lookup; nothing
is encoded again.
"""

from __future__ import annotations

import json
from functools import lru_cache
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.text import SPACE, char_classes, map_texts, segments, split_words, token_starts

# Distinct words that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, with its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PrefixCounter:
    """Counts of all prefixes under one byte-level byte-pair vocabulary (the text of a tokenizer's JSON file)."""

    def __init__(self, tokenizer: str, classes: np.ndarray):
        spec = json.loads(tokenizer)
        names = byte_names()
        self.classes = classes
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.vocab = {
            bytes(names[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if all(c in names for c in token)
        }
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {tuple(bytes(names[c] for c in half) for half in m): i for i, m in enumerate(pairs)}
        self.longest = max(map(len, self.vocab))
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.known: dict[str, int] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """The tokens of a word, by merging its lowest-ranked pair again and again."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, 1 << 30) for pair in zip(parts, parts[1:])]
            least = min(ranks)
            if least == 1 << 30:
                break
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, a: bytes, b: bytes) -> bool:
        """Whether the tokens a, b stay apart when they stand side by side."""
        known = self.follows.get((a, b))
        if known is None:
            if len(self.follows) > 2_000_000:
                self.follows.clear()
            known = self.follows[a, b] = self.merge(a + b) == ([a, b] if a else [b])
        return known

    def extend(self, word: bytes, counts: list[int], last: list[bytes]) -> None:
        """Add to ``counts`` and ``last`` (tokens and last token of word[:i]) the prefixes that they lack."""
        vocab, follows = self.vocab, self.follows
        for end in range(len(counts), len(word) + 1):
            for begin in range(max(0, end - self.longest), end):
                token = word[begin:end]
                if token in vocab:
                    fits = follows.get((last[begin], token))
                    if fits or fits is None and self.may_follow(last[begin], token):
                        counts.append(counts[begin] + 1)
                        last.append(token)
                        break

    def word_prefixes(self, word: bytes) -> list[int]:
        """The number of tokens of word[:i] for i from 0 to its length."""
        counts, last = [0], [b""]
        self.extend(word, counts, last)
        return counts

    def word_counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each word. New words are taken in sorted order, so that neighbours share the counts of a common prefix."""
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        before, counts, last = b"", [0], [b""]
        for word in sorted(w.encode() for w in words if w not in known):
            same = len(commonprefix((before, word)))
            del counts[same + 1 :], last[same + 1 :]
            self.extend(word, counts, last)
            known[word.decode()] = counts[-1]
            before = word
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def prefixes(self, text: str) -> np.ndarray:
        """The number of tokens of text[:i] for i from 0 to its length; special strings are ordinary text here."""
        out = np.zeros(len(text) + 1, np.int64)
        if not text:
            return out
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        places = np.flatnonzero(token_starts(codes, np.array([0]), self.classes, True)).tolist()
        for a, b in zip(places, [*places[1:], len(text)]):
            counts = self._at_chars(text[a:b])
            if text[a:b] in ("'re", "'ve", "'ll"):
                counts[2] = 2  # cut short, it is a quote and a letter
            out[a + 1 : b + 1] = out[a] + counts[1:]
        # A text that ends in white space has one word for the whole run.
        blank = np.concatenate([[False], self.classes[codes] == SPACE, [False]])
        edge = np.flatnonzero(blank[1:] != blank[:-1])
        for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
            out[a + 1 : b + 1] = out[a] + self._at_chars(text[a:b])[1:]
        return out

    def every_prefix(self, text: str) -> np.ndarray:
        """``prefixes`` with each whole special string as one token; one that the prefix cuts is ordinary text."""
        pieces, _, after = segments([text], self.specials)
        out, total = [np.zeros(1, np.int64)], 0
        for piece, special in zip(pieces, after):
            counts = total + self.prefixes(piece + special)
            if special:
                counts[-1] = counts[len(piece)] + 1
            out.append(counts[1:])
            total = counts[-1]
        return np.concatenate(out)

    def _at_chars(self, word: str) -> np.ndarray:
        ends = np.cumsum([0, *(len(c.encode()) for c in word)])
        return np.array(self.word_prefixes(word.encode()))[ends]

    def measure(self, texts: list[str], limit: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text its tokens, and the characters of its longest prefix with at most ``limit`` tokens."""
        pieces, owners, after = segments(texts, self.specials)
        total = np.zeros(len(texts), np.int64)
        fits = np.zeros(len(texts), np.int64)
        full = [i for i, p in enumerate(pieces) if p]
        per_word, first = np.zeros(0, np.int64), np.zeros(1, np.int64)
        if full:
            words, codes, first = split_words([pieces[i] for i in full], self.classes, True)
            size = self.word_counts(words.to_pylist())
            length = np.asarray(pc.utf8_length(words), np.int64)
            per_word, chars = size[codes], length[codes]
        first = np.append(first[: len(full)], len(per_word))
        k = 0
        for i, owner in enumerate(owners):
            before = total[owner]
            if pieces[i]:
                a, b = first[k], first[k + 1]
                k += 1
                count = int(per_word[a:b].sum())
                if before + count <= limit:
                    fits[owner] += len(pieces[i])
                elif before <= limit:
                    fits[owner] += self._cut(pieces[i], per_word[a:b], chars[a:b], int(limit - before))
                total[owner] += count
            if after[i]:
                fits[owner] += len(after[i]) * (total[owner] < limit)
                total[owner] += 1
        return total, fits

    def _cut(self, text: str, tokens: np.ndarray, chars: np.ndarray, room: int) -> int:
        """Characters of the longest prefix with at most ``room`` tokens; looks only at the words around the cut."""
        ends = np.cumsum(tokens)
        at = int(np.searchsorted(ends, room, "right"))
        starts = np.cumsum(chars) - chars
        end = int(starts[at] + chars[at])
        while at and text[starts[at] - 1].isspace():
            at -= 1
        before = int(ends[at - 1]) if at else 0
        counts = before + self.prefixes(text[starts[at] : end])
        return int(starts[at]) + int(np.flatnonzero(counts <= room)[-1])


@lru_cache(maxsize=2)
def _counter(tokenizer: str, classes: bytes) -> PrefixCounter:
    return PrefixCounter(tokenizer, np.frombuffer(classes, np.uint8))


def count_tokens(df: DataFrame, tokenizer_file: str, limit: int = 1024, key: str = "doc_id") -> DataFrame:
    """Per row of ``df`` (key, text): UTF-8 bytes, tokens, whether they exceed ``limit``, and the characters that fit.

    Null and empty texts have no tokens. Special strings inside a text count as
    one token each. Rows are independent: repeated keys and rows stay as they are,
    and other columns are not read.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    def make(state):
        counter = _counter(*state)

        def work(texts):
            total, fits = counter.measure(texts, limit)
            return [np.array([len(t.encode()) for t in texts], np.int64), total, total > limit, fits]

        return work

    columns = "n_bytes bigint, n_tokens bigint, over_limit boolean, fit_chars bigint"
    return map_texts(df, [key], columns, make, (spec, char_classes().tobytes()))


def store_prefix_counts(df: DataFrame, tokenizer_file: str, key: str = "doc_id") -> DataFrame:
    """Per row of ``df`` (key, text): ``prefix_tokens``, whose entry i is the number of tokens of the first i characters.

    Written once, this answers every later question of length, budget or
    truncation without the tokenizer (``fitting_chars``). Null and empty texts have
    the one entry 0. Rows are treated as by ``count_tokens``.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    def make(state):
        counter = _counter(*state)
        return lambda texts: [[counter.every_prefix(t).astype(np.int32) for t in texts]]

    return map_texts(df, [key], "prefix_tokens array<int>", make, (spec, char_classes().tobytes()))


def fitting_chars(budget: int | Column, counts: str = "prefix_tokens") -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens (0 or more), from stored prefix counts."""
    limit = budget if isinstance(budget, Column) else F.lit(budget)
    return F.size(counts) - F.array_position(F.reverse(F.transform(counts, lambda n: n <= limit)), True)
