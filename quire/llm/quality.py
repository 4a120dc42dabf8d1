"""Text quality by gradient-boosted trees over document statistics.

Each text becomes a short row of shares and means: kinds of characters, word
lengths, repetition. Trees are grown on histograms of these values and kept as
flat arrays, so that all texts of a batch walk down all trees together.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame

from quire.llm.samples import bounded_sample
from quire.llm.text import hash_words, map_texts

KINDS = {
    "upper": string.ascii_uppercase,
    "lower": string.ascii_lowercase,
    "digit": string.digits,
    "stop": ".,;:'\"?-()",
    "exclaim": "!",
    "bar": "|",
    "blank": " \t\r\v\f",
    "line": "\n",
    "symbol": "#$%&*+/<=>@[\\]^_`{}~",
}
STATISTICS = [*KINDS, "other", "log_bytes", "word_length", "long_words", "distinct_words", "top_word", "line_words"]
# Labelled texts to learn from.
LEARN_TEXTS = 16_000
BINS, DEPTH, TREES, RATE, LEAST_ROWS, L2 = 64, 4, 60, 0.15, 20, 1.0

_KIND = np.full(256, len(KINDS), np.int64)
for _i, _chars in enumerate(KINDS.values()):
    _KIND[list(_chars.encode())] = _i


def statistics(texts: list[str]) -> np.ndarray:
    """A row of STATISTICS for each text; texts without words have zeros."""
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    size = np.array([len(t.encode()) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), size)
    width = len(KINDS) + 1
    counts = np.bincount(owner * width + _KIND[data], minlength=len(texts) * width).reshape(-1, width)
    words, start, end, first = hash_words(texts)
    n = np.diff(first)
    of = np.repeat(np.arange(len(texts)), n)
    length = end - start
    order = np.lexsort((words, of))
    a, b = of[order], words[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    at = np.flatnonzero(new)
    often = np.diff(np.append(at, len(a)))
    top = np.zeros(len(texts))
    np.maximum.at(top, a[at], often)
    some = np.maximum(n, 1)
    lines = counts[:, list(KINDS).index("line")] + 1
    return np.column_stack([
        counts / np.maximum(size, 1)[:, None],
        np.log1p(size),
        np.bincount(of, length, len(texts)) / some,
        np.bincount(of, length > 20, len(texts)) / some,
        np.bincount(a[at], minlength=len(texts)) / some,
        top / some,
        np.log1p(n / lines),
    ])


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES) -> dict[str, np.ndarray]:
    """Boosted trees for the log-odds of y = 1, as arrays: split feature and limit by tree and node, and leaf values.

    Node i has the children 2i+1 (value at most the limit) and 2i+2.
    """
    mean = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    inner = 2**DEPTH - 1
    model = {
        "start": np.array([np.log(mean / (1 - mean))]),
        "feature": np.zeros((trees, inner), np.int64),
        "limit": np.full((trees, inner), np.inf),
        "leaf": np.zeros((trees, inner + 1)),
    }
    if not len(y):
        return model
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    columns = np.arange(x.shape[1])
    total = np.full(len(y), model["start"][0])
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * x.shape[1] + columns) * BINS + binned).ravel()
            shape = (width, x.shape[1], BINS)
            sums = [
                np.bincount(cell, np.repeat(v, x.shape[1]), np.prod(shape)).reshape(shape).cumsum(2)
                for v in (slope, bend, np.ones(len(y)))
            ]
            (g, h, n), (all_g, all_h, all_n) = sums, [s[:, :, -1:] for s in sums]
            gain = g**2 / (h + L2) + (all_g - g) ** 2 / (all_h - h + L2) - all_g**2 / (all_h + L2)
            gain[(n < LEAST_ROWS) | (all_n - n < LEAST_ROWS)] = 0
            best = gain.reshape(width, -1).argmax(1)
            for i, b in enumerate(best.tolist()):
                f, at = divmod(b, BINS)
                if gain[i, f, at] > 1e-9 and at < len(edges[f]):
                    model["feature"][t, first + i], model["limit"][t, first + i] = f, edges[f][at]
            node = step(model, t, node, x)
        node -= inner
        sums = [np.bincount(node, v, inner + 1) for v in (slope, bend)]
        model["leaf"][t] = RATE * sums[0] / (sums[1] + L2)
        total += model["leaf"][t][node]
    return model


def step(model: dict[str, np.ndarray], tree: int, node: np.ndarray, x: np.ndarray) -> np.ndarray:
    """One level down for all rows."""
    value = x[np.arange(len(x)), model["feature"][tree][node]]
    return 2 * node + 1 + (value > model["limit"][tree][node])


def predict(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    total = np.full(len(x), model["start"][0])
    for t in range(len(model["leaf"])):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = step(model, t, node, x)
        total += model["leaf"][t][node - (2**DEPTH - 1)]
    return 1 / (1 + np.exp(-total))


def learn_quality(labelled: DataFrame, key: str = "doc_id", texts: int = LEARN_TEXTS) -> dict[str, np.ndarray]:
    """Trees from ``labelled`` (key, text, label 0 or 1); about ``texts`` rows at most, of which only the statistics are gathered.

    Rows with a null label or text teach nothing; without any row every text scores one half.
    """
    known = labelled.where("label is not null and text is not null")
    sample = bounded_sample(known, texts, key)

    def make(_):
        return lambda texts: [list(statistics(texts))]

    rows = map_texts(sample, [key, "label"], "x array<double>", make).orderBy(key).select("x", "label").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit_trees(x, rows["label"].to_numpy(float))


def score_quality(df: DataFrame, model: dict[str, np.ndarray], threshold: float = 0.7, key: str = "doc_id") -> DataFrame:
    """(key, score, predicted) for every whole text; null texts count as empty."""

    def make(model):
        def work(texts):
            score = predict(model, statistics(texts))
            return [score, (score >= threshold).astype(np.int32)]

        return work

    return map_texts(df, [key], "score double, predicted int", make, model)
