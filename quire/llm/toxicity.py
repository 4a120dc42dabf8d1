"""Toxicity scores by online logistic regression over hashed words, word pairs and skip pairs.

The model learns by FTRL-proximal updates: every feature has its own learning
rate, which falls as the feature gathers evidence, and an L1 penalty that keeps
a weight at zero until the evidence exceeds it. What remains is a short list of
weights, small enough to send to every task. The penalty also makes the model
too unsure, so its scores are set right on texts that it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.samples import bounded_sample
from quire.llm.text import map_texts, plain_words, slices
from quire.session import ship_package

# Feature slots; the last one is the bias.
SLOTS = 1 << 20
# Labelled texts to learn from, and how often each is seen.
LEARN_TEXTS, PASSES = 8_000, 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 5.0, 0.1


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) for every word, neighbouring pair and pair around one word; repeats included."""
    words, _, _, first = plain_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    owners, slots = [owner], [words]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        pair = (words[:-gap] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap)) ^ words[gap:]
        owners.append(owner[gap:][same])
        slots.append((pair * np.uint64(0xBF58476D1CE4E5B9))[same])
    return np.concatenate(owners), (np.concatenate(slots) >> np.uint64(40)).astype(np.int64) % (SLOTS - 1)


def fit(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Weights by slot. ``rows`` are each text's distinct slots, the bias included."""
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)
    penalty = np.full(SLOTS, L1)
    penalty[-1] = 0

    def weights(z, n, penalty):
        return -np.sign(z) * np.maximum(np.abs(z) - penalty, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(passes):
        for slots, label in zip(rows, labels):
            w = weights(z[slots], n[slots], penalty[slots])
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / ALPHA * w
            n[slots] += g * g
    return weights(z, n, penalty)


def calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn margins of unseen texts into log odds, (1, 0) if there are none.

    The target of a label allows for the number of texts that show it, so that a
    clean separation does not give an endless scale.
    """
    toxic = labels.sum()
    target = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
    x, prior = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    w = prior
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2)
        w = w - np.linalg.solve(slope, x.T @ (p - target) + w - prior)
    return max(float(w[0]), 0.1), float(w[1])


def fit_calibrated(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights by slot from all rows, scaled by what a model of the first three quarters says of the last."""
    seen = len(rows) * 3 // 4
    trial = fit(rows[:seen], labels[:seen])
    scale, shift = calibration(np.array([trial[slots].sum() for slots in rows[seen:]]), labels[seen:])
    weights = fit(rows, labels) * scale
    weights[-1] += shift
    return weights


def learn_toxicity(labelled: DataFrame, key: str = "doc_id", texts: int = LEARN_TEXTS) -> tuple[np.ndarray, np.ndarray]:
    """The slots with a weight, and their weights, from ``labelled`` (key, text, label 0 or 1).

    About ``texts`` rows at most are learnt from, in an order set by the hash of
    their keys; FTRL takes one row after another, so this runs in one task. Rows
    with a null label or text teach nothing.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("label is not null and text is not null").select(key, "text", F.col("label").cast("int"))
    order = F.xxhash64(F.lit("order"), key)
    sample = bounded_sample(known, texts, key).select("text", "label", order.alias("o"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            for piece, found in slices(batch, "text"):
                owner, slot = features(found)
                pairs = np.unique(owner * SLOTS + slot)
                parts = np.split((pairs % SLOTS).astype(np.int32), np.searchsorted(pairs, np.arange(1, len(found)) * SLOTS))
                rows += [np.append(p, np.int32(SLOTS - 1)) for p in parts]
                labels += piece.column(1).to_pylist()
        weights = fit_calibrated(rows, np.array(labels, float))
        slots = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weights[slots])], ["slot", "weight"])

    one = sample.repartition(1).sortWithinPartitions("o", "text").select("text", "label")
    model = one.mapInArrow(learn, "slot bigint, weight double").toPandas()
    return model["slot"].to_numpy(), model["weight"].to_numpy()


def score_toxicity(
    df: DataFrame, model: tuple[np.ndarray, np.ndarray], threshold: float = 0.7, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The columns ``keep``, score and predicted for every whole text; null texts count as empty and get the score of no words at all."""

    def make(state):
        slots, values = state
        weights = np.zeros(SLOTS)
        weights[slots] = values

        def work(texts):
            owner, slot = features(texts)
            telling = weights[slot] != 0
            pairs = np.unique(owner[telling] * SLOTS + slot[telling])
            total = np.bincount(pairs // SLOTS, weights[pairs % SLOTS], len(texts)) + weights[-1]
            score = 1 / (1 + np.exp(-total))
            return [score, (score >= threshold).astype(np.int32)]

        return work

    return map_texts(df, [*keep], "score double, predicted int", make, model)
