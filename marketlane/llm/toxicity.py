"""Toxicity of texts: logistic regression over hashed word sequences, learned online.

Follow-the-regularised-leader gives each weight a learning rate of its own and sets
the weights of features that prove nothing to exactly zero, so the model that the
tasks share is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlane.llm import words as W
from marketlane.llm.labels import labelled_sample
from marketlane.session import ship_package

# Labelled documents to learn from at most, and passes over them.
FIT_ROWS = 12_000
PASSES = 2
FEATURE_BITS = 22
# Learning rate, its smoothing, and the strengths of the absolute and squared penalties.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 4.0, 0.1


@dataclass
class Model:
    """Non-zero weights by feature, features ascending, and the weight of every text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of each word, word pair, and pair with one word between."""
    split = W.split_words(texts, W.ASCII_NON_WORD, fold_case=True)
    row, room, hashes = split.row_of_word(), split.room(), split.hashes
    rows, features = [row], [hashes]
    for gap in (1, 2):
        at = np.flatnonzero(room > gap)
        rows.append(row[at])
        features.append(W.mix(hashes[at] * np.uint64(2 * gap + 1) + hashes[at + gap]))
    return np.concatenate(rows), (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Learn from at most ``rows`` documents that ``labels`` marks as ``toxic`` 0 or 1.

    One task reads the sample text by text.  Without labels every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, "toxic", rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        for batch in batches:
            for part in W.slices(batch):
                row, feature = _features(part.column("text"))
                order = np.argsort(row, kind="stable")
                by_text = np.split(feature[order], np.searchsorted(row[order], np.arange(1, part.num_rows)))
                for found, label in zip(by_text, part.column("label").to_pylist(), strict=True):
                    texts.append((np.unique(found).astype(np.int32), label))
        weights, bias = _follow_the_leader(texts)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-1, kept]), pa.array(np.r_[bias, weights[kept]])], names=["feature", "weight"]
        )

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    found = ordered.mapInArrow(learn, "feature long, weight double").toArrow().sort_by("feature")
    features, weights = found["feature"].to_numpy(), found["weight"].to_numpy()
    return Model(features[1:], weights[1:], float(weights[0]) if len(weights) else 0.0)


def _follow_the_leader(texts: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, float]:
    """Weights after ``PASSES`` passes; the last entry of the state stands for every text."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weight(z: np.ndarray, n: np.ndarray, l1: np.ndarray | float) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(PASSES):
        for features, label in texts:
            at = np.r_[features, size]
            penalty = np.full(len(at), L1)
            penalty[-1] = 0.0
            w = weight(z[at], n[at], penalty)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope * slope
    return weight(z[:size], n[:size], L1), float(weight(z[size:], n[size:], 0.0)[0])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) to all rows; null text scores as empty.

    An existing column of that name is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.drop("score")
    schema = T.StructType([*out.schema.fields, T.StructField("score", T.DoubleType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        weights[shared.value.features] = shared.value.weights
        for batch in batches:
            for part in W.slices(batch):
                row, feature = _features(part.column("text"))
                known = np.flatnonzero(weights[feature])
                pairs = np.unique(row[known] << FEATURE_BITS | feature[known])
                total = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], part.num_rows)
                score = 1 / (1 + np.exp(-np.clip(total + shared.value.bias, -500, 500)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=names)

    return out.mapInArrow(run, schema)
