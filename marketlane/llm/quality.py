"""Text quality: gradient-boosted trees over histograms of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlane.llm import words as W
from marketlane.llm.labels import labelled_sample
from marketlane.session import ship_package

# Labelled documents to learn from at most.
FIT_ROWS = 20_000
TREES, DEPTH, BINS = 60, 4, 64
LEARNING_RATE, L2, LEAST_ROWS = 0.15, 1.0, 10

_CLASSES = {
    "line_end": W.byte_set((0x0A, 0x0A)),
    "space": W.ASCII_SPACE,
    "upper": W.byte_set((0x41, 0x5A)),
    "lower": W.byte_set((0x61, 0x7A)),
    "digit": W.byte_set((0x30, 0x39)),
    "sentence_mark": W.byte_set((0x2C, 0x2C), (0x2E, 0x2E)),
    "other_ascii": W.byte_set((0x00, 0x08), (0x0E, 0x1F), (0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)),
    "non_ascii": W.byte_set((0x80, 0xFF)),
}


@dataclass
class Model:
    """All trees in flat arrays: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: its size, make-up of characters, and repetition."""
    split = W.split_words(texts, W.ASCII_SPACE)
    n_bytes, n_words = np.diff(split.offsets), np.diff(split.rows)
    row = split.row_of_word()
    columns = [np.log1p(n_bytes), np.log1p(n_words), n_bytes / np.maximum(n_words, 1)]
    columns += [W.per_row_sum(table[split.data], split.offsets) / np.maximum(n_bytes, 1) for table in _CLASSES.values()]
    again = np.zeros(len(row), dtype=bool)
    again[1:] = (split.hashes[1:] == split.hashes[:-1]) & (row[1:] == row[:-1])
    columns.append(W.per_row_sum(again, split.rows) / np.maximum(n_words, 1))
    order = np.lexsort((split.hashes, row))
    ranked = split.hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (ranked[1:] != ranked[:-1]) | (row[1:] != row[:-1])
    columns.append(W.per_row_sum(new, split.rows) / np.maximum(n_words, 1))
    short = split.end - split.start <= 3
    columns.append(W.per_row_sum(short, split.rows) / np.maximum(n_words, 1))
    return np.column_stack(columns)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Learn from at most ``rows`` documents that ``labels`` marks as ``quality`` 0 or 1.

    Only the statistics of the sample come to the driver.  Without labels of both
    kinds every text scores 0.5.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                rows = pa.array(statistics(part.column("text")).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label").cast(pa.int32()), rows], names=["doc_id", "label", "x"]
                )

    sample = labelled_sample(docs, labels, "quality", rows).mapInArrow(run, "doc_id long, label int, x array<double>").toArrow()
    if len(sample["label"].unique()) < 2:
        return Model(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 1)), 0.0)
    sample = sample.sort_by("doc_id").combine_chunks()
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(sample.num_rows, -1)
    return boost(x, sample["label"].to_numpy().astype(np.float64))


def boost(x: np.ndarray, y: np.ndarray) -> Model:
    """Fit trees one after the other to what the ones before still get wrong."""
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(cuts[:, j], x[:, j], side="left") for j in range(width)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(n, base)
    nodes = 2 ** (DEPTH + 1) - 1
    feature = np.zeros((TREES, nodes), dtype=np.int64)
    threshold = np.full((TREES, nodes), np.inf)
    value = np.zeros((TREES, nodes))
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(DEPTH):
            first, count = 2**level - 1, 2**level
            best = np.zeros(count)
            cut = np.full(count, BINS)
            place = (node - first) * BINS
            for j in range(width):
                at = place + binned[:, j]
                g, h, c = (np.bincount(at, v, count * BINS).reshape(count, BINS).cumsum(axis=1) for v in (slope, curve, None))
                gain = g**2 / (h + L2) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + L2) - g[:, -1:] ** 2 / (h[:, -1:] + L2)
                gain[(c < LEAST_ROWS) | (c[:, -1:] - c < LEAST_ROWS)] = 0
                top = gain.argmax(axis=1)
                better = gain[np.arange(count), top] > best + 1e-9
                best[better], cut[better] = gain[np.arange(count), top][better], top[better]
                feature[tree, first : first + count][better] = j
            split = cut < BINS - 1
            threshold[tree, first : first + count][split] = cuts[cut[split], feature[tree, first : first + count][split]]
            right = binned[np.arange(n), feature[tree, node]] > cut[node - first]
            node = 2 * node + 1 + right
        g, h = np.bincount(node, slope, nodes), np.bincount(node, curve, nodes)
        value[tree] = LEARNING_RATE * g / (h + L2)
        total += value[tree, node]
    return Model(feature, threshold, value, base)


def predict(model: Model, x: np.ndarray) -> np.ndarray:
    """The likelihood of good quality for each row of statistics."""
    total = np.full(len(x), model.base)
    rows = np.arange(len(x))
    for feature, threshold, value in zip(model.feature, model.threshold, model.value, strict=True):
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        total += value[node]
    return 1 / (1 + np.exp(-total))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier good) to all rows; null text scores as empty.

    An existing column of that name is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.drop("score")
    schema = T.StructType([*out.schema.fields, T.StructField("score", T.DoubleType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                score = predict(shared.value, statistics(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=names)

    return out.mapInArrow(run, schema)
