"""Finding benchmark items whose wording occurs in a corpus.

A set join with prefix filtering: each item is cut into windows, the word
shingles of a window are ordered from rare to common, and since all of them must
occur, the rarest alone decides which places in the corpus are worth a look.
Those places are then compared with the window word by word.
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
from marketlane.session import ship_package

# Words a shingle has; shorter windows are one shingle.
SHINGLE_WORDS = 5
# Bytes of benchmark text held in memory at once.  A larger benchmark is joined in several blocks.
BLOCK_BYTES = 4_000_000
# Item ids put into one batch of results, or those of one document if it has more.
BATCH_ITEMS = 500_000

FOUND = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@dataclass
class _Windows:
    """Different windows of one length, and the shingle of each that is looked up first.

    Window ``i`` belongs to ``items[first[i]:last[i]]``.
    """

    words: np.ndarray
    items: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    key_at: np.ndarray


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of each document that lie in an occurrence of a benchmark window.

    Words are runs of ASCII letters and digits and non-ASCII characters, read
    without regard to the case of A-Z.  A window is ``window`` consecutive words
    of an item; an item with fewer words, but at least one, is a single window.

    Returns all rows and columns of ``docs`` and adds (or replaces) ``n_words``
    (long), ``hits`` (array of word ranges ``start`` to ``end``, end excluded,
    ascending, apart from each other) and ``items`` (sorted distinct item ids as
    strings).  Null texts have no words; benchmark rows with a null id or without
    words are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = docs.drop("n_words", "hits", "items").withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.array().cast(FOUND), "items": F.array().cast("array<string>")}
    )
    for block in _blocks(benchmark):
        items = block.toArrow().sort_by("item_id")
        ids = items["item_id"].combine_chunks().dictionary_encode()  # in the order of the ids
        windows = _windows(items["text"].combine_chunks(), ids.indices.to_numpy(), window)
        windows = _choose_keys(windows, *_shingle_counts(docs, windows))
        out = _search(out, windows, ids.dictionary)
    return out


def _blocks(benchmark: DataFrame) -> Iterator[DataFrame]:
    """The usable rows of the benchmark in blocks of about ``BLOCK_BYTES``; at least one."""
    rows = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    ).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // BLOCK_BYTES))
    for i in range(n):
        yield rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i)


def _windows(texts: pa.Array, item_of_text: np.ndarray, window: int) -> list[_Windows]:
    """All windows of the items, grouped by their length, each wording once."""
    if not len(texts):
        return []
    split = W.split_words(texts, W.ASCII_NON_WORD, fold_case=True)
    item, size = item_of_text[split.row_of_word()], np.diff(split.rows)
    groups = []
    for length in range(1, window + 1):
        if length == window:
            at = np.flatnonzero(split.room() >= window)
        else:
            at = split.rows[:-1][size == length]
        if len(at):
            words = split.hashes[at[:, None] + np.arange(length)]
            order = np.lexsort((item[at], *words.T))
            words, items = words[order], item[at][order].astype(np.int32)
            first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]).any(axis=1)])
            none = np.zeros(0, dtype=np.int64)
            groups.append(_Windows(words[first], items, first, np.r_[first[1:], len(items)], none, none))
    return groups


def _shingles(group: _Windows) -> np.ndarray:
    """The hash of each shingle of each window, a row per window."""
    length = group.words.shape[1]
    size = min(SHINGLE_WORDS, length)
    flat = W.run_hashes(group.words.ravel(), size)
    starts = np.arange(len(group.words))[:, None] * length + np.arange(length - size + 1)
    return flat[starts]


def _shingle_counts(docs: DataFrame, windows: list[_Windows]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of the windows that the corpus holds, ascending, and how often it does."""
    wanted: dict[int, np.ndarray] = {}
    for group in windows:
        size = min(SHINGLE_WORDS, group.words.shape[1])
        wanted[size] = np.union1d(wanted.get(size, np.zeros(0, np.uint64)), _shingles(group))
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), dtype=np.int64) for size, keys in shared.value.items()}
        for batch in batches:
            for part in W.slices(batch):
                split = W.split_words(part.column("text"), W.ASCII_NON_WORD, fold_case=True)
                for size, keys in shared.value.items():
                    _, found = _look_up(split, keys, size)
                    totals[size] += np.bincount(found, minlength=len(keys))
        for size, keys in shared.value.items():
            seen = np.flatnonzero(totals[size])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[seen].view(np.int64)), pa.array(totals[size][seen])], names=["shingle", "n"]
            )

    rows = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    seen = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(seen)
    return seen[order], rows["n"].to_numpy()[order]


def _look_up(split: W.Words, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions whose shingle is among the sorted keys, and the place of the key."""
    hashes = W.run_hashes(split.hashes, size)
    slots = np.zeros(1 << 16, dtype=bool)  # most shingles are ruled out by their last 16 bits
    slots[(keys & np.uint64(0xFFFF)).astype(np.int64)] = True
    at = np.flatnonzero(slots[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    place = np.searchsorted(keys, hashes[at])
    place[place == len(keys)] = 0
    same = keys[place] == hashes[at] if len(keys) else np.zeros(0, dtype=bool)
    at, place = at[same], place[same]
    whole = split.room()[at] >= size
    return at[whole], place[whole]


def _choose_keys(windows: list[_Windows], seen: np.ndarray, counts: np.ndarray) -> list[_Windows]:
    """Give each window its rarest shingle as key and sort by it; windows with an unseen one cannot occur and go."""
    kept = []
    for group in windows:
        shingles = _shingles(group)
        place = np.searchsorted(seen, shingles)
        often = np.where(np.r_[seen, 0][place] == shingles, np.r_[counts, 0][place], 0)
        at = np.lexsort((shingles, often), axis=1)[:, 0]
        row = np.arange(len(at))
        key = shingles[row, at]
        order = np.argsort(key, kind="stable")
        order = order[often[row, at][order] > 0]
        if len(order):
            kept.append(_Windows(group.words[order], group.items, group.first[order], group.last[order], key[order], at[order]))
    return kept


def _search(docs: DataFrame, windows: list[_Windows], ids: pa.Array) -> DataFrame:
    """Add what one block of the benchmark finds to the last three columns."""
    shared = docs.sparkSession.sparkContext.broadcast((windows, ids))
    schema, width = docs.schema, len(docs.columns)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, ids = shared.value
        for batch in batches:
            for part in W.slices(batch):
                split = W.split_words(part.column("text"), W.ASCII_NON_WORD, fold_case=True)
                spans, found = _matches(split, groups)
                row = split.row_of_word()
                hits = part.column(width - 2).to_pylist()
                marks = np.zeros(len(split.hashes) + 1, dtype=np.int64)
                np.add.at(marks, spans[:, 0], 1)
                np.add.at(marks, spans[:, 1], -1)
                inside = np.cumsum(marks)[:-1] > 0  # a span never leaves its document
                for i in np.unique(row[spans[:, 0]]).tolist():
                    low, high = split.rows[i], split.rows[i + 1]
                    covered = inside[low:high].copy()
                    for span in hits[i]:
                        covered[span["start"] : span["end"]] = True
                    edges = np.flatnonzero(np.diff(np.r_[False, covered, False])).reshape(-1, 2)
                    hits[i] = [{"start": a, "end": b} for a, b in edges.tolist()]
                changed = part.set_column(width - 3, names[-3], pa.array(np.diff(split.rows).astype(np.int64)))
                changed = changed.set_column(width - 2, names[-2], pa.array(hits, part.column(width - 2).type))
                at = 0
                for named in _items(row[spans[:, 0]], found, groups, ids, part.column(width - 1)):
                    yield changed.slice(at, len(named)).set_column(width - 1, names[-1], named)
                    at += len(named)

    return docs.mapInArrow(run, schema)


def _items(row: np.ndarray, found: np.ndarray, groups: list[_Windows], ids: pa.Array, before: pa.Array) -> Iterator[pa.Array]:
    """Item ids of each document, those of earlier blocks included, in runs of documents.

    ``found`` has the group and the number of the window that was found in each ``row``.
    """
    pairs = np.unique(np.column_stack([row, found]), axis=0)
    cut = np.searchsorted(pairs[:, 0], np.arange(len(before) + 1))
    named: list[np.ndarray] = []
    start = total = 0
    for i in range(len(before)):
        mine = np.zeros(len(ids) if cut[i] < cut[i + 1] else 0, dtype=bool)
        for _, group, window in pairs[cut[i] : cut[i + 1]].tolist():
            of = groups[group]
            mine[of.items[of.first[window] : of.last[window]]] = True
        named.append(np.flatnonzero(mine))
        total += len(named[-1])
        if total >= BATCH_ITEMS or i == len(before) - 1:
            offsets = np.r_[0, np.cumsum([len(x) for x in named])].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), ids.take(pa.array(np.concatenate(named))))
            earlier = before.slice(start, len(named))
            if len(earlier.flatten()):
                lists = pa.array([sorted({*a, *b}) for a, b in zip(earlier.to_pylist(), lists.to_pylist(), strict=True)], lists.type)
            yield lists.cast(before.type)
            named, start, total = [], i + 1, 0


def _matches(split: W.Words, groups: list[_Windows]) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges that equal a window, and the group and number of the window."""
    spans, found = [np.zeros((0, 2), dtype=np.int64)], [np.zeros((0, 2), dtype=np.int64)]
    row, room = split.row_of_word(), split.room()
    for number, group in enumerate(groups):
        length = group.words.shape[1]
        keys, first = np.unique(group.key, return_index=True)
        many = np.diff(np.r_[first, len(group.key)])
        at, place = _look_up(split, keys, min(SHINGLE_WORDS, length))
        # One candidate for each window that has the shingle as its key.
        times = many[place]
        at = np.repeat(at, times)
        window = np.repeat(first[place], times) + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        start = at - group.key_at[window]
        fits = start >= 0
        at, start, window = at[fits], start[fits], window[fits]
        fits = (row[start] == row[at]) & (room[start] >= length)
        start, window = start[fits], window[fits]
        same = np.ones(len(start), dtype=bool)
        for k in range(length):
            same &= split.hashes[np.minimum(start + k, len(split.hashes) - 1)] == group.words[window, k]
        spans.append(np.column_stack([start[same], start[same] + length]))
        found.append(np.column_stack([np.full(same.sum(), number), window[same]]))
    return np.concatenate(spans), np.concatenate(found)
