"""Removing passages that an earlier document already holds.

Windows are tested level by level, each level twice as long as the one before.
A window can only repeat if its parts do, so a level hashes only windows whose
parts repeated at the level before, and the search ends when none is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlane.llm import words as W
from marketlane.llm.storage import saved
from marketlane.session import ship_package

# Words a window at the first level has at least.
SHORTEST_LEVEL = 20
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word inside a window that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` (long) and ``text``; words are runs of anything but
    ASCII white space.  A window is ``window`` consecutive words of one document;
    it is judged on the texts as given, not on what is left of them.

    Returns all rows and columns of ``docs``, with ``n_words`` and ``n_removed``
    (long) added (replaced if they exist).  Dropped words go from ``text`` with the
    white space between them; all else stays as it is, line breaks and indentation
    too.  Null texts have no words and stay null.  Rows with a null id
    keep all words and are no source for others.  Rows that share an id don't count
    against each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    tables: list[tuple[int, np.ndarray]] = []
    for length in _levels(window)[:-1]:
        seen = _hashed(known, window, length, tables).groupBy("hash").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        tables.append((length, W.bit_table(saved(seen.where("first < last").select("hash")))))
        if not tables[-1][1].any():
            break
    flagged = _flagged(known, window, tables)

    out = docs.drop("n_words", "n_removed")
    keyed = out.withColumn("_key", F.xxhash64("text")).alias("d")
    flagged = flagged.select(F.col("doc_id").alias("_id"), F.col("key").alias("_hash"), F.col("blocks").alias("_blocks"))
    joined = keyed.join(flagged, (F.col("d.doc_id") == F.col("_id")) & (F.col("_key") == F.col("_hash")), "left")
    schema = T.StructType(
        [*out.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )
    at, width, names = out.columns.index("text"), len(out.columns), schema.names

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                texts, counts, removed = _kept(part.column("text"), part.column("_blocks"), window)
                columns = part.columns[:width]
                columns[at] = texts
                yield pa.RecordBatch.from_arrays([*columns, counts, removed], names=names)

    return joined.select(*[F.col(f"d.`{c}`") for c in out.columns], "_blocks").mapInArrow(keep, schema)


def _levels(window: int) -> list[int]:
    """Window lengths from the shortest level up to ``window``, each about double the last."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= SHORTEST_LEVEL:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _candidates(split: W.Words, window: int, tables: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """First words of the windows whose parts repeated at every level so far."""
    at = np.flatnonzero(split.room() >= window)
    for length, table in tables:
        if len(at):
            at = at[W.in_bit_table(table, _marks(split.hashes, window, length)[at])]
    return at


def _marks(hashes: np.ndarray, window: int, length: int) -> np.ndarray:
    """For each window its smallest hash of ``length`` words.

    Equal windows have equal marks, and neighbouring windows mostly share one, so
    few marks stand for all windows.
    """
    parts = W.run_hashes(hashes, length)
    width, have = window - length + 1, 1
    while have < width:
        step = min(have, width - have)
        parts = np.minimum(parts[:-step], parts[step:])
        have += step
    return parts


def _hashed(docs: DataFrame, window: int, length: int, tables: list) -> DataFrame:
    """The marks of all windows still in question, with the id of their document."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                split = W.split_words(part.column("text"), W.ASCII_SPACE)
                at = _candidates(split, window, shared.value)
                if not len(at):
                    continue
                marks = _marks(split.hashes, window, length)[at]
                row = split.row_of_word()[at]
                new = np.ones(len(at), dtype=bool)
                new[1:] = (marks[1:] != marks[:-1]) | (row[1:] != row[:-1])
                ids = part.column("doc_id").take(pa.array(row[new]))
                yield pa.RecordBatch.from_arrays([pa.array(marks[new].view(np.int64)), ids], names=["hash", "doc_id"])

    return docs.mapInArrow(run, "hash long, doc_id long")


def _flagged(docs: DataFrame, window: int, tables: list) -> DataFrame:
    """Per document the starts of windows that a smaller id has too, 64 to a number."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                split = W.split_words(part.column("text"), W.ASCII_SPACE)
                at = _candidates(split, window, shared.value)
                if not len(at):
                    continue
                row = split.row_of_word()[at]
                second = W.run_hashes(W.mix(split.hashes), window)[at].view(np.int64).astype(np.int32)
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(W.run_hashes(split.hashes, window)[at].view(np.int64)),
                        pa.array(second),
                        part.column("doc_id").take(rows),
                        part.column("key").take(rows),
                        pa.array((at - split.rows[row]).astype(np.int32)),
                    ],
                    names=["hash", "second", "doc_id", "key", "start"],
                )

    found = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).mapInArrow(
        run, "hash long, second int, doc_id long, key long, start int"
    )
    firsts = (
        found.groupBy("hash", "second")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .select("hash", "second", "first")
    )
    return (
        found.join(saved(firsts), ["hash", "second"])
        .where("first < doc_id")
        .groupBy("doc_id", "key", F.expr("start div 64").alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, start % 64)")).alias("bits"))
        .groupBy("doc_id", "key")
        .agg(F.collect_list(F.struct("block", "bits")).alias("blocks"))
    )


def _kept(texts: pa.Array, blocks: pa.Array, window: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """What is left of each text, how many words it had and how many went."""
    out, counts, removed = [], [], []
    for text, marks in zip(texts.cast(pa.large_binary()), blocks, strict=True):
        text = text.as_py()
        if not marks.is_valid:
            out.append(text)
            counts.append(len((text or b"").split()))
            removed.append(0)
            continue
        words = np.array([word.span() for word in _WORD.finditer(text)])
        starts = np.zeros(len(words) + 64 + window, dtype=np.int64)
        for mark in marks.as_py():
            bits = np.array([mark["bits"]], dtype=np.int64).view(np.uint8)
            at = 64 * mark["block"]
            starts[at : at + 64] = np.unpackbits(bits, bitorder="little")[: len(starts) - at]
        covered = np.cumsum(starts)
        covered[window:] -= covered[:-window].copy()
        gone = covered[: len(words)] > 0
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
        cuts = [0, *np.column_stack([words[edges[:, 0], 0], words[edges[:, 1] - 1, 1]]).ravel().tolist(), len(text)]
        out.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
        counts.append(len(words))
        removed.append(int(gone.sum()))
    return pa.array(out, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())
