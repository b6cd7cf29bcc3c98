"""Splitting whole texts into words and hashing them, a batch of rows at a time.

All work happens on the UTF-8 bytes of an Arrow string column with numpy, so a
task's memory is bounded by a slice of rows (``SLICE_BYTES`` of text, or one
text if that is longer), never by the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000
# Bounds, as powers of two, of the size of a bit table.
TABLE_BITS = (20, 28)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table over byte values, true inside the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
# Every ASCII byte but digits and letters; bytes of non-ASCII characters are word bytes.
ASCII_NON_WORD = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
# As above, with digits between words too.
ASCII_NON_LETTER = ASCII_NON_WORD | byte_set((0x30, 0x39))


@dataclass
class Words:
    """Words of several texts, laid end to end.

    ``rows`` has one more entry than there are texts: text ``i`` owns the words
    from ``rows[i]`` to ``rows[i + 1]``.  ``start`` and ``end`` are byte
    positions in ``data``; ``offsets`` are those of the texts.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def row_of_word(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def room(self) -> np.ndarray:
        """For each word how many words its text has from it on, itself included."""
        return np.repeat(self.rows[1:], np.diff(self.rows)) - np.arange(len(self.hashes))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that near values get unrelated hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, the same wherever the range lies."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, between: np.ndarray, fold_case: bool = False) -> Words:
    """Split texts at the bytes marked in ``between``; ``fold_case`` reads A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = ~between[data]
    first = offsets[:-1][offsets[:-1] < len(data)]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = before[1:].copy()
    before = before[:-1]
    before[first] = False
    start = np.flatnonzero(inside & ~before)
    after[:-1] = inside[1:]
    after[-1:] = False
    after[first[first > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    values = _BYTE_VALUES
    if fold_case:
        values = values.copy()
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return Words(
        hashes=range_hashes(values[data], start, end),
        start=start,
        end=end,
        rows=np.searchsorted(start, offsets),
        data=data,
        offsets=offsets,
    )


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each ``length`` consecutive values; the caller drops runs that cross texts."""
    n = max(0, len(hashes) - length + 1)
    start = np.arange(n)
    return range_hashes(hashes, start, start + length)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``SLICE_BYTES`` of text each."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
        to = min(max(to, at + 1), batch.num_rows)
        yield batch.slice(at, to - at)
        at = to


def per_row_sum(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of values[rows[i]:rows[i + 1]] for each i; empty ranges give 0."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[rows[1:]] - total[rows[:-1]]


def bit_table(hashes: DataFrame) -> np.ndarray:
    """Bits set at the places of the hashes in column ``hash``, small enough to broadcast.

    The table never exceeds 32 MB.  It may claim to know a hash it was not given,
    the more often the fuller it is, so a caller must test again what it lets through.
    The hashes are read twice, so they should come from a saved table.
    """
    bits = min(max(TABLE_BITS[0], (16 * hashes.count()).bit_length()), TABLE_BITS[1])
    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    rows = (
        hashes.groupBy(F.shiftright("hash", 6).bitwiseAND(F.lit(len(table) - 1)).alias("slot"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits"))
        .toArrow()
    )
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def in_bit_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash whether its bit is set."""
    slot = table[(hashes >> np.uint64(6)) & np.uint64(len(table) - 1)]
    return (slot >> (hashes & np.uint64(63))) & np.uint64(1) != 0
