"""Reproducible random draws as column expressions.

A draw is a 64-bit hash of (seed, column name, row id) reduced to the
domain, so it depends only on those three values: the same seed gives the
same rows on 1 or 1,000 partitions, and a retried task draws the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, name: str, row_id: str | Column) -> Column:
    """A 64-bit hash of (seed, name, row id), the source of every draw."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.xxhash64(F.lit(int(seed)), F.lit(name), rid)


def seeded_int(seed: int, name: str, row_id: str | Column, lo: int, hi: int) -> Column:
    """Uniform integer in ``lo..hi`` (inclusive)."""
    span = int(hi) - int(lo) + 1
    fits_int = abs(int(hi)) < 2**31 and abs(int(lo)) < 2**31
    value = F.pmod(seeded_hash(seed, name, row_id), F.lit(span)) + F.lit(int(lo))
    return value.cast("int" if fits_int else "long")


def seeded_index(seed: int, name: str, row_id: str | Column, n: int | Column) -> Column:
    """Uniform index in ``0..n-1``; ``n`` may be a column (e.g. a dimension's size)."""
    size = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(seeded_hash(seed, name, row_id), size.cast("long"))


def seeded_choice(seed: int, name: str, row_id: str | Column, values: list) -> Column:
    """One of ``values`` uniformly; ``None`` may be one of the categories."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = seeded_index(seed, name, row_id, len(values))
    return F.element_at(arr, (idx + 1).cast("int"))
