"""Seeded random columns and seeded sample joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions.seeded import seeded_choice, seeded_index, seeded_int
from marketlane.operators.joins import dense_index, sized_broadcast
from marketlane.session import checkpoint


def seeded_columns(df: DataFrame, specs: list[tuple], seed: int, row_id: str = "row_id") -> DataFrame:
    """Add uniform columns drawn from (seed, column name, row id).

    A spec is ``(name, lo, hi)`` for integers in ``lo..hi`` or
    ``(name, [values])`` for categories (``None`` may be one).
    """
    new = {}
    for spec in specs:
        if len(spec) == 3:
            name, lo, hi = spec
            new[name] = seeded_int(seed, name, row_id, lo, hi)
        else:
            name, values = spec
            new[name] = seeded_choice(seed, name, row_id, list(values))
    return df.withColumns(new)


def sample_join(
    facts: DataFrame,
    dim: DataFrame,
    seed: int,
    fact_key: str,
    dim_order: list[str],
    name: str = "sample",
) -> DataFrame:
    """Give each fact row one dimension row, uniformly with replacement.

    The dimension is numbered ``0..n-1`` and each fact draws an index from a
    hash of (seed, name, fact key), so the same seed picks the same row for a
    key on any partitioning.  The dimension is broadcast after a size check.
    """
    indexed, n = sized_broadcast(checkpoint(dense_index(dim, dim_order, "_idx")))
    if n == 0:
        raise ValueError("cannot sample from an empty dimension")
    drawn = facts.withColumn("_idx", seeded_index(seed, name, F.col(fact_key), n))
    return drawn.join(indexed, "_idx", "inner").drop("_idx")
