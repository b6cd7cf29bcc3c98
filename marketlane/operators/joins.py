"""Join helpers: broadcast only what is proven small, and dense dimension indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest dimension that is ever broadcast, in rows and in bytes of its rows
# rendered as JSON (a close upper bound of their in-memory size); beyond
# either bound the join shuffles instead.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def sized_broadcast(
    dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> tuple[DataFrame, int]:
    """Hint a broadcast for a dimension only after measuring it.

    One aggregate counts the rows and sums their rendered size.  Returns the
    (possibly hinted) DataFrame and its row count; above either bound no
    hint is given, so Spark plans a shuffle join (with adaptive skew
    handling) instead.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in dim.columns])))
    n, nbytes = dim.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return (F.broadcast(dim) if n <= max_rows and nbytes <= max_bytes else dim), n


def dense_index(dim: DataFrame, order_by: list[str], name: str = "_idx", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Number a dimension's rows ``0..n-1`` in a fixed order.

    A dimension of at most ``max_rows`` rows (a product list, an address
    book) is numbered in one ordered window; a larger one is numbered with
    range partitions and per-partition counts, so no task holds all rows.
    """
    if dim.count() <= max_rows:
        w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
        return dim.withColumn(name, (F.row_number().over(w) - 1).cast("long"))
    from marketlane.operators.catalog import with_position

    keyed = dim.withColumn("_order", F.struct(*[F.col(c) for c in order_by]))
    numbered = with_position(keyed, "_order", pos_col=name)
    return numbered.withColumn(name, F.col(name) - 1).drop("_order")


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    buckets: int = 32,
    sample_fraction: float = 0.01,
    hot_share: float = 0.01,
    max_hot_keys: int = 1000,
) -> DataFrame:
    """Join facts to a dimension too large to broadcast, splitting hot keys.

    Keys holding at least ``hot_share`` of a sample of the facts are hot (at
    most ``max_hot_keys`` of them, a bounded list).  Fact rows of a hot key
    are spread over ``buckets`` salts by their position, so even identical
    copies spread, and only the hot keys' dimension rows are repeated once
    per salt; every other key joins on salt 0.  Each fact row still meets
    exactly the dimension rows of its key, so inner and left joins keep their
    meaning.
    """
    sample = facts.select(key).sample(fraction=sample_fraction, seed=17)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = max(1, sample.count())
    hot = [
        r[0]
        for r in counts.where(F.col("_n") >= hot_share * total)
        .where(F.col(key).isNotNull())
        .orderBy(F.col("_n").desc())
        .limit(max_hot_keys)
        .collect()
    ]
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    salted_facts = facts.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.monotonically_increasing_id(), F.lit(buckets))).otherwise(F.lit(0)).cast("long"),
    )
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn("_salt", F.explode(salts)).withColumn("_salt", F.col("_salt").cast("long"))
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")


def dimension_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join facts to a dimension on ``key``: a broadcast join when the
    dimension is measured small enough, otherwise a salted shuffle join."""
    hinted, _ = sized_broadcast(dim, max_rows=max_rows)
    if hinted is not dim:
        return facts.join(hinted, key, how)
    return salted_join(facts, dim, key, how)
