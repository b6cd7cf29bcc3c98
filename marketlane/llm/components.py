"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b`` (long), in any direction and with
    repeats; null ends are ignored.  Returns ``node`` and ``component``, one row
    per node that has a link to another one, the smallest ones included.

    Every round points each node at the smallest node among its neighbours, first
    for larger neighbours, then for smaller ones; the links become stars after
    a number of rounds that grows with the logarithm of the longest chain.  Each
    round is saved in the shared checkpoint folder.
    """
    edges = saved(_downward(links))
    state = _fingerprint(edges)
    while True:
        edges = saved(_point_smaller(_point_larger(edges)))
        new_state = _fingerprint(edges)
        if new_state == state:
            break
        state = new_state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller ``b``."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _point_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those."""
    down = _downward(edges)
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).where("a <> b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """A value that changes when the set of links changes."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())
