"""Near-duplicate vectors: spherical k-means cells, compared block by block.

Each vector goes to its nearest cells under two independent sets of centres, and is
compared with the vectors it shares a cell with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.components import connected_components
from marketlane.llm.storage import saved
from marketlane.session import ship_package

# Rows the cell centres are fitted on; all rows are then placed and compared.
FIT_ROWS = 20_000
# Vectors that are nearest to a cell, on average, and most cells of a set.
CELL_ROWS = 250
MOST_CELLS = 2_048
# Cells of each set that a vector goes to.
NEAREST = 4
# Vectors of one cell that a task holds on either side of a comparison.
BLOCK_ROWS = 2_000


def link_near_vectors(vectors: DataFrame, cosine: float = 0.9, exact: bool = False) -> DataFrame:
    """Link vectors that point almost the same way, and group the linked ones.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of float or double).
    Cosines are taken in double precision.  A pair is missed if it shares none of its
    ``NEAREST`` cells in either set of centres, which is rare for near vectors.  With
    ``exact`` no pair is missed: vectors go to one cell, and two cells are left out only if
    the angles between and within them rule out a link, so time may grow with the square of
    the table.  Vectors of different lengths never link.  Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other ids with a cosine of at least
    ``cosine``), ``component_id`` (smallest id reachable by links, itself included)
    and ``kept`` (true for that smallest one).

    An embedding that is null, empty, all zero, or holds a null or non-finite number
    links with nothing.  A null id links with nothing and is kept.  Rows that repeat
    an id get one result for it.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.where(
        "vec_id is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    ).select("vec_id", F.xxhash64("embedding").alias("key"), F.hash("embedding").alias("check"), "embedding")
    # Equal vectors are one from here on, with the number of ids that have it.
    ids = saved(usable.select("vec_id", "key", "check").distinct())
    firsts = usable.groupBy("key", "check").agg(F.min(F.struct("vec_id", "embedding")).alias("v"))
    copies = ids.groupBy("key", "check").agg(F.count("*").alias("copies"))
    single = saved(firsts.join(copies, ["key", "check"]).select("key", "check", "copies", "v.*"))

    lengths = [row[0] for row in single.select(F.size("embedding")).distinct().collect()]
    found = [_links(single.where(F.size("embedding") == n), cosine, exact) for n in lengths]
    if not found:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = saved(reduce(DataFrame.union, found))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("lead").alias("b")))
    counted = (
        single.select("key", "check", "copies", F.col("vec_id").alias("node"))
        .join(links.groupBy(F.col("vec_id").alias("node")).agg(F.sum("n_links").alias("others")), "node", "left")
        .join(groups, "node", "left")
        .select(
            "key",
            "check",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    by_id = ids.join(counted, ["key", "check"]).groupBy("vec_id").agg(
        F.max("links").alias("links"), F.min("component").alias("component")
    )
    return vectors.select("vec_id").join(by_id, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _unit(embeddings: pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision."""
    flat = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(embeddings), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def fit_cells(units: np.ndarray, cells: int, seed: int = 0, rounds: int = 8) -> np.ndarray:
    """Centres of spherical k-means over unit vectors; they have unit length too."""
    rng = np.random.default_rng(seed)
    centres = units[rng.permutation(len(units))[:cells]]
    for _ in range(rounds):
        nearest = np.concatenate([(units[i : i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(units), 4096)])
        order = np.argsort(nearest, kind="stable")
        filled, start = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(units[order], start, axis=0)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = centres.copy()
        centres[filled] = np.where(size > 0, sums / np.maximum(size, 1e-300), centres[filled])
    return centres


def nearest_cells(near: np.ndarray, sets: int) -> np.ndarray:
    """For each row of cosines to all centres its ``NEAREST`` cells of each set, ascending."""
    size = near.shape[1] // sets
    best = [np.argpartition(-near[:, i * size : (i + 1) * size], NEAREST - 1, axis=1)[:, :NEAREST] + i * size for i in range(sets)]
    return np.sort(np.concatenate(best, axis=1), axis=1)


def _links(single: DataFrame, cosine: float, exact: bool) -> DataFrame:
    """For each linked vector and block how many ids it met, and the least id of its set there."""
    spark = single.sparkSession
    cells = min(MOST_CELLS, max(1, math.ceil(single.count() / CELL_ROWS)))
    sample = single.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id")).limit(FIT_ROWS).toArrow()
    units = _unit(sample["embedding"].combine_chunks())
    cells = min(cells, len(units))
    if cells <= NEAREST:
        cells, exact = 1, True  # every vector would go to every cell
    sets = 1 if exact else 2
    centres = np.concatenate([fit_cells(units, cells, seed) for seed in range(sets)])
    shared = spark.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                near = _unit(part.column("embedding")) @ shared.value.T
                placed = near.argmax(axis=1)[:, None] if exact else nearest_cells(near, sets)
                offsets = np.arange(len(placed) + 1, dtype=np.int32) * placed.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(placed.ravel().astype(np.int32)))
                angle = np.arccos(np.clip(near.max(axis=1), -1, 1))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(angle)], names=[*part.schema.names, "cells", "angle"])

    embedding = single.schema["embedding"].dataType.simpleString()
    placed = saved(
        single.select("vec_id", "copies", "embedding").mapInArrow(
            place, f"vec_id long, copies long, embedding {embedding}, cells array<int>, angle double"
        )
    )
    # Cells that hold too many vectors for one task are cut into blocks.
    found = placed.select("angle", F.explode("cells").alias("cell")).groupBy("cell")
    found = found.agg(F.max("angle").alias("reach"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    found = found.orderBy("cell").toArrow()  # at most MOST_CELLS rows for each set
    meets = spark.createDataFrame(_meetings(found, centres, cosine, exact), "cell int, first int, blocks int, others array<int>")
    paired = (
        placed.withColumn("cell", F.explode("cells"))
        .join(F.broadcast(meets), "cell")
        .withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode("others"))
        .select(
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "block", "cell", "cells", "vec_id", "copies", "embedding",
        )
    )

    def compare(group: pa.Table) -> pa.Table:
        return _compare(group, cosine, exact)

    return paired.groupBy("low", "high").applyInArrow(compare, "vec_id long, n_links long, lead long")


def _meetings(found: pa.Table, centres: np.ndarray, cosine: float, exact: bool) -> list[tuple[int, int, int, list[int]]]:
    """For each cell its first block, its number of blocks, and the blocks to compare with it.

    These are its own ones, or with ``exact`` all that may hold links to it.
    """
    cell, reach, blocks = (found[name].to_numpy() for name in ("cell", "reach", "blocks"))
    first = np.cumsum(blocks) - blocks
    if not exact:
        return [(int(c), int(f), int(n), list(range(f, f + n))) for c, f, n in zip(cell, first, blocks, strict=True)]
    owner = np.repeat(np.arange(len(cell)), blocks)
    # Angles obey the triangle inequality; the margin is far above their rounding errors.
    apart = np.arccos(np.clip(centres[cell] @ centres[cell].T, -1, 1))
    near = apart <= reach[:, None] + reach + math.acos(max(-1.0, min(1.0, cosine))) + 1e-6
    return [(int(c), int(first[i]), int(blocks[i]), np.flatnonzero(near[i][owner]).tolist()) for i, c in enumerate(cell)]


def _compare(group: pa.Table, cosine: float, exact: bool) -> pa.Table:
    """All links between two blocks, or within one block, that no earlier cell has too."""
    group = group.combine_chunks()
    low, high = (group[name][0].as_py() for name in ("low", "high"))
    ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
    units = _unit(group["embedding"].combine_chunks())
    block = group["block"].to_numpy()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    near = units[left] @ units[right].T >= cosine
    if not exact:
        cells = group["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        row, column = np.nonzero(cells < group["cell"][0].as_py())
        known, place = np.unique(cells[row, column], return_inverse=True)
        earlier = np.zeros((len(ids), len(known)), dtype=np.float32)
        earlier[row, place] = 1
        near &= earlier[left] @ earlier[right].T == 0
    a, b = np.nonzero(near)
    a, b = left[a], right[b]
    if low == high:
        a, b = a[a < b], b[a < b]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    lead = ids.copy()
    while True:
        least = np.minimum(lead[a], lead[b])
        new = lead.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == lead).all():
            break
        lead = new
    linked = links > 0
    return pa.table({"vec_id": ids[linked], "n_links": links[linked].astype(np.int64), "lead": lead[linked]})
