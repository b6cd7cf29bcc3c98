"""The tree of shared openings of conversations, for planning prompt caches and training batches.

Conversations that start with the same turns share a path from the root.  The tree is built
as a van Emde Boas layout is, by halving depths: every sequence is cut in the middle, equal
upper halves become one branch that is named by its smallest conversation, and both
the branches and the remainders below them are cut again, all in the same job.  The number of
jobs grows with the logarithm of the longest conversation, and no conversation, node or group
of equal conversations has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
# Ids are joined in pieces of at most this many before they are hashed.
IDS_PER_PIECE = 1000
# Spark's row ids hold the number of the task above this bit, that of the row below.
_TASK_BITS = 33


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` from 0, ``role``, ``text`` and ``digest`` of each turn, saved.

    Turns are ordered by ``turn``, null first, and those with the same number by their
    content.  Null roles and texts become empty, rows without ``conv_id`` are left out,
    repeated rows count as turns of their own.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    order = ["conv_id", "turn", "digest"]
    rows = saved(
        rows.withColumn("digest", digest)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("row", F.monotonically_increasing_id())
    )
    task = F.shiftright("row", _TASK_BITS).alias("task")
    sizes = sorted(map(tuple, rows.groupBy(task).count().collect()))  # one row per task
    before = accumulate([0] + [size for _, size in sizes])
    before = rows.sparkSession.createDataFrame(
        [(t, b) for (t, _), b in zip(sizes, before)], "task long, before long"
    )
    rank = F.col("before") + F.col("row").bitwiseAND((1 << _TASK_BITS) - 1)
    ranked = rows.withColumn("task", task).join(F.broadcast(before), "task").withColumn("rank", rank)
    first = saved(ranked.groupBy("conv_id").agg(F.min("rank").alias("first")))
    return saved(
        ranked.join(first, "conv_id").select(
            "conv_id", (F.col("rank") - F.col("first")).alias("position"), "role", "text", "digest"
        )
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text`` and is read as in
    :func:`number_turns`; ``conversations`` may name further ids (``conv_id``) that have no
    turns.  Returns ``conv_id`` (the smallest conversation that starts so), ``depth`` (turns
    of the opening), ``parent_conv_id`` (of the opening one turn shorter; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (openings below it, or itself, that nothing
    continues), ``saved_tokens`` (words that need not be read again if each opening is kept
    once, in its subtree) and ``ends_sha256`` (digest of the ids that end here, in
    order and joined by commas).  Without any conversation there are no rows.
    """
    turns = number_turns(turns)
    all_ids = turns.select("conv_id")
    if conversations is not None:
        all_ids = all_ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    all_ids = saved(all_ids.distinct())
    root, n_convs = all_ids.agg(F.min("conv_id"), F.count("*")).first()
    pieces = _name_pieces(turns)
    whole = all_ids.join(pieces[-1].select("conv_id", "name"), "conv_id", "left")
    ends = saved(_end_digests(whole))
    nodes = _nodes(pieces, ends, root)
    silent = ends.where("name is null").select("conv_id").first()  # of those without turns, at most one group
    top = all_ids.sparkSession.range(1 if n_convs else 0).select(
        F.lit(0).cast("long").alias("depth"),
        F.lit(root).cast("long").alias("conv_id"),
        F.lit(None).cast("long").alias("parent"),
        F.lit(n_convs).cast("long").alias("n_convs"),
        F.lit(silent[0] if silent else None).cast("long").alias("ends"),
    )
    nodes = nodes.unionByName(top)
    words = turns.select("conv_id", (F.col("position") + 1).alias("depth"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    nodes = nodes.join(words, ["conv_id", "depth"], "left")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("conv_id"))
    nodes = saved(nodes.join(children.agg(F.count("*").alias("n_children")), ["conv_id", "depth"], "left"))
    totals = _totals(
        nodes.select(
            "depth",
            "conv_id",
            F.col("parent").alias("above"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("saved_tokens"),
        ),
        len(pieces),
    )
    digests = ends.select(F.col("conv_id").alias("ends"), "ends_sha256")
    return nodes.join(totals, ["conv_id", "depth"]).join(digests, "ends", "left").select(
        "conv_id",
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _name_pieces(turns: DataFrame) -> list[DataFrame]:
    """Names of the pieces of 1, 2, 4, ... turns of each conversation, until one piece holds all.

    Each table has ``conv_id``, ``piece`` (its number), ``name`` and the names of its two
    halves; equal names mean equal turns.
    """
    names = turns.select("conv_id", F.col("position").alias("piece"), F.col("digest").alias("name"))
    pieces = [names]
    longest = turns.agg(F.max("position")).first()[0] or 0
    for _ in range(longest.bit_length()):
        odd = F.col("piece") % 2 == 1
        halves = pieces[-1].groupBy("conv_id", F.shiftright("piece", 1).alias("piece")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("left"), F.max(F.when(odd, F.col("name"))).alias("right")
        )
        both = F.concat("left", F.coalesce("right", F.lit(b"")))
        pieces.append(saved(halves.withColumn("name", F.unhex(F.sha2(both, 256)))))
    return pieces


def _nodes(pieces: list[DataFrame], ends: DataFrame, root: int | None) -> DataFrame:
    """Every node but the root: ``depth``, ``conv_id``, ``parent``, ``n_convs`` and ``ends``.

    A row of ``parts`` is a distinct piece below a known node: the depth at which it
    starts, that node (``parent``), the smallest conversation that has it and their number.
    ``ends`` names the group of equal conversations that end with it, if any.
    """
    parts = ends.where("name is not null").select(
        F.lit(0).cast("long").alias("start"), F.lit(root).cast("long").alias("parent"), "conv_id", "n_convs", F.col("conv_id").alias("ends")
    )
    for level in range(len(pieces) - 1, 0, -1):
        at = pieces[level].select("conv_id", F.shiftleft("piece", level).alias("start"), "left", "right")
        cut = parts.join(at, ["conv_id", "start"])
        upper = saved(
            cut.groupBy("start", "parent", "left").agg(
                F.min("conv_id").alias("conv_id"),
                F.sum("n_convs").alias("n_convs"),
                F.max(F.when(F.col("right").isNull(), F.col("ends"))).alias("ends"),
            )
        )
        names = upper.select("start", "parent", "left", F.col("conv_id").alias("branch"))
        lower = saved(
            cut.where("right is not null")
            .join(names, ["start", "parent", "left"])
            .select((F.col("start") + (1 << (level - 1))).alias("start"), F.col("branch").alias("parent"), "conv_id", "n_convs", "ends")
        )
        parts = upper.select(lower.columns).union(lower)
    return parts.select((F.col("start") + 1).alias("depth"), "conv_id", "parent", "n_convs", "ends")


def _totals(nodes: DataFrame, rounds: int) -> DataFrame:
    """Add up ``n_leaves`` and ``saved_tokens`` over the subtree of each node.

    Before round k a node has the totals of the 2**k levels from itself down, and ``above``
    is its ancestor so many levels up, to which it passes them on.
    """
    nodes = saved(nodes)
    for k in range(rounds):
        step = 1 << k
        far = nodes.where(F.col("depth") >= step)
        grafts = far.groupBy((F.col("depth") - step).alias("depth"), F.col("above").alias("conv_id")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens")
        )
        higher = nodes.where(F.col("depth") >= step).select(
            (F.col("depth") + step).alias("depth"), F.col("conv_id").alias("above"), F.col("above").alias("next")
        )
        nodes = saved(
            nodes.join(higher, ["depth", "above"], "left")
            .join(grafts, ["depth", "conv_id"], "left")
            .select(
                "depth",
                "conv_id",
                F.col("next").alias("above"),
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens"),
            )
        )
    return nodes.drop("above")


def _end_digests(whole: DataFrame) -> DataFrame:
    """Each group of equal conversations: its ``name``, smallest ``conv_id``, ``n_convs`` and ``ends_sha256``."""
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    joined = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")))
    parts = whole.groupBy("name", piece.alias("part")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), joined.alias("ids")
    )
    parts = parts.repartition("name").sortWithinPartitions("name", "part")
    return parts.drop("part").mapInArrow(_hash_groups, "name binary, conv_id long, n_convs long, ends_sha256 string")


def _hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each group piece by piece; the pieces of a group follow one another."""
    schema = pa.schema([("name", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
    group = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if group and group["name"] == row["name"]:
                group["n_convs"] += row["n_convs"]
                group["hash"].update(b"," + row["ids"].encode())
                continue
            if group:
                done.append(group | {"ends_sha256": group["hash"].hexdigest()})
            group = row | {"hash": hashlib.sha256(row["ids"].encode())}
        yield pa.RecordBatch.from_pylist(done, schema)
    if group:
        yield pa.RecordBatch.from_pylist([group | {"ends_sha256": group["hash"].hexdigest()}], schema)
