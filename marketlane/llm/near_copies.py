"""Near-copies of whole documents, by order-preserving min-hash and alignment.

A sketch keeps the smallest few of a document's word k-mers, in text order, so two
documents share one when they agree in wording and in its order: that is, when
few edits lead from one to the other.  A document is first compared with the first and the
last one that have the same sketch, which puts most copies into their groups.  Then all pairs
that share a sketch and are still in different groups are compared, each once, where the texts of
the sketch meet; only links leave that place.  Texts whose wording is mostly their own stay out
of this.  An alignment of the words decides, but for pairs
that have too few words, or pairs of neighbouring words, in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm import words as W
from marketlane.llm.components import connected_components
from marketlane.llm.storage import saved
from marketlane.session import ship_package

# Words of a k-mer, k-mers of a sketch, and sketches of a document.  Where a fifth of the words is
# edited, half of the k-mers of three words are still whole, but only a third of those of five.
KMER_WORDS = 3
SKETCH_KMERS = 2
SKETCHES = 32
# Orders in which sketches sort their texts to find the ends that all others are compared with.
ORDERS = 4
# Numbers that stand for words and for pairs of neighbouring words.
MARKS = 1 << 12
# Texts of a sketch, about, that are compared with each other in one piece.
BLOCK_TEXTS = 1_000
# Pairs compared at once.
ALIGNED_PAIRS = 2_000
# Pairs, or texts to compare with each other, about, of one task.  Spark would size tasks by
# bytes, which say little here.
TASK_PAIRS = 5_000
TASK_TEXTS = 1_000


def near_copy_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group documents that are equal or nearly so.

    ``docs`` has ``doc_id`` (long) and ``text``.  Two documents link when at most
    ``1 - similarity`` of the longer one's words must be inserted, deleted or
    replaced to turn one into the other; words are runs of ASCII letters and digits
    and non-ASCII characters, A-Z read as a-z.  Groups are the connected sets.

    Returns one row per row of ``docs``: ``doc_id``, ``group_id`` (smallest id of
    the group, the document's own if it links to none) and ``kept`` (true for that
    smallest one).  A null or empty text, or one without a word, links with nothing;
    a null id gets a null group and is kept.  Rows that repeat an id share its group.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    sketched = saved(_sketch(known))
    # Equal word sequences are one text from here on, however many copies it has.
    texts = saved(
        sketched.groupBy("key", "check").agg(F.min(F.struct("doc_id", "n_words", "sketches")).alias("t")).select("key", "check", "t.*")
    )
    shared = saved(_shared_sketches(texts))
    wanted = W.bit_table(saved(shared.select(F.xxhash64("member").alias("hash")).distinct()))
    coded = saved(_word_codes(known, wanted))
    groups = saved(connected_components(_linked(coded, saved(_pairs_with_ends(shared, similarity)), similarity)))
    links = saved(_links_apart(shared, texts, coded, groups, similarity))
    groups = connected_components(links.union(groups.select("node", "component")))

    copies = sketched.select("doc_id", "key", "check").join(
        texts.select("key", "check", F.col("doc_id").alias("node")), ["key", "check"]
    )
    by_id = (
        copies.join(groups, "node", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("component", "node")).alias("group_id"))
    )
    return docs.select("doc_id").join(by_id, "doc_id", "left").select(
        "doc_id",
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce(F.col("group_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _sketch(docs: DataFrame) -> DataFrame:
    """Length, hashes of the whole word sequence, and sketches of each text with words."""
    seeds = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                split = W.split_words(part.column("text"), W.ASCII_NON_WORD, fold_case=True)
                sizes = np.diff(split.rows)
                some = np.flatnonzero(sizes)
                low, high = split.rows[some], split.rows[some + 1]
                sketches = [
                    _order_min_hash(split.hashes[a:b], seeds) for a, b in zip(low.tolist(), high.tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(some)),
                        pa.array(sizes[some].astype(np.int32)),
                        pa.array(W.range_hashes(split.hashes, low, high).view(np.int64)),
                        pa.array(W.range_hashes(W.mix(split.hashes), low, high).view(np.int64)),
                        pa.array(sketches, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_words", "key", "check", "sketches"],
                )

    return docs.mapInArrow(run, "doc_id long, n_words int, key long, check long, sketches array<long>")


def _marks(codes: list[np.ndarray]) -> np.ndarray:
    """For each text which of the numbers below ``MARKS`` stand for neighbouring words, as 0 and 1."""
    found = np.zeros((len(codes), MARKS), dtype=np.float32)
    for row, words in zip(found, codes, strict=True):
        row[_neighbours(words) % MARKS] = 1
    return found


def _neighbours(codes: np.ndarray) -> np.ndarray:
    """A number for each two neighbouring words, given as 32-bit numbers."""
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(16)


def _order_min_hash(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each seed one hash of the smallest k-mers in the order of the text.

    The hashes of neighbouring sketches taken together follow.  Texts that merely share
    a passage seldom agree in two sketches, so near-copies are alone with each other there.
    """
    kmers = W.run_hashes(hashes, min(KMER_WORDS, len(hashes)))
    # The n-th occurrence of a k-mer counts as a k-mer of its own.
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    nth = np.arange(len(ranked)) - np.maximum.accumulate(np.where(first, np.arange(len(ranked)), 0))
    labelled = np.empty_like(kmers)
    labelled[order] = W.mix(ranked + nth.astype(np.uint64))
    values = labelled[None, :] * seeds[:, None]
    if len(kmers) > SKETCH_KMERS:
        at = np.sort(np.argpartition(values, SKETCH_KMERS, axis=1)[:, :SKETCH_KMERS], axis=1)
    else:
        at = np.broadcast_to(np.arange(len(kmers)), values.shape)
    total = seeds.copy()
    for column in at.T:
        total = W.mix(total ^ kmers[column])
    return np.r_[total, W.mix(total[:-1] * np.uint64(3) + total[1:])].view(np.int64)


def _near_in_length(similarity: float) -> F.Column:
    return F.least("a_words", "b_words") >= similarity * F.greatest("a_words", "b_words")


def _shared_sketches(texts: DataFrame) -> DataFrame:
    """Each text and sketch that another text has too, with the first and the last text there.

    A sketch orders its texts by their ids with some bits flipped.  Which bits depends on
    the sketch, so texts that meet in many sketches are compared with different ends there.
    """
    members = texts.select(F.col("doc_id").alias("member"), "n_words", F.explode("sketches").alias("sketch")).distinct()
    flipped = F.xxhash64(F.pmod("sketch", F.lit(ORDERS)))
    member = F.struct(F.col("member").bitwiseXOR(flipped).alias("place"), "n_words")
    ends = (
        members.groupBy("sketch")
        .agg(F.min(member).alias("first"), F.max(member).alias("last"))
        .where("first.place < last.place")
    )
    return members.join(saved(ends), "sketch").withColumn("flipped", flipped)


def _pairs_with_ends(shared: DataFrame, similarity: float) -> DataFrame:
    """Each text paired with the first and the last one of every sketch it has."""
    pairs = shared.select(
        F.col("member").alias("b"), F.col("n_words").alias("b_words"), "flipped", F.explode(F.array("first", "last")).alias("end")
    )
    return (
        pairs.select("b", "b_words", F.col("end.place").bitwiseXOR(F.col("flipped")).alias("a"), F.col("end.n_words").alias("a_words"))
        .where((F.col("a") != F.col("b")) & _near_in_length(similarity))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _links_apart(shared: DataFrame, texts: DataFrame, coded: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All links between texts that share a sketch but no group.

    Texts with too much wording of their own for such a link leave first.  What is left of a
    frequent sketch is cut into blocks, and each two blocks are compared in a place of their own,
    so no task holds them all.
    """
    component = F.coalesce("component", "member").alias("component")
    placed = saved(shared.join(groups.withColumnRenamed("node", "member"), "member", "left").select("sketch", "member", component))
    apart = saved(placed.join(_largest_groups(placed).select("sketch"), "sketch"))
    # Half of each sketch is enough to tell in which place a pair is compared.
    short = F.transform("sketches", lambda sketch: F.shiftright(sketch, 32).cast("int")).alias("sketches")
    whole = (
        apart.select("member", "component").distinct()
        .join(coded.withColumnRenamed("id", "member"), "member")
        .join(texts.select(F.col("doc_id").alias("member"), short), "member")
    )
    whole = saved(_with_shared_wording(saved(whole), similarity))
    cells = saved(_cells(apart.join(whole.select("member"), "member", "left_semi")))
    whole = cells.join(whole, "member")
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism, cells.count() // TASK_TEXTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches, "cell"):
            members = cell.column("member").to_numpy()
            codes = [np.frombuffer(x, np.uint32) for x in cell.column("codes").to_pylist()]
            for a, b in _pairs_of_cell(cell, codes, similarity):
                near = near_in_edits([codes[i] for i in a], [codes[i] for i in b], similarity)
                yield pa.RecordBatch.from_arrays([pa.array(members[a[near]]), pa.array(members[b[near]])], names=["a", "b"])

    return whole.repartition(tasks, "cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def _largest_groups(placed: DataFrame) -> DataFrame:
    """The sketches with texts of several groups: the largest group there, its texts and all others."""
    return (
        placed.groupBy("sketch", "component").agg(F.count("*").alias("texts"))
        .groupBy("sketch").agg(F.max(F.struct("texts", "component")).alias("largest"), F.sum("texts").alias("texts"))
        .select("sketch", F.col("largest.component").alias("largest"), F.col("largest.texts").alias("inside"), (F.col("texts") - F.col("largest.texts")).alias("outside"))
        .where("outside > 0")
    )


def _cells(placed: DataFrame) -> DataFrame:
    """The places where the texts of each sketch are compared, with a row for each text there.

    The largest group of a frequent sketch has blocks of its own, which only meet those of the
    other texts: its texts are linked already.
    """
    one = F.col("inside") + F.col("outside") <= BLOCK_TEXTS
    rest = F.when(one, 1).otherwise(F.ceil(F.col("outside") / BLOCK_TEXTS))
    most = F.when(one, 0).otherwise(F.ceil(F.col("inside") / BLOCK_TEXTS))
    linked = ~one & (F.col("component") == F.col("largest"))
    number = F.xxhash64("member")
    block = F.when(linked, rest + F.pmod(number, most)).otherwise(F.pmod(number, rest))
    others = F.sequence(F.lit(0).cast("long"), F.when(linked, rest).otherwise(rest + most) - 1)
    return (
        placed.join(_largest_groups(placed), "sketch")
        .select("sketch", "member", block.alias("block"), "component", F.explode(others).alias("other"))
        .withColumn("cell", F.xxhash64("sketch", F.least("block", "other"), F.greatest("block", "other")))
        .select("cell", F.shiftright("sketch", 32).cast("int").alias("sketch"), "member", "block")
    )


def _with_shared_wording(texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the saved texts that may link with a text of another group.

    An edit takes at most two pairs of neighbouring words away, so a text links only if
    most of its pairs are in other groups too.
    """

    def pairs(codes: pa.Array) -> list[np.ndarray]:
        words = [np.frombuffer(x, np.uint32).astype(np.uint64) for x in codes.to_pylist()]
        return [W.mix(x[:-1] << np.uint64(32) | x[1:]) for x in words]

    def all_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for component, found in zip(batch.column("component"), pairs(batch.column("codes")), strict=True):
                found = np.unique(found).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.repeat(component, len(found))], names=["hash", "component"])

    several = (
        texts.select("component", "codes").mapInArrow(all_pairs, "hash long, component long")
        .groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("hash")
    )
    known = texts.sparkSession.sparkContext.broadcast(W.bit_table(saved(several)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pairs(batch.column("codes"))
            enough = [W.in_bit_table(known.value, x).sum() >= (2 * similarity - 1) * (len(x) + 1) - 1 - 1e-6 for x in found]
            yield batch.filter(pa.array(enough, pa.bool_()))

    return texts.mapInArrow(run, texts.schema)


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of a column by which they are sorted."""
    begun: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        starts = np.flatnonzero(values[1:] != values[:-1]) + 1
        if begun and len(values) and begun[-1].column(column)[0].as_py() != values[0]:
            starts = np.r_[0, starts]
        at = 0
        for start in starts.tolist():
            yield pa.Table.from_batches([*begun, batch.slice(at, start - at)])
            begun, at = [], start
        if at < len(values):
            begun.append(batch.slice(at))
    if begun:
        yield pa.Table.from_batches(begun)


def _pairs_of_cell(cell: pa.Table, codes: list[np.ndarray], similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of texts in different groups to compare in a cell, in pieces, as row numbers.

    Left out are those that have too little in common for a link: an edit changes at most one
    word, and takes at most two pairs of neighbouring words away and adds at most two.  A pair that shares several sketches is
    compared for one of them only, which its ids choose, so that the work is spread.
    """
    members, groups, blocks = (cell.column(c).to_numpy() for c in ("member", "component", "block"))
    sizes = np.array([len(x) for x in codes])
    marks = _marks(codes)
    found = marks.sum(axis=1)
    most = np.floor((1 - similarity) * np.maximum(sizes[:, None], sizes) + 1e-9)
    near = np.maximum(found[:, None], found) - marks @ marks.T <= 2 * most
    near &= np.abs(sizes[:, None] - sizes) <= most
    near &= groups[:, None] != groups
    if blocks.min() < blocks.max():
        near &= blocks[:, None] != blocks
    first, second = np.nonzero(np.triu(near))
    if not len(first):
        return
    counts = np.array([np.bincount(x % MARKS, minlength=MARKS) for x in codes], dtype=np.int32)
    sketches = np.array(cell.column("sketches").to_pylist(), dtype=np.int32)
    places = np.arange(sketches.shape[1])
    sketch = cell.column("sketch")[0].as_py()
    for at in range(0, len(first), ALIGNED_PAIRS):
        a, b = first[at : at + ALIGNED_PAIRS], second[at : at + ALIGNED_PAIRS]
        turn = (places - (members[a] ^ members[b])[:, None]) % len(places)
        chosen = np.where(sketches[a] == sketches[b], turn, len(places)).argmin(axis=1)
        here = sketches[a, chosen] == sketch
        a, b = a[here], b[here]
        common = np.minimum(counts[a], counts[b]).sum(axis=1)
        near = np.maximum(sizes[a], sizes[b]) - common <= most[a, b]
        yield a[near], b[near]


def _linked(coded: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of the saved pairs whose words align well enough."""
    both = pairs.join(coded.toDF("b", "b_codes"), "b").join(coded.toDF("a", "a_codes"), "a")
    both = both.repartition(max(coded.sparkSession.sparkContext.defaultParallelism, pairs.count() // TASK_PAIRS), "a", "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ALIGNED_PAIRS):
                part = batch.slice(at, ALIGNED_PAIRS)
                a, b = ([np.frombuffer(x.as_py(), np.uint32) for x in part.column(c)] for c in ("a_codes", "b_codes"))
                yield part.select(["a", "b"]).filter(pa.array(near_in_edits(a, b, similarity)))

    return saved(both.mapInArrow(run, "a long, b long"))


def _word_codes(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The words of the wanted documents as 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            batch = batch.filter(pa.array(W.in_bit_table(shared.value, hashes)))
            for part in W.slices(batch):
                split = W.split_words(part.column("text"), W.ASCII_NON_WORD, fold_case=True)
                codes = (split.hashes >> np.uint64(32)).astype(np.uint32)
                rows = [codes[a:b].tobytes() for a, b in zip(split.rows[:-1].tolist(), split.rows[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary())], names=["id", "codes"])

    coded = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")).mapInArrow(run, "id long, codes binary")
    return coded.groupBy("id").agg(F.min("codes").alias("codes"))


def near_in_edits(a: list[np.ndarray], b: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each pair of word sequences whether few enough edits lead from one to the other."""
    near = np.zeros(len(a), dtype=bool)
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        most = int((1 - similarity) * max(len(x), len(y)) + 1e-9)
        near[i] = _may_be_near(x, y, most) and _edits(x.tolist(), y.tolist()) <= most
    return near


def _may_be_near(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """False only if more than ``most`` edits lead from one word sequence to the other.

    Each edit changes at most one word, and two pairs of neighbouring words.
    """
    longest = max(len(a), len(b))
    return longest - _common(a, b) <= most and longest - 1 - _common(_neighbours(a), _neighbours(b)) <= 2 * most


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """At least as many as the codes that two sequences share, counted with repeats."""
    return int(np.minimum(np.bincount(a % MARKS, minlength=MARKS), np.bincount(b % MARKS, minlength=MARKS)).sum())


def _edits(a: list[int], b: list[int]) -> int:
    """Fewest words to insert, delete or replace to turn one sequence into the other.

    Distances between beginnings of both differ by at most one from one word to the next, so
    two bits for each word of ``a`` hold them all: where they go up, and where down.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    up, down = full, 0
    for word in b:
        same = places.get(word, 0)
        level = same | down
        kept = ((same & up) + up ^ up | same) & full
        more = (down | full ^ (kept | up)) << 1 | 1
        up, down = ((up & kept) << 1 | full & ~(level | more)) & full, more & level
    return len(b) + up.bit_count() - down.bit_count()
