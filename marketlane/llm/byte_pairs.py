"""Byte-pair encoding and decoding with DataFrame functions only.

A word's bytes are merged in the order of their ranks by a fold over the word.  The
folds run once for each of the common words and, inside the documents, for the rare
ones.  Ranks and encoded common words reach the expressions as constant tables.
"""

from __future__ import annotations

import base64

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.storage import saved

# White space as Unicode has it; Java's \s knows only the ASCII part.
_SPACE = r"\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# Documents searched for common words, and common words whose ids are kept ready.
# Both only save time: every other word is encoded where it stands.
SEARCHED_DOCS = 60_000
COMMON_WORDS = 300_000
# Constant maps are cut into this many parts, since a lookup reads a map from its start.
_PARTS = 1 << 17
# Stands for a pair that is no token, above all ranks.
_NO_RANK = (1 << 31) - 1
# Bytes of a long word that are folded at once, and from one such window to the next.  The
# distance has many divisors, so that windows over a repeated character meet at its tokens.
_WINDOW, _STRIDE = 1440, 960


class Vocabulary:
    """The ranks of a byte-pair vocabulary, as a file of base64 tokens and ranks lists them."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def ranks(self, spark: SparkSession) -> Column:
        """Constant map from token to rank."""
        return _constant_map(
            spark.createDataFrame(pa.table({"key": pa.array(list(self.tokens), pa.binary()), "value": pa.array(list(self.tokens.values()), pa.int32())}))
        )

    def pieces(self, spark: SparkSession) -> Column:
        """Constant array of the tokens by rank, as hexadecimal text."""
        by_rank = [""] * (max(self.tokens.values()) + 1)
        for token, rank in self.tokens.items():
            by_rank[rank] = token.hex()
        return spark.createDataFrame(pa.table({"pieces": pa.array([by_rank], pa.list_(pa.string()))})).scalar()


def _constant_map(entries: DataFrame) -> Column:
    """A map from ``key`` to ``value`` that Spark works out once and every row can read.

    The keys are distinct and bounded in number.  The map comes as an array of parts.
    """
    given = entries.select(_part("key").alias("part"), F.struct("key", "value").alias("entry"))
    empty = entries.sparkSession.range(_PARTS).select(F.col("id").alias("part"), F.lit(None).alias("entry"))
    parts = given.union(empty).groupBy("part").agg(F.collect_list("entry").alias("entries"))
    ordered = F.array_sort(F.collect_list(F.struct("part", "entries")))
    return parts.agg(ordered.alias("parts")).select(
        F.transform("parts", lambda part: F.map_from_entries(part["entries"]))
    ).scalar()


def _part(key: Column | str) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(_PARTS - 1))


def _look_up(table: Column, key: Column) -> Column:
    """The value of a key in a constant map, or null."""
    return F.element_at(F.get(table, _part(key).cast("int")), key)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _mark(rank: Column, start: Column) -> Column:
    """A rank and a position in one number that sorts by rank, then by position."""
    return F.shiftleft(F.coalesce(rank, F.lit(_NO_RANK)).cast("long"), 31).bitwiseOR(start.cast("long"))


def _low(number: Column) -> Column:
    """The lower of the two values that a long holds."""
    return number.bitwiseAND(F.lit(_NO_RANK)).cast("int")


def _piece_rank(word: Column, start: Column, end: Column, ranks: Column) -> Column:
    """Rank of the bytes from ``start`` up to ``end``, null if they are no token or an end is null."""
    return _look_up(ranks, F.substring(word, start, end - start))


def _fold(word: Column, ranks: Column) -> Column:
    """Start and end, in one long, of each token of a word, given as binary.

    The folded array has one mark for each piece: where it starts, and the rank that it
    has together with the next piece.  Its last mark is the end of the word.  So the
    smallest mark is the leftmost of the pairs to merge first.
    """
    size = F.octet_length(word)
    bytes_ = F.transform(
        F.sequence(F.lit(1), size + 1),
        lambda i: _mark(F.when(i < size, _look_up(ranks, F.substring(word, i, F.lit(2)))), i),
    )

    def merge(marks: Column, at: Column) -> Column:
        # Only the merged piece and the one before it have a new partner.
        return F.transform(
            F.filter(marks, lambda _, i: i != at),
            lambda mark, i: F.when(
                (i == at - 1) | (i == at - 2),
                _mark(_piece_rank(word, _low(mark), _low(F.get(marks, i + 3)), ranks), _low(mark)),
            ).otherwise(mark),
        )

    def step(marks: Column, _: Column) -> Column:
        return _let(
            F.array_min(marks),
            lambda first: F.when(first >= F.lit(_NO_RANK << 31), marks).otherwise(
                _let(F.array_position(marks, first).cast("int"), lambda at: merge(marks, at))
            ),
        )

    return _let(
        F.aggregate(F.sequence(F.lit(1), size), bytes_, step),
        lambda marks: F.transform(
            F.slice(marks, F.lit(1), F.size(marks) - 1), lambda mark, i: _mark(_low(mark), _low(F.get(marks, i + 1)))
        ),
    )


def _fold_long(word: Column, ranks: Column) -> Column:
    """As ``_fold``, for words longer than a window.

    Overlapping windows are folded on their own and joined at a token that both have.
    Then each two neighbours are neighbours in a fold too, which makes the whole the
    same as one fold.  Where two windows share no token, the whole word is folded.
    """
    last = F.floor((F.octet_length(word) - 1 - (_WINDOW - _STRIDE)) / F.lit(_STRIDE)).cast("int")
    shift = F.lit(_STRIDE * ((1 << 31) + 1)).cast("long")
    windows = F.transform(
        F.sequence(F.lit(0), last),
        lambda k: F.transform(
            _fold(F.substring(word, k * _STRIDE + 1, F.lit(_WINDOW)), ranks), lambda token: token + shift * k
        ),
    )

    def join(windows: Column) -> Column:
        joints = F.transform(
            F.sequence(F.lit(1), last), lambda k: F.array_min(F.array_intersect(F.get(windows, k - 1), F.get(windows, k)))
        )
        return _let(
            joints,
            lambda joints: F.when(F.exists(joints, lambda joint: joint.isNull()), _fold(word, ranks)).otherwise(
                F.flatten(
                    F.transform(
                        windows,
                        lambda tokens, k: F.filter(
                            tokens,
                            lambda token: F.coalesce(token >= F.get(joints, k - 1), F.lit(True))
                            & F.coalesce(token < F.get(joints, k), F.lit(True)),
                        ),
                    )
                )
            ),
        )

    return _let(windows, join)


def _encode_word(word: Column, ranks: Column) -> Column:
    """Token ids of one word, given as binary."""
    tokens = F.when(F.octet_length(word) <= _WINDOW, _fold(word, ranks)).otherwise(_fold_long(word, ranks))
    return F.transform(tokens, lambda token: _piece_rank(word, F.shiftright(token, 31).cast("int"), _low(token), ranks))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` (array of int), the token ids of the whole ``text``, to all rows.

    The text is split by ``SPLIT_PATTERN`` and each match encoded on its own, without
    special tokens.  Null text is encoded as empty.  An existing column ``ids`` is
    replaced.  The time for a word grows with its length, but for rare words without a
    token that two overlapping windows agree on: there it grows with the square.
    """
    spark = docs.sparkSession
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))
    share = min(1.0, SEARCHED_DOCS / max(1, docs.count()))
    common = (
        docs.sample(fraction=share, seed=1)
        .select(F.explode(words).alias("word"))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(COMMON_WORDS)
    )
    ready = (
        saved(common.select("word"))
        .repartition(spark.sparkContext.defaultParallelism)
        .withColumn("_ranks", vocabulary.ranks(spark))
        .select(
            F.col("word").alias("key"),
            _let(F.col("_ranks"), lambda ranks: _encode_word(F.col("word").cast("binary"), ranks)).alias("value"),
        )
    )
    known = _constant_map(saved(ready))

    def whole(ranks: Column, known: Column) -> Column:
        return F.flatten(
            F.transform(words, lambda word: F.coalesce(_look_up(known, word), _encode_word(word.cast("binary"), ranks)))
        )

    ids = _let(F.col("_ranks"), lambda ranks: _let(F.col("_known"), lambda known: whole(ranks, known)))
    # The constants are named once each, so that Spark reads them in place and no row carries them.
    return (
        docs.withColumns({"_ranks": vocabulary.ranks(spark), "_known": known})
        .withColumn("ids", ids)
        .drop("_ranks", "_known")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded`` (binary), the joined bytes of the tokens in ``ids``, to all rows."""
    text = _let(
        F.col("_pieces"),
        lambda pieces: F.array_join(F.transform("ids", lambda i: F.element_at(pieces, i + 1)), ""),
    )
    return (
        encoded.withColumn("_pieces", vocabulary.pieces(encoded.sparkSession))
        .withColumn("decoded", F.unhex(text))
        .drop("_pieces")
    )
