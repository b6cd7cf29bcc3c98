"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``: the rows that the stage before it kept, with the
columns of the table ``documents``, and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.benchmark_overlap import find_benchmark_text
from marketlane.llm.byte_pairs import decode, encode
from marketlane.llm.corpus_queries import GOOD_QUALITY, vocabulary
from marketlane.llm.near_copies import near_copy_groups
from marketlane.llm.quality import fit_quality, score_quality
from marketlane.llm.repeated_passages import remove_repeated_passages
from marketlane.llm.storage import saved
from marketlane.session import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all other columns in one, so that no result replaces one of them."""
    return docs.select("doc_id", "text", F.struct(*(name for name in docs.columns if name not in ("doc_id", "text"))).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Packed rows with the columns of ``docs`` again."""
    return packed.select("doc_id", "text", "others.*").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null and empty texts are scored too.

    All documents stay if there are no labels of both good and bad ones to learn from.
    """
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    if not len(model.feature):
        return docs
    return _unpacked(score_quality(_packed(docs), model).where(F.col("score") >= GOOD_QUALITY), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; rows with a null id all stay."""
    kept = near_copy_groups(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(
        docs.where("doc_id is null")
    )


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go.

    Null and empty texts stay as they are.
    """
    left = _unpacked(remove_repeated_passages(_packed(docs)).where("n_removed < n_words or n_words = 0"), docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item; null and empty texts hold none."""
    found = find_benchmark_text(_packed(docs), read_table(spark, sf_dir, "benchmark"))
    return _unpacked(found.where(F.size("hits") == 0), docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again; null text has no tokens."""
    words = vocabulary()
    text = F.coalesce("text", F.lit("")).cast("binary")
    return decode(encode(docs, words), words).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == text).alias("round_trip")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_text", drop_benchmark_text),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is saved before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
