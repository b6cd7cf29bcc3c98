"""Corpus operators applied to whole tables, one function per job.

Each takes ``(spark, tables_dir)``, a folder with the Parquet tables ``documents``,
``labels``, ``embeddings``, ``benchmark`` and ``pages``, and returns one row per
document, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.benchmark_overlap import find_benchmark_text
from marketlane.llm.byte_pairs import Vocabulary, decode, encode
from marketlane.llm.digest_index import DigestIndex, text_digests
from marketlane.llm.html_text import render_pages
from marketlane.llm.languages import detect_language, fit_languages
from marketlane.llm.near_copies import near_copy_groups
from marketlane.llm.near_vectors import link_near_vectors
from marketlane.llm.quality import fit_quality, score_quality
from marketlane.llm.repeated_passages import remove_repeated_passages
from marketlane.llm.toxicity import fit_toxicity, score_toxicity
from marketlane.session import read_table, run_dir

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Scores from which a text counts as good, or as toxic.
GOOD_QUALITY = 0.7
TOXIC = 0.5

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is in the part that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def vocabulary() -> Vocabulary:
    """The multilingual byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page, laid out as a reader sees it."""
    return render_pages(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a near-duplicate, their groups, and the one to keep of each."""
    return link_near_vectors(read_table(spark, tables_dir, "embeddings"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _held_out(5, 0)
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one already has in a run of 50 or more.

    The digest is that of the kept words joined by single spaces.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    joined = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(3, 1)
    model = fit_languages(docs.where(~held_out))
    return detect_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = vocabulary()
    return decode(encode(docs, words), words).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much wording of benchmark items each document holds, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    return found.withColumn("n_hit", n_hit).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _held_out(4, 2)
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the one with the same text and the largest id, which stays.

    The documents are added to a new index of digests in two loads, the larger ids first.
    """
    digests = text_digests(read_table(spark, tables_dir, "documents"))
    path = run_dir(spark, "digest_index")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    index = DigestIndex(spark, table, path, int(spark.conf.get("spark.sql.shuffle.partitions")))
    newer = F.coalesce(F.col("doc_id") > F.lit(digests.agg(F.avg("doc_id")).first()[0]), F.lit(False))
    index.add(digests.where(newer))
    index.add(digests.where(~newer))
    return index.match(digests).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
