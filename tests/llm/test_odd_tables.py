"""Every corpus operator and pipeline stage on odd rows, clashing columns and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlane.llm.benchmark_overlap import find_benchmark_text
from marketlane.llm.byte_pairs import decode, encode
from marketlane.llm.corpus_queries import vocabulary
from marketlane.llm.html_text import render_pages
from marketlane.llm.languages import detect_language, fit_languages
from marketlane.llm.near_copies import near_copy_groups
from marketlane.llm.near_vectors import link_near_vectors
from marketlane.llm.quality import fit_quality, score_quality
from marketlane.llm.repeated_passages import remove_repeated_passages
from marketlane.llm.toxicity import fit_toxicity, score_toxicity

# Names that the operators return or use on the way.
CLASHING = [
    "n_words", "key", "check", "sketch", "member", "node", "component", "group_id", "kept", "hash", "label",
    "score", "hits", "items", "ids", "decoded", "word", "value", "part", "_ranks", "_known", "_pieces", "n_removed", "lang_pred",
]


def _documents(spark, empty):
    """Made-up texts for the test: plain, repeated, null, empty, without words, and very long."""
    plain = [(i, " ".join(f"word{(i * 7 + j * j) % 90}" for j in range(80)), "en" if i % 2 else "de") for i in range(20)]
    odd = [(3, plain[3][1], None), (30, None, "en"), (31, "", None), (32, " \t\n", "en"), (None, "no id", "en"), (None, None, None), (33, "é" * 100 + " end" * 30_000, "de")]
    docs = spark.createDataFrame([] if empty else plain + odd, "doc_id long, text string, lang string")
    return docs.withColumns({"source": F.lit("web"), "n_chars": F.length("text").cast("long")})


def _labels(spark, empty):
    rows = [(i, i % 2, i % 2) for i in range(20)] + [(3, 1, 1), (4, 1, 1), (None, 1, 0), (5, None, None), (99, 1, 1)]
    return spark.createDataFrame([] if empty else rows, "doc_id long, quality int, toxic int")


def _benchmark(spark, empty):
    rows = [(1, " ".join(f"word{(7 + j * j) % 90}" for j in range(12))), (2, None), (3, ""), (None, "word1 word2")]
    return spark.createDataFrame([] if empty else rows, "item_id long, text string")


@pytest.mark.parametrize("empty", [False, True])
def test_operators_accept_clashing_columns_and_odd_rows(spark, empty):
    docs = _documents(spark, empty).withColumns({name: F.lit("theirs") for name in CLASHING})
    labels = _labels(spark, empty)
    words = vocabulary()
    results = {
        "toxicity": score_toxicity(docs, fit_toxicity(docs, labels.withColumn("label", F.lit("theirs")))),
        "quality": score_quality(docs, fit_quality(docs, labels.withColumn("label", F.lit("theirs")))),
        "languages": detect_language(docs, fit_languages(docs)),
        "near copies": near_copy_groups(docs),
        "passages": remove_repeated_passages(docs),
        "benchmark": find_benchmark_text(docs, _benchmark(spark, empty).withColumn("hash", F.lit("theirs"))),
        "tokens": decode(encode(docs, words), words),
        "pages": render_pages(docs.withColumn("html", F.col("text"))),
        "vectors": link_near_vectors(
            docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).cast("array<float>").alias("embedding"), *CLASHING)
        ),
    }
    assert {name: len(rows.collect()) for name, rows in results.items()} == dict.fromkeys(results, 0 if empty else 27)


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_accept_odd_and_empty_tables(spark, tmp_path, empty):
    folder = str(tmp_path)
    for name, make in (("documents", _documents), ("labels", _labels), ("benchmark", _benchmark)):
        make(spark, empty).write.parquet(os.path.join(folder, f"{name}.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() <= docs.count(), name
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == (0 if empty else 27)
    assert all(row.round_trip for row in tokens)


@pytest.mark.parametrize("labels", ["doc_id < 0", "quality = 0"])
def test_all_documents_stay_without_quality_labels_to_learn_from(spark, tmp_path, labels):
    _labels(spark, False).where(labels).write.parquet(str(tmp_path / "labels.parquet"))
    docs = _documents(spark, False)
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == docs.count() == 27
