"""The jobs over whole tables, against plain Python on the smallest tables."""

import hashlib
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlane.llm import corpus_queries


@pytest.fixture(scope="module")
def docs(small):
    table = pq.read_table(os.path.join(small, "documents.parquet"), columns=["doc_id", "text"])
    return dict(zip(table["doc_id"].to_pylist(), (text or "" for text in table["text"].to_pylist()), strict=True))


def _sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.mark.parametrize(
    ("job", "parts", "part", "limit"),
    [(corpus_queries.toxic_documents, 5, 0, 0.5), (corpus_queries.document_quality, 4, 2, 0.7), (corpus_queries.document_languages, 3, 1, None)],
)
def test_classifiers_score_every_document(spark, small, docs, job, parts, part, limit):
    result = job(spark, small)
    last = [("score", "double"), ("predicted", "int")] if limit else [("lang_pred", "string"), ("score", "double")]
    assert result.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), *last]
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part)
        assert 0 <= r.score <= 1
        assert limit is None or r.predicted == (r.score >= limit)


def test_passages_and_benchmark_text(spark, small, docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text) for i, text in docs.items()}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][p : p + 50]), i)
    expected = set()
    for i, w in words.items():
        gone = {k for p in range(len(w) - 49) if first[tuple(w[p : p + 50])] < i for k in range(p, p + 50)}
        expected.add((i, len(w), len(gone), _sha(" ".join(x for k, x in enumerate(w) if k not in gone))))
    assert set(map(tuple, corpus_queries.repeated_passages(spark, small).collect())) == expected

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item in pq.read_table(os.path.join(small, "benchmark.parquet")).to_pylist():
        w = split(item["text"])
        for p in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[p : p + 10]), set()).add(str(item["item_id"]))
    expected = set()
    for i, text in docs.items():
        w, hit, items = split(text), set(), set()
        for size in {len(key) for key in windows}:
            for p in range(len(w) - size + 1):
                if found := windows.get(tuple(w[p : p + size])):
                    hit.update(range(p, p + size))
                    items |= found
        expected.add((i, len(w), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit)))
    assert set(map(tuple, corpus_queries.benchmark_overlap(spark, small).collect())) == expected


def test_token_digests(spark, small, docs):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=corpus_queries.vocabulary().tokens, special_tokens={})
    ids = {i: library.encode_ordinary(text) for i, text in docs.items()}
    expected = {(i, len(ids[i]), _sha(",".join(map(str, ids[i]))), _sha(text)) for i, text in docs.items()}
    assert set(map(tuple, corpus_queries.token_ids(spark, small).collect())) == expected


def test_groups_pages_and_vectors_have_a_row_each(spark, small, docs):
    copies = corpus_queries.near_copies(spark, small).collect()
    assert sorted(r.doc_id for r in copies) == sorted(docs)
    assert all(r.kept == (r.group_id == r.doc_id) for r in copies)
    vectors = corpus_queries.near_vectors(spark, small)
    assert vectors.dtypes == [("vec_id", "bigint"), ("n_links", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    assert vectors.count() == pq.read_metadata(os.path.join(small, "embeddings.parquet")).num_rows
    assert vectors.where("kept <> (vec_id = component_id) or (n_links = 0 and not kept)").count() == 0
    pages = corpus_queries.page_text(spark, small)
    assert pages.count() == pq.read_metadata(os.path.join(small, "pages.parquet")).num_rows
    assert pages.where("text is null").count() == 0


def test_stages_keep_columns_named_like_results(spark, small):
    """Documents may have columns of their own that are named like what an operator adds."""
    names = ["score", "n_words", "n_removed", "hits", "items", "kept", "group_id"]
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        assert kept.count() > 0
        assert kept.where(" or ".join(f"{name} is distinct from concat('{name}', doc_id)" for name in names)).count() == 0
