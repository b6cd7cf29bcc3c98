"""The lasting index of text digests, load after load, and the job built on it."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import duck_for
from marketlane.llm import corpus_queries
from marketlane.llm.digest_index import DigestIndex, text_digests
from marketlane.session import run_dir


def _digests(spark, rows):
    docs = spark.createDataFrame([(*row, "theirs") for row in rows], "doc_id long, text string, digest string")
    return text_digests(docs)


def _marked(index, digests):
    return sorted(map(tuple, index.match(digests).drop("digest").collect()), key=str)


def test_later_loads_keep_earlier_rows_also_in_another_session(spark):
    path = run_dir(spark, "test_index")
    index = DigestIndex(spark, "first_opened", path, 4)
    first = _digests(spark, [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b " * 50_000), (None, "a"), (None, "c"), (2, "a")])
    index.add(first)
    expected = [(1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True)]
    expected += [(None, 2, 4, False), (None, None, 1, True)]
    assert _marked(index, first) == sorted(expected, key=str)

    again = DigestIndex(spark.newSession(), "opened_again", path, 4)
    second = _digests(spark, [(9, "a"), (8, "d"), (7, "d"), (6, "")])
    for _ in range(2):  # a load that is repeated adds nothing
        again.add(second)
        assert again.rows().count() == 5
    assert _marked(again, second) == [(6, 4, 1, False), (7, 8, 2, False), (8, 8, 2, True), (9, 2, 1, False)]


def test_the_index_is_read_bucket_by_bucket_without_a_shuffle(spark):
    index = DigestIndex(spark, "plan_of_index", run_dir(spark, "test_index"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    index.add(_digests(spark, [(1, "a")]))
    plan = index.rows().join(index.rows().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and "Exchange" not in plan


def test_an_empty_table_gives_no_rows(spark):
    index = DigestIndex(spark, "empty_index", run_dir(spark, "test_index"), 2)
    none = _digests(spark, [])
    index.add(none)
    assert index.match(none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_copies_equal_their_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    result = corpus_queries.exact_copies(spark, tables)
    assert result.dtypes == [("doc_id", "bigint"), ("keep_id", "bigint"), ("group_size", "bigint"), ("kept", "boolean"), ("text_sha256", "string")]
    expected = duck_for(tables).execute(corpus_queries.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert result.where(~F.col("kept")).count() > 0
