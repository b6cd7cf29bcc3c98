"""Jobs without SQL checked against each other and against exact byte round trips (smallest and odd tables)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlane.operators import payloads as pl
from marketlane.plans import review_jobs, topic_jobs
from marketlane.plans.common import registry


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


def _reviews(spark, small):
    return spark.read.parquet(f"{small}/reviews.parquet")


def test_raw_topic_reencodes_to_the_same_bytes(spark, folder):
    reg = registry(spark, folder)
    schema = reg.latest("shop-reviews-raw-value").schema_json
    raw = spark.read.parquet(f"{folder}/review_messages.parquet").where(F.col("topic") == "shop-reviews-raw")
    decoded = pl.avro_decode(raw.where(F.col("value").isNotNull()), schema, keep=["value"])
    again = pl.avro_encode(decoded.withColumnRenamed("value", "_old"), schema, keep=["_old"])
    assert again.where(F.col("value") != F.col("_old")).count() == 0
    assert again.count() == raw.where(F.col("value").isNotNull()).count()
    flat = topic_jobs.flatten_struct(spark, folder)
    assert flat.count() == raw.count()


def test_raw_round_trips_return_the_input(spark, folder):
    reviews = Counter(tuple(r) for r in _reviews(spark, folder).collect())
    for job in (topic_jobs.raw_topic_roundtrip, topic_jobs.raw_topic_registered):
        out = job(spark, folder).collect()
        assert all(r["key"] == str(r["customer_id"]) for r in out)
        assert Counter(tuple(r)[1:] for r in out) == reviews


def test_audit_and_quarantine_agree(spark, folder):
    audit = {(r["status"], r["schema_id"]): r["messages"] for r in topic_jobs.topic_schema_audit(spark, folder).collect()}
    framed = spark.read.parquet(f"{folder}/review_messages.parquet").where(F.col("topic") == "shop-reviews-framed")
    assert sum(audit.values()) == framed.count()
    good = topic_jobs.decode_with_quarantine(spark, folder).count()
    assert sum(v for (status, _), v in audit.items() if status == "ok") == good


def test_profit_from_topic_matches_profit_over_decoded_rows(spark, folder):
    decoded = topic_jobs.decode_with_quarantine(spark, folder)
    expected = {r[0]: r[1] for r in review_jobs.rv.profit_by_marketplace(decoded).collect()}
    got = {r[0]: r[1] for r in topic_jobs.profit_from_framed_topic(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in expected)


def test_published_profit_matches_the_batch_aggregate(spark, folder):
    expected = {r[0]: r[1] for r in review_jobs.profit_by_marketplace(spark, folder).collect()}
    rows = topic_jobs.profit_to_framed_topic(spark, folder).collect()
    assert {r["marketplace"]: r["profit"] for r in rows} == pytest.approx(expected)
    assert all(r["key"] is None and bytes(r["value"][:5]) == b"\x00\x00\x00\x00\x0f" for r in rows)


def test_previews_are_taken_from_the_input(spark, folder):
    reviews = Counter(tuple(r) for r in _reviews(spark, folder).collect())
    for job in (review_jobs.preview, review_jobs.inspect_reviews):
        shown = Counter(tuple(r) for r in job(spark, folder).collect())
        assert sum(shown.values()) == min(20, sum(reviews.values()))
        assert all(reviews[row] >= n for row, n in shown.items())
