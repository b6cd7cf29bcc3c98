"""Jobs over the review topics, and the product table, against plain Python over the same rows."""

import pytest

from marketlane.plans import catalog_jobs, review_topic_jobs as jobs, topic_jobs
from marketlane.plans.common import FRAMED_REVIEW_TOPIC, RAW_REVIEW_TOPIC, REVIEW_SUBJECT, registry, table
from marketlane.operators import payloads as pl


@pytest.fixture(params=["sf0.001", "odd"])
def tables(data_root, request):
    return f"{data_root}/{request.param}"


def _messages(spark, tables):
    return table(spark, tables, "review_messages").collect()


def test_compacted_topic_has_the_newest_value_of_each_key(spark, tables):
    newest = {}
    for m in _messages(spark, tables):
        if m.topic == RAW_REVIEW_TOPIC and m.key is not None:
            at = (m.partition, bytes(m.key))
            if at not in newest or newest[at].offset < m.offset:
                newest[at] = m
    expected = {(p, k.decode(), m.offset) for (p, k), m in newest.items() if m.value is not None}
    rows = jobs.compact_keyed_topic(spark, tables).collect()
    assert len(rows) == len(expected) and {(r.partition, r.key, r.offset) for r in rows} == expected
    assert len(rows[0]) == 19 and all(r.customer_id is not None for r in rows)


def test_recovered_messages_decode_to_the_same_reviews(spark, tables, tmp_path):
    rows = jobs.recover_quarantined_messages(spark, tables, str(tmp_path / "out"))
    reg = registry(spark, tables)
    again = pl.framed_decode(
        rows.select("partition", "offset", "value"), reg.schemas_by_id(), reg.latest(REVIEW_SUBJECT).schema_json,
        keep=["partition", "offset"], on_error="flag",
    )
    assert again.where("reject_reason is not null").count() == 0
    same = again.select("partition", "offset", *rows.columns[5:])
    assert same.exceptAll(rows.select(same.columns)).count() == 0
    left = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert left.join(rows, ["partition", "offset"]).count() == 0
    assert {r.reason for r in left.select("reason").distinct().collect()} <= set(jobs.REPAIRABLE)


def test_ingested_reviews_hold_each_message_once(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    rows = jobs.ingest_review_topics(spark, tables, out).collect()
    quarantine = {(m.topic, m.partition, m.offset) for m in spark.read.parquet(f"{out}/quarantine").collect()}
    first = {}
    messages = _messages(spark, tables)
    for m in messages:
        if (m.topic, m.partition, m.offset) not in quarantine:
            content = (m.topic, m.key and bytes(m.key), bytes(m.value))
            place = (m.timestamp, m.partition, m.offset)
            first[content] = min(first.get(content, place), place)
    assert sorted((r.topic, r.timestamp, r.partition, r.offset) for r in rows) == sorted((c[0], *p) for c, p in first.items())
    readable = sum(m.topic == FRAMED_REVIEW_TOPIC and (m.topic, m.partition, m.offset) not in quarantine for m in messages)
    assert readable == topic_jobs.decode_with_quarantine(spark, tables).count()
    assert jobs.ingest_review_topics(spark, tables, out).count() == len(rows)
    assert spark.read.parquet(f"{out}/quarantine").count() == len(quarantine)


def test_reviews_of_both_schema_versions_read_back(spark, tables):
    reviews = table(spark, tables, "reviews")
    rows = jobs.evolve_review_topic(spark, tables)
    assert rows.select(reviews.columns).exceptAll(reviews).count() == 0 and rows.count() == reviews.count()
    kinds = {(r.schema_version, r.review_source, r.newer) for r in rows.selectExpr("schema_version", "review_source", "review_date >= '2022-01-01' newer").distinct().collect()}
    assert kinds == {(1, None, False), (2, "web", True)}


def test_product_master_prefers_the_feed_and_fills_gaps(spark, tmp_path):
    # Made-up products for the test.
    catalog = [("1", " Tea ", "Drinks", "5", "n/a", "d"), ("1", "Ale", None, "4.5", "7", " "), ("2", "Rice", "", "x", "3", None), ("x", "No id", "", "1", "1", "")]
    frame = spark.createDataFrame(catalog, "index string, product string, category string, sale_price string, market_price string, description string")
    frame.selectExpr("*", "'s' sub_category", "'b' brand", "'t' type", "'3.5' rating").write.parquet(str(tmp_path / "catalog_raw.parquet"))
    feed = ['{"product_id": 1, "category": " Hot ", "market_price": 0, "rating": "4.5"}', '{"product_id": 3, "brand": ""}', '{"product_id": 4', "[1]", '{"product_id": "5"}']
    spark.createDataFrame([(x,) for x in feed], "line string").write.parquet(str(tmp_path / "product_feed.parquet"))
    got = {r.product_id: tuple(r)[1:] for r in catalog_jobs.build_product_master(spark, str(tmp_path)).collect()}
    assert got == {
        1: ("Ale", "Hot", "s", "b", 4.5, 0.0, "t", 4.5, "d"),
        2: ("Rice", None, "s", "b", None, 3.0, "t", 3.5, None),
        3: (None,) * 9,
    }
