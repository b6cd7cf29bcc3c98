"""The code paths meant for large inputs, forced on small rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F
from marketlane.operators.catalog import with_position
from marketlane.operators.joins import dense_index, sized_broadcast


def test_positions_with_a_hot_key(spark):
    rows = [(7, i) for i in range(3000)] + [(k, k) for k in range(6000)]
    df = spark.createDataFrame(rows, "key int, v int")
    out = with_position(df, "key", partitions=8).collect()
    assert sorted(r["pos"] for r in out) == list(range(1, len(rows) + 1))
    ordered = [r["key"] for r in sorted(out, key=lambda r: r["pos"])]
    assert ordered == sorted(ordered)


def test_large_dimension_numbering_is_dense_and_ordered(spark):
    dim = spark.range(0, 5000).select((F.col("id") * 3).alias("k"))
    small_path = {r["k"]: r["_idx"] for r in dense_index(dim, ["k"]).collect()}
    big_path = {r["k"]: r["_idx"] for r in dense_index(dim, ["k"], max_rows=10).collect()}
    assert small_path == big_path
    assert sorted(big_path.values()) == list(range(5000))


def test_broadcast_is_skipped_above_the_bound(spark):
    dim = spark.range(0, 100).withColumnRenamed("id", "k")
    hinted, n = sized_broadcast(dim, max_rows=10)
    assert n == 100
    facts = spark.range(0, 1000).select((F.col("id") % 100).alias("k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = facts.join(hinted, "k")
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_broadcast_respects_the_byte_bound(spark):
    wide = spark.range(0, 50).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 10_000).alias("blob"))
    _, n = sized_broadcast(wide, max_rows=1000, max_bytes=100_000)
    hinted, _ = sized_broadcast(wide, max_rows=1000, max_bytes=10_000_000)
    plain, _ = sized_broadcast(wide, max_rows=1000, max_bytes=100_000)
    assert n == 50
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plain._jdf.queryExecution().analyzed().toString().lower()


def test_salted_join_matches_the_plain_join(spark):
    from marketlane.operators.joins import salted_join

    # A third of the facts are identical copies of one hot key.
    rows = [(7, "copy")] * 3000 + [(k % 500, f"r{k}") for k in range(6000)] + [(None, "no key")]
    facts = spark.createDataFrame(rows, "k int, v string")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(0, 500, 2)], "k int, d string")
    for how in ("inner", "left"):
        plain = sorted(facts.join(dim, "k", how).collect(), key=str)
        salted = salted_join(facts, dim, "k", how, buckets=8, sample_fraction=0.2)
        assert sorted(salted.collect(), key=str) == plain
    spread = salted_join(facts, dim, "k", "inner", buckets=8, sample_fraction=0.2)
    assert "_salt" not in spread.columns


def test_enrich_without_broadcast_is_the_same(spark, small):
    from marketlane.operators import reviews as rv
    from marketlane.sources import text_files

    reviews = spark.read.parquet(f"{small}/reviews.parquet")
    products = text_files.feed_products(spark.read.parquet(f"{small}/product_feed.parquet"))
    a = sorted(rv.enrich_with_product(reviews, products).collect(), key=str)
    b = sorted(rv.enrich_with_product(reviews, products, broadcast_rows=0).collect(), key=str)
    assert a == b


def test_dimension_join_fallback_keeps_left_rows(spark, small):
    from marketlane.operators.joins import dimension_join

    headers = spark.read.parquet(f"{small}/pos_headers.parquet").select("invoice_key", "address_key")
    book = spark.read.parquet(f"{small}/delivery_addresses.parquet").select("address_key", "City")
    a = sorted(dimension_join(headers, book, "address_key", "left").collect(), key=str)
    b = sorted(dimension_join(headers, book, "address_key", "left", max_rows=0).collect(), key=str)
    assert a == b and len(a) == headers.count()
