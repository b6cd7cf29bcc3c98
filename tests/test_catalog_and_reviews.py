"""Edge cases of catalog cleaning and review aggregates, on rows built here."""

import pytest
from pyspark.sql import functions as F

from marketlane.functions.columns import is_calendar_date, lenient_double, lenient_int
from marketlane.operators import catalog as cat
from marketlane.operators import reviews as rv
from marketlane.plans import catalog_jobs
from marketlane.sources import text_files

RAW_DDL = (
    "index string, product string, category string, sub_category string, brand string, "
    "sale_price string, market_price string, type string, rating string, description string"
)


def test_lenient_casts(spark):
    df = spark.createDataFrame(
        [("12", "1.5"), (" 12 ", " 2 "), ("12.7", "n/a"), ("x", "NA"), ("", ""), ("99999999999", "1e3"), ("-3", "-.5"), (None, None)],
        "a string, b string",
    )
    got = [(r[0], r[1]) for r in df.select(lenient_int("a"), lenient_double("b")).collect()]
    assert got == [(12, 1.5), (12, 2.0), (12, None), (None, None), (None, None), (None, 1000.0), (-3, -0.5), (None, None)]


def test_filter_range_bounds_and_moduli(spark):
    df = spark.createDataFrame([(9999,), (10000,), (20042,), (20043,), (None,)], "product_id int")
    assert [r[0] for r in cat.filter_range(df, 10000, 20042).collect()] == [10000, 20042]
    t = spark.createDataFrame([(i, "t") for i in range(1, 15)], "product_id int, product_title string")
    assert cat.mask_by_modulus(t, {"product_title": 0}).where("product_title IS NULL").count() == 0
    assert cat.mask_by_modulus(t, {"product_title": 1}).where("product_title IS NULL").count() == 14
    masked = cat.mask_by_modulus(t, {"product_title": 7}).where("product_title IS NULL")
    assert sorted(r[0] for r in masked.collect()) == [7, 14]


def test_clean_catalog_drops_undescribed_and_bad_ids(spark):
    # Made-up raw catalog rows for the test.
    rows = [
        ("10001", "A", "c", "s", "b", "10", "12", "t", "4.0", "ok"),
        ("10002", "B", "c", "s", "b", "n/a", "12", "t", "NA", ""),
        ("x", "C", "c", "s", "b", "1", "2", "t", "1", "d"),
        ("10003", "D", "c", "s", "b", "1", "2", "t", "1", None),
        (" 10004.0 ", "E", "c", None, "b", "1", "2", "t", "1", "d"),
        ("10001", "A", "c", "s", "b", "10", "12", "t", "4.0", "ok"),
    ]
    clean = cat.clean_catalog(spark.createDataFrame(rows, RAW_DDL), moduli=None)
    got = sorted(clean.collect())
    assert [r["product_id"] for r in got] == [10001, 10001, 10002, 10004]
    assert got[2]["sale_price"] is None and got[2]["rating"] is None
    audit = cat.null_audit_counts(clean).first()
    assert (audit["total_count"], audit["null_count"]) == (4, 1)


def test_csv_without_multiline_splits_quoted_newlines(spark, tmp_path):
    rows = [("1", "P", "c", "s", "b", "1", "2", "t", "4", 'first line\nsecond "part"'), ("2", "Q", "c", "s", "b", "1", "2", "t", "4", "plain")]
    text_files.csv_sink(spark.createDataFrame(rows, RAW_DDL), str(tmp_path / "csv"))
    back = text_files.csv_scan(spark, str(tmp_path / "csv")).collect()
    assert len(back) == 3
    assert any(r["index"] is not None and r["index"].startswith("second") for r in back)
    assert cat.clean_catalog(text_files.csv_scan(spark, str(tmp_path / "csv")), 1, 5, None).count() == 2


def test_sort_positions_follow_the_key(spark, medium):
    out = catalog_jobs.sort_by_key(spark, medium).collect()
    assert sorted(r["pos"] for r in out) == list(range(1, len(out) + 1))
    by_pos = sorted(out, key=lambda r: r["pos"])
    ids = [r["product_id"] for r in by_pos]
    assert ids == sorted(ids)


def test_profit_example_and_null_group(spark):
    df = spark.createDataFrame(
        [("US", 10.0, 7.0), ("US", 5.0, None), ("US", 2.0, 3.0), ("UK", None, 1.0), ("us ", 1.0, 0.0)],
        "marketplace string, market_price double, sale_price double",
    )
    got = {r[0]: r[1] for r in rv.profit_by_marketplace(df).collect()}
    assert got == {"US": 2.0, "UK": None, "us ": 1.0}


def test_calendar_dates(spark):
    df = spark.createDataFrame([("2020-02-29",), ("2021-02-29",), ("2021-02-30",), ("2021-2-01",), ("2022-12-31",)], "d string")
    assert [r[0] for r in df.select(is_calendar_date("d")).collect()] == [True, False, False, False, True]


def test_feed_parsing_defaults(spark):
    # Made-up feed lines for the test, one of them cut off.
    lines = [
        '{"product_id": 5, "product_title": "T", "rating": 4.0}',
        '{"product_id": 6, "sale_price": null, "market_price": 3.5, "rating": "4.3", "extra": 1}',
        '{"product_id": 7, "product_title": "cut',
        '{"product_id": "8"}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r["product_id"]: r for r in text_files.jsonl_scan_defaults(df).collect()}
    assert set(got) == {5, 6}
    assert (got[5]["sale_price"], got[5]["market_price"], got[5]["rating"]) == (0.0, 0.0, "4.0")
    assert (got[6]["sale_price"], got[6]["market_price"], got[6]["rating"], got[6]["product_title"]) == (0.0, 3.5, "4.3", None)


def test_enrich_uses_lowest_line_and_drops_unknown(spark):
    lines = ['{"product_id": 1, "product_title": "B"}', '{"product_id": 1, "product_title": "A"}']
    products = text_files.feed_products(spark.createDataFrame([(x,) for x in lines], "line string"))
    reviews = spark.createDataFrame([(1, "t"), (2, "u")], "product_id int, product_title string")
    for c in rv.REVIEW_COLUMNS:
        if c not in reviews.columns:
            reviews = reviews.withColumn(c, F.lit(None).cast("string"))
    out = rv.enrich_with_product(reviews, products).collect()
    assert len(out) == 1 and out[0]["product_title"] == "A"


def test_top_products_share(spark):
    df = spark.createDataFrame([(1,)] * 3 + [(2,)] * 3 + [(3,)], "product_id int")
    got = rv.top_products_by_reviews(df, k=2).collect()
    assert [(r["rank"], r["product_id"], r["reviews"]) for r in got] == [(1, 1, 3), (2, 2, 3)]
    assert got[0]["share"] == pytest.approx(3 / 7)


def test_approx_aggregates_are_close(spark, medium):
    reviews = spark.read.parquet(f"{medium}/reviews.parquet")
    est = {r[0]: r[1] for r in rv.approx_distinct_customers(reviews).collect()}
    exact = {r[0]: r[1] for r in reviews.groupBy("marketplace").agg(F.countDistinct("customer_id")).collect()}
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    q = rv.approx_price_quartiles(reviews).collect()
    assert len(q) > 0 and all(r["p25"] <= r["p50"] <= r["p75"] for r in q)


def test_compose_date_text(spark):
    from marketlane.functions.columns import compose_date_text

    df = spark.createDataFrame([(2021, 2, 31), (2020, 12, 1), (None, 1, 1), (2022, None, 5)], "y int, m int, d int")
    got = [r[0] for r in df.select(compose_date_text("y", "m", "d")).collect()]
    assert got == ["2021-02-31", "2020-12-01", None, None]
    assert df.select(is_calendar_date(compose_date_text("y", "m", "d"))).first()[0] is False
