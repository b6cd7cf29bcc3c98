"""Jobs without SQL, checked against plain-Python versions over the smallest and the odd tables."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlane.operators import payloads as pl
from marketlane.plans import catalog_jobs, review_jobs, topic_jobs
from marketlane.plans.common import registry

@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


TEXT_KEYS = ["product_title", "category", "sub_category", "brand", "product_type"]


def _java_double(spark, x):
    return spark.sparkContext._jvm.java.lang.Double.toString(float(x))


def _parse_feed(spark, lines):
    out = []
    for line in lines:
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        pid = obj.get("product_id")
        if isinstance(pid, bool) or not isinstance(pid, int) or not -(2**31) <= pid < 2**31:
            continue
        rating = obj.get("rating")
        if isinstance(rating, (int, float)) and not isinstance(rating, bool):
            rating = _java_double(spark, rating)
        row = {"product_id": pid, "rating": rating}
        for k in TEXT_KEYS:
            row[k] = obj.get(k)
        for k in ("sale_price", "market_price"):
            v = obj.get(k)
            row[k] = 0.0 if v is None else float(v)
        out.append((line, row))
    return out


def _feed_lines(small):
    return [r["line"] for r in pq.read_table(f"{small}/product_feed.parquet").to_pylist()]


def test_feed_parsing_matches_python(spark, folder):
    expected = sorted(json.dumps(r, sort_keys=True) for _, r in _parse_feed(spark, _feed_lines(folder)))
    got = sorted(json.dumps(r.asDict(), sort_keys=True) for r in catalog_jobs.jsonl_scan_defaults(spark, folder).collect())
    assert got == expected


def _feed_products(spark, small):
    best = {}
    for line, row in _parse_feed(spark, set(_feed_lines(small))):
        pid = row["product_id"]
        if pid not in best or line < best[pid][0]:
            best[pid] = (line, row)
    return {pid: row for pid, (_, row) in best.items()}


def test_enrich_matches_python(spark, folder):
    products = _feed_products(spark, folder)
    attrs = ["product_title", "category", "sub_category", "brand", "sale_price", "market_price", "product_type"]
    expected = []
    for r in pq.read_table(f"{folder}/reviews.parquet").to_pylist():
        p = products.get(r["product_id"])
        if p is None:
            continue
        e = dict(r)
        for a in attrs:
            e[a] = p[a]
        e["star_rating"] = p["rating"]
        expected.append(json.dumps(e, sort_keys=True))
    got = [json.dumps(r.asDict(), sort_keys=True) for r in review_jobs.enrich_with_product(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_price_diff_matches_python(spark, folder):
    import re

    def lenient_int(t):
        t = None if t is None else t.strip()
        m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", t or "")
        if not m:
            return None
        v = int(m.group(1))
        return v if -(2**31) <= v < 2**31 else None

    def lenient_double(t):
        t = None if t is None else t.strip()
        if t is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return None
        return float(t)

    raw = {}
    for r in pq.read_table(f"{folder}/catalog_raw.parquet").to_pylist():
        pid = lenient_int(r["index"])
        if pid is None:
            continue
        pair = (lenient_double(r["sale_price"]), lenient_double(r["market_price"]))
        key = lambda p: (p[0] is None, p[0] or 0.0, p[1] is None, p[1] or 0.0)
        if pid not in raw or key(pair) < key(raw[pid]):
            raw[pid] = pair
    feed = _feed_products(spark, folder)
    expected = sorted(
        (pid, rs, rm, feed[pid]["sale_price"], feed[pid]["market_price"])
        for pid, (rs, rm) in raw.items()
        if pid in feed and (rs, rm) != (feed[pid]["sale_price"], feed[pid]["market_price"])
    )
    got = sorted(tuple(r) for r in catalog_jobs.catalog_feed_price_diff(spark, folder).collect())
    assert got == expected


def test_brace_text_matches_python(spark, folder):
    def show(v):
        if v is None:
            return "null"
        if isinstance(v, float):
            return _java_double(spark, v)
        return str(v)

    rows = pq.read_table(f"{folder}/reviews.parquet").to_pylist()
    expected = sorted("{" + ",".join(show(v) for v in r.values()) + "}" for r in rows)
    got = sorted(r["line"] for r in review_jobs.render_reviews_text(spark, folder).collect())
    assert got == expected


def test_migration_keeps_latest_id_bytes(spark, folder):
    migrated = topic_jobs.migrate_topic_to_latest_schema(spark, folder)
    original = spark.read.parquet(f"{folder}/review_messages.parquet").where(F.col("topic") == "shop-reviews-framed")
    joined = migrated.join(original.select("partition", "offset", F.col("value").alias("old")), ["partition", "offset"])
    latest = joined.where(F.substring("old", 2, 4) == F.unhex(F.lit("0000000C")))
    assert latest.count() > 0
    assert latest.where(F.col("value") != F.col("old")).count() == 0
    assert migrated.where(F.substring("value", 1, 5) != F.unhex(F.lit("000000000C"))).count() == 0
    reg = registry(spark, folder)
    back = pl.framed_decode(migrated, reg.schemas_by_id(), reg.latest("shop-reviews-framed-value").schema_json)
    assert back.count() == migrated.count()


def test_built_reviews_follow_the_domains(spark, folder):
    rows = review_jobs.build_reviews(spark, folder)
    n = spark.read.parquet(f"{folder}/reviews.parquet").count()
    assert rows.count() == n
    stats = rows.agg(
        F.min("customer_id"), F.max("customer_id"), F.min("helpful_votes"), F.max("total_votes"),
        F.countDistinct("marketplace"), F.count_if(F.col("verified_purchase").isNull()),
    ).first()
    assert stats[0] >= 0 and stats[1] <= 49_999 and stats[2] >= 0 and stats[3] <= 9_999
    assert stats[4] == 4 and 0.2 * n < stats[5] < 0.45 * n
    dates = rows.select("review_date").where(~F.col("review_date").rlike(r"^202[0-2]-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])$"))
    assert dates.count() == 0
    feed_ids = {r for r in _feed_products(spark, folder)}
    assert {r[0] for r in rows.select("product_id").distinct().collect()} <= feed_ids


def test_item_array_matches_python(spark, folder):
    import re

    def price(text):
        t = (text or "").strip().replace(",", "").strip()
        ok = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t)
        return float(t) if ok else None

    rows = pq.read_table(f"{folder}/pos_products.parquet").to_pylist()
    expected = sorted((str(r["ItemCode"]), r["ItemDescription"], price(r["ItemPrice"]), r["ItemQty"]) for r in rows)
    got = sorted(tuple(r) for r in catalog_jobs.json_array_scan(spark, folder).collect())
    assert got == expected


def test_csv_export_keeps_single_line_rows(spark, folder):
    rows = pq.read_table(f"{folder}/catalog_raw.parquet").to_pylist()
    cols = ["index", "product", "category", "sub_category", "brand", "sale_price", "market_price", "type", "rating", "description"]
    single = [tuple(r[c] or None for c in cols) for r in rows if not any("\n" in (r[c] or "") or "\r" in (r[c] or "") for c in cols)]
    got = [tuple(v or None for v in r) for r in catalog_jobs.csv_scan(spark, folder).collect()]
    remaining = list(got)
    for row in single:
        assert row in remaining
        remaining.remove(row)
    assert len(got) >= len(rows)
