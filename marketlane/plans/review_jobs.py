"""Review jobs: profit per marketplace, review summaries and audits, and the
random review builder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.columns import compose_date_text as date_text
from marketlane.operators import reviews as rv
from marketlane.operators.catalog import preview as show_preview
from marketlane.operators.catalog import project_columns as keep_columns
from marketlane.operators.conform import conform_to_schema
from marketlane.operators.joins import dense_index, sized_broadcast
from marketlane.operators.ranks import product_rank as rank_products
from marketlane.operators.sampling import seeded_columns as add_seeded_columns
from marketlane.plans.common import (
    DEFAULT_SEED,
    ROWS_PER_FILE,
    declared_review_schema,
    file_count,
    registry,
    table,
)
from marketlane.session import checkpoint, run_dir
from marketlane.sources import text_files
from marketlane.sources.avro_files import avro_scan, avro_sink_declared
from marketlane.sources.row_ids import with_row_id

PROFIT_BY_MARKETPLACE_SQL = """
SELECT marketplace, SUM(market_price - sale_price) AS profit FROM reviews GROUP BY marketplace
"""

DISCOUNT_PCT_SQL = """
SELECT product_id, sale_price, market_price,
       CASE WHEN market_price <> 0 THEN (market_price - sale_price) / market_price * 100 END AS discount_pct
FROM reviews
"""

DISCOUNT_BY_CATEGORY_SQL = """
SELECT category, COUNT(*) AS reviews,
       AVG(CASE WHEN market_price <> 0 THEN (market_price - sale_price) / market_price * 100 END) AS avg_discount_pct
FROM reviews GROUP BY category
"""

VOTE_CONSISTENCY_AUDIT_SQL = """
SELECT marketplace, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE helpful_votes > total_votes) AS inconsistent
FROM reviews GROUP BY marketplace
"""

INVALID_REVIEW_DATES_SQL = """
SELECT review_date, COUNT(*) AS reviews FROM reviews
WHERE review_date IS NULL
   OR NOT regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
   OR try_strptime(review_date, '%Y-%m-%d') IS NULL
GROUP BY review_date
"""

REVIEW_STATS_BY_PRODUCT_SQL = """
SELECT product_id, COUNT(*) AS reviews, COUNT(DISTINCT customer_id) AS customers,
       CAST(COALESCE(SUM(helpful_votes), 0) AS BIGINT) AS helpful,
       CAST(COALESCE(SUM(total_votes), 0) AS BIGINT) AS total
FROM reviews GROUP BY product_id
"""

TOP_PRODUCTS_BY_REVIEWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY reviews DESC, product_id) AS INTEGER) AS rank,
       product_id, reviews, reviews / (SELECT COUNT(*) FROM reviews) AS share
FROM (SELECT product_id, COUNT(*) AS reviews FROM reviews GROUP BY product_id)
ORDER BY reviews DESC, product_id LIMIT 10
"""

PROFIT_BY_MARKETPLACE_MONTH_SQL = """
SELECT marketplace, substr(review_date, 1, 7) AS month, COUNT(*) AS reviews,
       SUM(market_price - sale_price) AS profit
FROM reviews
WHERE regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""

DISCOUNT_OUTLIERS_BY_BRAND_SQL = """
WITH p AS (
  SELECT category, brand, (market_price - sale_price) / market_price * 100 AS d
  FROM reviews
  WHERE category IS NOT NULL AND brand IS NOT NULL AND market_price <> 0 AND sale_price IS NOT NULL),
c AS (SELECT category, AVG(d) AS category_avg_discount_pct, STDDEV_SAMP(d) AS sd FROM p GROUP BY category),
b AS (SELECT category, brand, COUNT(*) AS reviews, AVG(d) AS brand_avg_discount_pct
      FROM p GROUP BY category, brand HAVING COUNT(*) >= 20),
z AS (SELECT b.category, b.brand, b.reviews, b.brand_avg_discount_pct, c.category_avg_discount_pct,
             (b.brand_avg_discount_pct - c.category_avg_discount_pct) / (c.sd / SQRT(b.reviews)) AS z
      FROM b JOIN c USING (category) WHERE c.sd > 0)
SELECT * FROM z WHERE ABS(z) >= 3
"""

PROJECT_COLUMNS_SQL = "SELECT marketplace, sale_price, market_price FROM reviews"


# Review field domains of the random builder.
MARKETPLACES = ["US", "UK", "India", "China"]
VERIFIED_VALUES = ["true", "false", None]
REVIEW_DRAWS = [
    ("customer_id", 0, 49_999),
    ("review_id", 0, 9_999_998),
    ("helpful_votes", 0, 4_999),
    ("total_votes", 0, 9_999),
    ("_year", 2020, 2022),
    ("_month", 1, 12),
    ("_day", 1, 31),
]


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "reviews")


def profit_by_marketplace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of market price minus sale price per marketplace over all reviews."""
    return rv.profit_by_marketplace(_reviews(spark, tables_dir))


def profit_by_marketplace_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and profit per marketplace and month of the review date, to trend the discount given."""
    return rv.profit_by_marketplace_month(_reviews(spark, tables_dir))


def discount_outliers_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands whose mean review discount is a statistical outlier within their category,
    a sign of pricing errors in the product feed."""
    return rv.discount_outliers_by_brand(_reviews(spark, tables_dir))


def discount_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's discount as a percentage of its market price."""
    return rv.with_discount_pct(_reviews(spark, tables_dir))


def discount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and their mean discount percentage per category."""
    return rv.discount_by_category(_reviews(spark, tables_dir))


def vote_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per marketplace, and those whose helpful votes exceed total votes."""
    return rv.vote_consistency_audit(_reviews(spark, tables_dir))


def invalid_review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review date texts that are no real calendar date, with their review counts."""
    return rv.invalid_review_dates(_reviews(spark, tables_dir))


def review_stats_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, distinct reviewers and vote totals (one product is very hot)."""
    return rv.review_stats_by_product(_reviews(spark, tables_dir))


def top_products_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most reviewed products with their share of all reviews."""
    return rv.top_products_by_reviews(_reviews(spark, tables_dir), k=10)


def approx_distinct_customers_by_marketplace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per marketplace (about 1% relative error)."""
    return rv.approx_distinct_customers(_reviews(spark, tables_dir))


def approx_price_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate sale-price quartiles and median per category."""
    return rv.approx_price_quartiles(_reviews(spark, tables_dir))


def enrich_with_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with the product feed's nine attributes copied on by product id."""
    # The parsed feed is saved once, so measuring it and broadcasting it do not parse it twice.
    products = checkpoint(text_files.feed_products(table(spark, tables_dir, "product_feed")))
    return rv.enrich_with_product(_reviews(spark, tables_dir), products)


def render_reviews_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review as the one-line brace text a review producer prints."""
    return rv.render_reviews_text(_reviews(spark, tables_dir))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews narrowed to marketplace and the two prices (only those columns are read)."""
    return keep_columns(_reviews(spark, tables_dir), keep=["marketplace", "sale_price", "market_price"])


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the review schema and show the first 20 rows untruncated."""
    return show_preview(_reviews(spark, tables_dir), 20)


def inspect_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store reviews as container files, read them through the declared schema and show them."""
    reg = registry(spark, tables_dir)
    declared = declared_review_schema(reg)
    folder = run_dir(spark, "reviews_avro")
    reviews = _reviews(spark, tables_dir)
    avro_sink_declared(reviews, folder, declared, files=file_count(spark, reviews), mode="overwrite")
    return show_preview(avro_scan(spark, folder, declared), 20)


def _review_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_row_id(_reviews(spark, tables_dir).select("marketplace"), "row_id").select("row_id")


def seeded_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews' row ids with a seeded integer and a seeded category (null among them)."""
    ids = _review_row_ids(spark, tables_dir)
    specs = [("drawn_int", 0, 49_999), ("drawn_category", VERIFIED_VALUES)]
    return add_seeded_columns(ids, specs, DEFAULT_SEED, "row_id")


def compose_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded year, month and day per review row, composed as unchecked date text."""
    ids = _review_row_ids(spark, tables_dir)
    drawn = add_seeded_columns(ids, [("y", 2020, 2022), ("m", 1, 12), ("d", 1, 31)], DEFAULT_SEED, "row_id")
    return drawn.select("y", "m", "d", date_text("y", "m", "d").alias("date_text"))


def build_review_rows(
    spark: SparkSession, feed_lines: DataFrame, declared_json: str, n: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """``n`` random reviews drawn from a product feed, conformed to the declared schema.

    Each row draws one product uniformly, with replacement, from the distinct
    parsed feed products (broadcast after a size check) and independent
    uniform review fields; every draw hashes (seed, field, row id), so the
    same ``n`` and seed give the same rows on any number of partitions.
    """
    products = text_files.jsonl_scan_defaults(feed_lines.select("line").distinct()).distinct()
    indexed, m = sized_broadcast(checkpoint(dense_index(products, text_files.PRODUCT_COLUMNS, "_pidx")))
    if m == 0:
        raise ValueError("the product feed has no parseable product")
    parts = partitions or max(spark.sparkContext.defaultParallelism, n // 1_000_000)
    ids = spark.range(0, n, numPartitions=parts).withColumnRenamed("id", "_rid")
    drawn = add_seeded_columns(
        ids,
        [("marketplace", MARKETPLACES), ("verified_purchase", VERIFIED_VALUES), ("_pidx", 0, m - 1), *REVIEW_DRAWS],
        seed,
        "_rid",
    ).withColumn("_pidx", F.col("_pidx").cast("long"))
    joined = drawn.join(indexed, "_pidx", "inner").withColumn("review_date", date_text("_year", "_month", "_day"))
    joined = joined.withColumnRenamed("rating", "star_rating")
    return conform_to_schema(joined.select(*rv.REVIEW_COLUMNS), declared_json)


def build_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build as many random reviews as the review table holds and store them as container files.

    The rows are written under the declared review schema, one file per
    task, and returned as read back from those files.
    """
    reg = registry(spark, tables_dir)
    declared = declared_review_schema(reg)
    n = _reviews(spark, tables_dir).count()
    rows = build_review_rows(spark, table(spark, tables_dir, "product_feed"), declared, n, DEFAULT_SEED)
    folder = run_dir(spark, "built_reviews")
    files = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_FILE))
    avro_sink_declared(rows, folder, declared, files=files, mode="overwrite")
    return avro_scan(spark, folder, declared)


def calendar_periods(first_year: int, last_year: int) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every month, quarter and year, and of all years together."""
    periods = [(dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))]
    for year in range(first_year, last_year + 1):
        for months in (1, 3, 12):
            for month in range(1, 13, months):
                end = dt.date(year + (month + months > 12), (month + months - 1) % 12 + 1, 1)
                periods.append((dt.date(year, month, 1), end - dt.timedelta(days=1)))
    return periods


def distinct_customers_any_period(
    spark: SparkSession, tables_dir: str, out: str | None = None, periods: list[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """Estimated different customers of each period, answered from stored daily summaries.

    The summaries lie below ``out`` (by default a new folder).  A later call adds those of its
    reviews; customers that a day already has change nothing.
    """
    out = out or run_dir(spark, "daily_customers")
    rv.daily_customers(table(spark, tables_dir, "reviews")).write.mode("append").parquet(out)
    return rv.customers_by_period(spark.read.parquet(out), periods or calendar_periods(2020, 2022))


def product_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Products ranked by how strongly shared customers link them to others."""
    return rank_products(table(spark, tables_dir, "reviews"), damping)
