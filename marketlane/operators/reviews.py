"""Review analytics: profit per marketplace and the review audits and summaries.

Every aggregate here is a hash aggregate with a partial (map-side) phase, so a
hot key – one product holding a tenth of all reviews, one marketplace holding
most of them – is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlane.functions.columns import discount_pct, is_calendar_date, margin, render_braces
from marketlane.operators.joins import BROADCAST_MAX_ROWS, dimension_join

# Review fields in the declared record order.
REVIEW_COLUMNS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_title", "category",
    "sub_category", "brand", "sale_price", "market_price", "product_type", "star_rating",
    "helpful_votes", "total_votes", "verified_purchase", "review_date",
]
# Size of a customer sketch as a power of two; estimates are off by about 0.8% on average.
SKETCH_BITS = 14
# Review fields copied from the product catalog (review name -> catalog name).
PRODUCT_ATTRIBUTES = {
    "product_title": "product_title", "category": "category", "sub_category": "sub_category",
    "brand": "brand", "sale_price": "sale_price", "market_price": "market_price",
    "product_type": "product_type", "star_rating": "rating",
}


def profit_by_marketplace(df: DataFrame, key: str = "marketplace") -> DataFrame:
    """Sum of ``market_price - sale_price`` per marketplace (exact text).

    Rows with either price null add nothing; a group without any priced row
    has a null profit.  Only three columns are read from the source.
    """
    return df.groupBy(key).agg(F.sum(margin()).alias("profit"))


def profit_by_marketplace_month(df: DataFrame) -> DataFrame:
    """Reviews and profit per marketplace and review month (``yyyy-MM``), real dates only."""
    valid = df.where(is_calendar_date("review_date"))
    return valid.groupBy("marketplace", F.substring("review_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(margin()).alias("profit")
    )


def with_discount_pct(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Selected columns plus ``discount_pct`` (null when a price is null or the market price is 0)."""
    keep = keep if keep is not None else ["product_id", "sale_price", "market_price"]
    return df.select(*keep, discount_pct().alias("discount_pct"))


def discount_by_category(df: DataFrame) -> DataFrame:
    """Rows and the mean discount percentage per category (null category is a group)."""
    return df.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(discount_pct()).alias("avg_discount_pct")
    )


def discount_outliers_by_brand(df: DataFrame, min_reviews: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Brands whose mean discount is far from their category's.

    For each (category, brand) with at least ``min_reviews`` priced reviews,
    ``z`` compares the brand's mean discount with the category's, in units
    of the category's standard error for that many reviews; brands with
    ``|z| >= z_limit`` are returned.  Both aggregates are partial-aggregated
    hash aggregates, and the category table they meet in is small.
    """
    priced = df.where(F.col("category").isNotNull() & F.col("brand").isNotNull()).select(
        "category", "brand", discount_pct().alias("d")
    ).where(F.col("d").isNotNull())
    per_category = priced.groupBy("category").agg(
        F.avg("d").alias("category_avg_discount_pct"), F.stddev_samp("d").alias("_sd")
    )
    per_brand = priced.groupBy("category", "brand").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("d").alias("brand_avg_discount_pct")
    ).where(F.col("reviews") >= min_reviews)
    z = (F.col("brand_avg_discount_pct") - F.col("category_avg_discount_pct")) / (
        F.col("_sd") / F.sqrt(F.col("reviews").cast("double"))
    )
    joined = per_brand.join(per_category, "category").where(F.col("_sd") > 0).withColumn("z", z)
    return joined.where(F.abs(F.col("z")) >= z_limit).select(
        "category", "brand", "reviews", "brand_avg_discount_pct", "category_avg_discount_pct", "z"
    )


def vote_consistency_audit(df: DataFrame) -> DataFrame:
    """Per marketplace: all reviews, and those whose helpful votes exceed total votes."""
    bad = F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull() & (
        F.col("helpful_votes") > F.col("total_votes")
    )
    return df.groupBy("marketplace").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(bad).alias("inconsistent")
    )


def invalid_review_dates(df: DataFrame) -> DataFrame:
    """Review date texts that are no real calendar date, with their review counts."""
    d = F.col("review_date")
    return (
        df.where(d.isNull() | ~is_calendar_date(d))
        .groupBy("review_date")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def review_stats_by_product(df: DataFrame) -> DataFrame:
    """Per product: reviews, distinct reviewers and vote totals.

    The distinct count is planned as an aggregate on (product, customer)
    first, so the hot product's reviewers are spread over tasks by customer
    before the per-product merge.
    """
    return df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("customer_id").alias("customers"),
        F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("long").alias("helpful"),
        F.coalesce(F.sum("total_votes"), F.lit(0)).cast("long").alias("total"),
    )


def top_products_by_reviews(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed products with their share of all reviews.

    Ties go to the lower product id.  The ranking is a top-k over the
    per-product counts (no global sort); the total is one scalar.
    """
    counts = df.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviews"))
    total = df.count()
    top = counts.orderBy(F.col("reviews").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("reviews").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "reviews",
        (F.col("reviews") / F.lit(float(total) if total else None)).alias("share"),
    )


def approx_distinct_customers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers per marketplace (HyperLogLog++, relative error ``rsd``)."""
    return df.groupBy("marketplace").agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))


def approx_price_quartiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th sale-price percentiles per category.

    Rank error is at most ``1/accuracy`` of each group's size; nulls are ignored.
    """
    q = F.percentile_approx("sale_price", [0.25, 0.5, 0.75], accuracy)
    return (
        df.where(F.col("sale_price").isNotNull() & F.col("category").isNotNull())
        .groupBy("category")
        .agg(q.alias("q"))
        .select("category", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def enrich_with_product(
    reviews: DataFrame, products: DataFrame, broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Copy the catalog attributes onto each review by product id (inner join).

    The product dimension is fixed-size; it is broadcast after its size is
    checked (at most ``broadcast_rows`` rows), so the hot product needs no
    shuffle at all.  A larger dimension is joined with a salted shuffle join
    that splits hot products over several tasks.
    """
    dim = products.select(
        "product_id", *[F.col(src).alias(f"_p_{dst}") for dst, src in PRODUCT_ATTRIBUTES.items()]
    )
    joined = dimension_join(reviews, dim, "product_id", "inner", max_rows=broadcast_rows)
    cols = [F.col(f"_p_{c}").alias(c) if c in PRODUCT_ATTRIBUTES else F.col(c) for c in REVIEW_COLUMNS]
    return joined.select(*cols)


def render_reviews_text(df: DataFrame) -> DataFrame:
    """Each review as ``{v1,...,v16}`` text, as the review producer prints it."""
    return df.select(render_braces(REVIEW_COLUMNS).alias("line"))


def daily_customers(reviews: DataFrame) -> DataFrame:
    """A summary of the customers of each day: ``day`` and ``customers``, a sketch of their ids.

    Summaries can be merged in any order, and merging the same customers again changes
    nothing.  Reviews without a real calendar date are left out.
    """
    dated = reviews.where(is_calendar_date("review_date") & F.col("customer_id").isNotNull())
    return dated.groupBy(F.to_date("review_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    )


def customers_by_period(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated different customers from the first to the last day of each period.

    Returns ``first_day``, ``last_day`` and ``customers``, which is 0 if there are none.
    """
    listed = summaries.sparkSession.createDataFrame(sorted(set(periods)), "first_day date, last_day date")
    days = listed.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return days.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(
        F.coalesce(merged, F.lit(0)).cast("double").alias("customers")
    )
