"""Price periods of products, from the lines of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Share of the lines looked at to find frequent products, and the fewest of them that make a product frequent.
SAMPLE_SHARE = 0.01
SAMPLED_LINES = 100


def price_history(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Over which days each product had which price, and how many lines were ordered meanwhile.

    A line sets the price ``l_extendedprice / l_quantity`` of its product on the day it ships;
    of several prices on a day the lowest counts, and lines without a positive quantity
    set none.  A period lasts until the day before the next different price.  Returns
    ``product_id``, ``price``, ``valid_from``, ``valid_to`` (null for the latest) and
    ``lines_ordered``, the lines of the product whose order date lies in the period.  Lines
    that are alike in all columns count once.

    The lines of a product meet in one task, after one shuffle with one row per line.  Only
    products with more lines than a task should hold are first summed up by day, so that
    the task gets as many rows of them as there are days.
    """
    frequent = _frequent_products(lines)
    lines = lines.where("l_partkey is not null")
    if not frequent:
        return _periods(_days(_sales(lines, orders).repartition("product_id")))
    is_frequent = F.col("l_partkey").isin(frequent)
    others = _days(_sales(lines.where(~is_frequent), orders).repartition("product_id"))
    by_day = (
        _days(_sales(lines.where(is_frequent), orders))
        .groupBy("product_id", "day")
        .agg(F.min("price").alias("price"), F.sum("ordered").alias("ordered"))
    )
    return _periods(others).union(_periods(by_day))


def _frequent_products(lines: DataFrame) -> list[int]:
    """Products with more lines than an average shuffle partition, so no more of them than partitions.

    A sample is enough, as this only decides how the lines are dealt out.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least = max(SAMPLED_LINES, SAMPLE_SHARE * lines.count() / partitions)
    sampled = lines.select("l_partkey").sample(SAMPLE_SHARE, seed=17).groupBy("l_partkey").count()
    return [row["l_partkey"] for row in sampled.where((F.col("count") > least) & F.col("l_partkey").isNotNull()).collect()]


def _sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Product, price, and days of shipping and ordering of each different line."""
    price = F.when(F.col("l_quantity") > 0, F.col("l_extendedprice").cast("double") / F.col("l_quantity").cast("double"))
    sold = lines.dropDuplicates().select(
        "l_orderkey", F.col("l_partkey").alias("product_id"), price.alias("price"), F.to_date("l_shipdate").alias("shipped_on")
    )
    known = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.to_date("o_orderdate").alias("ordered_on"))
    return sold.join(known, "l_orderkey", "left").drop("l_orderkey")


def _days(sales: DataFrame) -> DataFrame:
    """What each line tells about two days of its product: the price when it shipped, and that it was ordered."""
    shipped = F.struct(F.col("shipped_on").alias("day"), "price", F.lit(0).alias("ordered"))
    ordered = F.struct(F.col("ordered_on").alias("day"), F.lit(None).cast("double").alias("price"), F.lit(1).alias("ordered"))
    days = sales.select("product_id", F.inline(F.array(shipped, ordered)))
    return days.where("day is not null and (price is not null or ordered = 1)")


def _periods(days: DataFrame) -> DataFrame:
    """Price periods from the prices and orders of each product's days; a day may have several rows.

    The first row of a day has its lowest price, and all rows before it are of earlier days.
    """
    in_order = Window.partitionBy("product_id").orderBy("day", F.asc_nulls_last("price"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    day_price = F.when(~F.col("day").eqNullSafe(F.col("day_before")), F.col("price"))
    starts = (
        days.withColumn("day_before", F.lag("day").over(in_order))
        .withColumn("day_price", day_price)
        .select(
            "product_id",
            "day",
            "day_price",
            F.last("day_price", ignorenulls=True).over(earlier).alias("price_before"),
            F.coalesce(F.sum("ordered").over(earlier), F.lit(0)).alias("ordered_before"),
            F.sum("ordered").over(whole).alias("ordered_in_all"),
        )
        .where("day_price is not null and not day_price <=> price_before")
    )
    by_start = Window.partitionBy("product_id").orderBy("day")
    return starts.select(
        F.col("product_id").cast("long").alias("product_id"),
        F.col("day_price").alias("price"),
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(by_start), 1).alias("valid_to"),
        (F.coalesce(F.lead("ordered_before").over(by_start), "ordered_in_all") - F.col("ordered_before")).alias("lines_ordered"),
    )
