"""Jobs over customer orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.operators.prices import price_history as price_periods
from marketlane.plans.common import table


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over which days each product had which price, and how many lines were ordered meanwhile."""
    return price_periods(table(spark, tables_dir, "lineitem"), table(spark, tables_dir, "orders"))
