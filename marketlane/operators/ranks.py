"""Products ranked by a random walk over the customers that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlane.session import checkpoint

# Largest share of a product's rank that one more round may still be off.
TOLERANCE = 2e-5


def product_rank(reviews: DataFrame, damping: float = 0.85) -> DataFrame:
    """``product_id``, ``customers`` and ``rank`` of every reviewed product.

    ``rank`` is the share of steps that end on the product in a walk that, with chance
    ``damping``, goes on to one of the product's customers and one of that customer's
    products, and otherwise to any product.  The ranks add up to 1.

    The ranks x solve x = (1 - damping) / n + damping * W x, where W is one such step.  W has
    eigenvalues from 0 to 1, so Chebyshev's iteration applies, which needs about a
    quarter of the rounds of plain repeated steps.  Each round is saved.
    """
    links = reviews.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
    links = checkpoint(links)
    products = links.groupBy("product_id").agg(F.count("*").alias("customers"))
    n = products.count()
    # Start at x = 0, where the error that is left to correct (rest) is the constant part.
    middle, half = 1 - damping / 2, damping / 2
    start = F.lit((1 - damping) / max(n, 1))
    state = checkpoint(products.select("product_id", "customers", F.lit(0.0).alias("x"), start.alias("rest"), (start / middle).alias("step")))
    factor = half / middle
    while n:
        moved = _walk(links, state.select("product_id", (F.col("step") / F.col("customers")).alias("share")))
        following = 1 / (2 * middle / half - factor)
        rest = F.col("rest") - F.col("step") + damping * F.col("moved")
        state = checkpoint(
            state.join(moved, "product_id")
            .select("product_id", "customers", (F.col("x") + F.col("step")).alias("x"), rest.alias("rest"), "step")
            .withColumn("step", following * factor * F.col("step") + 2 * following / half * F.col("rest"))
        )
        factor = following
        off = state.agg(F.max(F.abs("rest") / F.abs("x"))).first()[0]
        if off <= TOLERANCE:
            break
    return state.select("product_id", "customers", F.col("x").alias("rank"))


def _walk(links: DataFrame, shares: DataFrame) -> DataFrame:
    """Hand each product's share to its customers, and what they get on to their products."""
    # What a customer gets is the same for each of their products: the mean of the products' shares.
    passed = F.avg("share").over(Window.partitionBy("customer_id"))
    return links.join(shares, "product_id").select("product_id", passed.alias("passed")).groupBy("product_id").agg(F.sum("passed").alias("moved"))
