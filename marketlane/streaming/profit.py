"""Running profit per marketplace over a review stream, and its changelog.

The running sum is Spark's streaming aggregate: one state row per
marketplace, never evicted, emitted in ``update`` mode for the keys each
micro-batch touches.  Partial sums are combined map-side, so the shuffle per
batch carries one row per marketplace per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.operators.conform import conform_to_schema
from marketlane.operators.payloads import framed_encode
from marketlane.operators.reviews import profit_by_marketplace
from marketlane.sources.topics import as_messages
from marketlane.streaming.sinks import new_run, write_batch

# Shuffle partitions of the running-profit state: the state holds one row per
# marketplace, and partial sums reach it as one row per key per task, so a
# few partitions serve any input size.
STATE_PARTITIONS = 8


def running_profit(reviews: DataFrame) -> DataFrame:
    """The streaming aggregate; start it in ``update`` output mode."""
    return profit_by_marketplace(reviews)


def changelog_writer(path: str):
    """``foreachBatch`` sink storing each batch's updated totals with its batch id."""
    run = new_run()

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), path, batch_id, run)

    return write


def framed_changelog_writer(topic: str, path: str, schema_json: str, schema_id: int, key: str | None = None):
    """``foreachBatch`` sink publishing each updated total as a framed message.

    Messages carry no key unless ``key`` names a column (e.g. ``marketplace``,
    which keeps each marketplace's updates in order on one topic partition).
    A total that is still null fails the batch, as ``profit`` is required.
    The batch id is the messages' offset, which orders the changelog.
    """
    run = new_run()

    def write(batch: DataFrame, batch_id: int) -> None:
        conformed = conform_to_schema(batch, schema_json)
        if key:
            keyed = conformed.withColumn("_key", F.col(key).cast("string"))
            encoded = framed_encode(keyed, schema_json, schema_id, keep=["_key"]).withColumnRenamed("_key", "key")
        else:
            encoded = framed_encode(conformed, schema_json, schema_id).select("value")
        write_batch(as_messages(encoded, topic, batch_id).drop("topic"), f"{path}/topic={topic}", batch_id, run)

    return write


def latest_totals(changelog: DataFrame, order_col: str = "batch_id") -> DataFrame:
    """The last emitted total per marketplace (the sum of changelog values would be wrong)."""
    return changelog.groupBy("marketplace").agg(F.max_by("profit", order_col).alias("profit"))
