"""What users did in which order, from a table of events.

Events have ``user_id``, ``ts`` and ``event_type``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def with_utc_time(events: DataFrame) -> DataFrame:
    """Events whose ``ts`` is a moment in time; one without a time zone is read as UTC."""
    if isinstance(events.schema["ts"].dataType, T.TimestampNTZType):
        return events.withColumn("ts", F.from_utc_timestamp(F.col("ts").cast("timestamp"), F.current_timezone()))
    return events


def event_paths(events: DataFrame, steps: Sequence[str], within_seconds: int) -> DataFrame:
    """How far each user went through ``steps``, each later than the one before.

    The last step counts only if it is at most ``within_seconds`` after the first.  Returns
    ``user_id``, ``steps_done``, ``stopped_before`` (the next step, null if all are done) and
    ``reached_at`` (the earliest time at which that many steps were done; null for none).
    Rows that lack one of the three columns are left out.

    A series lasts no longer than the limit, so the events of a user are cut into spans of
    that length.  Each event is looked at in its own span and the one before, and
    a task sees at most two spans of a user at once, however many events the user has.
    """
    rows = with_utc_time(events).where("user_id is not null and ts is not null and event_type is not null")
    span = within_seconds * 1_000_000
    at = F.unix_micros("ts")
    own_span = F.floor(at / F.lit(span)).cast("long")
    seen = rows.where(F.col("event_type").isin(*steps)).select(
        "user_id", "event_type", at.alias("at"), own_span.alias("own"), F.explode(F.array(own_span - 1, own_span)).alias("span")
    )
    earlier = Window.partitionBy("user_id", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # For each step the latest first event of a series that this event completes up to there.
    first = F.when((F.col("event_type") == steps[0]) & (F.col("own") == F.col("span")), F.col("at"))
    seen = seen.withColumn("start_1", first)
    for k, step in enumerate(steps[1:], 2):
        start = F.max(f"start_{k - 1}").over(earlier)
        seen = seen.withColumn("_start", start).withColumn(
            f"start_{k}", F.when((F.col("event_type") == step) & (F.col("at") - F.col("_start") <= span), F.col("_start"))
        )
    done = F.array(*[F.when(F.col(f"start_{k}").isNotNull(), k) for k in range(1, len(steps) + 1)])
    reached = seen.select("user_id", F.coalesce(F.array_max(done), F.lit(0)).alias("k"), "at")
    everyone = rows.select("user_id", F.lit(0).alias("k"), F.lit(None).cast("long").alias("at"))
    reached = everyone.union(reached.where("k > 0"))
    best = reached.groupBy("user_id").agg(F.min(F.struct((-F.col("k")).alias("less"), "at")).alias("best"))
    k = -F.col("best.less")
    return best.select(
        "user_id",
        k.alias("steps_done"),
        F.get(F.array(*map(F.lit, steps)), k).alias("stopped_before"),
        F.timestamp_micros("best.at").alias("reached_at"),
    )
