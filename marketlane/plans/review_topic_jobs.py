"""Jobs that keep the review topics in order: load them into one table, repair and
compact them, and publish under a new schema version."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import payloads as pl
from marketlane.plans.common import (
    FRAMED_REVIEW_TOPIC,
    RAW_REVIEW_SUBJECT,
    RAW_REVIEW_TOPIC,
    REVIEW_SUBJECT,
    registry,
    stored,
    table,
)
from marketlane.session import run_dir
from marketlane.sources import topics
from marketlane.sources.registry import SchemaRegistry, subject_for

PLACE = ["topic", "partition", "offset"]
# Reject reasons of messages whose record may be whole behind a wrong header.
REPAIRABLE = ["bad_magic", "unknown_id", "bad_body"]


def _topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return topics.topic_scan(table(spark, tables_dir, "review_messages"), name)


def compact_keyed_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest review of each key and partition of the raw topic, without deleted keys.

    A null value deletes its key.  A newest value that is no review fails the job.
    """
    writer = registry(spark, tables_dir).latest(RAW_REVIEW_SUBJECT).schema_json
    newest = (
        _topic(spark, tables_dir, RAW_REVIEW_TOPIC)
        .where("key is not null")
        .groupBy("partition", "key")
        .agg(F.max(F.struct("offset", "value")).alias("newest"))
        .select("partition", F.col("key").cast("string").alias("key"), "newest.*")
        .where("value is not null")
    )
    return pl.avro_decode(newest, writer, keep=["partition", "key", "offset"])


def recover_quarantined_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Repair framed reviews with a wrong header but a whole record, and publish them again.

    Behind the five header bytes a record is whole if it fits a version of the subject
    exactly; the highest such version gives the new header.  Below ``out`` (by default a new
    folder), ``topic`` gets the repaired messages and ``quarantine`` those that fit none.
    """
    out = out or run_dir(spark, "recovered_reviews")
    reg = registry(spark, tables_dir)
    latest = reg.latest(REVIEW_SUBJECT).schema_json
    flagged = pl.framed_decode(
        _topic(spark, tables_dir, FRAMED_REVIEW_TOPIC), reg.schemas_by_id(), latest,
        keep=["partition", "offset", "value"], on_error="flag", fields=[],
    )
    kept = ["partition", "offset", "reason", "value", "record"]
    left = flagged.withColumnsRenamed({"reject_reason": "reason"}).where(F.col("reason").isin(REPAIRABLE))
    left = left.withColumn("record", F.expr("substring(value, 6)")).select(kept)
    repaired = None
    for version in reversed(reg.versions(REVIEW_SUBJECT)):
        tried = stored(
            pl.avro_decode(left, version.schema_json, latest, value_col="record", keep=kept, on_error="flag").drop("schema_id"),
            "recovery_attempt",
        )
        header = F.lit(bytearray(pl.frame_header(version.schema_id)))
        whole = tried.where("reject_reason is null").select(
            "partition", "offset", "reason", F.lit(version.schema_id).cast("long").alias("schema_id"),
            F.concat(header, "record").alias("value"), *[c for c in tried.columns if c not in [*kept, "reject_reason"]],
        )
        repaired = whole if repaired is None else repaired.unionByName(whole)
        left = tried.where("reject_reason is not null").select(kept)
    topics.topic_sink(repaired.select("value"), FRAMED_REVIEW_TOPIC, f"{out}/topic")
    left.drop("record").write.mode("append").parquet(f"{out}/quarantine")
    return repaired


def ingest_review_topics(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load both review topics into one table of reviews, without redelivered copies.

    Below ``out`` (by default a new folder), ``reviews`` gets the first copy of each
    message and ``quarantine`` every unreadable one with its reason.  A run adds only
    what the tables lack.  The load runs twice, so that messages which arrive during the
    first run are in as well.
    """
    out = out or run_dir(spark, "ingested_reviews")
    _load_new_reviews(spark, tables_dir, out)
    _load_new_reviews(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/reviews").drop("content")


def _load_new_reviews(spark: SparkSession, tables_dir: str, out: str) -> None:
    reg = registry(spark, tables_dir)
    latest = reg.latest(REVIEW_SUBJECT).schema_json
    kept = [*PLACE, "timestamp", "key", "value"]
    framed = pl.framed_decode(
        _topic(spark, tables_dir, FRAMED_REVIEW_TOPIC), reg.schemas_by_id(), latest, keep=kept, on_error="flag"
    )
    # Read as written, where every field may be null.
    raw = pl.avro_decode(
        _topic(spark, tables_dir, RAW_REVIEW_TOPIC), reg.latest(RAW_REVIEW_SUBJECT).schema_json, keep=kept, on_error="flag"
    ).withColumn(
        "reject_reason", F.when(F.col("value").isNull(), "null_value").when(F.col("reject_reason").isNotNull(), "bad_body")
    )
    read = stored(framed.unionByName(raw, allowMissingColumns=True).withColumn("content", _content()).drop("key", "schema_id"), "read_reviews")

    good = read.where("reject_reason is null").drop("reject_reason", "value")
    first = good.groupBy("topic", "content").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
    first = first.select("topic", "first.partition", "first.offset")
    _append_new(good.join(first, PLACE, "left_semi").select(good.columns), f"{out}/reviews", ["topic", "content"])

    bad = read.where("reject_reason is not null").select(*PLACE, F.col("reject_reason").alias("reason"), "value")
    _append_new(bad, f"{out}/quarantine", PLACE)


def _content() -> Column:
    """A digest of a message's key and value; a null key differs from an empty one."""
    return F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("none")), F.sha2("value", 256)), 256)


def _append_new(rows: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose key the table at ``path`` lacks; the first call makes the table."""
    try:
        known = rows.sparkSession.read.schema(rows.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        rows = rows.join(known.select(key), key, "left_anti").select(rows.columns)
    rows.write.mode("append").parquet(path)


def evolve_review_topic(
    spark: SparkSession, tables_dir: str, topic: str = "shop-reviews-evolving", cutoff: str = "2022-01-01", out: str | None = None
) -> DataFrame:
    """Publish older reviews under the first schema version and the others under the second.

    ``cutoff`` is compared with the date text.  Messages and registered schemas are kept
    below ``out`` (by default a new folder), where the last step finds both by the topic's name.
    """
    out = out or run_dir(spark, "evolving_topic")
    reviews = table(spark, tables_dir, "reviews")
    older = F.col("review_date") < cutoff
    newer = reviews.where(~older).withColumn("review_source", F.lit("web"))
    for run, rows in enumerate([reviews.where(older), newer], 1):
        reg = registry(spark, tables_dir) if run == 1 else SchemaRegistry.load(spark, f"{out}/schemas")
        schema = reg.version(REVIEW_SUBJECT, run).schema_json
        schema_id = reg.register(subject_for(topic), schema, check_compatible=True)
        reg.save(spark, f"{out}/schemas/run={run}")
        topics.topic_sink(pl.framed_encode(rows, schema, schema_id).select("value"), topic, f"{out}/messages", sequence=run)
    return _read_versions(spark, topic, out)


def _read_versions(spark: SparkSession, topic: str, out: str) -> DataFrame:
    """All messages of a topic through its latest schema, with the version each was written under."""
    reg = SchemaRegistry.load(spark, f"{out}/schemas")
    versions = reg.versions(subject_for(topic))
    decoded = pl.framed_decode(
        topics.read_topic(spark, topic, f"{out}/messages"), reg.schemas_by_id(), versions[-1].schema_json, keep=["value"]
    )
    written = F.conv(F.hex(F.expr("substring(value, 2, 4)")), 16, 10).cast("long")
    version = F.coalesce(*[F.when(written == v.schema_id, v.version) for v in versions])
    return decoded.select(version.alias("schema_version"), *decoded.columns[1:])
