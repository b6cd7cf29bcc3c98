"""Topic jobs: publish and read review and profit messages, raw or framed, and
audit, clean and migrate the framed review topic.

Topics are read from the message snapshot stored with the tables
(``review_messages``) and written to message tables below the shared folder
(see ``sources.topics``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.avro_schema import check_resolvable
from marketlane.operators import messages as msg
from marketlane.operators import payloads as pl
from marketlane.operators import reviews as rv
from marketlane.operators.conform import conform_to_schema
from marketlane.plans.common import (
    SIX_FIELDS,
    DEFAULT_SEED,
    FRAMED_REVIEW_TOPIC,
    PROFIT_SUBJECT,
    PROFIT_TOPIC,
    RAW_REVIEW_SUBJECT,
    RAW_REVIEW_TOPIC,
    REVIEW_SUBJECT,
    declared_review_schema,
    lasting_registry,
    registry,
    stored,
    table,
)
from marketlane.plans.review_jobs import build_review_rows
from marketlane.session import checkpoint, run_dir
from marketlane.sources import topics
from marketlane.sources.registry import SchemaRegistry, subject_for
from marketlane.streaming.sinks import new_run

# The review fields read as text by default, in output order.

TOPIC_SCAN_SQL = """
SELECT topic, "partition", "offset", "key", "value", "timestamp", timestampType
FROM review_messages WHERE topic = 'shop-reviews-framed'
"""

TOPIC_SINK_SQL = """SELECT "key", "value" FROM review_messages"""

DEDUP_REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset" FROM (
  SELECT topic, "partition", "offset",
         ROW_NUMBER() OVER (PARTITION BY topic, "key", "value"
                            ORDER BY "timestamp", "partition", "offset") AS rn
  FROM review_messages)
WHERE rn = 1
"""

LATE_MESSAGE_AUDIT_SQL = """
SELECT topic, COUNT(*) AS messages,
       COUNT(lag) AS late,
       MAX(lag) AS max_lag_seconds
FROM (
  SELECT topic,
         CASE WHEN prev > "timestamp"
              THEN (epoch_us(prev) - epoch_us("timestamp")) / 1000000.0 END AS lag
  FROM (
    SELECT topic, "timestamp",
           MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM review_messages))
GROUP BY topic
"""

LATE_MESSAGES_BY_PARTITION_SQL = """
SELECT topic, "partition", COUNT(*) AS messages, COUNT(lag) AS late, MAX(lag) AS max_lag_seconds
FROM (
  SELECT topic, "partition",
         CASE WHEN prev > "timestamp"
              THEN (epoch_us(prev) - epoch_us("timestamp")) / 1000000.0 END AS lag
  FROM (
    SELECT topic, "partition", "timestamp",
           MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM review_messages))
GROUP BY topic, "partition"
"""


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "review_messages")


def _framed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.topic_scan(_messages(spark, tables_dir), FRAMED_REVIEW_TOPIC)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.topic_scan(_messages(spark, tables_dir), RAW_REVIEW_TOPIC)


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "reviews")


def _latest_review(reg: SchemaRegistry) -> str:
    return reg.latest(REVIEW_SUBJECT).schema_json


# --------------------------------------------------------------- reading


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the framed review topic, all seven columns."""
    return _framed(spark, tables_dir)


def read_framed_topic(spark: SparkSession, tables_dir: str, messages: str = "framed_reviews") -> DataFrame:
    """The framed review topic as typed rows of the subject's latest schema.

    ``messages`` names the message table.  Each message is decoded with the schema its
    own id names.  The first
    malformed non-null value fails the job with a message naming the defect
    and the message's partition and offset.
    """
    reg = registry(spark, tables_dir)
    decoded = pl.framed_decode(topics.topic_scan(table(spark, tables_dir, messages), FRAMED_REVIEW_TOPIC), reg.schemas_by_id(), _latest_review(reg))
    return decoded


def read_framed_topic_fields(spark: SparkSession, tables_dir: str, messages: str = "framed_reviews") -> DataFrame:
    """Six review fields of each framed message as text, decoding each message once."""
    reg = registry(spark, tables_dir)
    return pl.framed_extract_fields(topics.topic_scan(table(spark, tables_dir, messages), FRAMED_REVIEW_TOPIC), reg.schemas_by_id(), _latest_review(reg), SIX_FIELDS)


def framed_extract_fields(spark: SparkSession, tables_dir: str, messages: str = "framed_reviews") -> DataFrame:
    """``customer_id``, ``review_source`` and a name no schema has, as text."""
    reg = registry(spark, tables_dir)
    names = ["customer_id", "review_source", "no_such_field"]
    return pl.framed_extract_fields(topics.topic_scan(table(spark, tables_dir, messages), FRAMED_REVIEW_TOPIC), reg.schemas_by_id(), _latest_review(reg), names)


def decode_with_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decode the framed review topic, setting malformed messages aside.

    Every message lands in exactly one part of the table written to ``out`` (by default a
    new folder below the shared one): ``rejected=false`` holds the typed rows, which are
    returned, and ``rejected=true`` the others with ``partition``, ``offset``,
    ``reject_reason`` and the raw ``value``.  The topic is decoded once.
    """
    reg = registry(spark, tables_dir)
    flagged = pl.framed_decode(
        _framed(spark, tables_dir), reg.schemas_by_id(), _latest_review(reg),
        keep=["partition", "offset", "value"], on_error="flag",
    )
    rejected = F.col("reject_reason").isNotNull()
    out = out or run_dir(spark, "review_quarantine")
    flagged.withColumns({"value": F.when(rejected, F.col("value")), "rejected": rejected}).write.partitionBy("rejected").parquet(out)
    stored = spark.read.schema(flagged.schema.add("rejected", "boolean")).parquet(out)
    return stored.where("not rejected").drop("value", "schema_id", "reject_reason", "rejected")


def topic_schema_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framed messages counted per status (ok or reject reason) and schema id."""
    reg = registry(spark, tables_dir)
    flagged = pl.framed_decode(
        _framed(spark, tables_dir), reg.schemas_by_id(), _latest_review(reg), on_error="flag", fields=[]
    )
    return flagged.groupBy(
        F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("status"), F.col("schema_id")
    ).agg(F.count(F.lit(1)).alias("messages"))


def profit_from_framed_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per marketplace over the well-formed framed messages (redeliveries count)."""
    reg = registry(spark, tables_dir)
    decoded = pl.framed_decode(
        _framed(spark, tables_dir), reg.schemas_by_id(), _latest_review(reg),
        on_error="flag", fields=["marketplace", "sale_price", "market_price"],
    )
    return rv.profit_by_marketplace(decoded.where(F.col("reject_reason").isNull()))


def _raw_writer(reg: SchemaRegistry) -> str:
    return reg.latest(RAW_REVIEW_SUBJECT).schema_json


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw review messages decoded to a ``data`` struct, then flattened to its 16 fields."""
    writer = _raw_writer(registry(spark, tables_dir))
    return pl.flatten_struct(pl.pack_struct(pl.avro_decode(_raw(spark, tables_dir), writer), "data"), "data")


def profit_from_raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per marketplace over every raw review message, redeliveries included."""
    reg = registry(spark, tables_dir)
    return rv.profit_by_marketplace(pl.avro_decode(_raw(spark, tables_dir), _raw_writer(reg)))


def dedup_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first copy of each redelivered message (same topic, key and value)."""
    return msg.dedup_redelivered(_messages(spark, tables_dir))


def late_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, late messages and the largest lateness in seconds."""
    return msg.late_message_audit(_messages(spark, tables_dir))


def late_messages_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late messages and the largest lateness per topic partition, to find the lagging producer."""
    return msg.late_message_audit(_messages(spark, tables_dir), by=("topic", "partition"))


# --------------------------------------------------------------- writing


def avro_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review as a raw record under its derived schema (schema text on the column)."""
    encoded = pl.avro_encode(_reviews(spark, tables_dir))
    print(pl.payload_schema(encoded))
    return encoded


def keyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews as messages keyed by customer id text with a raw derived-schema payload."""
    reviews = _reviews(spark, tables_dir)
    encoded = pl.avro_encode(reviews.withColumn("_key", F.col("customer_id")), keep=["_key"])
    return pl.keyed_messages(encoded, "_key")


def framed_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews as framed messages under the declared schema, registered under its subject."""
    reg = registry(spark, tables_dir)
    declared = declared_review_schema(reg)
    schema_id = reg.register(REVIEW_SUBJECT, declared)
    return pl.framed_encode(_reviews(spark, tables_dir), declared, schema_id)


def topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the snapshot's keys and values to a new topic and read this run's messages back."""
    folder = run_dir(spark, "topic_copy")
    topics.topic_sink(_messages(spark, tables_dir).select("key", "value"), "copied-messages", folder)
    return topics.read_topic(spark, "copied-messages", folder).select("key", "value")


def _publish(messages: DataFrame, topic: str, folder: str) -> DataFrame:
    """Append messages to a new or existing topic in ``folder``, and return the whole topic."""
    spark = messages.sparkSession
    try:
        last = topics.read_topic(spark, topic, folder).agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    topics.topic_sink(messages, topic, folder, sequence=0 if last is None else last + 1)
    return topics.read_topic(spark, topic, folder)


def _publish_raw(reviews: DataFrame, topic: str, folder: str) -> tuple[DataFrame, str]:
    """Publish reviews keyed by customer id as raw derived-schema records; returns (topic, schema)."""
    encoded = pl.avro_encode(reviews.withColumn("_key", F.col("customer_id")), keep=["_key"])
    return _publish(pl.keyed_messages(encoded, "_key"), topic, folder), pl.payload_schema(encoded)


def _decode_raw(messages: DataFrame, writer_json: str) -> DataFrame:
    decoded = pl.avro_decode(messages.withColumn("_key", F.col("key").cast("string")), writer_json, keep=["_key"])
    return decoded.withColumnRenamed("_key", "key")


def raw_topic_roundtrip(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish reviews as keyed raw messages, read the topic back and decode it.

    The topic lies in ``out`` (by default a new folder); messages already there stay.
    """
    messages, schema = _publish_raw(_reviews(spark, tables_dir), "reviews-raw-roundtrip", out or run_dir(spark, "raw_topic"))
    return _decode_raw(messages, schema)


def raw_topic_registered(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The raw round trip, with the written schema registered under the topic's subject.

    The reader takes the subject's latest schema from the registry, which is
    the schema the writer really used; payloads stay unframed.  Below ``out`` (by default a
    new folder), ``messages`` has the topic and ``schemas`` the registry, where later runs
    find the schema and register an equal one under the same id.
    """
    out = out or run_dir(spark, "registered_topic")
    topic = "reviews-raw-registered"
    messages, schema = _publish_raw(_reviews(spark, tables_dir), topic, f"{out}/messages")
    reg = lasting_registry(spark, tables_dir, f"{out}/schemas")
    reg.register(subject_for(topic), schema)
    reg.save(spark, f"{out}/schemas/{new_run()}")
    reg = SchemaRegistry.load(spark, f"{out}/schemas/*")
    return _decode_raw(messages, reg.latest(subject_for(topic)).schema_json)


def profit_to_framed_topic(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish profit per marketplace as unkeyed framed messages under the profit schema.

    A marketplace without a priced review fails the job (profit is
    required).  Output: each message read back with its decoded values.  The topic lies in
    ``out`` (by default a new folder); messages already there stay.
    """
    reg = registry(spark, tables_dir)
    schema = reg.latest(PROFIT_SUBJECT).schema_json
    schema_id = reg.register(PROFIT_SUBJECT, schema)
    profit = conform_to_schema(rv.profit_by_marketplace(_reviews(spark, tables_dir)), schema)
    messages = pl.framed_encode(profit, schema, schema_id).select("value")
    published = _publish(messages, PROFIT_TOPIC, out or run_dir(spark, "profit_topic"))
    decoded = pl.framed_decode(published, {schema_id: schema}, schema, keep=["key", "value"])
    return decoded.select("marketplace", "profit", "key", "value")


def migrate_topic_to_latest_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-encode every well-formed framed review under the subject's latest schema id.

    The re-encoded messages are appended to a new topic; messages already
    under the latest id come out byte for byte the same.  Each message is encoded
    once; the topic and the result come from the stored messages.
    """
    reg = registry(spark, tables_dir)
    latest = reg.latest(REVIEW_SUBJECT)
    good = decode_with_quarantine(spark, tables_dir)
    encoded = pl.framed_encode(good, latest.schema_json, latest.schema_id, keep=["partition", "offset"])
    migrated = stored(encoded, "migrated_messages")
    folder = run_dir(spark, "migrated_topic")
    topics.topic_sink(migrated.select("value"), f"{FRAMED_REVIEW_TOPIC}-v{latest.version}", folder)
    return migrated


def schema_compatibility_check(
    spark: SparkSession, tables_dir: str, candidate: str | None = None, out: str | None = None
) -> DataFrame:
    """Check each subject's latest schema against every earlier version and the topic's data.

    For every earlier version the schemas are resolved (reader = latest); the
    framed review messages written under that version's id are then decoded
    with the latest schema as reader, counting those that read back.

    ``candidate`` is a new schema for the framed reviews, checked as if it were their latest
    version.  If all schemas can be resolved, the registry with it is saved in ``out`` (by
    default a new folder), where later runs find it; otherwise nothing is registered.
    """
    out = out or run_dir(spark, "checked_schemas")
    reg = lasting_registry(spark, tables_dir, out)
    if candidate is not None:
        reg.register(REVIEW_SUBJECT, candidate)  # lasts only if it is saved below
    rows = []
    for subject in reg.subjects():
        latest = reg.latest(subject)
        for earlier in reg.versions(subject):
            if earlier.version == latest.version:
                continue
            try:
                check_resolvable(earlier.record, latest.record)
                ok = True
            except ValueError:
                ok = False
            rows.append((subject, earlier.version, earlier.schema_id, latest.version, latest.schema_id, ok))
    checks = spark.createDataFrame(
        rows,
        "subject string, writer_version int, writer_id long, reader_version int, reader_id long, schemas_compatible boolean",
    )
    latest_review = reg.latest(REVIEW_SUBJECT)
    earlier_ids = {e.schema_id: e.schema_json for e in reg.versions(REVIEW_SUBJECT)}
    unreadable = {r[2] for r in rows if r[0] == REVIEW_SUBJECT and not r[5]}
    writers = {i: schema for i, schema in earlier_ids.items() if i not in unreadable}
    flagged = pl.framed_decode(_framed(spark, tables_dir), writers, latest_review.schema_json, on_error="flag", fields=[])
    per_id = flagged.where(F.col("schema_id").isin(list(earlier_ids))).groupBy(F.col("schema_id").alias("writer_id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reject_reason").isNull()).alias("readable"),
    )
    result = checks.join(per_id, "writer_id", "left").select(
        "subject", "writer_version", "writer_id", "reader_version", "reader_id", "schemas_compatible",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("readable", F.lit(0)).alias("readable"),
    )
    if all(r[5] for r in rows):
        reg.save(spark, f"{out}/{new_run()}")
    return result


def build_reviews_framed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random reviews from the product feed published as framed messages (declared schema).

    As many reviews as the review table holds are built; the declared schema
    is looked up (registered) under its subject, the messages are appended
    to a topic, read back and decoded with that schema.
    """
    reg = registry(spark, tables_dir)
    declared = declared_review_schema(reg)
    schema_id = reg.register(REVIEW_SUBJECT, declared)
    n = _reviews(spark, tables_dir).count()
    rows = build_review_rows(spark, table(spark, tables_dir, "product_feed"), declared, n, DEFAULT_SEED)
    folder = run_dir(spark, "built_review_topic")
    topics.topic_sink(pl.framed_encode(rows, declared, schema_id).select("value"), FRAMED_REVIEW_TOPIC, folder)
    published = topics.read_topic(spark, FRAMED_REVIEW_TOPIC, folder)
    decoded = pl.framed_decode(published, {schema_id: declared}, declared, keep=["value"])
    return decoded
