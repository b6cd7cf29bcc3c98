"""Streaming jobs: review files and topics as streams, running profit, resumable
progress, and streamed invoices.

Each job stages its input from the tables (container files or a message
table below the shared folder), runs the stream to the end of the available
input with ``availableNow`` and returns what the sink wrote.  Progress and
state live in a checkpoint folder that is never wiped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import invoices as inv
from marketlane.operators import payloads as pl
from marketlane.operators.reviews import profit_by_marketplace
from marketlane.plans.common import (
    BATCH_BYTES,
    SIX_FIELDS,
    FRAMED_REVIEW_TOPIC,
    INVOICE_TOPIC,
    PROFIT_SUBJECT,
    PROFIT_TOPIC,
    RAW_REVIEW_SUBJECT,
    RAW_REVIEW_TOPIC,
    REVIEW_SUBJECT,
    declared_review_schema,
    file_count,
    registry,
    table,
)
from marketlane.plans.invoice_jobs import invoices_to_json_topic
from marketlane.session import checkpoint, run_dir
from marketlane.sources import topics
from marketlane.sources.row_ids import with_row_id
from marketlane.sources.avro_files import avro_sink_declared, stream_avro_files as avro_file_stream
from marketlane.streaming import profit as sp
from marketlane.streaming import sinks

# Fewest container files the review table is split into when it is streamed
# (one file per micro-batch); larger tables get one file per ROWS_PER_FILE rows.
STREAM_FILES = 6
# Micro-batches the restart jobs let through before stopping the query.
BATCHES_BEFORE_STOP = 2
# Invoice keys per folder of the nested lines that the invoice stream joins.
KEYS_PER_RANGE = 1_000_000

STREAM_AVRO_FILES_SQL = "SELECT * FROM reviews"
STREAM_RUNNING_PROFIT_SQL = """
SELECT marketplace, SUM(market_price - sale_price) AS profit FROM reviews GROUP BY marketplace
"""
STREAM_RESUME_SQL = STREAM_RUNNING_PROFIT_SQL
STREAM_RESTART_NO_DOUBLE_COUNT_SQL = STREAM_RUNNING_PROFIT_SQL
STREAM_PROFIT_TO_TOPIC_SQL = STREAM_RUNNING_PROFIT_SQL
CHANGELOG_LATEST_TOTALS_SQL = STREAM_RUNNING_PROFIT_SQL
STREAM_TOPIC_SQL = """
SELECT topic, "partition", "offset", "key", "value", "timestamp", timestampType
FROM review_messages WHERE topic = 'shop-reviews-framed'
"""


def _review_files(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Reviews stored as container files under the declared schema; (folder, schema)."""
    declared = declared_review_schema(registry(spark, tables_dir))
    folder = run_dir(spark, "review_files")
    reviews = table(spark, tables_dir, "reviews")
    files = file_count(spark, reviews, at_least=STREAM_FILES)
    avro_sink_declared(reviews, folder, declared, files, mode="overwrite")
    return folder, declared


def _messages(spark: SparkSession, tables_dir: str, name: str, topic: str) -> DataFrame:
    """One topic of a message table as a stream, in micro-batches that keep all cores busy.

    The path is a pattern because a file stream takes a single file only as one.
    """
    return topics.stream_topic(spark, topic, f"{tables_dir.rstrip('/')}/{name}.parque[t]", max_bytes_per_trigger=BATCH_BYTES)


def _take_in(stream: DataFrame, out: str, show: bool = False) -> DataFrame:
    """Write what a stream has now to ``out/rows``, and return all rows there.

    Progress lies in ``out/progress``, so a later call takes in only what came since.
    """
    writer = sinks.console_writer if show else sinks.batch_table_writer
    sinks.run_to_end(stream, writer(f"{out}/rows"), f"{out}/progress")
    return sinks.read_batches(stream.sparkSession, f"{out}/rows")


def stream_avro_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review container files streamed one file per micro-batch; all rows once."""
    folder, declared = _review_files(spark, tables_dir)
    out = run_dir(spark, "stream_rows")
    sinks.run_to_end(avro_file_stream(spark, folder, declared, 1), sinks.batch_table_writer(out), run_dir(spark, "ckpt"))
    return sinks.read_batches(spark, out)


def stream_topic(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The framed review topic streamed from its earliest offset; every message once.

    Rows and progress lie below ``out`` (by default a new folder), from where a later call goes on.
    """
    stream = _messages(spark, tables_dir, "review_messages", FRAMED_REVIEW_TOPIC)
    return _take_in(stream, out or run_dir(spark, "stream_messages")).select(*topics.MESSAGE_COLUMNS)


def _profit_changelog(spark: SparkSession, folder: str, declared: str, ckpt: str, out: str) -> None:
    stream = avro_file_stream(spark, folder, declared, 1)
    sinks.run_to_end(
        sp.running_profit(stream), sp.changelog_writer(out), ckpt, output_mode="update",
        state_partitions=sp.STATE_PARTITIONS,
    )


def stream_running_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running profit per marketplace over streamed review files; the last total per key."""
    folder, declared = _review_files(spark, tables_dir)
    out = run_dir(spark, "profit_changelog")
    _profit_changelog(spark, folder, declared, run_dir(spark, "ckpt"), out)
    return sp.latest_totals(sinks.read_batches(spark, out))


def _stop_and_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the running-profit stream for a few batches, stop it, restart it from its checkpoint.

    Raises if the final totals differ from the batch aggregate over the same
    rows, i.e. if any input was counted twice or skipped.
    """
    folder, declared = _review_files(spark, tables_dir)
    out = run_dir(spark, "profit_changelog")
    ckpt = run_dir(spark, "ckpt")
    stream = sp.running_profit(avro_file_stream(spark, folder, declared, 1))
    sinks.run_batches_then_stop(
        stream, sp.changelog_writer(out), ckpt, BATCHES_BEFORE_STOP, "update", state_partitions=sp.STATE_PARTITIONS
    )
    _profit_changelog(spark, folder, declared, ckpt, out)
    final = checkpoint(sp.latest_totals(sinks.read_batches(spark, out)))
    expected = profit_by_marketplace(table(spark, tables_dir, "reviews"))
    diff = final.join(expected.withColumnRenamed("profit", "_exp"), "marketplace", "full_outer").where(
        ~F.col("profit").eqNullSafe(F.col("_exp"))
        & ~(F.abs(F.col("profit") - F.col("_exp")) <= F.lit(1e-6) * F.greatest(F.abs("_exp"), F.lit(1.0)))
    )
    if diff.limit(1).count():
        raise RuntimeError("restarted stream disagrees with the batch totals")
    return final


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running profit that survives a stop and restart with the same checkpoint folder."""
    return _stop_and_restart(spark, tables_dir)


def stream_restart_no_double_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the running profit mid-way, restart it, and check nothing was counted twice."""
    return _stop_and_restart(spark, tables_dir)


def stream_files_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review files streamed one per batch to keyed raw messages in a topic."""
    folder, declared = _review_files(spark, tables_dir)
    stream = avro_file_stream(spark, folder, declared, 1)
    encoded = pl.avro_encode(stream.withColumn("_key", F.col("customer_id")), keep=["_key"])
    messages = pl.keyed_messages(encoded, "_key")
    out = run_dir(spark, "files_topic")
    topic = "reviews-from-files"
    sinks.run_to_end(messages, topics.foreach_batch_topic_writer(topic, out), run_dir(spark, "ckpt"))
    return topics.read_message_table(spark, out, topic).select("key", "value")


def stream_topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed raw reviews published from a stream, at least once; the written messages."""
    return stream_files_to_topic(spark, tables_dir)


def _decoded_raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = registry(spark, tables_dir)
    stream = _messages(spark, tables_dir, "review_messages", RAW_REVIEW_TOPIC)
    return pl.avro_decode(stream, reg.latest(RAW_REVIEW_SUBJECT).schema_json)


def stream_raw_topic(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The raw review topic streamed and decoded; each batch printed, all rows returned.

    Rows and progress lie below ``out`` (by default a new folder), from where a later call goes on.
    """
    return _take_in(_decoded_raw_stream(spark, tables_dir), out or run_dir(spark, "raw_rows"), show=True)


def stream_framed_topic(
    spark: SparkSession, tables_dir: str, messages: str = "framed_reviews", out: str | None = None
) -> DataFrame:
    """The framed review topic streamed into rows of the subject's latest schema.

    ``messages`` names the message table.  Each batch is shown; a malformed non-null
    message stops the query with an error naming it.  Rows and progress lie below ``out``
    (by default a new folder); a later call with the same folder reads only new messages.
    """
    reg = registry(spark, tables_dir)
    stream = _messages(spark, tables_dir, messages, FRAMED_REVIEW_TOPIC)
    decoded = pl.framed_decode(stream, reg.schemas_by_id(), reg.latest(REVIEW_SUBJECT).schema_json)
    return _take_in(decoded, out or run_dir(spark, "framed_rows"), show=True)


def stream_framed_topic_fields(
    spark: SparkSession, tables_dir: str, messages: str = "framed_reviews", out: str | None = None
) -> DataFrame:
    """Six review fields of each framed message as text, streamed as in :func:`stream_framed_topic`."""
    reg = registry(spark, tables_dir)
    stream = _messages(spark, tables_dir, messages, FRAMED_REVIEW_TOPIC)
    fields = pl.framed_extract_fields(stream, reg.schemas_by_id(), reg.latest(REVIEW_SUBJECT).schema_json, SIX_FIELDS)
    return _take_in(fields, out or run_dir(spark, "framed_fields"), show=True)


def stream_decode_with_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The framed topic streamed: good rows to one table, malformed messages to a quarantine table.

    Both tables and the progress lie below ``out`` (by default a new folder), from where a
    later call goes on.
    """
    out = out or run_dir(spark, "decoded_topic")
    reg = registry(spark, tables_dir)
    stream = _messages(spark, tables_dir, "review_messages", FRAMED_REVIEW_TOPIC)
    flagged = pl.framed_decode(
        stream, reg.schemas_by_id(), reg.latest(REVIEW_SUBJECT).schema_json,
        keep=["partition", "offset", "value"], on_error="flag",
    )
    good_out, bad_out = f"{out}/rows", f"{out}/quarantine"
    run = sinks.new_run()

    def route(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the batch; keep it cached (a lost block is re-read from the source).
        saved = batch.persist()
        rejected = saved.where(F.col("reject_reason").isNotNull()).select(
            "partition", "offset", F.col("reject_reason").alias("reason"), "value"
        )
        sinks.write_batch(rejected, bad_out, batch_id, run)
        good = saved.where(F.col("reject_reason").isNull()).drop("value", "schema_id", "reject_reason")
        sinks.write_batch(good, good_out, batch_id, run)
        saved.unpersist()

    sinks.run_to_end(flagged, route, f"{out}/progress")
    return sinks.read_batches(spark, good_out)


def _publish_running_profit(spark: SparkSession, tables_dir: str) -> tuple[str, dict[int, str]]:
    reg = registry(spark, tables_dir)
    schema = reg.latest(PROFIT_SUBJECT).schema_json
    schema_id = reg.register(PROFIT_SUBJECT, schema)
    folder, declared = _review_files(spark, tables_dir)
    out = run_dir(spark, "profit_topic")
    stream = sp.running_profit(avro_file_stream(spark, folder, declared, 1))
    writer = sp.framed_changelog_writer(PROFIT_TOPIC, out, schema, schema_id)
    sinks.run_to_end(stream, writer, run_dir(spark, "ckpt"), output_mode="update", state_partitions=sp.STATE_PARTITIONS)
    return out, {schema_id: schema}


def changelog_latest_totals_from(messages: DataFrame, schemas: dict[int, str], reader_json: str) -> DataFrame:
    """Latest total per marketplace from an unkeyed running-profit changelog topic.

    Messages are ordered by offset (then timestamp); each replaces the
    previous total of its marketplace.
    """
    decoded = pl.framed_decode(messages, schemas, reader_json, keep=["offset", "timestamp"])
    return sp.latest_totals(decoded.withColumn("_order", F.struct("offset", "timestamp")), "_order")


def stream_profit_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running profit from streamed review files, each update published as a framed message."""
    out, schemas = _publish_running_profit(spark, tables_dir)
    (schema,) = schemas.values()
    return changelog_latest_totals_from(topics.read_message_table(spark, out, PROFIT_TOPIC), schemas, schema)


def changelog_latest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the latest total per marketplace from a running-profit changelog topic.

    The changelog is the topic the streaming profit job publishes from the
    review table.
    """
    return stream_profit_to_topic(spark, tables_dir)


def stream_invoices_to_json_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice headers streamed in arrival order, each assembled and published as JSON.

    Lines are nested once and stored by ranges of the invoice key; a micro-batch reads
    only the ranges that its keys fall in.  A repeated header yields the same message again.
    """
    headers = table(spark, tables_dir, "pos_headers")
    staged = f"{run_dir(spark, 'header_files')}/headers"
    files = file_count(spark, headers, at_least=STREAM_FILES)
    in_arrival_order = with_row_id(headers).repartitionByRange(files, "row_id").sortWithinPartitions("row_id")
    in_arrival_order.drop("row_id").write.parquet(staged)
    values = inv.line_values(table(spark, tables_dir, "pos_lines"), table(spark, tables_dir, "pos_products"))
    key_range = F.floor(F.col("invoice_key") / KEYS_PER_RANGE)
    nested = inv.invoice_totals(values).withColumn("key_range", key_range)
    by_range = run_dir(spark, "nested_lines")
    nested.repartitionByRange("invoice_key").write.partitionBy("key_range").parquet(by_range)
    totals = spark.read.schema(nested.schema).parquet(by_range)
    addresses = table(spark, tables_dir, "delivery_addresses")
    stream = spark.readStream.schema(headers.schema).option("maxFilesPerTrigger", 1).parquet(staged)
    out = run_dir(spark, "invoice_topic")
    run = sinks.new_run()

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranges = [row[0] for row in batch.select(key_range).distinct().collect()]
        lines = totals.where(F.col("key_range").isin(ranges)).drop("key_range")
        invoices = inv.assemble_invoices(batch, None, addresses, totals=lines)
        sinks.write_batch(inv.invoices_json(invoices), out, batch_id, run)

    sinks.run_to_end(stream, publish, run_dir(spark, "ckpt"))
    return sinks.read_batches(spark, out).select("InvoiceNumber", "key", "value")


def flatten_invoice_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON invoice topic streamed into a sales table with one row per sold line."""
    folder = run_dir(spark, "invoice_topic")
    invoices_to_json_topic(spark, tables_dir, folder)
    return stream_sales(spark, folder, run_dir(spark, "sales"))


def stream_sales(spark: SparkSession, topic_path: str, out: str) -> DataFrame:
    """Add the new invoices of a message table to the sales table below ``out``, and return it.

    Progress is kept beside the table, so a later call goes on where the last one stopped
    and no line is written twice.
    """
    messages = topics.stream_topic(spark, INVOICE_TOPIC, topic_path)
    query = (
        inv.flatten_invoices(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/progress")
        .trigger(availableNow=True)
        .start(f"{out}/rows")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/rows")
