"""Topics as DataFrames of messages.

A message has the columns a topic source gives: ``topic, partition, offset,
key, value, timestamp, timestampType``.  With a broker address the Kafka
source and sink are used; without one a topic lives in a *message table*: a
Parquet folder partitioned by ``topic``, which batch and streaming reads scan
like any other table (filters on ``topic`` prune folders).

Appends to a message table stamp ``partition`` with the writing task,
``offset`` with an append sequence (the micro-batch id for streams) and
``timestamp`` with the write time, so readers can order a changelog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Producer settings for durable appends: wait for all in-sync replicas, retry.
DURABLE_PRODUCER = {"kafka.acks": "all", "kafka.retries": "10"}


def topic_scan(messages: DataFrame, topic: str) -> DataFrame:
    """Every message of one topic, all seven columns unchanged (exact name match)."""
    return messages.where(F.col("topic") == F.lit(topic)).select(*MESSAGE_COLUMNS)


def read_topic(
    spark: SparkSession,
    topic: str,
    path: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Read one topic as a bounded table from its earliest offset."""
    if bootstrap_servers:
        df = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
        return df.select(*MESSAGE_COLUMNS)
    _need_path(path)
    return topic_scan(spark.read.schema(_stored_schema()).parquet(path), topic)


def stream_topic(
    spark: SparkSession,
    topic: str,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream one topic from its earliest offset as message rows.

    A micro-batch of a message table takes all new files, or those up to one of the limits.
    """
    if bootstrap_servers:
        df = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
        return df.select(*MESSAGE_COLUMNS)
    _need_path(path)
    reader = spark.readStream.schema(_stored_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return topic_scan(reader.parquet(path), topic)


def _need_path(path: str | None) -> None:
    if not path:
        raise ValueError("give either a message-table path or Kafka bootstrap servers")


def _stored_schema() -> T.StructType:
    # Partition column last, as Spark lists it for a folder partitioned by topic.
    return T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name != "topic"] + [MESSAGE_SCHEMA["topic"]])


def _as_binary(c: Column, dtype: T.DataType) -> Column:
    return c if isinstance(dtype, T.BinaryType) else c.cast("string").cast("binary")


def as_messages(df: DataFrame, topic: str, sequence: int | Column = 0) -> DataFrame:
    """Shape a ``value`` (and optional ``key``) table as message-table rows."""
    key = _as_binary(F.col("key"), df.schema["key"].dataType) if "key" in df.columns else F.lit(None).cast("binary")
    value = _as_binary(F.col("value"), df.schema["value"].dataType)
    seq = sequence if isinstance(sequence, Column) else F.lit(int(sequence))
    return df.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        seq.cast("long").alias("offset"),
        key.alias("key"),
        value.alias("value"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def topic_sink(
    df: DataFrame,
    topic: str,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    sequence: int = 0,
    producer_options: dict[str, str] | None = None,
) -> None:
    """Append ``value`` and optional ``key`` columns (text is sent as UTF-8) to a topic.

    Against a broker the producer waits for all replicas and retries
    (``acks=all``, 10 retries) unless ``producer_options`` says otherwise.
    """
    if bootstrap_servers:
        key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
        writer = df.select(key.alias("key"), F.col("value").cast("binary").alias("value")).write.format("kafka")
        for k, v in {**DURABLE_PRODUCER, **(producer_options or {})}.items():
            writer = writer.option(k, v)
        writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
        return
    _need_path(path)
    as_messages(df, topic, sequence).write.mode("append").partitionBy("topic").parquet(path)


def stage_topic(messages: DataFrame, path: str) -> None:
    """Copy a snapshot of messages into a message table, one file group per topic partition.

    Files are cut per source partition in offset order, so a file stream over
    the table replays each partition in order.
    """
    (
        messages.select(*MESSAGE_COLUMNS)
        .repartitionByRange(F.col("topic"), F.col("partition"), F.col("offset"))
        .sortWithinPartitions("topic", "partition", "offset")
        .write.mode("append")
        .partitionBy("topic")
        .parquet(path)
    )


def foreach_batch_topic_writer(topic: str, path: str):
    """A ``foreachBatch`` function appending each micro-batch to a message table.

    Each batch is written once per run of the query; a batch replayed after
    a failure is written again under the new run and readers keep one run per
    batch (see :func:`read_message_table`), so no message appears twice.
    """
    from marketlane.streaming.sinks import new_run, write_batch

    run = new_run()

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(as_messages(batch, topic, batch_id).drop("topic"), f"{path}/topic={topic}", batch_id, run)

    return write


def read_message_table(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """All messages of a topic in a message table written by stream sinks (one run per batch)."""
    from marketlane.streaming.sinks import read_batches

    df = read_batches(spark, f"{path}/topic={topic}")
    return df.select(F.lit(topic).alias("topic"), *[c for c in MESSAGE_COLUMNS if c != "topic"])
