"""Avro container files: scans through a reader schema, and sinks.

Scans and sinks use Spark's own Avro file format, so projections and filters
reach the scan and files split across tasks like any other format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.functions.avro_schema import parse_record_schema
from marketlane.operators.conform import conform_to_schema
from marketlane.session import AVRO_FORMAT
from marketlane.sources.registry import SchemaRegistry, subject_for


def avro_scan(spark: SparkSession, path: str, reader_json: str | None = None) -> DataFrame:
    """Read container files, resolving each record onto a reader schema.

    Fields match by name: a field present in the files keeps its value, an
    absent one takes the reader default, and an absent one without a default
    fails the read.  Stored fields the reader lacks are dropped.
    """
    reader = spark.read.format(AVRO_FORMAT)
    if reader_json:
        reader = reader.option("avroSchema", reader_json)
    df = reader.load(path)
    if reader_json:
        df = df.select(*parse_record_schema(reader_json).field_names)
    return df


def avro_scan_by_subject(
    spark: SparkSession, path: str, registry: SchemaRegistry, name: str, kind: str | None = "kafka"
) -> DataFrame:
    """Read container files through the latest schema registered under a subject.

    The subject is ``<name>-value`` when ``kind`` is ``kafka`` (any case), else
    ``name``.  The lookup happens once, on the driver; an unknown subject fails.
    """
    latest = registry.latest(subject_for(name, kind))
    return avro_scan(spark, path, latest.schema_json)


def avro_sink(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> None:
    """Write a table as container files under the schema derived from it.

    The derived schema is record ``topLevelRecord`` with nullable columns as
    ``[type, "null"]``.  ``files`` collapses the output to at most that many
    files (see :func:`compact_output`).  ``mode`` is Spark's save mode;
    ``"overwrite"`` replaces the folder's contents.
    """
    out = compact_output(df, files) if files else df
    out.write.format(AVRO_FORMAT).mode(mode).save(path)


def avro_sink_declared(df: DataFrame, path: str, schema_json: str, files: int, mode: str = "errorifexists") -> None:
    """Write a table as ``files`` container files under a declared schema.

    Rows are first conformed to the schema (a null in a required field fails
    naming the field), then spread round-robin over ``files`` writer tasks,
    each writing one file whose header holds the declared schema.
    """
    conformed = conform_to_schema(df, schema_json)
    (
        conformed.repartition(files)
        .write.format(AVRO_FORMAT)
        .option("avroSchema", schema_json)
        .mode(mode)
        .save(path)
    )


def compact_output(df: DataFrame, files: int = 1) -> DataFrame:
    """Collapse a result to at most ``files`` partitions, hence output files.

    ``coalesce`` merges neighbouring partitions without a shuffle, so a sorted
    input stays sorted; it narrows the last stage to ``files`` tasks, which is
    why it is opt-in.
    """
    return df.coalesce(files)


def stream_avro_files(
    spark: SparkSession, path: str, reader_json: str, files_per_trigger: int = 1
) -> DataFrame:
    """Stream a folder of container files through a declared schema.

    Each micro-batch takes at most ``files_per_trigger`` new files.
    """
    schema = parse_record_schema(reader_json).struct_type(all_nullable=True)
    return (
        spark.readStream.format(AVRO_FORMAT)
        .schema(schema)
        .option("avroSchema", reader_json)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(path)
    )
