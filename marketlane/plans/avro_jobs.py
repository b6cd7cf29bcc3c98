"""Container-file jobs: store reviews and profit as Avro files and read them back
through a schema file or a registry subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.operators import reviews as rv
from marketlane.operators.conform import conform_to_schema as conform
from marketlane.plans.common import (
    FRAMED_REVIEW_TOPIC,
    PROFIT_SUBJECT,
    declared_review_schema,
    file_count,
    registry,
    table,
)
from marketlane.session import checkpoint, run_dir
from marketlane.sources import avro_files, text_files
from marketlane.sources.registry import subject_for

# Fewest files the declared-schema sink job writes unless told otherwise.
DEFAULT_FILES = 4

AVRO_SCAN_SQL = "SELECT * FROM reviews"
AVRO_SINK_SQL = AVRO_SCAN_SQL
AVRO_SINK_DECLARED_SQL = AVRO_SCAN_SQL
JSONL_SINK_SQL = AVRO_SCAN_SQL
AVRO_SCAN_BY_SUBJECT_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS review_source FROM reviews"
CONFORM_TO_SCHEMA_SQL = AVRO_SCAN_BY_SUBJECT_SQL
PROFIT_TO_AVRO_SQL = """
SELECT marketplace, SUM(market_price - sale_price) AS profit FROM reviews GROUP BY marketplace
"""


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "reviews")


def _stored_reviews(spark: SparkSession, tables_dir: str, declared: str) -> str:
    folder = run_dir(spark, "reviews_avro")
    reviews = _reviews(spark, tables_dir)
    avro_files.avro_sink_declared(reviews, folder, declared, file_count(spark, reviews), mode="overwrite")
    return folder


def avro_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews stored as container files, read through the declared review schema."""
    declared = declared_review_schema(registry(spark, tables_dir))
    return avro_files.avro_scan(spark, _stored_reviews(spark, tables_dir, declared), declared)


def avro_scan_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reviews read through the latest schema of the framed review topic's subject."""
    reg = registry(spark, tables_dir)
    folder = _stored_reviews(spark, tables_dir, declared_review_schema(reg))
    return avro_files.avro_scan_by_subject(spark, folder, reg, FRAMED_REVIEW_TOPIC, "kafka")


def avro_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews written under their derived schema (replacing the folder), read back."""
    folder = run_dir(spark, "reviews_derived")
    avro_files.avro_sink(_reviews(spark, tables_dir), folder, mode="overwrite")
    return avro_files.avro_scan(spark, folder)


def avro_sink_declared(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    """Reviews written as ``files`` files under the declared schema, read back.

    By default there are more files for larger tables, as one task writes each.
    """
    declared = declared_review_schema(registry(spark, tables_dir))
    folder = run_dir(spark, "reviews_declared")
    reviews = _reviews(spark, tables_dir)
    files = files or file_count(spark, reviews, at_least=DEFAULT_FILES)
    avro_files.avro_sink_declared(reviews, folder, declared, files, mode="overwrite")
    return avro_files.avro_scan(spark, folder, declared)


def profit_to_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store profit per marketplace as one container file under the profit schema.

    A marketplace without any priced review fails the job (profit is a
    required field) before anything is written.  The schema is registered
    under its subject (an identical schema keeps its id) and the file is read
    back through the schema text and through the subject.
    """
    reg = registry(spark, tables_dir)
    schema = reg.latest(PROFIT_SUBJECT).schema_json
    profit = checkpoint(conform(rv.profit_by_marketplace(_reviews(spark, tables_dir)), schema))
    folder = run_dir(spark, "profit_avro")
    avro_files.avro_sink_declared(profit, folder, schema, files=1, mode="overwrite")
    reg.register(PROFIT_SUBJECT, schema)
    by_subject = avro_files.avro_scan_by_subject(spark, folder, reg, PROFIT_SUBJECT, None)
    by_file = avro_files.avro_scan(spark, folder, schema)
    if by_subject.count() != by_file.count():
        raise RuntimeError("reading through the subject gave a different number of rows")
    return by_file


def jsonl_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews written as JSON lines (replacing the folder), read back with their schema."""
    reviews = _reviews(spark, tables_dir)
    folder = run_dir(spark, "reviews_jsonl")
    text_files.jsonl_sink(reviews, folder, mode="overwrite")
    return text_files.jsonl_scan(spark, folder, reviews.schema)


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews shaped to version 2 of the review schema (``review_source`` defaults to null)."""
    reg = registry(spark, tables_dir)
    return conform(_reviews(spark, tables_dir), reg.latest(subject_for(FRAMED_REVIEW_TOPIC)).schema_json)
