"""Names and loaders shared by the jobs in this package.

Every job takes ``(spark, tables_dir)``: a folder holding the retail tables
as Parquet (``reviews.parquet``, ``review_messages.parquet``, ...).  Output
and scratch tables go below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlane.session import read_table, run_dir
from marketlane.sources.registry import SchemaRegistry, subject_for

# Topics the review and invoice producers publish to.
FRAMED_REVIEW_TOPIC = "shop-reviews-framed"
RAW_REVIEW_TOPIC = "shop-reviews-raw"
PROFIT_TOPIC = "shop-profit"
INVOICE_TOPIC = "pos-invoices"
# Subjects under which the review and profit schemas are registered.
REVIEW_SUBJECT = subject_for(FRAMED_REVIEW_TOPIC)
RAW_REVIEW_SUBJECT = subject_for(RAW_REVIEW_TOPIC)
PROFIT_SUBJECT = subject_for(PROFIT_TOPIC)
SHOPPER_SUBJECT = "shop-shoppers-value"
# The declared review schema is the first version of the framed review subject.
DECLARED_REVIEW_VERSION = 1
# Review fields that the text readers return unless told otherwise.
SIX_FIELDS = ["marketplace", "customer_id", "review_id", "product_id", "product_title", "category"]
# Default seed of the random builders.
DEFAULT_SEED = 42
# Rows per container file when a job stores a table as files.
ROWS_PER_FILE = 2_000_000
# Bytes of message files, about, that a stream takes in at once.
BATCH_BYTES = 1 << 30


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in ``tables_dir``."""
    return read_table(spark, tables_dir, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once below the shared folder and read it from there."""
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def registry(spark: SparkSession, tables_dir: str) -> SchemaRegistry:
    """The schema registry snapshot stored with the tables."""
    return SchemaRegistry.from_table(table(spark, tables_dir, "schema_versions"))


def lasting_registry(spark: SparkSession, tables_dir: str, folder: str) -> SchemaRegistry:
    """The registry that earlier runs saved in ``folder``, or the snapshot if there is none."""
    try:
        return SchemaRegistry.load(spark, f"{folder}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return registry(spark, tables_dir)


def declared_review_schema(reg: SchemaRegistry) -> str:
    """The declared review schema: version 1 of the framed review subject."""
    return reg.version(REVIEW_SUBJECT, DECLARED_REVIEW_VERSION).schema_json


def file_count(spark: SparkSession, df: DataFrame, at_least: int | None = None) -> int:
    """Files to spread a table over: one per ``ROWS_PER_FILE`` rows, at least one per core.

    The row count of a Parquet scan comes from file footers, so this is cheap.
    """
    floor = at_least if at_least is not None else spark.sparkContext.defaultParallelism
    return max(floor, -(-df.count() // ROWS_PER_FILE))
