"""Container files read through reader schemas, and conforming tables to schemas."""

import json

import pytest
from pyspark.sql import functions as F

from marketlane.operators.conform import conform_to_schema
from marketlane.session import run_dir
from marketlane.sources import avro_files

PROFIT = {"type": "record", "name": "Profit", "fields": [{"name": "marketplace", "type": "string"}, {"name": "profit", "type": "double"}]}
SHOPPER = {
    "type": "record", "name": "Shopper",
    "fields": [
        {"name": "first_name", "type": "string"}, {"name": "last_name", "type": "string"},
        {"name": "age", "type": "int"}, {"name": "height", "type": "float"},
        {"name": "weight", "type": "float"}, {"name": "automated_email", "type": "boolean", "default": True},
    ],
}


def _profit_files(spark):
    folder = run_dir(spark, "test_profit")
    df = spark.createDataFrame([("US", 1.5), ("UK", -2.0)], "marketplace string, profit double")
    avro_files.avro_sink_declared(df, folder, json.dumps(PROFIT), files=2, mode="overwrite")
    return folder


def test_declared_sink_writes_n_files_and_reads_back(spark):
    folder = _profit_files(spark)
    import os

    files = [f for f in os.listdir(folder.replace("file:", "")) if f.endswith(".avro")]
    assert len(files) == 2
    assert sorted(avro_files.avro_scan(spark, folder, json.dumps(PROFIT)).collect()) == sorted(
        [("UK", -2.0), ("US", 1.5)]
    )


def test_reader_reorders_drops_and_fills_defaults(spark):
    folder = _profit_files(spark)
    reader = {
        "type": "record", "name": "Profit",
        "fields": [
            {"name": "note", "type": ["null", "string"], "default": None},
            {"name": "marketplace", "type": "string"},
        ],
    }
    got = sorted(tuple(r) for r in avro_files.avro_scan(spark, folder, json.dumps(reader)).collect())
    assert got == [(None, "UK"), (None, "US")]


def test_reader_field_without_default_fails(spark):
    folder = _profit_files(spark)
    reader = {"type": "record", "name": "Profit", "fields": [{"name": "missing", "type": "string"}, {"name": "marketplace", "type": "string"}]}
    with pytest.raises(Exception):
        avro_files.avro_scan(spark, folder, json.dumps(reader)).collect()


def test_required_null_fails_the_write_naming_the_field(spark):
    df = spark.createDataFrame([("UK", None)], "marketplace string, profit double")
    with pytest.raises(Exception, match="profit"):
        avro_files.avro_sink_declared(df, f"{run_dir(spark, 'test_null')}/out", json.dumps(PROFIT), files=1)


def test_conform_defaults_and_required_fields(spark):
    df = spark.createDataFrame([("A", "B", 30, 170.5, 60.25)], "first_name string, last_name string, age int, height double, weight double")
    out = conform_to_schema(df, json.dumps(SHOPPER)).collect()
    assert out[0]["automated_email"] is True and out[0]["height"] == pytest.approx(170.5)
    with_null = df.withColumn("automated_email", F.lit(None).cast("boolean"))
    with pytest.raises(Exception, match="automated_email"):
        conform_to_schema(with_null, json.dumps(SHOPPER)).collect()
    with pytest.raises(ValueError, match="age"):
        conform_to_schema(df.drop("age"), json.dumps(SHOPPER))


def test_compact_output_writes_one_file_in_order(spark):
    folder = run_dir(spark, "test_compact")
    df = spark.range(0, 1000, numPartitions=8).select(F.col("id").cast("int").alias("k")).orderBy("k")
    avro_files.avro_sink(df, folder, mode="overwrite", files=1)
    import os

    files = [f for f in os.listdir(folder.replace("file:", "")) if f.endswith(".avro")]
    assert len(files) == 1
    assert [r[0] for r in avro_files.avro_scan(spark, folder).collect()] == list(range(1000))
