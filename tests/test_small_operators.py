"""Smaller operators on rows built here."""

import json

import pytest
from pyspark.sql import functions as F

from marketlane.functions.avro_schema import check_resolvable, parse_record_schema
from marketlane.operators import catalog as cat
from marketlane.operators import payloads as pl
from marketlane.session import run_dir
from marketlane.sources import text_files
from marketlane.sources.registry import SchemaRegistry


def test_project_keep_and_drop(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert cat.project_columns(df, keep=["z", "x"]).columns == ["z", "x"]
    assert cat.project_columns(df, drop=["y", "nope"]).columns == ["x", "z"]
    with pytest.raises(ValueError, match="nope"):
        cat.project_columns(df, keep=["x", "nope"])


def test_rename_ignores_absent_sources(spark):
    df = spark.createDataFrame([("1", "t")], "index string, type string")
    assert cat.rename_columns(df).columns == ["product_id", "product_type"]


def test_preview_with_order(spark):
    df = spark.range(0, 100).select((F.col("id") * 7 % 100).alias("v"))
    assert [r[0] for r in cat.preview(df, 5, order_by=["v"], show=False).collect()] == [0, 1, 2, 3, 4]
    assert cat.preview(df, 500, show=False).count() == 100


def test_pack_flatten_and_messages(spark):
    df = spark.createDataFrame([(1, "a"), (None, None)], "k int, s string")
    packed = pl.pack_struct(df)
    assert packed.columns == ["data"]
    assert sorted(pl.flatten_struct(packed).collect(), key=str) == sorted(df.collect(), key=str)
    msgs = pl.keyed_messages(df.withColumn("value", F.col("s").cast("binary")), "k")
    assert sorted((r["key"], r["value"]) for r in msgs.collect() if r["key"]) == [("1", bytearray(b"a"))]
    assert pl.keyed_messages(df.withColumn("value", F.lit(b"x")), None).where("key IS NOT NULL").count() == 0


def test_registry_roundtrip_through_a_table(spark):
    reg = SchemaRegistry()
    text = json.dumps({"type": "record", "name": "R", "fields": [{"name": "a", "type": "int"}]})
    first = reg.register("t-value", text)
    wider = json.dumps({"type": "record", "name": "R", "fields": [{"name": "a", "type": "int"}, {"name": "b", "type": ["null", "string"], "default": None}]})
    second = reg.register("t-value", wider, check_compatible=True)
    path = f"{run_dir(spark, 'test_registry')}/registry"
    reg.save(spark, path)
    back = SchemaRegistry.load(spark, path)
    assert back.latest("t-value").schema_id == second and back.version("t-value", 1).schema_id == first
    incompatible = json.dumps({"type": "record", "name": "R", "fields": [{"name": "c", "type": "int"}]})
    with pytest.raises(ValueError, match="'c'"):
        back.register("t-value", incompatible, check_compatible=True)


def test_decode_promotes_numbers(spark):
    writer = json.dumps({"type": "record", "name": "R", "fields": [{"name": "a", "type": "int"}, {"name": "f", "type": "float"}]})
    reader = json.dumps({"type": "record", "name": "R", "fields": [{"name": "a", "type": "long"}, {"name": "f", "type": "double"}]})
    check_resolvable(parse_record_schema(writer), parse_record_schema(reader))
    df = spark.createDataFrame([(5, 1.5)], "a int, f float")
    out = pl.avro_decode(pl.avro_encode(df, writer), writer, reader)
    assert out.schema.simpleString() == "struct<a:bigint,f:double>"
    assert out.first() == (5, 1.5)


def test_empty_json_array(spark):
    path = f"{run_dir(spark, 'test_json')}/items"
    empty = spark.createDataFrame([], "ItemCode bigint, ItemDescription string, ItemPrice string, ItemQty int")
    text_files.json_array_sink(empty, path)
    assert text_files.json_array_scan(spark, path).count() == 0
