"""Payload operators on Spark: encode, decode, framing, rejects and field extraction."""

import json

import pytest
from pyspark.sql import functions as F

from marketlane.operators import payloads as pl
from marketlane.plans.common import registry
from marketlane.sources.registry import SchemaRegistry, RegisteredSchema

from test_avro_binary import GOLDEN_REVIEW, PROFIT, REVIEW

REVIEW_V2 = json.loads(REVIEW)
REVIEW_V2["fields"].append({"name": "review_source", "type": ["null", "string"], "default": None})
REVIEW_V2 = json.dumps(REVIEW_V2)
DDL = (
    "marketplace string, customer_id int, review_id int, product_id int, product_title string, category string, "
    "sub_category string, brand string, sale_price double, market_price double, product_type string, "
    "star_rating string, helpful_votes int, total_votes int, verified_purchase string, review_date string"
)


def _reviews(spark):
    # Made-up review rows for the test, with nulls, empty and non-ASCII text.
    rows = [
        tuple(GOLDEN_REVIEW),
        ("UK", 0, 5, 7, "", "Tea, Coffee", None, "Brand ", -1.0, 0.0, "t", "NA", 0, 1, None, "2020-02-29"),
        ("India", 2**31 - 1, -(2**31), 1, "चाय ☕", None, None, None, None, None, None, None, None, None, "false", "2022-12-31"),
    ]
    return spark.createDataFrame(rows, DDL)


def test_raw_roundtrip_with_derived_schema(spark):
    df = _reviews(spark)
    encoded = pl.avro_encode(df)
    schema = pl.payload_schema(encoded)
    assert json.loads(schema)["name"] == "topLevelRecord"
    back = pl.avro_decode(encoded, schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_raw_golden_bytes_through_spark(spark):
    df = _reviews(spark).limit(1).where(F.col("marketplace") == "US")
    value = pl.avro_encode(df).first()["value"]
    assert bytes(value).hex().startswith("0004555300020200040006546561")


def test_framed_decode_mixes_ids_and_resolves_to_latest(spark):
    df = _reviews(spark)
    v1 = pl.framed_encode(df, REVIEW, 7)
    v2 = pl.framed_encode(df.withColumn("review_source", F.lit("app")), REVIEW_V2, 12)
    both = v1.unionByName(v2)
    out = pl.framed_decode(both, {7: REVIEW, 12: REVIEW_V2}, REVIEW_V2).collect()
    assert len(out) == 6
    assert sorted(r["review_source"] for r in out if r["review_source"]) == ["app"] * 3
    assert sum(r["review_source"] is None for r in out) == 3


def test_reject_reasons_in_check_order(spark):
    good = bytes.fromhex("00000000" "07") + bytes.fromhex(
        "045553020004020654656100000002000000000000f83f0200000000000000400000000002087472756514323032312d30322d3331"
    )
    # Deliberately corrupted payloads made up for the test.
    values = [(good,), (None,), (b"\x01" + good[1:],), (b"\x00\x00\x00",), (b"\x00\x00\x00\x00\x63" + good[5:],), (good[:-2],), (good + b"\x00",)]
    df = spark.createDataFrame(values, "value binary")
    flagged = pl.framed_decode(df, {7: REVIEW}, REVIEW_V2, on_error="flag", keep=["value"]).collect()
    reasons = [r["reject_reason"] for r in flagged]
    assert sorted(reasons, key=str) == sorted([None, "null_value", "bad_magic", "short", "unknown_id", "bad_body", "bad_body"], key=str)
    ids = {r["reject_reason"]: r["schema_id"] for r in flagged}
    assert ids["unknown_id"] == 99 and ids["null_value"] is None and ids["short"] is None


def test_fail_mode_names_the_defect_and_passes_nulls(spark):
    df = spark.createDataFrame([(None,), (b"\x05\x00\x00\x00\x07\x00",)], "value binary")
    with pytest.raises(Exception, match="bad_magic"):
        pl.framed_decode(df, {7: REVIEW}, REVIEW).collect()
    nulls = pl.framed_decode(df.where(F.col("value").isNull()), {7: REVIEW}, REVIEW).collect()
    assert len(nulls) == 1 and all(v is None for v in nulls[0])


def test_raw_decode_rejects_framed_bytes(spark):
    df = spark.createDataFrame([(bytes.fromhex("0000000001045553000000000000f83f"),)], "value binary")
    with pytest.raises(Exception, match="bad_body"):
        pl.avro_decode(df, PROFIT).collect()


def test_extract_fields_as_text(spark):
    df = pl.framed_encode(_reviews(spark), REVIEW, 7)
    out = pl.framed_extract_fields(df, {7: REVIEW}, REVIEW_V2, ["customer_id", "review_source", "no_such_field", "sale_price"]).collect()
    assert sorted(r["customer_id"] for r in out) == sorted(["1", "0", str(2**31 - 1)])
    assert all(r["review_source"] is None and r["no_such_field"] is None for r in out)
    assert sorted((r["sale_price"] for r in out), key=str) == sorted(["1.5", "-1.0", None], key=str)


def test_bytes_agree_with_the_jvm_avro_library(spark):
    """Decode our framed bytes with the Apache Avro Java library shipped with Spark."""
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(REVIEW)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    df = pl.avro_encode(_reviews(spark), REVIEW)
    for row, value in zip(_reviews(spark).collect(), [r["value"] for r in df.collect()]):
        decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(value), None)
        record = reader.read(None, decoder)
        assert decoder.isEnd()
        assert str(record.get("marketplace")) == row["marketplace"]
        assert int(record.get("customer_id")) == row["customer_id"]
        title = record.get("product_title")
        assert (None if title is None else str(title)) == row["product_title"]
        price = record.get("sale_price")
        assert (None if price is None else float(price)) == row["sale_price"]


def test_registry_is_idempotent_and_versions(spark, small):
    reg = registry(spark, small)
    latest = reg.latest("shop-reviews-framed-value")
    assert latest.version == 2 and latest.schema_id == 12
    assert reg.register("shop-reviews-framed-value", latest.schema_json) == 12
    new_id = reg.register("orders-value", PROFIT)
    assert reg.latest("orders-value").schema_id == new_id and new_id > 21
    with pytest.raises(KeyError):
        reg.latest("no-such-subject")
    empty = SchemaRegistry([RegisteredSchema(1, "a", 1, PROFIT)])
    assert empty.register("b", PROFIT) == 1


def test_registered_but_unreadable_id_is_a_bad_body(spark):
    profit = spark.createDataFrame([("US", 1.5)], "marketplace string, profit double")
    framed = pl.framed_encode(profit, PROFIT, 15)
    out = pl.framed_decode(framed, {7: REVIEW, 15: PROFIT}, REVIEW_V2, on_error="flag").collect()
    assert [(r["reject_reason"], r["schema_id"]) for r in out] == [("bad_body", 15)]


def test_subject_names():
    from marketlane.sources.registry import subject_for

    assert subject_for("shop", "kafka") == "shop-value"
    assert subject_for("shop", "KAFKA") == "shop-value"
    assert subject_for("shop-value", "file") == "shop-value"
    assert subject_for("shop", None) == "shop"


def test_snapshot_decodes_like_the_jvm_avro_library(spark, small):
    """Every framed message in the table snapshot, decoded by us and by Apache Avro on the JVM."""
    jvm = spark.sparkContext._jvm
    reg = registry(spark, small)
    latest = reg.latest("shop-reviews-framed-value")
    parser = jvm.org.apache.avro.Schema.Parser
    reader_schema = parser().parse(latest.schema_json)
    readers = {
        sid: jvm.org.apache.avro.generic.GenericDatumReader(parser().parse(text), reader_schema)
        for sid, text in reg.schemas_by_id().items()
        if sid in (7, 12)
    }
    messages = spark.read.parquet(f"{small}/review_messages.parquet").where(F.col("topic") == "shop-reviews-framed")
    ours = pl.framed_decode(messages, reg.schemas_by_id(), latest.schema_json, keep=["offset", "partition", "value"], on_error="flag")
    checked = 0
    for row in ours.collect():
        value = row["value"]
        if value is None or len(value) < 5 or value[0] != 0:
            continue
        sid = int.from_bytes(bytes(value[1:5]), "big")
        if sid not in readers:
            assert row["reject_reason"] == "unknown_id"
            continue
        decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(value[5:]), None)
        try:
            record = readers[sid].read(None, decoder)
            jvm_ok = decoder.isEnd()
        except Exception:
            jvm_ok = False
        assert (row["reject_reason"] is None) == jvm_ok
        if jvm_ok:
            for name in ("marketplace", "product_title", "review_date", "review_source"):
                v = record.get(name)
                assert (None if v is None else str(v)) == row[name]
            for name in ("customer_id", "helpful_votes"):
                v = record.get(name)
                assert (None if v is None else int(v)) == row[name]
            v = record.get("sale_price")
            assert (None if v is None else float(v)) == row["sale_price"]
            checked += 1
    assert checked > 100


def test_unparseable_registry_entries_do_not_block_decoding(spark):
    df = pl.framed_encode(_reviews(spark), REVIEW, 7)
    nested = json.dumps({"type": "record", "name": "N", "fields": [{"name": "m", "type": {"type": "map", "values": "int"}}]})
    out = pl.framed_decode(df, {7: REVIEW, 40: nested}, REVIEW_V2).collect()
    assert len(out) == 3 and all(r["marketplace"] for r in out)
