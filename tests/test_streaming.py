"""Streams: running profit emits updated totals, and a restart counts nothing twice."""

import json

import pytest
from pyspark.sql import functions as F

from marketlane.sources.avro_files import avro_sink, stream_avro_files
from marketlane.functions.avro_schema import derive_record_schema
from marketlane.plans import invoice_jobs, stream_jobs
from marketlane.session import run_dir
from marketlane.streaming import profit as sp
from marketlane.streaming import sinks

DDL = "marketplace string, market_price double, sale_price double"


def _write_file(spark, folder, rows, name):
    avro_sink(spark.createDataFrame(rows, DDL), f"{folder}/{name}", mode="overwrite", files=1)


def test_running_profit_emits_updates_and_resumes(spark):
    base = run_dir(spark, "test_stream")
    files, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    schema = derive_record_schema(spark.createDataFrame([], DDL).schema).to_json()
    _write_file(spark, files, [("US", 1.5, 0.0), ("UK", None, 1.0)], "a")
    _write_file(spark, files, [("US", 1.5, 0.0), ("UK", None, 1.0)], "b")
    stream = sp.running_profit(stream_avro_files(spark, f"{files}/*", schema, 1))
    sinks.run_to_end(stream, sp.changelog_writer(out), ckpt, output_mode="update")
    log = sorted((r["batch_id"], r["marketplace"], r["profit"]) for r in sinks.read_batches(spark, out).collect())
    assert log == [(0, "UK", None), (0, "US", 1.5), (1, "UK", None), (1, "US", 3.0)]
    _write_file(spark, files, [("US", 1.5, 0.0)], "c")
    stream = sp.running_profit(stream_avro_files(spark, f"{files}/*", schema, 1))
    sinks.run_to_end(stream, sp.changelog_writer(out), ckpt, output_mode="update")
    log = sorted((r["batch_id"], r["marketplace"], r["profit"]) for r in sinks.read_batches(spark, out).collect())
    assert log[-1] == (2, "US", 4.5) and len(log) == 5
    latest = {r[0]: r[1] for r in sp.latest_totals(sinks.read_batches(spark, out)).collect()}
    assert latest == {"US": 4.5, "UK": None}


def test_stop_mid_way_and_restart_matches_batch(spark, small):
    final = {r[0]: r[1] for r in stream_jobs.stream_restart_no_double_count(spark, small).collect()}
    expected = {r[0]: r[1] for r in stream_jobs.profit_by_marketplace(spark.read.parquet(f"{small}/reviews.parquet")).collect()}
    assert final.keys() == expected.keys()
    assert all(final[k] == pytest.approx(expected[k]) for k in expected)


def test_stream_equals_batch_for_files_and_topics(spark, small):
    assert stream_jobs.stream_avro_files(spark, small).count() == spark.read.parquet(f"{small}/reviews.parquet").count()
    good = stream_jobs.stream_decode_with_quarantine(spark, small)
    from marketlane.plans import topic_jobs

    batch = topic_jobs.decode_with_quarantine(spark, small)
    assert sorted(good.collect()) == sorted(batch.collect())


def test_stream_files_to_topic_roundtrip(spark, small):
    from marketlane.operators import payloads as pl

    msgs = stream_jobs.stream_files_to_topic(spark, small)
    reviews = spark.read.parquet(f"{small}/reviews.parquet")
    schema = derive_record_schema(reviews.schema).to_json()
    back = pl.avro_decode(msgs.withColumn("k", F.col("key").cast("string")), schema, keep=["k"])
    assert back.where(F.col("k") != F.col("customer_id").cast("string")).count() == 0
    assert sorted(back.drop("k").collect()) == sorted(reviews.collect())


def test_a_replayed_batch_is_read_once(spark):
    out = run_dir(spark, "test_replay")
    rows = spark.createDataFrame([("US", 1.0), ("UK", 2.0)], "marketplace string, profit double")
    for run in ("bbbb", "aaaa"):
        sinks.write_batch(rows, out, 0, run)
    sinks.write_batch(rows.limit(1), out, 1, "cccc")
    got = sinks.read_batches(spark, out, batch_col="batch_id").collect()
    assert len(got) == 3
    assert sorted(r["batch_id"] for r in got) == [0, 0, 1]


def test_decode_stream_restart_keeps_every_message_once(spark, small):
    from marketlane.operators import payloads as pl
    from marketlane.plans.common import registry
    from marketlane.sources import topics

    reg = registry(spark, small)
    folder = run_dir(spark, "test_topic")
    messages = spark.read.parquet(f"{small}/review_messages.parquet")
    topics.stage_topic(messages.repartition(6), folder)
    writer_schema = reg.latest("shop-reviews-raw-value").schema_json

    def decoded():
        stream = topics.stream_topic(spark, "shop-reviews-raw", folder, max_files_per_trigger=1)
        return pl.avro_decode(stream, writer_schema, keep=["partition", "offset"])

    out, ckpt = run_dir(spark, "test_out"), run_dir(spark, "test_ckpt")
    sinks.run_batches_then_stop(decoded(), sinks.batch_table_writer(out), ckpt, 1)
    sinks.run_to_end(decoded(), sinks.batch_table_writer(out), ckpt)
    rows = sinks.read_batches(spark, out)
    expected = messages.where(F.col("topic") == "shop-reviews-raw").count()
    assert rows.count() == expected
    assert rows.select("partition", "offset").distinct().count() == expected


def test_profit_changelog_can_be_keyed(spark):
    from marketlane.sources.topics import read_message_table

    schema = '{"type": "record", "name": "P", "fields": [{"name": "marketplace", "type": "string"}, {"name": "profit", "type": "double"}]}'
    out = run_dir(spark, "test_keyed")
    writer = sp.framed_changelog_writer("profit", out, schema, 15, key="marketplace")
    writer(spark.createDataFrame([("US", 1.5), ("UK", 2.0)], "marketplace string, profit double"), 0)
    got = sorted((bytes(r["key"]).decode(), r["offset"]) for r in read_message_table(spark, out, "profit").collect())
    assert got == [("UK", 0), ("US", 0)]


def test_streamed_invoices_equal_the_batch_ones(spark, small, monkeypatch):
    # Small ranges, so that the nested lines lie in several folders.
    monkeypatch.setattr(stream_jobs, "KEYS_PER_RANGE", 200)
    streamed = {tuple(r) for r in stream_jobs.stream_invoices_to_json_topic(spark, small).collect()}
    batch = [tuple(r) for r in invoice_jobs.invoices_to_json_topic(spark, small).collect()]
    assert len(batch) > 200
    assert streamed == set(batch)
    assert any(b'"ItemCode"' in value for _, _, value in batch)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_have_the_lines_of_each_invoice_and_are_written_once(spark, data_root, tmp_path, folder):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "sales")
    messages = invoice_jobs.invoices_to_json_topic(spark, f"{data_root}/{folder}", topic)
    expected = []
    for message in messages.collect():
        invoice = json.loads(bytes(message.value))
        address = invoice.get("DeliveryAddress", {})
        for i, line in enumerate(invoice.get("InvoiceLineItems", []), 1):
            expected.append((invoice.get("InvoiceNumber"), i, invoice.get("StoreID"), address.get("City"), address.get("PinCode"), line.get("ItemCode"), line.get("TotalValue")))
    for _ in range(2):
        rows = stream_jobs.stream_sales(spark, topic, out)
    got = [tuple(r) for r in rows.select("InvoiceNumber", "line_index", "StoreID", "City", "PinCode", "ItemCode", "TotalValue").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len(rows.columns) == 16
