"""Jobs over framed topics: a sound topic, a topic with defects, and records of another schema."""

import pytest
from pyspark.sql import functions as F

from marketlane.operators import payloads as pl
from marketlane.plans import stream_jobs, topic_jobs
from marketlane.plans.common import REVIEW_SUBJECT, SIX_FIELDS, registry
from marketlane.streaming import sinks


def _rows(df):
    return sorted(map(str, df.collect()))


def test_sound_topic_gives_a_row_per_message(spark, small):
    messages = spark.read.parquet(f"{small}/framed_reviews.parquet")
    typed = topic_jobs.read_framed_topic(spark, small)
    assert typed.count() == messages.count()
    assert typed.where("marketplace is null").count() == messages.where("value is null").count()
    assert typed.where("review_source is not null").count() > 0
    as_text = typed.select(*[F.col(c).cast("string") for c in SIX_FIELDS])
    assert _rows(topic_jobs.read_framed_topic_fields(spark, small)) == _rows(as_text)
    three = topic_jobs.framed_extract_fields(spark, small)
    expected = typed.select(F.col("customer_id").cast("string"), "review_source", F.lit(None).cast("string").alias("no_such_field"))
    assert _rows(three) == _rows(expected)
    assert _rows(stream_jobs.stream_framed_topic(spark, small)) == _rows(typed)
    assert _rows(stream_jobs.stream_framed_topic_fields(spark, small)) == _rows(as_text)


@pytest.mark.parametrize("job", [topic_jobs.read_framed_topic, topic_jobs.read_framed_topic_fields, stream_jobs.stream_framed_topic])
def test_defects_stop_the_job(spark, small, job):
    with pytest.raises(Exception, match="malformed message"):
        job(spark, small, "review_messages").collect()


def test_quarantine_holds_the_other_messages(spark, small, tmp_path):
    good = topic_jobs.decode_with_quarantine(spark, small, str(tmp_path / "q")).count()
    rejected = spark.read.parquet(str(tmp_path / "q")).where("rejected = 'true'")
    audit = topic_jobs.topic_schema_audit(spark, small)
    counts = dict(map(tuple, audit.groupBy("status").agg(F.sum(audit.columns[-1])).collect()))
    assert counts.pop("ok") == good
    assert {r["reject_reason"]: r["count"] for r in rejected.groupBy("reject_reason").count().collect()} == counts


def test_records_of_another_schema_are_rejected_whatever_is_read(spark, small):
    reg = registry(spark, small)
    schemas, reader = reg.schemas_by_id(), reg.latest(REVIEW_SUBJECT).schema_json
    profit = spark.createDataFrame([("US", 1.5)], "marketplace string, profit double")
    message = pl.framed_encode(profit, schemas[15], 15).select("value")
    for fields in (None, [], ["marketplace"]):
        row = pl.framed_decode(message, schemas, reader, on_error="flag", fields=fields).first()
        assert row["reject_reason"] == "bad_body"


def test_null_in_a_required_field_and_large_promoted_numbers(spark):
    optional = '{"type":"record","name":"r","fields":[{"name":"a","type":["long","null"]}]}'
    required = '{"type":"record","name":"r","fields":[{"name":"a","type":"double"}]}'
    rows = spark.createDataFrame([(None,), (2**60 + 1,)], "a long")
    encoded = pl.framed_encode(rows, optional, 1).select("value")
    got = {(r["a"], r["reject_reason"]) for r in pl.framed_decode(encoded, {1: optional}, required, on_error="flag").collect()}
    assert got == {(None, "bad_body"), (float(2**60), None)}


def test_incomplete_runs_of_a_batch_are_not_read(spark, tmp_path):
    out = str(tmp_path / "t")
    for run, rows in (("0a", 1), ("1b", 2), ("2c", 1)):
        sinks.write_batch(spark.range(rows), out, 0, run)
    for run in ("0a", "2c"):
        (tmp_path / "t" / "batch=0" / f"run={run}" / "_SUCCESS").unlink()
    assert sinks.read_batches(spark, out).count() == 2
