"""Jobs that go on from earlier runs: streams read only new messages, topics and schemas last."""

import json
import os

import pytest
from pyspark.sql import functions as F

from marketlane.operators import payloads as pl
from marketlane.plans import stream_jobs, topic_jobs
from marketlane.plans.common import RAW_REVIEW_SUBJECT, REVIEW_SUBJECT, registry
from marketlane.session import run_dir
from marketlane.sources.registry import SchemaRegistry


@pytest.fixture
def growing(spark, small, tmp_path):
    """A folder of tables whose message tables can take in more files."""
    for name in ("framed_reviews", "review_messages"):
        messages = spark.read.parquet(f"{small}/{name}.parquet")
        messages.where("offset % 2 = 0").coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    os.symlink(f"{small}/schema_versions.parquet", tmp_path / "schema_versions.parquet")
    return str(tmp_path)


def _more(spark, small, growing, name):
    messages = spark.read.parquet(f"{small}/{name}.parquet")
    messages.where("offset % 2 = 1").coalesce(1).write.mode("append").parquet(f"{growing}/{name}.parquet")


@pytest.mark.parametrize(
    ("stream", "batch", "name"),
    [
        (stream_jobs.stream_framed_topic, topic_jobs.read_framed_topic, "framed_reviews"),
        (stream_jobs.stream_framed_topic_fields, topic_jobs.read_framed_topic_fields, "framed_reviews"),
        (stream_jobs.stream_raw_topic, topic_jobs.flatten_struct, "review_messages"),
        (stream_jobs.stream_decode_with_quarantine, topic_jobs.decode_with_quarantine, "review_messages"),
    ],
)
def test_a_second_call_reads_only_new_messages(spark, small, growing, stream, batch, name):
    out = run_dir(spark, "test_continued")
    first = stream(spark, growing, out=out).withColumn("file", F.input_file_name())
    files = {row.file for row in first.select("file").distinct().collect()}
    count = first.count()
    _more(spark, small, growing, name)
    both = stream(spark, growing, out=out)
    columns = batch(spark, small).columns
    assert sorted(both.select(columns).collect(), key=str) == sorted(batch(spark, small).collect(), key=str)
    # The rows of the first call are still in the files that it wrote.
    assert both.withColumn("file", F.input_file_name()).where(F.col("file").isin(files)).count() == count < both.count()


def test_raw_messages_decode_to_the_rows_that_the_stream_returns(spark, small):
    schema = registry(spark, small).latest(RAW_REVIEW_SUBJECT).schema_json
    messages = spark.read.parquet(f"{small}/review_messages.parquet").where("topic = 'shop-reviews-raw'")
    expected = pl.avro_decode(messages, schema).collect()
    assert sorted(stream_jobs.stream_raw_topic(spark, small).collect(), key=str) == sorted(expected, key=str)


def test_topics_and_registered_schemas_last(spark, small):
    out = run_dir(spark, "test_topic")
    reviews = spark.read.parquet(f"{small}/reviews.parquet").count()
    for run in (1, 2):
        assert topic_jobs.raw_topic_registered(spark, small, out).count() == run * reviews
        versions = SchemaRegistry.load(spark, f"{out}/schemas/*").versions("reviews-raw-registered-value")
        assert [v.version for v in versions] == [1]
    messages = spark.read.parquet(f"{out}/messages")
    assert messages.select("partition", "offset").distinct().agg(F.max("offset")).first()[0] == 1
    topic = run_dir(spark, "test_profit")
    once = topic_jobs.profit_to_framed_topic(spark, small, topic).count()
    assert topic_jobs.profit_to_framed_topic(spark, small, topic).count() == 2 * once


def test_a_new_schema_is_registered_only_if_it_reads_earlier_messages(spark, small):
    """Both new schemas are made up for the test: one field more, without and with a default."""
    out = run_dir(spark, "test_checked_schemas")
    latest = registry(spark, small).latest(REVIEW_SUBJECT)
    before = topic_jobs.schema_compatibility_check(spark, small).where(F.col("subject") == REVIEW_SUBJECT).collect()

    def check(field):
        schema = json.loads(latest.schema_json)
        schema["fields"].append(field)
        rows = topic_jobs.schema_compatibility_check(spark, small, json.dumps(schema), out).where(F.col("subject") == REVIEW_SUBJECT).collect()
        assert {r.reader_version for r in rows} == {latest.version + 1}
        return {r.writer_version: r for r in rows}

    refused = check({"name": "shop", "type": "string"})
    assert not any(r.schemas_compatible or r.readable for r in refused.values())
    assert not os.path.exists(out)
    accepted = check({"name": "shop", "type": "string", "default": "none"})
    assert all(r.schemas_compatible for r in accepted.values())
    assert all(accepted[r.writer_version].readable == r.readable for r in before)
    assert sum(r.readable for r in accepted.values()) > 0
    assert SchemaRegistry.load(spark, f"{out}/*").latest(REVIEW_SUBJECT).version == latest.version + 1
