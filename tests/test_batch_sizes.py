"""Jobs take in and write files in numbers that follow the size of the tables."""

import os

import pytest
from pyspark.sql import functions as F

from marketlane.plans import avro_jobs, common, stream_jobs
from marketlane.session import run_dir
from marketlane.streaming import sinks


@pytest.fixture
def many_files(spark, small, tmp_path):
    """Message tables of eight small files each."""
    for name in ("framed_reviews", "review_messages"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(8).write.parquet(str(tmp_path / f"{name}.parquet"))
    os.symlink(f"{small}/schema_versions.parquet", tmp_path / "schema_versions.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [stream_jobs.stream_raw_topic, stream_jobs.stream_framed_topic_fields])
def test_topic_streams_take_small_files_together(spark, many_files, job):
    out = run_dir(spark, "test_batches")
    assert job(spark, many_files, out=out).count() > 0
    assert len(sinks.batch_folders(spark, f"{out}/rows")) == 1


def test_declared_files_follow_the_rows_unless_their_number_is_given(spark, small, monkeypatch):
    def files(**given):
        return avro_jobs.avro_sink_declared(spark, small, **given).select(F.input_file_name()).distinct().count()

    rows = spark.read.parquet(f"{small}/reviews.parquet").count()
    assert (files(), files(files=3)) == (avro_jobs.DEFAULT_FILES, 3)
    monkeypatch.setattr(common, "ROWS_PER_FILE", -(-rows // 9))
    assert files() == 9
