"""Streaming sinks and runners.

Sinks are ``foreachBatch`` functions that write each micro-batch once, to
``<path>/batch=<id>/run=<run>``, where ``run`` names one start of the query.
Nothing is ever overwritten or deleted: a batch replayed after a failure or
restart is written again under the new run, and readers keep one complete
run per batch (see :func:`read_batches`), so output stays exactly once while
delivery is at least once.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]
_BATCH_RUN = re.compile(r"/batch=(\d+)/run=([0-9a-f]+)/")


def new_run() -> str:
    """A name for one start of a streaming query."""
    return uuid.uuid4().hex[:16]


def write_batch(df: DataFrame, path: str, batch_id: int, run: str) -> None:
    """Write one micro-batch once, as a new folder."""
    df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{path}/batch={batch_id}/run={run}")


def batch_table_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchFn:
    """Write every micro-batch (optionally transformed) once below ``path``."""
    run = new_run()

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, path, batch_id, run)

    return write


def console_writer(path: str | None = None, rows: int = 20) -> BatchFn:
    """Print each micro-batch with its number, values untruncated; optionally keep it too."""
    run = new_run()

    def write(batch: DataFrame, batch_id: int) -> None:
        print(f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------")
        batch.show(rows, truncate=False)
        if path:
            write_batch(batch, path, batch_id, run)

    return write


def batch_folders(spark: SparkSession, path: str) -> list[str]:
    """One complete run folder per batch below ``path`` (the first run by name).

    A run is complete when Spark has left its success marker, so what a crash cut short
    is never read.  Only the markers are listed, one per batch and run.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/run=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    chosen: dict[int, str] = {}
    for f in files or []:
        batch, run = _BATCH_RUN.search(f.getPath().toString()).groups()
        chosen[int(batch)] = min(run, chosen.get(int(batch), run))
    return [f"{path}/batch={b}/run={r}" for b, r in sorted(chosen.items())]


def read_batch_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The rows of the last batch before ``batch_id`` below ``path``; None if there is none."""
    earlier = [f for f in batch_folders(spark, path) if int(f.split("/batch=")[-1].split("/")[0]) < batch_id]
    return spark.read.parquet(earlier[-1]) if earlier else None


def read_batches(spark: SparkSession, path: str, batch_col: str | None = None) -> DataFrame:
    """All rows written by a batch sink, one run per batch; ``batch_col`` keeps the batch number."""
    df = spark.read.option("basePath", path).parquet(*batch_folders(spark, path)).drop("run")
    if batch_col:
        return df.withColumn(batch_col, F.col("batch").cast("long")).drop("batch") if batch_col != "batch" else df
    return df.drop("batch")


def read_state(spark: SparkSession, checkpoint: str, operator: str, store: str = "default") -> DataFrame:
    """What a stateful operator of a stopped query holds: ``key`` and ``value`` of each state row.

    ``operator`` is its name in the query's state metadata.  Reading changes nothing, so
    the query can go on later.
    """
    known = spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName") == operator)
    number = known.select("operatorId").first()[0]
    return spark.read.format("statestore").option("operatorId", number).option("storeName", store).load(checkpoint)


def start(
    stream: DataFrame,
    sink: BatchFn,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream into a ``foreachBatch`` sink with its progress in ``checkpoint``.

    The folder is never wiped: restarting with the same folder continues
    after the last committed batch; a new folder replays from the start.
    ``state_partitions`` sets the shuffle partitions of a stateful query; it
    only matters at the first start, after which the checkpoint fixes it.
    """
    writer = stream.writeStream.foreachBatch(sink).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    if state_partitions is None:
        return writer.start()
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def run_to_end(
    stream: DataFrame,
    sink: BatchFn,
    checkpoint: str,
    output_mode: str = "append",
    timeout: float | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; a failed batch raises."""
    query = start(stream, sink, checkpoint, output_mode, available_now=True, state_partitions=state_partitions)
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    return query


def run_batches_then_stop(
    stream: DataFrame,
    sink: BatchFn,
    checkpoint: str,
    batches: int,
    output_mode: str = "append",
    timeout: float = 600,
    state_partitions: int | None = None,
) -> int:
    """Run a stream until ``batches`` micro-batches have committed, then stop it.

    Returns the number of committed batches seen before stopping; a batch in
    flight when the query stops is redone by the next start.
    """
    query = start(stream, sink, checkpoint, output_mode, available_now=False, state_partitions=state_partitions)
    deadline = time.monotonic() + timeout
    try:
        while query.isActive and time.monotonic() < deadline:
            done = _batches_with_input(query)
            if done >= batches:
                break
            time.sleep(0.2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return _batches_with_input(query)


def _batches_with_input(query: StreamingQuery) -> int:
    count = 0
    for p in query.recentProgress:
        rows = getattr(p, "numInputRows", None)
        if rows is None:
            rows = p["numInputRows"]
        count += 1 if rows else 0
    return count
