"""Streams of user events: sessions, and bursts of errors.

Both operators wait for late events as long as their ``delay`` says, and write a session or
burst once nothing can change it any more.  What is still open when a stream
stops lies in the query's state, from where :func:`open_sessions` and :func:`open_bursts` read it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlane.session import ship_package
from marketlane.streaming.sinks import read_state

BURSTS = "kind string, user_id long, first long, last long, errors long"


def sessions(events: DataFrame, idle: str, delay: str) -> DataFrame:
    """Sessions of each user, which end when no event follows within ``idle``.

    ``events`` is a stream with ``user_id`` and ``ts``; rows that lack one are left out and
    repeated rows count once.  Run it in append mode.
    """
    # Spark joins events exactly as far apart as the gap; here these are two sessions.
    gap = f"{idle} -1 microseconds"
    return (
        events.where("user_id is not null and ts is not null")
        .withWatermark("ts", delay)
        .dropDuplicates(events.columns)
        .groupBy(F.session_window("ts", gap), "user_id")
        .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"))
        .select("user_id", "session_start", "session_end", "events")
    )


def open_sessions(spark: SparkSession, progress: str) -> DataFrame:
    """The sessions that a stopped stream of :func:`sessions` has not written yet."""
    state = read_state(spark, progress, "sessionWindowStateStoreSaveExec").select("value.*")
    return state.select(
        "user_id", F.col("min").alias("session_start"), F.col("max").alias("session_end"), F.col("count").alias("events")
    )


def find_bursts(times: list[int], n: int, span: int) -> list[tuple[int, int, int]]:
    """First time, last time and size of each burst in ascending ``times``.

    Any ``n`` in a row that lie within ``span`` belong to one burst; bursts that share a time
    are one.
    """
    found: list[list[int]] = []
    for low in range(len(times) - n + 1):
        high = low + n - 1
        if times[high] - times[low] <= span:
            if found and low <= found[-1][1]:
                found[-1][1] = high
            else:
                found.append([low, high])
    return [(times[low], times[high], high - low + 1) for low, high in found]


def error_bursts(errors: DataFrame, n: int, span_seconds: int, delay: str) -> DataFrame:
    """Bursts of at least ``n`` errors of one user within ``span_seconds``.

    ``errors`` is a stream with ``user_id`` and ``ts``; rows that lack one are left out and
    repeated rows count once.  Gives rows of two kinds: an ``alert`` as soon as a burst has
    its nth error, and the ``burst`` with all its errors once it is over.  ``first`` and ``last``
    are in microseconds.  The state of a user holds the errors of the last ``delay`` plus
    ``span_seconds``.  Run it in append mode.
    """
    ship_package(errors.sparkSession)
    span = span_seconds * 1_000_000

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = list(zip(*state.get)) if state.exists else []
        seen = set(known)
        for part in parts:
            seen.update(zip(part["at"].tolist(), part["row"].tolist()))
        ordered = sorted(seen)
        before = find_bursts([at for at, _ in known], n, span)
        now = find_bursts([at for at, _ in ordered], n, span)
        rows = [("alert", *burst) for burst in now if not any(b[0] <= burst[1] and burst[0] <= b[1] for b in before)]
        # Errors still to come are later than the watermark and reach back by the span at most.
        settled = state.getCurrentWatermarkMs() * 1000 - span
        rows += [("burst", *burst) for burst in now if burst[1] <= settled]
        since = min([settled + 1] + [burst[0] for burst in now if burst[1] > settled])
        kept = [error for error in ordered if error[0] >= since]
        if kept:
            state.update(tuple(map(list, zip(*kept))))
            state.setTimeoutTimestamp((kept[-1][0] + span) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame([(kind, key[0], *burst) for kind, *burst in rows], columns=["kind", "user_id", "first", "last", "errors"])

    return (
        errors.where("user_id is not null and ts is not null")
        .select("user_id", "ts", F.unix_micros("ts").alias("at"), F.xxhash64(*errors.columns).alias("row"))
        .withWatermark("ts", delay)
        .groupBy("user_id")
        .applyInPandasWithState(watch, BURSTS, "times array<long>, rows array<long>", "append", GroupStateTimeout.EventTimeTimeout)
    )


def open_bursts(spark: SparkSession, progress: str, n: int, span_seconds: int) -> DataFrame:
    """The bursts that a stopped stream of :func:`error_bursts` has not reported as over yet."""
    ship_package(spark)

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [("burst", u, *b) for u, t in zip(part["user_id"], part["times"]) for b in find_bursts(list(t), n, span_seconds * 1_000_000)]
            yield pd.DataFrame(rows, columns=["kind", "user_id", "first", "last", "errors"])

    state = read_state(spark, progress, "applyInPandasWithState")
    return state.select("key.user_id", "value.groupState.times").mapInPandas(find, BURSTS)
