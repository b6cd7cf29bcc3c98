"""Sessions, bursts, hourly rates and unmatched reviews, streamed in several runs, against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from marketlane.streaming.user_events import find_bursts

START = dt.datetime(2024, 5, 1)
EVENTS = "event_id long, ts timestamp, user_id long, event_type string"
MINUTE, HOUR = dt.timedelta(minutes=1), dt.timedelta(hours=1)


def _put(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _sessions(events, idle):
    times, found = defaultdict(list), []
    for _, ts, user, _ in set(events):
        if user is not None and ts is not None:
            times[user].append(ts)
    for user, own in times.items():
        for ts in sorted(own):
            if found and found[-1][0] == user and ts - found[-1][2] < idle:
                found[-1][2:] = [ts, found[-1][3] + 1]
            else:
                found.append([user, ts, ts, 1])
    return sorted(map(tuple, found))


def _bursts(events, n, span):
    times, found = defaultdict(list), []
    for _, ts, user, _ in set(events):
        if user is not None and ts is not None:
            times[user].append(ts)
    for user, own in times.items():
        own.sort()
        runs = [set(range(i, i + n)) for i in range(len(own) - n + 1) if own[i + n - 1] - own[i] <= span]
        merged = []
        for run in runs:
            merged = [m for m in merged if not m & run] + [run.union(*[m for m in merged if m & run])]
        found += [(user, own[min(m)], own[max(m)], len(m)) for m in merged]
    return sorted(found)


def _made_up_events(seed):
    """Events made up for the test: repeats, gaps of exactly half an hour, and rows without user or time."""
    rng = random.Random(seed)
    events = [(i, START + MINUTE * rng.randrange(0, 6000, 10), rng.choice([1, 2, 3, None]), "error") for i in range(220)]
    return events + rng.sample(events, 40) + [(900, None, 1, "error")]


def test_bursts_that_share_an_error_are_one():
    assert find_bursts([0, 10, 20, 30, 60], 3, 24) == [(0, 30, 4)]
    assert find_bursts([0, 1, 10, 11], 2, 1) == [(0, 1, 2), (10, 11, 2)]
    assert find_bursts([5], 2, 1) == []


MESSAGES = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int"
