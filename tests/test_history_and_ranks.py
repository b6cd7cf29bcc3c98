"""Price periods, event paths, customer sketches, feed drift and product ranks against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from marketlane.operators.events import event_paths
from marketlane.operators.feed_drift import schema_drift
from marketlane.operators.prices import _frequent_products, price_history
from marketlane.operators.ranks import product_rank
from marketlane.plans import catalog_jobs, order_jobs, review_jobs
from marketlane.session import run_dir

FOLDERS = ["sf0.001", "odd"]


def _price_periods(lines, orders):
    """Product, price, first and last day, and lines ordered of each price period."""
    ordered_on = defaultdict(list)
    for order in orders:
        ordered_on[order.o_orderkey].append(order.o_orderdate)
    prices, ordered = defaultdict(dict), defaultdict(list)
    for line in set(lines):
        own = prices[line.l_partkey]
        if line.l_shipdate and line.l_extendedprice is not None and (line.l_quantity or 0) > 0:
            day, price = line.l_shipdate.date(), line.l_extendedprice / line.l_quantity
            own[day] = min(price, own.get(day, price))
        if line.l_orderkey is not None:
            ordered[line.l_partkey] += [time.date() for time in ordered_on[line.l_orderkey] if time]
    for product, own in prices.items():
        starts = []
        for day in sorted(own):
            if not starts or own[starts[-1]] != own[day]:
                starts.append(day)
        for start, following in zip(starts, [*starts[1:], None]):
            last = following and following - dt.timedelta(days=1)
            count = sum(start <= day and (last is None or day <= last) for day in ordered[product])
            if product is not None:
                yield product, own[start], start, last, count


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_periods(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = _price_periods(*(spark.read.parquet(f"{tables}/{name}.parquet").collect() for name in ("lineitem", "orders")))
    result = order_jobs.price_history(spark, tables)
    assert [kind for _, kind in result.dtypes] == ["bigint", "double", "date", "date", "bigint"]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("frequent", [False, True])
def test_price_periods_of_odd_lines(spark, frequent):
    """Null and repeated keys, days without a price or an order, several prices a day, and equal lines."""
    own_product = "if(id % 4 > 0, 1, id % 50)" if frequent else "id % 50"
    lines = spark.range(20_000).selectExpr(
        "if(id % 11 = 0, null, id % 700) AS l_orderkey",
        f"if(id % 13 = 0, null, {own_product}) AS l_partkey",
        "cast(id % 3 AS double) AS l_quantity",
        "if(id % 17 = 0, null, cast(id % 5 AS double)) AS l_extendedprice",
        "if(id % 19 = 0, null, timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(cast(id * 7 % 90 AS int))) AS l_shipdate",
    )
    orders = spark.range(900).selectExpr(
        "if(id % 23 = 0, null, id % 600) AS o_orderkey",
        "if(id % 29 = 0, null, timestamp_ntz'2023-12-20 10:00:00' + make_dt_interval(cast(id % 80 AS int))) AS o_orderdate",
    )
    lines = lines.union(lines.where("l_orderkey < 100"))
    assert _frequent_products(lines) == ([1] if frequent else [])
    expected = _price_periods(lines.collect(), orders.collect())
    assert sorted(map(tuple, price_history(lines, orders).collect()), key=str) == sorted(expected, key=str)
    assert price_history(lines.limit(0), orders).collect() == []


def test_lines_of_a_product_meet_after_one_shuffle(spark, small):
    plan = order_jobs.price_history(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(product_id") == 1


def _paths(events, steps, limit):
    """For each user all series of the first steps, kept as (first, last) times."""
    times = defaultdict(set)
    for user, ts, kind in events:
        if user is not None and ts is not None and kind is not None:
            times[user].add((ts, kind))
    for user, own in times.items():
        done, series = (0, None), {(ts, ts) for ts, kind in own if kind == steps[0]}
        while series:
            done = (done[0] + 1, min(last for _, last in series))
            step = steps[done[0]] if done[0] < len(steps) else None
            series = {(a, ts) for a, b in series for ts, kind in own if kind == step and ts > b and ts - a <= limit}
        yield user, done[0], steps[done[0]] if done[0] < len(steps) else None, done[1]


def test_steps_must_be_later_and_within_the_limit(spark):
    nine = dt.datetime(2024, 1, 1, 9)
    hours = [(1, 0, "view"), (1, 1, "purchase"), (1, 2, "click"), (2, 0, "view"), (2, 0, "click"), (3, 0, "view"), (3, 24, "click"), (4, 5, "other")]
    events = spark.createDataFrame([(u, nine + dt.timedelta(hours=h), kind) for u, h, kind in hours], "user_id long, ts timestamp, event_type string")
    got = sorted(map(tuple, event_paths(events, ["view", "click", "purchase"], 86_400).collect()))
    assert got == [
        (1, 2, "purchase", nine + dt.timedelta(hours=2)), (2, 1, "click", nine),
        (3, 2, "purchase", nine + dt.timedelta(hours=24)), (4, 0, "view", None),
    ]


def test_customers_of_any_period_come_from_stored_days(spark, data_root):
    tables, out = f"{data_root}/odd", run_dir(spark, "test_daily")
    days = defaultdict(set)
    for row in spark.read.parquet(f"{tables}/reviews.parquet").collect():
        try:
            days[dt.date.fromisoformat(row.review_date)].add(row.customer_id)
        except ValueError:
            continue
    periods = review_jobs.calendar_periods(2020, 2022) + [(dt.date(1999, 1, 1), dt.date(1999, 1, 2))]
    assert len(set(periods)) == 53
    for _ in range(2):  # the same reviews again change nothing
        got = review_jobs.distinct_customers_any_period(spark, tables, out, periods).collect()
        assert len(got) == 53
        for first, last, customers in got:
            exact = len(set().union(*[ids for day, ids in days.items() if first <= day <= last]))
            assert abs(customers - exact) <= 0.05 * exact


def _drift(lines):
    counts = Counter()
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    for line in lines:
        try:
            record = json.loads(line or "")
        except ValueError:
            record = None
        if not isinstance(record, dict):
            counts[None, "invalid"] += 1
            continue
        for key, value in record.items():
            kind = names[type(value)]
            if kind != catalog_jobs.FEED_RECORD.get(key) and not (kind == "null" and key in catalog_jobs.FEED_RECORD):
                counts[key, kind] += 1
    return {(*place, n) for place, n in counts.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_drift(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lines = [row.line for row in spark.read.parquet(f"{tables}/product_feed.parquet").collect()]
    assert set(map(tuple, catalog_jobs.feed_schema_drift(spark, tables).collect())) == _drift(lines)


def test_feed_drift_of_broken_and_nested_lines(spark):
    lines = [
        '{"a":1} x', '{"a":1},{"b":1}', '{"a":1}] x', '{"a":1}} x', '{"a":1}}', '{"a":1}]', '{"a":1},"b":2', "[1]", "3", "null", "", None, "{}",
        ' {"brand":3,"BRAND":null,"x":null,"rating":"4"} ', '{"a":{"b":[1]},"c":[{}],"d":true,"e":1e5,"f":1.5}',
    ]
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert set(map(tuple, schema_drift(rows, catalog_jobs.FEED_RECORD).collect())) == _drift(lines)
    twice = spark.createDataFrame([('{"brand":"a","brand":"b"}',)], "line string")
    assert list(map(tuple, schema_drift(twice, catalog_jobs.FEED_RECORD).collect())) == [(None, "invalid", 1)]


def test_ranks_of_a_small_graph(spark):
    links = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3), (2, 3)], "customer_id int, product_id int")
    got = {row.product_id: (row.customers, row["rank"]) for row in product_rank(links).collect()}
    assert {p: n for p, (n, _) in got.items()} == {1: 1, 2: 2, 3: 1}
    assert [got[p][1] for p in (1, 2, 3)] == pytest.approx([0.2625, 0.475, 0.2625], rel=1e-3)
    assert product_rank(links.limit(0)).count() == 0


def test_ranks_equal_repeated_steps(spark, data_root):
    tables = f"{data_root}/odd"
    links = {(r.customer_id, r.product_id) for r in spark.read.parquet(f"{tables}/reviews.parquet").collect()}
    products, customers = defaultdict(set), defaultdict(set)
    for c, p in links:
        products[p].add(c)
        customers[c].add(p)
    ranks = dict.fromkeys(products, 1 / len(products))
    for _ in range(120):
        passed = {c: sum(ranks[p] / len(products[p]) for p in own) / len(own) for c, own in customers.items()}
        ranks = {p: 0.15 / len(products) + 0.85 * sum(passed[c] for c in own) for p, own in products.items()}
    got = {row.product_id: row["rank"] for row in review_jobs.product_rank(spark, tables).collect()}
    assert got == pytest.approx(ranks, rel=1e-3)
    assert sum(got.values()) == pytest.approx(1, rel=1e-3)
