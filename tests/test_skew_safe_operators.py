"""Test skew-safe operators against plain Python reference implementations."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from callsift.functions.times import EPOCH, to_micros
from callsift.operators import lookup
from callsift.operators.deployments import with_deployment
from callsift.operators.ordered import (
    TIME_BUCKET_DURATION,
    match_first_answer,
    scan_in_order,
)
from callsift.operators.overlap import compute_peak_overlap
from callsift.operators.percentiles import exact_percentiles
from callsift.operators.sessions import sessionize
from tests import builders as b

TICK = TIME_BUCKET_DURATION / 10


@pytest.fixture(scope="module")
def events():
    """Sorted (key, ts, id, value) rows with many ties, null keys and times spanning the epoch."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            EPOCH
            + 5 * TICK * rng.randrange(-200, 200)
            + timedelta(microseconds=rng.randrange(2)),
            event_id,
            rng.choice([None, None, rng.randrange(100)]),
        )
        for event_id in range(600)
    ]
    return sorted(rows, key=lambda row: (str(row[0]), row[1], row[2]))


@pytest.fixture
def events_df(spark, events):
    return spark.createDataFrame(
        events, "key string, ts timestamp_ntz, id bigint, value bigint"
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def test_scan_in_order(events, events_df):
    expected = []
    for rows in group_by_key(events):
        for index, row in enumerate(rows):
            before = [other[3] for other in rows[:index] if other[3] is not None]
            after = [other[3] for other in rows[index + 1 :] if other[3] is not None]
            total = sum(before) if before else None
            expected.append((row[2], ([None] + before)[-1], (after + [None])[0], total))
    value = F.col("value")
    scan_exprs = {
        "previous": {"p": value},
        "following": {"f": value},
        "total_before": {"t": value},
    }
    df = scan_in_order(events_df, ["key"], "id", **scan_exprs)
    assert b.to_multiset(df.select("id", "p", "f", "t")) == b.to_multiset(expected)


@pytest.mark.parametrize("ticks", [0, 5, 25])
def test_match_first_answer(events, events_df, ticks):
    tolerance = ticks * TICK
    answers = [row for row in events if row[3] is not None]
    expected = [
        (
            event_id,
            next(
                (a[2] for a in answers if a[0] == key and ts <= a[1] <= ts + tolerance),
                None,
            ),
        )
        for key, ts, event_id, value in events
        if value is None
    ]
    df = match_first_answer(
        events_df, ["key"], F.col("value").isNotNull(), "id", tolerance
    )
    assert b.to_multiset(df.select("id", "answer.id")) == b.to_multiset(expected)


def test_sessionize(events, events_df):
    gap, expected = 10 * TICK, []
    for key, ts, *_ in events:
        if not expected or expected[-1][0] != key or ts - expected[-1][2] > gap:
            expected.append([key, ts, ts, 0])
        expected[-1][2:] = ts, expected[-1][3] + 1
    df = sessionize(events_df, ["key"], gap, {"events": (F.sum, F.lit(1))})
    assert b.to_multiset(df) == b.to_multiset(expected)


def test_with_key_totals(events, events_df):
    expected = [
        (row[2], len(rows), max(other[3] or 0 for other in rows))
        for rows in group_by_key(events)
        for row in rows
    ]
    df = lookup.with_key_totals(
        events_df, ["key"], ["id"], size=(F.sum, F.lit(1)), top=(F.max, F.col("value"))
    )
    assert b.to_multiset(df.select("id", "size", "top")) == b.to_multiset(expected)


def test_compute_peak_overlap(spark):
    rng = random.Random(4)
    tick_micros = to_micros(TICK)
    intervals = sorted(
        (key, start, start + rng.choice([1, 1, 2, 10, 35]))
        for key in range(12)
        for start in rng.choices(range(-150, 150), k=1 + key * key)
    )
    expected = []
    for rows in group_by_key(intervals):
        concurrency = {
            t: sum(start <= t < end for _, start, end in rows) for t in range(-150, 200)
        }
        peak_tick = max(concurrency, key=concurrency.get)
        busy_micros = tick_micros * sum(count > 0 for count in concurrency.values())
        peak_ts = EPOCH + peak_tick * TICK
        expected.append(
            (rows[0][0], len(rows), concurrency[peak_tick], peak_ts, busy_micros)
        )
    df = spark.createDataFrame(intervals, "key int, start bigint, end bigint")
    result_df = compute_peak_overlap(
        df, ["key"], F.col("start") * tick_micros, F.col("end") * tick_micros
    )
    assert b.to_multiset(result_df) == b.to_multiset(expected)


def test_exact_percentiles(spark):
    rng = random.Random(5)
    groups = {
        "nulls": [None, None],
        "single": [7],
        "ties": [3] * 95 + [4] * 5 + [None],
        "extremes": [-(2**63), 2**63 - 1, 2**63 - 2, 0],
        "signed": [rng.randrange(-50, 50) for _ in range(200)],
        None: [int(rng.lognormvariate(15, 3)) for _ in range(1001)],
    }
    percents = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}

    def percentile(values, percent):
        non_null = sorted(value for value in values if value is not None)
        return next(
            (
                v
                for n, v in enumerate(non_null, 1)
                if 100 * n >= percent * len(non_null)
            ),
            None,
        )

    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, value bigint")
    result_df = exact_percentiles(
        df, ["key"], "value", percents, rows=(F.sum, F.lit(1))
    )
    assert b.to_multiset(result_df) == b.to_multiset(
        (
            key,
            len(values),
            *[percentile(values, percent) for percent in percents.values()],
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize("limit", [lookup.BROADCAST_LIMIT_BYTES, -1])
def test_deployment_as_of_join_with_and_without_broadcast(frame, monkeypatch, limit):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    deployments = [
        {
            "deployment_id": deployment_id,
            "function_name": "orders",
            "deployed_at": b.at(second),
        }
        for deployment_id, second in [(8, 10), (9, 10), (1, 20)]
    ]
    timestamps = [b.at(10, -1), b.at(10), b.at(20, -1), b.at(20)]
    rows = [b.request(n, ts) for n, ts in enumerate(timestamps)]
    rows.append(b.request(4, b.at(30), function_name="never deployed"))
    df = with_deployment(frame("requests", rows), frame("deployments", deployments))
    assert b.collect_sorted(df, "request_id", "deployment_id") == [None, 9, 9, 1, None]
