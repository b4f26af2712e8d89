"""Tests that sketch-based queries meet their error bounds on inputs exceeding sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

from callsift.plans.audits.subjects import (
    approx_active_subjects,
    estimate_active_subjects,
)
from callsift.plans.logs.service import approx_latency_quantiles
from callsift.plans.traffic.volume import approx_frequent_targets
from tests import builders as b


def test_daily_and_weekly_active_subjects_are_within_error_bounds(
    spark, data_dir, tmp_path
):
    subjects = {
        0: range(20_000),
        1: range(15_000, 25_000),
        6: range(3),
        7: range(2),
        20: range(1),
    }
    rows = [
        b.request(
            day * 10**6 + n,
            b.at(86400 * day),
            authorization=b.bearer({"sub": f"user{n}"}),
        )
        for day, subject_ids in subjects.items()
        for n in subject_ids
    ]
    rows += [
        rows[-1],
        b.request(-1, b.at(86400 * 3), authorization=b.bearer({"sub": ""})),
    ]
    df = approx_active_subjects(spark, data_dir(requests=rows), str(tmp_path))

    estimates = b.collect_sorted(df, "day", "subjects_1d", "subjects_7d")
    for day, (daily_estimate, weekly_estimate) in zip(subjects, estimates, strict=True):
        weekly_subjects = {
            n for d in range(day - 6, day + 1) for n in subjects.get(d, ())
        }
        assert abs(daily_estimate - len(subjects[day])) <= 0.03 * len(subjects[day])
        assert abs(weekly_estimate - len(weekly_subjects)) <= 0.03 * len(
            weekly_subjects
        )

    sketches_df = spark.read.parquet(f"{tmp_path}/subject_sketches")
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    assert estimate_active_subjects(sketches_df).count() == len(subjects)


def test_latency_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    rng = random.Random(10)
    durations = {
        200: sorted(int(rng.lognormvariate(15, 2)) for _ in range(60_000)),
        404: [5],
        500: [2**62 + 1, 2**62 + 3, 2**62 + 5],
    }
    lines = [
        b.access_line(f"{ns}ns", status)
        for status in durations
        for ns in durations[status]
    ]
    rows = [b.log_line(n, line) for n, line in enumerate(lines)]
    actual = approx_latency_quantiles(
        spark, data_dir(log_lines=rows + rows[-500:])
    ).collect()
    assert len(actual) == len(durations)
    for _, status, count, *estimates in actual:
        values = durations[status]
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tol = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * count <= max_rank + tol
            )


def test_frequent_targets_with_high_cardinality_paths(spark, data_dir):
    rng = random.Random(11)
    targets = [("GET", f"/scan/{n}") for n in range(70_000)] + [
        ("POST", '/"é\n')
    ] * 20_000
    targets += [("GET", f"/page/{n}") for n in range(140) for _ in range(n)]
    rng.shuffle(targets)
    rows = [
        b.request(n, method=method, path=path)
        for n, (method, path) in enumerate(targets)
    ]
    actual = approx_frequent_targets(spark, data_dir(requests=rows)).collect()

    exact_counts = Counter(targets)
    total = len(targets)
    assert {t for t, n in exact_counts.items() if n >= 0.001 * total} <= {
        row[:2] for row in actual
    }
    for method, path, estimate in actual:
        assert exact_counts[method, path] >= 0.0005 * total
        assert abs(estimate - exact_counts[method, path]) <= 0.0005 * total
