"""Stored sketches, saved state, user code in SQL and replays in order."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pointstream.operators import latency
from pointstream.plans import series_reports

HOUR_NS = 3_600_000_000_000
PROBS = [0.5, 0.9, 0.99]


def _misplaced(values, p, found):
    """How far the nearest place of ``found`` among the sorted values is from ceil(p * n)."""
    values = sorted(values)
    wanted = -(-round(p * 100) * len(values) // 100)
    return min(abs(n - wanted) for n, value in enumerate(values, 1) if value == found)


@pytest.mark.parametrize("k, share", [(latency.SKETCH_SIZE, 0), (256, 0.01)])
def test_trailing_percentiles_match_all_values(spark, k, share):
    """Spans of one value up to some thousands, with repeats; exact as long as the sketch holds all values."""
    rng = random.Random(6)
    rows = [(rng.choice("ab"), rng.choice([0, 1, 2, 3, 30, 31, 60]) * HOUR_NS + rng.randrange(HOUR_NS), rng.choice([None, 5, rng.randrange(10_000)]))
            for _ in range(1_500 if not share else 9_000)] + [("c", 0, 7), ("d", 0, None)]
    table = spark.createDataFrame(rows, "task string, time_ns long, ms long")
    found = latency.trailing_percentiles(latency.hourly_sketches(table, ["task"], "ms", k=k), ["task"], PROBS, 24, k).collect()
    assert {row.task for row in found} == set("abc") and len(found) == 15
    for row in found:
        values = [ms for task, at, ms in rows if task == row.task and ms is not None and row.hour_ns - 23 * HOUR_NS <= at < row.hour_ns + HOUR_NS]
        assert row.n == len(values)
        assert all(_misplaced(values, p, value) <= share * row.n for p, value in zip(PROBS, row.percentiles))


def test_trailing_latency_report(spark, small):
    rows = series_reports.latency_trailing_percentiles(spark, small).collect()
    assert rows and all(row.p50_ms <= row.p90_ms <= row.p99_ms for row in rows)
    calls = series_reports.udf_calls(spark, small).where("processing_ms IS NOT NULL")
    assert len(rows) == calls.select("task", F.expr("time_ns div 3600000000000")).distinct().count()
