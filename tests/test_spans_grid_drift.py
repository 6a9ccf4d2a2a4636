"""Incidents, regular grids and drift against brute force. All rows are made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pointstream.operators.drift import distribution_distance
from pointstream.operators.grid import regular_grid
from pointstream.operators.incidents import incidents, readings_during, with_position
from pointstream.operators.monitor import deadman
from pointstream.plans import forest_tasks

HOUR_NS = 3_600_000_000_000
NAN = float("nan")


def test_incidents_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(seq, rng.choice("aaab"), rng.randint(0, 300) * HOUR_NS // 7, rng.choice(["OK", "OK", "INFO", "CRITICAL"])) for seq in range(400)]
    rows += [(500, "open", 0, "CRITICAL"), (501, "open", 0, "INFO"), (502, "fine", 0, "OK")]
    expected, current = [], {}
    for seq, alert, time_ns, level in sorted(rows, key=lambda row: (row[2], row[0])):
        if level == "OK":
            if alert in current:
                first, start, events = current.pop(alert)
                expected.append((first, alert, start, time_ns, events))
        else:
            first, start, events = current.get(alert, (seq, time_ns, 0))
            current[alert] = first, start, events + 1
    expected += [(first, alert, start, None, events) for alert, (first, start, events) in current.items()]
    table = spark.createDataFrame(rows, "alert_seq long, alert_id string, time_ns long, level string")
    assert sorted(map(tuple, incidents(table).collect())) == sorted(expected)


def test_position_across_buckets(spark):
    table = spark.range(1000).select(F.lit("a").alias("k"), (F.col("id") * HOUR_NS / 9).cast("long").alias("t"), "id")
    assert not with_position(table, "k", ["t", "id"]).where("position <> id + 1").count()


def test_readings_during_spans_match_brute_force(spark):
    """Spans within an hour, over hours and days, at the edges of hours, open ones and one before all points."""
    rng = random.Random(4)
    times = [n * HOUR_NS // 4 + rng.choice([0, 0, 1, -1]) for n in range(4, 400)]
    points = [(rng.choice(["a", "a", "b", None]), "t", time_ns, rng.choice([None, NAN, float("inf"), 1.0, rng.random()])) for time_ns in times * 2]
    spans = [(n, rng.choice(["a", "b", "c"]), "t", start, rng.choice([None, start + rng.choice([1, HOUR_NS // 4, HOUR_NS, 30 * HOUR_NS])]))
             for n, start in enumerate(rng.choices([*times, *(hour * HOUR_NS for hour in range(120))], k=150))]
    spans += [(900, "a", "t", 0, None), (901, "a", "t", 0, HOUR_NS), (902, None, "t", 0, None), (903, "a", "t", 5 * HOUR_NS, 5 * HOUR_NS)]
    expected = {}
    for key, host, topic, start, end in spans:
        found = [v for h, t, at, v in points if h is not None and (h, t) == (host, topic) and start <= at and (end is None or at < end)]
        values = [v for v in found if v is not None and not math.isnan(v)]
        if found:
            expected[key] = len(found), min(values, default=None), max(values, default=None)
    found = readings_during(spark.createDataFrame(spans, "key int, host string, topic string, start_ns long, end_ns long"),
                            spark.createDataFrame(points, "host string, topic string, time_ns long, temperature double"), "key", ["host", "topic"])
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == expected


def test_grid_has_every_slot(spark):
    points = [("a", None, 5, 1.0), ("a", None, 6, 3.0), ("a", None, 41, 10.0), (None, None, 70, 4.0), ("b", "t", -15, 1.0), ("b", "t", 10, 4.0)]
    table = spark.createDataFrame(points, "host string, topic string, time_ns long, v double")
    rows = regular_grid(table, "v", 10).select("host", "readings", "v").collect()
    assert Counter((host, n, round(v, 9)) for host, n, v in rows) == Counter(
        [("a", 2, 2.0), ("a", 0, 4.0), ("a", 0, 6.0), ("a", 0, 8.0), ("a", 1, 10.0), (None, 1, 4.0), ("b", 1, 1.0), ("b", 0, 2.0), ("b", 0, 3.0), ("b", 1, 4.0)])


def _distance(live, reference):
    """Shares at every value of either sample; NaN is larger than every number."""
    order = lambda x: math.inf if math.isnan(x) else x
    share = lambda sample, x: sum(order(v) <= order(x) for v in sample) / len(sample)
    return max(abs(share(live, x) - share(reference, x)) for x in [*live, *reference])


def test_distance_matches_brute_force(spark):
    rng = random.Random(5)
    values = lambda n, spread: [rng.choice([round(rng.gauss(0, spread), 1), 0.0, -0.0, NAN]) for _ in range(n)]
    reference = {"x": values(80, 1), "y": [2.0] * 9, "z": [5.0]}
    live = {(name, day): values(rng.randint(1, 60), day) for name in "xyz" for day in (1, 2, 3)} | {("new", 1): [1.0], ("y", 9): [2.0]}
    table = spark.createDataFrame([(name, day, v) for (name, day), found in live.items() for v in found], "name string, day int, value double")
    known = spark.createDataFrame([(name, v) for name, found in reference.items() for v in found], "name string, value double")
    got = {(row["name"], row["day"]): row for row in distribution_distance(table, known, "name", "day").collect()}
    assert set(got) == set(live)
    for key, found in live.items():
        row = got[key]
        assert row["live_n"] == len(found) and row["live_mean"] == pytest.approx(sum(found) / len(found), nan_ok=True)
        if key[0] == "new":
            assert row["ks"] is None and row["reference_mean"] is None
        else:
            assert row["ks"] == pytest.approx(_distance(found, reference[key[0]]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_report_matches_brute_force(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    logs = forest_tasks.extract_log_features(spark, root).join(
        spark.read.parquet(f"{root}/machine_logs.parquet").select("seq", F.expr("time_ns div 86400000000000").alias("day")), "seq").collect()
    known = [row.features for row in forest_tasks.training_rows(spark, root).collect()]
    live = {}
    for row in logs:
        for n, value in enumerate(row.features):
            live.setdefault((forest_tasks.FEATURES[n], row.day), (n, []))[1].append(value)
    got = {(row.feature, row.day.toordinal() - 719163): row for row in forest_tasks.feature_drift_report(spark, root).collect()}
    assert set(got) == set(live)
    for key in list(live)[::7]:
        n, found = live[key]
        assert got[key].ks == pytest.approx(_distance(found, [row[n] for row in known])) and got[key].live_n == len(found)


def test_silence_is_counted_from_the_first_whole_interval(spark):
    points = spark.createDataFrame([("a", "t", n) for n in (6, 12, 29)], "host string, topic string, time_ns long")
    assert sorted(row.points for row in deadman(points, 10, 0, 5, 30).collect()) == [1, 1]


def test_log_features_keep_compiled_code(spark, small):
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert forest_tasks.extract_log_features(spark, small).count()
        assert forest_tasks.feature_rejects(spark, small).count() >= 0
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
