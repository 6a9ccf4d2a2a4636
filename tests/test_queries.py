"""Queries without an SQL statement of their result, checked against brute force in Python,
round trips or held-out accuracy."""

from __future__ import annotations

import json
import math
import os
import time

import pytest
from pyspark.sql import functions as F

from pointstream.functions.points import NS_PER_SECOND
from pointstream.plans import classifier_tasks as ct
from pointstream.plans import forest_tasks as ft
from pointstream.plans import ingest_tasks as it
from pointstream.plans import series_reports as sr
from pointstream.sources import lineproto
from pointstream.sources.machine_logs import LOG_FEATURES
from pointstream.sources.tables import read_table


def _parse_back(spark, lines, prefix="LOG_PREFIX "):
    df = lines.select(F.col("seq").alias("line_id"), F.lit("d").alias("db"), F.lit(None).cast("string").alias("rp"),
                      F.expr(f"substring(line, {len(prefix) + 1})").alias("line"),
                      F.timestamp_micros(F.lit(0)).alias("received_at"))
    return {r.line_id: r for r in lineproto.parse_lines(df).collect()}


def test_point_logging_round_trip(spark, odd):
    lines = ct.point_logging_task(spark, odd)
    assert all(r.line.startswith("LOG_PREFIX ") for r in lines.collect())
    parsed = _parse_back(spark, lines)
    points = {r.seq: r for r in ct.point_data(read_table(spark, odd, "sensor_points")).collect()}
    for seq, p in parsed.items():
        src = points[seq]
        assert p.reason is None and p.time_ns == src.time_ns
        want = {k: getattr(src, k) for k in ("temperature", "humidity", "ts")
                if getattr(src, k) is not None and not math.isnan(getattr(src, k))}
        assert p.fields_double == want and p.tags == {k: getattr(src, k) for k in ("host", "topic") if getattr(src, k)}
    no_fields = [s for s, r in points.items()
                 if all(getattr(r, k) is None or math.isnan(getattr(r, k)) for k in ("temperature", "humidity", "ts"))]
    assert len(parsed) == len(points) - len(no_fields)


def test_bus_logging_round_trip(spark, odd):
    lines = it.bus_namespace_logging_task(spark, odd)
    parsed = _parse_back(spark, lines)
    points = it.bus_points(spark, odd).collect()
    assert len(lines.collect()) == len(points)
    assert set(parsed) == {p.seq for p in points}
    for p in points:
        back = parsed[p.seq]
        assert back.reason is None and back.measurement == p.measurement and back.time_ns == p.time_ns
        assert back.fields_long == p.fields_long and back.fields_bool == p.fields_bool
        assert back.fields_string == p.fields_string
        assert back.fields_double == pytest.approx(p.fields_double)


def _subscribed(spark, root):
    subs = read_table(spark, root, "topic_subscriptions").collect()
    star = {s.subscriber for s in subs if s.topic == "*"}
    pairs = {(s.subscriber, s.topic) for s in subs}
    return lambda m: m.subscriber in star or (m.subscriber, m.topic) in pairs


def _json_object(text):
    try:
        value = json.loads(text, object_pairs_hook=_no_repeats)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def test_widen_bus_points_brute_force(spark, odd):
    subscribed = _subscribed(spark, odd)
    want = []
    for m in read_table(spark, odd, "bus_messages").collect():
        obj = _json_object(m.payload) if m.payload is not None else None
        if not subscribed(m) or not m.topic or obj is None or all(v is None for v in obj.values()):
            continue
        if m.topic != "point_data":
            continue

        def double(key):
            v = obj.get(key)
            return float(v) if isinstance(v, float) else None

        want.append((m.seq, double("temperature"), double("humidity"), double("ts")))
    got = [(r.seq, r.temperature, r.humidity, r.ts) for r in it.widen_bus_points(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_mqtt_ingest_brute_force(spark, odd):
    want = {}
    for r in read_table(spark, odd, "mqtt_readings").collect():
        obj = _json_object(r.payload)
        if obj is None:
            continue
        nums = {k: float(v) for k, v in obj.items() if isinstance(v, (int, float)) and not isinstance(v, bool)}
        if nums:
            want[r.seq] = nums
    got = {r.seq: r for r in it.mqtt_json_ingest_task(spark, odd).collect()}
    assert set(got) == set(want)
    for seq, nums in want.items():
        g = got[seq]
        assert (g.temperature, g.humidity, g.ts) == tuple(nums.get(k) for k in ("temperature", "humidity", "ts"))
        assert g.extra_fields == {k: v for k, v in nums.items() if k not in ("temperature", "humidity", "ts")}


def test_extract_features_brute_force(spark, odd):
    want = {}
    for r in read_table(spark, odd, "machine_logs").collect():
        obj = _json_object(r.value)
        if obj is None or not isinstance(obj.get("NameOFLog"), str):
            continue
        log = obj.get("Message", {}).get("Log") if isinstance(obj.get("Message"), dict) else None
        if not isinstance(log, dict):
            continue
        values = [log.get(k) for k in LOG_FEATURES]
        if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
            want[r.seq] = (obj["NameOFLog"], [float(v) for v in values])
    got = {r.seq: (r.asset_id, r.features) for r in ft.extract_log_features(spark, odd).collect()}
    assert got == want


def test_write_endpoint_applies_rules(spark, odd):
    rules = read_table(spark, odd, "db_filters").collect()

    def stored(db, rp):
        inc = [r for r in rules if r.action == "include"]
        exc = [r for r in rules if r.action == "exclude"]
        ok = not inc or any(r.db == db and (r.rp is None or r.rp == rp) for r in inc)
        return ok and not any(r.db == db and (r.rp is None or r.rp == rp) for r in exc)

    parsed = it.parse_line_protocol(spark, odd).collect()
    want = sorted(p.line_id for p in parsed if stored(p.db, p.rp))
    assert sorted(r.line_id for r in it.line_protocol_write_task(spark, odd).collect()) == want


def test_unified_store_is_the_three_sources(spark, small):
    store = it.unified_point_store(spark, small)
    counts = {r.source: r["count"] for r in store.groupBy("source").count().collect()}
    assert counts.get("bus", 0) == it.bus_points(spark, small).count()
    assert counts.get("mqtt", 0) == it.mqtt_json_ingest_task(spark, small).count()
    assert counts.get("lines", 0) == it.line_protocol_write_task(spark, small).count()
    assert store.where(F.col("tags").isNull() | F.col("fields_long").isNull()).count() == 0


def test_approx_percentiles_rank_error(spark, small):
    calls = sr.udf_calls(spark, small).where(F.col("processing_ms").isNotNull()).collect()
    by_group = {}
    for c in calls:
        by_group.setdefault((c.task, c.udf), []).append(c.processing_ms)
    for r in sr.latency_percentiles_approx(spark, small).collect():
        values = sorted(by_group[(r.task, r.udf)])
        n = len(values)
        assert r.n == n
        for p, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            exact = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(pos - exact) for pos in positions) <= 0.01 * n + 1


def test_profiling_stamps(spark, small):
    start = int(time.time() * 1000)
    rows = ct.profiling_stamp_task(spark, small).collect()
    end = int(time.time() * 1000)
    assert len(rows) == ct.point_data(read_table(spark, small, "sensor_points")).count()
    assert all(start <= r.udf_entry_ms <= r.udf_exit_ms <= end for r in rows)


FULL = "sf0.1"


@pytest.fixture(scope="module")
def full(data_root):
    return os.path.join(data_root, FULL)


def test_forest_accuracy_and_report(spark, full):
    out = ft.forest_training_job(spark, full).collect()
    accuracy = sum(r.prediction == float(r.label) for r in out) / len(out)
    assert accuracy >= 0.85
    for r in ft.classification_report(spark, full).collect():
        assert min(r.precision, r.recall, r.f1) >= 0.8


def test_scoring_agrees_with_an_independent_forest(spark, full):
    from pointstream.operators import forest
    scored = {r.seq: r.prediction for r in ft.forest_scoring_task(spark, full).collect()}
    split = forest.stratified_split(ft.training_rows(spark, full), "label", "row_id", 0.2, 99)
    other = forest.train_forest(split.where("split = 'train'"), num_trees=100, seed=99)
    logs = ft.extract_log_features(spark, full)
    again = {r.seq: r.prediction for r in forest.score(logs, other).collect()}
    agree = sum(scored[s] == again[s] for s in scored) / len(scored)
    assert agree >= 0.95


def test_bus_scoring_windows_and_messages(spark, small, full):
    out = ft.forest_scoring_bus_task(spark, full).collect()
    logs = {r.seq: r for r in read_table(spark, full, "machine_logs").collect()}
    assert out
    scored = {r.seq for r in ft.extract_log_features(spark, full).collect()}
    wanted = {s for s in scored if logs[s].db == "msgbus" and logs[s].time_ns % (4 * NS_PER_SECOND) >= NS_PER_SECOND}
    assert wanted == {r.seq for r in out}
    for r in out:
        assert logs[r.seq].time_ns % (4 * NS_PER_SECOND) >= NS_PER_SECOND
        assert set(json.loads(r.value)) == {"prediction"} and r.topic == "sample_topic"
    profiled = ft.forest_scoring_profiled_task(spark, small).collect()
    assert all(r.udf_entry_ms <= r.udf_exit_ms and r.ts is not None for r in profiled)
