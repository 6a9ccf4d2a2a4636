"""Laws between queries, round trips and brute-force checks of the scale-out operators."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from compare import duck
from pointstream.operators import forest, latency, series
from pointstream.operators.points_ops import dedupe_points
from pointstream.plans import classifier_tasks as ct
from pointstream.plans import forest_tasks as ft
from pointstream.plans import ingest_tasks as it
from pointstream.plans import point_reports as pr
from pointstream.sinks.upsert import merge_into
from pointstream.sources import lineproto
from pointstream.sources.tables import read_table
from pointstream.workspace import Run


def seqs(df, col="seq"):
    return sorted(r[0] for r in df.select(col).collect())


def test_chained_is_intersection(spark, small):
    chained = set(seqs(ct.chained_classifier_task(spark, small)))
    routed = ct.dual_task_routing(spark, small)
    hot = set(seqs(routed.where(F.col("measurement") == ct.RESULT_MEASUREMENT)))
    humid = set(seqs(routed.where(F.col("measurement") == ct.HUMIDITY_MEASUREMENT)))
    assert chained == hot & humid


@pytest.mark.parametrize("query", [ct.replay_backfill_task, ct.band_classifier_restart])
def test_replay_and_restart_equal_one_run(spark, small, query):
    expected = seqs(ct.band_classifier_task(spark, small))
    got = seqs(query(spark, small))
    assert got == expected


def test_restart_with_any_batch_sizes(spark, small):
    expected = seqs(ct.band_classifier_task(spark, small))
    got = seqs(ct.band_classifier_restart(spark, small, files=7, max_files_per_trigger=1, first_batches=3))
    assert got == expected


def test_rejects_partition_the_input(spark, odd):
    lines = read_table(spark, odd, "point_lines")
    kept = lines.dropDuplicates(["line_id"]).where(~lineproto.is_skipped(F.col("line")))
    parsed = set(seqs(it.parse_line_protocol(spark, odd), "line_id"))
    rejected = set(seqs(it.line_protocol_rejects(spark, odd), "line_id"))
    assert not parsed & rejected and parsed | rejected == set(seqs(kept, "line_id"))

    readings = set(seqs(read_table(spark, odd, "mqtt_readings")))
    ingested = seqs(it.mqtt_json_ingest_task(spark, odd))
    assert len(ingested) == len(set(ingested))
    mqtt_rejects = set(seqs(it.mqtt_reading_rejects(spark, odd)))
    assert not set(ingested) & mqtt_rejects and set(ingested) | mqtt_rejects == readings

    logs = set(seqs(read_table(spark, odd, "machine_logs")))
    features = set(seqs(ft.extract_log_features(spark, odd)))
    feature_rejects = set(seqs(ft.feature_rejects(spark, odd)))
    assert not features & feature_rejects and features | feature_rejects == logs


def test_ingest_counters_add_up(spark, odd):
    for r in it.ingest_counters(spark, odd).collect():
        assert r.received == r.unsubscribed + r.points_rx + r.dropped_invalid


def test_bus_ingest_matches_valid_subscribed(spark, odd):
    stream = it.bus_ingest_task(spark, odd)
    table = it.bus_points(spark, odd)
    cols = ["seq", "measurement", "time_ns"]
    assert sorted(map(tuple, stream.select(cols).collect())) == sorted(map(tuple, table.select(cols).collect()))


def test_export_parse_round_trip(spark, odd):
    exported = pr.export_line_protocol(spark, odd)
    lines = exported.select(F.col("seq").alias("line_id"), "db", "rp", "line",
                            F.timestamp_micros(F.lit(0)).alias("received_at"))
    parsed = {r.line_id: r for r in lineproto.parse_lines(lines).collect()}
    points = {r.seq: r for r in read_table(spark, odd, "sensor_points").collect()}
    assert parsed
    for seq, p in parsed.items():
        src = points[seq]
        assert p.reason is None
        assert p.measurement == src.measurement and p.time_ns == src.time_ns
        assert p.tags == {k: getattr(src, k) for k in ("host", "topic") if getattr(src, k) is not None}
        want = {k: getattr(src, k) for k in ("temperature", "humidity", "ts")
                if getattr(src, k) is not None and not math.isnan(getattr(src, k))}
        assert p.fields_double == want


def test_envelope_reads_back_to_wide(spark, odd):
    env = {r.seq: r for r in pr.points_to_envelope(spark, odd).collect()}
    for src in read_table(spark, odd, "sensor_points").collect():
        e = env[src.seq]
        assert e.tags.get("host") == src.host and e.tags.get("topic") == src.topic
        for f in ("temperature", "humidity", "ts"):
            a, b = e.fields_double.get(f), getattr(src, f)
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b


def test_window_heads_are_first_points(spark, odd):
    got = {r.window_start.replace(tzinfo=None): (r.seq, json.loads(r.value))
           for r in pr.window_heads_to_messages(spark, odd).collect()}
    want = duck(odd).sql(f"""
        SELECT make_timestamp(((time_ns - time_ns % 3600000000000) // 1000)::BIGINT) AS ws,
               arg_min(seq, (time_ns, seq)) FROM sensor_points WHERE {pr.SELECTED} GROUP BY 1""").fetchall()
    assert {w.replace(tzinfo=None): s for w, s in want} == {k: v[0] for k, v in got.items()}


def test_bus_relay_publishes_fields_only(spark, odd):
    out = it.bus_relay_task(spark, odd).collect()
    assert out
    for r in out:
        value = json.loads(r.value)
        assert r.topic == "classifier_results" and value
        t = value.get("temperature")
        assert not isinstance(t, float) or t < 20 or t > 25


def test_dedupe_is_idempotent(spark, odd):
    once = dedupe_points(read_table(spark, odd, "sensor_points"))
    twice = dedupe_points(once)
    assert sorted(seqs(once)) == sorted(seqs(twice))


def test_shuffle_is_a_partition_independent_permutation(spark, small):
    rows = ft.training_rows(spark, small)
    a = {r.row_id: r.shuffle_pos for r in forest.shuffle_rows(rows.repartition(1)).collect()}
    b = {r.row_id: r.shuffle_pos for r in forest.shuffle_rows(rows.repartition(7)).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_split_quotas():
    assert forest.split_quotas({1: 6, 0: 3}, 0.2) == {1: 1, 0: 1}
    assert forest.split_quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1}
    assert forest.split_quotas({0: 1, 1: 1, 2: 1}, 0.2) == {0: 1, 1: 0, 2: 0}
    q = forest.split_quotas({0: 597, 1: 593}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 1190)


def test_stratified_split_counts(spark, odd):
    split = ft.stratified_split(spark, odd)
    counts = {r.label: r.n for r in split.groupBy("label").agg(F.count("*").alias("n")).collect()}
    quotas = forest.split_quotas(counts, 0.2)
    tests = {r.label: r.n for r in split.where("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert {c: tests.get(c, 0) for c in counts} == quotas
    again = {r.row_id: r.split for r in ft.stratified_split(spark, odd).collect()}
    assert again == {r.row_id: r.split for r in split.collect()}


def test_forest_is_exact_on_separable_rows(spark):
    # Three well-separated made-up prototypes, labelled 1, 1, 0, with small noise.
    rng = random.Random(7)
    protos = [([10.0] * 39, 1), ([50.0] * 39, 1), ([90.0] * 39, 0)]
    rows = [(i, [v + rng.uniform(-1, 1) for v in protos[i % 3][0]], protos[i % 3][1]) for i in range(60)]
    df = spark.createDataFrame(rows, "row_id long, features array<double>, label int")
    model = forest.train_forest(df, num_trees=20, seed=3, max_depth=5)
    scored = forest.score(df, model)
    assert all(r.prediction == float(r.label) for r in scored.collect())
    report = {r.label: r for r in forest.classification_report(scored).collect()}
    assert report[0].f1 == 1.0 and report[1].support == 40


def test_classification_report_brute_force(spark):
    rows = [(1, 1.0)] * 5 + [(1, 0.0)] * 3 + [(0, 0.0)] * 4 + [(0, 1.0)] * 2
    df = spark.createDataFrame(rows, "label int, prediction double")
    got = {r.label: r for r in forest.classification_report(df).collect()}
    assert got[1].support == 8 and got[1].precision == pytest.approx(5 / 7) and got[1].recall == pytest.approx(5 / 8)
    assert got[0].precision == pytest.approx(4 / 7) and got[0].f1 == pytest.approx(2 * (4 / 7) * (4 / 6) / (4 / 7 + 4 / 6))


def _brute_percentile(values, p):
    s = sorted(values)
    return s[math.ceil(p * len(s)) - 1]


def test_exact_percentiles_brute_force(spark):
    rng = np.random.default_rng(3)
    hot = [("hot", int(v)) for v in rng.integers(0, 40, 3000)]
    wide = [("wide", float(v)) for v in rng.normal(100, 30, 700)]
    tiny = [("tiny", 5.0)]
    rows = [(g, float(v)) for g, v in hot + wide + tiny]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in latency.exact_percentiles(df, ["g"], "v", [0.5, 0.95, 0.99], accuracy=100).collect()}
    for g in ("hot", "wide", "tiny"):
        vals = [v for k, v in rows if k == g]
        assert got[g].n == len(vals)
        for p, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert getattr(got[g], col) == _brute_percentile(vals, p), (g, p)


def _series_rows(n=1500, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        host = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", None])
        t = rng.randrange(0, 50) * 10**9 * 60 + rng.randrange(0, 3) * 10**9
        temp = rng.choice([None, float("nan"), rng.uniform(0, 40)])
        rows.append((i, host, "x", t, temp))
    return rows


def test_moving_average_buckets_brute_force(spark):
    rows = _series_rows()
    df = spark.createDataFrame(rows, "seq long, host string, topic string, time_ns long, temperature double")
    got = {r.seq: r.m_average for r in series.moving_average(df, size=10, bucket="3 minutes").collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "host", "topic", "time_ns", "temperature"]).fillna({"host": "~"})
    pdf = pdf.sort_values(["host", "topic", "time_ns", "seq"])
    want = {}
    for _, g in pdf.groupby(["host", "topic"]):
        vals = g["temperature"].tolist()
        for i, seq in enumerate(g["seq"].tolist()):
            frame = [v for v in vals[max(0, i - 9): i + 1] if v is not None and not math.isnan(v)]
            want[seq] = sum(frame) / len(frame) if frame else None
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (v is None and got[k] is None) or got[k] == pytest.approx(v)


def test_arrival_high_mark_chunks_brute_force(spark):
    rng = random.Random(11)
    rows = [(i * 3 + rng.randrange(3), rng.randrange(0, 10**6)) for i in range(800)]
    df = spark.createDataFrame(rows, "seq long, time_ns long")
    got = {r.seq: r.high_mark for r in series.arrival_high_mark(df, rows_per_chunk=37).collect()}
    best, want = None, {}
    for seq, t in sorted(rows):
        want[seq] = best
        best = t if best is None else max(best, t)
    assert got == want


def test_upsert_merge_is_idempotent_and_order_free(spark, odd):
    a = pr.upsert_points(spark, odd, batches=1)
    b = pr.upsert_points(spark, odd, batches=4)
    def rows(df):
        return sorted(tuple(str(x) for x in r) for r in df.collect())

    assert rows(a) == rows(b)


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    """Made-up deliveries over two days; the first batch comes again after the second."""
    run = Run(str(tmp_path))
    rows = [("a", n % 3 * 50_000_000_000_000, None if n % 4 == 0 else float(n), n) for n in range(12)]
    table = spark.createDataFrame(rows, "host string, time_ns long, v double, seq long")

    def merged(*batches):
        for batch in batches:
            merge_into(spark, run.table("points"), table.where(batch), ["host", "time_ns"], ["v"], run)
        return sorted(tuple(row) for row in spark.read.parquet(run.table("points")).select("time_ns", "v", "seq").collect())

    once = merged("seq < 8", "seq >= 8")
    assert once == [(0, 9.0, 9), (50_000_000_000_000, 10.0, 10), (100_000_000_000_000, 11.0, 11)]
    assert merged("seq < 8", "seq >= 8") == once


def test_bucket_width_follows_the_densest_series(spark):
    rows = [(i, "hot" if i % 10 else "cold", 5 * 10**9 * (i // 100)) for i in range(4000)]
    df = spark.createDataFrame(rows, "seq long, host string, time_ns long")
    hour = 3600 * 10**9
    assert series.bucket_width(df, ["host"], target_rows=10**6) == hour
    narrow = series.bucket_width(df, ["host"], target_rows=100)
    assert narrow < hour // 36
    cells = df.groupBy("host", (F.col("time_ns") - F.col("time_ns") % narrow)).count()
    assert cells.agg(F.max("count")).first()[0] <= 100


def test_ungrouped_exact_percentiles(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "v double")
    r = latency.exact_percentiles(df, [], "v", [0.5, 0.95]).first()
    assert (r.n, r.p50, r.p95) == (100, 50.0, 95.0)


def test_fan_out_restart_stores_each_row_once(spark, small, tmp_path):
    from pointstream.sinks.store import read_back, record
    from pointstream.sources import bus as bus_source
    from pointstream.sources.tables import stream_folder
    from pointstream.streaming.runner import write_batches

    messages = read_table(spark, small, "bus_messages")
    recording = record(messages, str(tmp_path / "recording"), 6, "seq")

    def stream():
        return bus_source.with_reject_reason(stream_folder(spark, recording, messages.schema, 1))

    outputs = {
        "valid": (lambda b: b.where(F.col("reason").isNull()).select("seq", "topic"), str(tmp_path / "valid"), []),
        "rejects": (lambda b: b.where(F.col("reason").isNotNull()).select("seq", "reason"), str(tmp_path / "rej"), []),
    }
    checkpoint = str(tmp_path / "checkpoint")
    write_batches(stream(), outputs, checkpoint, max_batches=2)
    schemas = write_batches(stream(), outputs, checkpoint)
    valid = read_back(spark, str(tmp_path / "valid"), schemas["valid"])
    rejects = read_back(spark, str(tmp_path / "rej"), schemas["rejects"])
    tagged = bus_source.with_reject_reason(messages)
    assert sorted(seqs(valid)) == sorted(seqs(tagged.where(F.col("reason").isNull())))
    assert sorted(seqs(rejects)) == sorted(seqs(tagged.where(F.col("reason").isNotNull())))


def test_stored_measurement_reads_back_in_point_order(spark, small):
    from pointstream.sinks.store import read_measurement_range, write_measurement
    from pointstream.workspace import new_run
    run = new_run(spark, "test_read_measurement")
    points = ct.band_classifier(read_table(spark, small, "sensor_points"))
    write_measurement(points, run.table(), "datain", "autogen", "point_classifier_results")
    lo, hi = 1770681600000000000, 1770768000000000000
    got = read_measurement_range(spark, run.table(), "datain", "autogen", "point_classifier_results", lo, hi)
    assert got.columns == ["time_ns", "host", "humidity", "seq", "temperature", "topic", "ts"]
    rows = [(r.time_ns, r.seq) for r in got.collect()]
    want = sorted((r.time_ns, r.seq) for r in points.where((F.col("time_ns") >= lo) & (F.col("time_ns") < hi)).collect())
    assert rows == want


def test_stream_statistics_count_batches_and_observed_rows(spark, small, tmp_path):
    import time

    from pointstream.sinks.store import record
    from pointstream.sources.tables import stream_folder
    from pointstream.streaming.monitor import StreamStatistics, observed_totals
    from pointstream.streaming.runner import run_stream

    points = read_table(spark, small, "sensor_points")
    recording = record(points, str(tmp_path / "rec"), 4, "seq")
    stats = StreamStatistics("rows")
    spark.streams.addListener(stats)
    try:
        stream = stream_folder(spark, recording, points.schema, 1).observe("rows", F.count(F.lit(1)).alias("n"))
        query = run_stream(stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
                           .option("checkpointLocation", str(tmp_path / "cp")))
        deadline = time.time() + 30
        while stats.totals.get("n", 0) < points.count() and time.time() < deadline:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(stats)
    assert observed_totals(query, "rows")["n"] == points.count()
    assert stats.totals["n"] == points.count() and stats.batches >= 4 and stats.failures == 0


# Made-up names with the characters line protocol must escape, plus non-ASCII.
NAME = hs.text(alphabet="abZ9_ ,=äö/-.", min_size=1, max_size=8).filter(lambda s: not s.startswith("#"))
STRING = hs.text(alphabet='ab "\\,= é{}', max_size=10)
VALUE = hs.one_of(
    hs.tuples(hs.just("d"), hs.floats(allow_nan=False, allow_infinity=False, width=64)),
    hs.tuples(hs.just("l"), hs.integers(min_value=-(2**63), max_value=2**63 - 1)),
    hs.tuples(hs.just("s"), STRING),
    hs.tuples(hs.just("b"), hs.booleans()),
)
POINT = hs.tuples(NAME, hs.dictionaries(NAME, NAME, max_size=3), hs.dictionaries(NAME, VALUE, min_size=1, max_size=4),
                  hs.integers(min_value=0, max_value=2**62))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(hs.lists(POINT, min_size=1, max_size=25))
def test_envelope_line_protocol_round_trip(spark, points):
    from pointstream.operators.lineproto_format import envelope_line

    rows = []
    for i, (name, tags, fields, t) in enumerate(points):
        typed = {k: {f: v for f, (kind, v) in fields.items() if kind == k} for k in "dlsb"}
        rows.append((i, name, tags, typed["d"], typed["l"], typed["s"], typed["b"], t))
    schema = ("line_id long, measurement string, tags map<string,string>, fields_double map<string,double>, "
              "fields_long map<string,bigint>, fields_string map<string,string>, fields_bool map<string,boolean>, "
              "time_ns long")
    df = spark.createDataFrame(rows, schema)
    lines = df.select("line_id", F.lit("db").alias("db"), F.lit(None).cast("string").alias("rp"),
                      envelope_line().alias("line"), F.timestamp_micros(F.lit(0)).alias("received_at"))
    parsed = {r.line_id: r for r in lineproto.parse_lines(lines).collect()}
    for i, name, tags, fd, fl, fs, fb, t in rows:
        p = parsed[i]
        assert p.reason is None, p.line
        assert (p.measurement, p.tags, p.time_ns) == (name, tags, t)
        assert (p.fields_double, p.fields_long, p.fields_string, p.fields_bool) == (fd, fl, fs, fb)
