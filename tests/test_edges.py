"""Edge rows built by the tests: thresholds, JSON typing, line protocol, machine logs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pointstream.functions.points import above, band_outlier
from pointstream.sources import bus, lineproto, mqtt
from pointstream.sources.machine_logs import LOG_FEATURES, extract_features


def test_band_edges(spark):
    values = [19.99, 20.0, 22.5, 25.0, 25.01, None, float("nan"), -40.0, 999.9]
    df = spark.createDataFrame([(v,) for v in values], "temperature double")
    kept = [r[0] for r in df.where(band_outlier("temperature")).collect()]
    assert sorted(kept, key=lambda v: (v is None, v or 0)) == [-40.0, 19.99, 25.01, 999.9, None]
    hot = [r[0] for r in df.where(above("temperature", 25.0)).collect()]
    assert sorted(hot) == [25.01, 999.9]


def test_band_missing_policy(spark):
    df = spark.createDataFrame([(None,), (30.0,)], "t double")
    assert df.where(band_outlier("t", missing="drop")).count() == 1
    # 0.0 inside the band: an absent value does not pass.
    assert df.where(band_outlier("t", low=-10.0, high=25.0)).count() == 1


def test_bus_reasons_and_typing(spark):
    rows = [
        (1, "point_data", '{"temperature": 22, "humidity": 22.5, "ts": 1e3, "unit": "C", "ok": true, '
                          '"nested": {"b": 1, "a": [1, 2]}, "gone": null}'),
        (2, "", '{"a": 1}'),
        (3, None, '{"a": 1}'),
        (4, "t", None),
        (5, "t", '{"a": 1'),
        (6, "t", "[1, 2]"),
        (7, "t", '"text"'),
        (8, "t", "null"),
        (9, "t", "{}"),
        (10, "t", '{"a": null}'),
        (11, "t", ""),
    ]
    df = spark.createDataFrame(rows, "seq long, topic string, payload string") \
        .withColumn("subscriber", F.lit("s")).withColumn("received_at", F.current_timestamp())
    reasons = {r.seq: r.reason for r in bus.with_reject_reason(df).collect()}
    assert reasons == {1: None, 2: "empty_topic", 3: "empty_topic", 4: "malformed", 5: "malformed",
                       6: "malformed", 7: "malformed", 8: "malformed", 9: "no_fields", 10: "no_fields",
                       11: "malformed"}
    valid, _ = bus.split_invalid(df)
    p = bus.messages_to_points(valid).first()
    assert p.fields_long == {"temperature": 22}
    assert p.fields_double == {"humidity": 22.5, "ts": 1000.0}
    assert p.fields_bool == {"ok": True}
    assert p.fields_string["unit"] == "C"
    assert set(p.fields_string) == {"unit", "nested"}
    assert p.tags == {} and p.db == "msgbus" and p.rp == "autogen" and p.measurement == "point_data"


def test_mqtt_numeric_members(spark):
    rows = [(1, '{"ts": 1.5, "temperature": 22, "humidity": "25.0", "battery": 97, "unit": "°C"}'),
            (2, '{"temperature": "22.5"}'), (3, "[]"), (4, ""), (5, "{}")]
    df = (spark.createDataFrame(rows, "seq long, payload string").withColumn("host", F.lit("h"))
          .withColumn("topic", F.lit("t")).withColumn("received_at", F.current_timestamp()))
    out = {r.seq: r for r in mqtt.sensor_json_to_points(df).collect()}
    assert out[1].reason is None and out[1].temperature == 22.0 and out[1].humidity is None
    assert out[1].extra_fields == {"battery": 97.0}
    assert out[2].reason == "no_numeric" and out[5].reason == "no_numeric"
    assert out[3].reason == "not_object" and out[4].reason == "not_object"


LINES = [
    (1, 'cpu\\ load,host=Halle\\ Nord\\,\\ Tor\\=3,topic=a\\=b temp=21.5,n=3i,on=T,off=FALSE,msg="say \\"hi\\" \\\\ ok, x=1" 1700000000000000000'),
    (2, "m v=1,v=2"),
    (3, "m,t=1,t=2 f=1e3,g=-.5,h=+2"),
    (4, "# comment"),
    (5, "   "),
    (6, ""),
    (7, ",t=1 f=1"),
    (8, "m f=abc 1"),
    (9, 'm note="unclosed 1'),
    (10, "m f=1 17x"),
    (11, "m"),
    (12, "m f=1 1 extra"),
    (13, "m f=99999999999999999999i"),
    (14, "m f=tRuE"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, "datain", None, line) for i, line in LINES],
                               "line_id long, db string, rp string, line string") \
        .withColumn("received_at", F.timestamp_micros(F.lit(1_000_000)))
    return {r.line_id: r for r in lineproto.parse_lines(df).collect()}


def test_line_protocol_values(parsed):
    r = parsed[1]
    assert r.reason is None and r.measurement == "cpu load" and r.rp == "autogen"
    assert r.tags == {"host": "Halle Nord, Tor=3", "topic": "a=b"}
    assert r.fields_double == {"temp": 21.5} and r.fields_long == {"n": 3}
    assert r.fields_bool == {"on": True, "off": False}
    assert r.fields_string == {"msg": 'say "hi" \\ ok, x=1'}
    assert r.time_ns == 1700000000000000000


def test_line_protocol_defaults_and_last_wins(parsed):
    assert parsed[2].fields_double == {"v": 2.0} and parsed[2].time_ns == 1_000_000_000
    assert parsed[3].tags == {"t": "2"} and parsed[3].fields_double == {"f": 1000.0, "g": -0.5, "h": 2.0}


def test_line_protocol_skips_and_rejects(parsed):
    assert not {4, 5, 6} & set(parsed)
    for bad in (7, 8, 9, 10, 11, 12, 13, 14):
        assert parsed[bad].reason is not None, bad


def _log(features=None, asset="press-line-01", drop=None, raw=None):
    if raw is not None:
        return raw
    feats = {name: float(i) for i, name in enumerate(LOG_FEATURES)}
    feats.update(features or {})
    if drop:
        feats.pop(drop)
    body = ", ".join(f'"{k}": {v}' for k, v in feats.items())
    head = "" if asset is None else f'"NameOFLog": {asset}, '
    return "{" + head + '"Message": {"Log": {' + body + "}}}"


def test_machine_log_reasons(spark):
    rows = [
        (1, _log(asset='"press-line-01"')),
        (2, _log(asset='"a"', features={"Name3": 7})),
        (3, _log(raw="")),
        (4, _log(raw="not json")),
        (5, _log(raw="[1]")),
        (6, _log(asset=None)),
        (7, _log(asset="12")),
        (8, _log(asset='"a"', drop="Name38")),
        (9, _log(asset='"a"', features={"Name5": "null"})),
        (10, _log(asset='"a"', features={"Name5": '"3.5"'})),
        (11, '{"NameOFLog": "a", "Message": {"Log": 5}}'),
        (12, '{"NameOFLog": "a"}'),
    ]
    df = spark.createDataFrame(rows, "seq long, value string")
    out = {r.seq: r for r in extract_features(df).collect()}
    assert out[1].reason is None and out[1].asset_id == "press-line-01"
    assert out[1].features == [float(i) for i in range(39)]
    assert out[2].reason is None and out[2].features[2] == 7.0
    expected = {3: "not_json", 4: "not_json", 5: "not_json", 6: "no_asset", 7: "no_asset",
                8: "missing_feature", 9: "missing_feature", 10: "bad_feature", 11: "missing_feature",
                12: "missing_feature"}
    assert {k: out[k].reason for k in expected} == expected
    assert all(out[k].features is None for k in expected)


def test_nan_training_value_counts(spark):
    from pointstream.sources.training import FEATURES, read_training_table
    row = {f: 1.0 for f in FEATURES}
    rows = [dict(row, row_id=1, label=1), dict(row, row_id=2, label=2), dict(row, row_id=3, label=0, name7=None),
            dict(row, row_id=4, label=0, name1=math.nan)]
    df = spark.createDataFrame(rows)
    valid, rejects = read_training_table(df)
    assert sorted(r.row_id for r in valid.collect()) == [1, 4]
    assert {r.row_id: r.reason for r in rejects.collect()} == {2: "bad_label", 3: "null_feature"}


def test_training_csv_with_dotted_header(spark, tmp_path):
    from pointstream.sources.training import FEATURES, read_training_csv
    keys = ["Name1", "Name2", "Name3", "Name4", "Name5", "ilsts1"] + [f"Name{i}" for i in range(6, 39)]
    header = ",".join(f"Message.Log.{k}" for k in keys) + ",label"
    lines = [header, ",".join(["1.5"] * 39) + ",1", ",".join(["2.5"] * 38) + ",,0", ",".join(["3"] * 39) + ",7"]
    path = tmp_path / "train.csv"
    path.write_text("\n".join(lines) + "\n")
    valid, rejects = read_training_csv(spark, str(path))
    rows = valid.collect()
    assert len(rows) == 1 and rows[0].features == [1.5] * 39 and rows[0].label == 1
    assert sorted(r.reason for r in rejects.collect()) == ["bad_label", "null_feature"]
    assert len(FEATURES) == 39


def test_prediction_points_own_and_last_tags(spark):
    from pointstream.operators.forest import prediction_points
    rows = [(1, 10, 0, "h1", "a1", 1.0), (2, 20, 0, "h2", "a2", 0.0), (3, 30, 100, "h3", "a3", 1.0)]
    df = spark.createDataFrame(rows, "seq long, time_ns long, window_start_ns long, host string, "
                                     "asset_id string, prediction double")
    own = {r.seq: r for r in prediction_points(df).collect()}
    assert own[1].tags == {"assetId": "a1", "host": "h1"} and own[1].fields_double == {"prediction": 1.0}
    last = {r.seq: r for r in prediction_points(df, tags_from="last").collect()}
    assert last[1].tags == {"assetId": "a1", "host": "h2"} and last[3].tags["host"] == "h3"
    assert last[1].time_ns == 10


def test_widen_reads_double_fields_unless_coerced(spark):
    from pointstream.operators.points_ops import widen
    df = spark.createDataFrame([({"temperature": 21.5}, {}), ({}, {"temperature": 22})],
                               "fields_double map<string,double>, fields_long map<string,bigint>")
    strict = [r.temperature for r in widen(df, fields=["temperature"]).collect()]
    loose = [r.temperature for r in widen(df, fields=["temperature"], coerce_ints=True).collect()]
    assert strict == [21.5, None] and loose == [21.5, 22.0]


def test_feature_extraction_can_fail_instead_of_quarantine(spark):
    df = spark.createDataFrame([(1, "not json")], "seq long, value string")
    with pytest.raises(Exception, match="cannot score"):
        extract_features(df, on_error="fail").collect()
