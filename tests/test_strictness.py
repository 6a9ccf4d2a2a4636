"""Small rows, made up for these tests, that only strict readers and joins treat right."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pointstream.functions import json as J
from pointstream.operators.filters import subscription_filter
from pointstream.operators.windows import periodic_window
from pointstream.sinks.store import read_back
from pointstream.sources import lineproto


def test_json_must_be_whole(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} xyz', '{"a":1}, "b":2', '{"a":1}, 2', '{"a":', "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", J.parse("t").isNotNull().alias("ok"))
    assert [r.ok for r in rows.orderBy("n").collect()] == [True, True] + [False] * 6


def test_periodic_windows_end_at_multiples(spark):
    seconds = spark.range(8).select((F.col("id") * 1_000_000_000).alias("time_ns"))
    held = periodic_window(seconds, "3 seconds", "4 seconds").collect()
    assert sorted((r.time_ns // 10**9, r.window_start_ns // 10**9) for r in held) == [(1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (7, 5)]


def test_many_rules(spark):
    rules = spark.range(10_000).select(F.concat(F.lit("db"), "id").alias("db"), F.lit(None).cast("string").alias("rp"),
                                       F.when(F.col("id") == 7, "exclude").otherwise("include").alias("action"))
    points = spark.createDataFrame([("db5", "a"), ("db7", "a"), ("other", "a")], "db string, rp string")
    assert [r.db for r in subscription_filter(points, rules).collect()] == ["db5"]


def test_measurement_stays_text_and_errors_surface(spark, tmp_path):
    rows = spark.createDataFrame([(1, "007")], "seq long, measurement string")
    rows.write.partitionBy("measurement").parquet(str(tmp_path / "points"))
    assert read_back(spark, str(tmp_path / "points"), rows.schema).first().measurement == "007"
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_back(spark, str(tmp_path / "broken"), rows.schema).collect()


def test_line_protocol_corner_cases(spark):
    lines = ['m f="two\nlines" 1', "m,t=a\\\\,b f=1 1", "\t", "m f=1 1\n"]
    rows = spark.createDataFrame([(n, "d", None, line, None) for n, line in enumerate(lines)],
                                 "line_id long, db string, rp string, line string, received_at timestamp")
    parsed = {r.line_id: r for r in lineproto.parse_lines(rows).collect()}
    assert parsed[0].fields_string == {"f": "two\nlines"} and parsed[0].reason is None
    assert parsed[1].reason is None and parsed[1].tags == {"t": "a\\,b"}
    assert 2 not in parsed or parsed[2].reason is None
    assert parsed[3].reason is not None
