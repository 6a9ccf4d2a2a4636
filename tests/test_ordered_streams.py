"""Streams whose results depend on point order equal the rule on the whole table, however late points arrive.

All rows are made up for these tests.
"""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from pointstream.operators.series import with_history
from pointstream.streaming import ordered
from pointstream.streaming.ordered import OrderedResults

HOUR_NS = 3_600_000_000_000
START_NS = 1_769_904_000_000_000_000
SCHEMA = ("seq long, time_ns long, time timestamp, db string, rp string, measurement string, host string, topic string, "
          "temperature double, humidity double, ts double")


@pytest.fixture(scope="module")
def late_root(spark, tmp_path_factory):
    """Points of four series, some with null tags, one with silences of days; a third arrives up to ten days late."""
    rng = random.Random(8)
    rows = []
    for seq in range(600):
        hour = seq if rng.random() < 0.7 else max(0, seq - rng.randint(1, 240))
        host, topic = rng.choice([("a", "t")] * 4 + [("b", None), (None, None), ("c", "t")])
        if host == "c" and hour % 150 > 3:
            continue
        value = rng.choice([None, float("nan"), 19.5, 20.0, 22.0, 25.0, 26.5])
        time_ns = START_NS + hour * HOUR_NS + rng.choice([0, 0, 1, 999_999_999])
        rows.append((seq, time_ns, None, "datain", rng.choice([None, "", "autogen"]), "point_data", host, topic, value, None, None))
    root = tmp_path_factory.mktemp("late")
    (spark.createDataFrame(rows, SCHEMA).withColumn("time", F.timestamp_micros(F.expr("time_ns div 1000")))
     .coalesce(1).write.parquet(f"{root}/sensor_points.parquet"))
    return str(root)


def _duck(root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sensor_points AS SELECT * FROM read_parquet('{root}/sensor_points.parquet/*.parquet')")
    return con


def test_repeated_micro_batches_change_nothing(spark, tmp_path):
    """Two series, added newest first; the second micro-batch is added twice, as after a failure."""
    rows = [(n, START_NS + (n * 7 % 40) * HOUR_NS, "a", str(n % 2), float(n % 5)) for n in range(40)]
    table = spark.createDataFrame(rows, "seq long, time_ns long, host string, topic string, v double")
    sums = OrderedResults(spark, str(tmp_path), table.schema, 2, {"total": lambda window: F.sum("v").over(window.rowsBetween(-2, 0))})
    for batch_id, batch in enumerate([table.where("seq % 3 = 0"), table.where("seq % 3 = 1"), table.where("seq % 3 = 1"), table.where("seq % 3 = 2")]):
        sums.add(batch, batch_id - (batch_id > 1))
    expected = {}
    for topic in "01":
        series = sorted((row for row in rows if row[3] == topic), key=lambda row: row[1])
        expected |= {row[0]: sum(r[4] for r in series[max(0, n - 2):n + 1]) for n, row in enumerate(series)}
    assert {row.seq: row.total for row in sums.current().collect()} == expected


def test_sparse_series_are_framed_without_copies(spark, tmp_path, monkeypatch):
    """One made-up point an hour: framed by the hour, each would be copied into the hours of the nine after it."""
    framed = []

    def count(*args):
        framed.append(with_history(*args))
        return framed[-1]

    monkeypatch.setattr(ordered, "with_history", count)
    table = spark.range(200).selectExpr("id AS seq", f"{START_NS} + id * {HOUR_NS} AS time_ns", "'a' AS host", "'t' AS topic", "double(id) AS v")
    sums = OrderedResults(spark, str(tmp_path), table.schema, 9, {"total": lambda window: F.sum("v").over(window.rowsBetween(-9, 0))})
    sums.add(table, 0)
    assert framed[0].count() <= 220
    found = sums.current(["total"])
    assert found.columns == ["seq", "total"]
    assert {row.seq: row.total for row in found.collect()} == {n: float(sum(range(max(0, n - 9), n + 1))) for n in range(200)}
