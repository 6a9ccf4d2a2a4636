"""Streams give the same rows as their table forms when rows arrive hours late, and user code gets whole windows.

All rows are made up for these tests.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pointstream.plans import ingest_tasks

HOUR_NS = 3_600_000_000_000
AT_HOUR = "timestamp_seconds(hour * 3600)"


def test_late_readings_and_repeats_are_stored_once(spark, tmp_path):
    path = f"{tmp_path}/mqtt_readings.parquet"
    for part in ([(1, 30), (2, 31)], [(3, 2), (1, 30)], [(4, 50), (3, 2), (2, 31)]):  # seq and hour of arrival
        (spark.createDataFrame(part, "seq long, hour long").coalesce(1)
         .select("seq", F.expr(AT_HOUR).alias("received_at"), F.lit("host").alias("host"), F.lit("topic").alias("topic"),
                 F.when(F.col("seq") == 2, "broken").otherwise('{"temperature": 21.5}').alias("payload"))
         .write.mode("append").parquet(path))
    stored = ingest_tasks.mqtt_json_ingest_task(spark, str(tmp_path), files_per_batch=1)
    assert sorted(r.seq for r in stored.collect()) == [1, 3, 4]


def test_failed_and_repeated_writes_are_counted_once(spark, small):
    """The store fails once before and once after it has written the second micro-batch; the stream also restarts."""
    calls = []

    def store(points, path):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("made up: the store is away")
        ingest_tasks._store_points(points, path)
        if len(calls) == 3:
            raise OSError("made up: the connection broke")

    rows = ingest_tasks.ingest_counters_stream(spark, small, store=store, stop_after=1).collect()
    assert {row.batch_id: row.batches_tx_fail for row in rows if row.batches_tx_fail} == {1: 2}
    assert len({row.batch_id for row in rows}) > 2
    assert all(row.points_tx == row.points_rx and row.received == row.unsubscribed + row.points_rx + row.dropped_invalid for row in rows)
    sums = {}
    for row in rows:
        sums[row.subscriber] = tuple(map(sum, zip(sums.get(row.subscriber, (0,) * 4), row[2:6])))
    assert sums == {row[0]: tuple(row[1:]) for row in ingest_tasks.ingest_counters(spark, small).collect()}
