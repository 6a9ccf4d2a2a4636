"""Threshold classifier tasks over stored sensor points.

Each task streams ``sensor_points`` of datain.autogen.point_data through one
or more native threshold rules and stores the kept points under a result
measurement. The rules are column predicates, so the plan is a single
scan-filter-write stage: no Python worker and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.points import above
from pointstream.operators.filters import band_outliers, chain_filters, high_humidity, high_temperature, route, select_series
from pointstream.operators.profiling import stamp_processing_time
from pointstream.operators.lineproto_format import point_line
from pointstream.sinks.store import read_back, read_stored, record, with_date, write_measurement, write_table
from pointstream.sources.tables import read_table, stream_folder, stream_table
from pointstream.streaming.runner import write_batches
from pointstream.workspace import new_run

POINT_COLUMNS = ["seq", "time_ns", "measurement", "host", "topic", "temperature", "humidity", "ts"]
RESULT_MEASUREMENT = "point_classifier_results"
HUMIDITY_MEASUREMENT = "humidity_classifier_results"


def point_data(points: DataFrame) -> DataFrame:
    """Sensor readings of datain.autogen.point_data."""
    return select_series(points, "datain", "autogen", "point_data")


def band_classifier(points: DataFrame) -> DataFrame:
    """Default task body: keep readings outside the 20-25 temperature band."""
    return band_outliers(point_data(points), "temperature", 20.0, 25.0)


def _store_and_read(spark: SparkSession, out: DataFrame, run, measurement: str,
                    columns: list[str] = POINT_COLUMNS, max_batches: int | None = None,
                    checkpoint_name: str = "task") -> DataFrame:
    write_measurement(out, run.table(), "datain", "autogen", measurement,
                      checkpoint=run.checkpoint(checkpoint_name), max_batches=max_batches)
    schema = with_date(out.withColumn("measurement", F.lit(measurement))).schema
    return read_stored(spark, run.table(), "datain", "autogen", measurement, schema).select(*columns)


def band_classifier_task(spark: SparkSession, root: str) -> DataFrame:
    """Stream sensor points, keep temperatures outside 20-25, store point_classifier_results."""
    run = new_run(spark, "band_classifier_task")
    out = band_classifier(stream_table(spark, root, "sensor_points"))
    return _store_and_read(spark, out, run, RESULT_MEASUREMENT)


BAND_CLASSIFIER_SQL = """
SELECT seq, time_ns, 'point_classifier_results' AS measurement, host, topic, temperature, humidity, ts
FROM sensor_points
WHERE db = 'datain' AND measurement = 'point_data' AND (rp IS NULL OR rp IN ('', 'autogen'))
  AND (temperature IS NULL OR ((temperature < 20 OR temperature > 25) AND NOT isnan(temperature)))
"""


def chained_classifier_task(spark: SparkSession, root: str) -> DataFrame:
    """Two chained filters in one task: hotter than 25, then more humid than 25."""
    run = new_run(spark, "chained_classifier_task")
    points = point_data(stream_table(spark, root, "sensor_points"))
    out = chain_filters(points, high_temperature, high_humidity)
    return _store_and_read(spark, out, run, RESULT_MEASUREMENT)


CHAINED_CLASSIFIER_SQL = """
SELECT seq, time_ns, 'point_classifier_results' AS measurement, host, topic, temperature, humidity, ts
FROM sensor_points
WHERE db = 'datain' AND measurement = 'point_data' AND (rp IS NULL OR rp IN ('', 'autogen'))
  AND temperature > 25 AND NOT isnan(temperature) AND humidity > 25 AND NOT isnan(humidity)
"""


def dual_task_routing(spark: SparkSession, root: str) -> DataFrame:
    """Two tasks on one input, read once: hot points and humid points to their own tables."""
    run = new_run(spark, "dual_task_routing")
    points = point_data(stream_table(spark, root, "sensor_points"))
    routed = route(points.drop("measurement"), {
        RESULT_MEASUREMENT: above("temperature", 25.0),
        HUMIDITY_MEASUREMENT: above("humidity", 25.0),
    })
    write_measurement(routed, run.table(), "datain", "autogen", checkpoint=run.checkpoint("routing"))
    stored = read_stored(spark, run.table(), "datain", "autogen", schema=with_date(routed).schema)
    return stored.select("measurement", *[c for c in POINT_COLUMNS if c != "measurement"])


DUAL_ROUTING_SQL = """
SELECT 'point_classifier_results' AS measurement, seq, time_ns, host, topic, temperature, humidity, ts
FROM sensor_points
WHERE db = 'datain' AND measurement = 'point_data' AND (rp IS NULL OR rp IN ('', 'autogen'))
  AND temperature > 25 AND NOT isnan(temperature)
UNION ALL
SELECT 'humidity_classifier_results', seq, time_ns, host, topic, temperature, humidity, ts
FROM sensor_points
WHERE db = 'datain' AND measurement = 'point_data' AND (rp IS NULL OR rp IN ('', 'autogen'))
  AND humidity > 25 AND NOT isnan(humidity)
"""


def profiling_stamp_task(spark: SparkSession, root: str) -> DataFrame:
    """Pass every point through a profiling step adding wall-clock entry and exit stamps."""
    run = new_run(spark, "profiling_stamp_task")
    points = point_data(stream_table(spark, root, "sensor_points"))
    stamped = stamp_processing_time(points)
    return _store_and_read(spark, stamped, run, RESULT_MEASUREMENT,
                           POINT_COLUMNS + ["udf_entry_ms", "udf_exit_ms"])


def point_logging_task(spark: SparkSession, root: str, prefix: str = "LOG_PREFIX") -> DataFrame:
    """Log each point of datain.autogen.point_data as prefix, a space, then its line protocol."""
    run = new_run(spark, "point_logging_task")
    points = point_data(stream_table(spark, root, "sensor_points"))
    body = point_line("measurement", ["host", "topic"], ["humidity", "temperature", "ts"], "time_ns")
    lines = (points.select("seq", body.alias("_body")).where(F.col("_body").isNotNull())
             .select("seq", F.concat_ws(" ", F.lit(prefix), F.col("_body")).alias("line")))
    schemas = write_batches(lines, {
        "log": (lambda b: b.select(F.col("line").alias("value")), run.folder("log"), [], "text"),
        "lines": (lambda b: b, run.folder("lines"), []),
    }, run.checkpoint("log"))
    return read_back(spark, run.folder("lines"), schemas["lines"]).select("seq", "line")


def record_points(points: DataFrame, path: str, files: int) -> str:
    """Record points as ``files`` Parquet files in arrival (seq) order, for later replay."""
    return record(points, path, files, "seq")


def replay_backfill_task(spark: SparkSession, root: str, files: int = 16,
                         max_files_per_trigger: int = 3) -> DataFrame:
    """Backfill: replay recorded point files as a bounded stream through the band task, then stop."""
    run = new_run(spark, "replay_backfill_task")
    source = read_table(spark, root, "sensor_points")
    recording = record_points(source, run.folder("recording"), files)
    points = stream_folder(spark, recording, source.schema, max_files_per_trigger)
    return _store_and_read(spark, band_classifier(points), run, RESULT_MEASUREMENT)


def band_classifier_restart(spark: SparkSession, root: str, files: int = 16,
                            max_files_per_trigger: int = 2, first_batches: int = 2) -> DataFrame:
    """Band task stopped after a few micro-batches, then restarted from its checkpoint."""
    run = new_run(spark, "band_classifier_restart")
    source = read_table(spark, root, "sensor_points")
    recording = record_points(source, run.folder("recording"), files)

    def stream():
        return band_classifier(stream_folder(spark, recording, source.schema, max_files_per_trigger))

    write_measurement(stream(), run.table(), "datain", "autogen", RESULT_MEASUREMENT,
                      checkpoint=run.checkpoint("band"), max_batches=first_batches)
    return _store_and_read(spark, stream(), run, RESULT_MEASUREMENT, checkpoint_name="band")
