"""Reports that depend on point order: moving averages, silences, lateness,
alert state changes and UDF latency.

Order is (time_ns, seq) within a series, or seq (arrival) across the table.
The operators bucket each series by time and carry a bounded history between
buckets, so a hot series never lands in one task (see
``pointstream.operators.series``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.points import NS_PER_DAY, ns_to_date, ns_to_timestamp, timestamp_to_ns, value_present
from pointstream.operators import grid, incidents, latency, series
from pointstream.plans.point_reports import SELECTED, point_data
from pointstream.sinks.store import read_back, write_table
from pointstream.sources.tables import read_table
from pointstream.workspace import new_run


def moving_average(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Mean temperature over each point and the nine before it in its series."""
    out = series.moving_average(point_data(spark, root), "temperature", size)
    return out.select("seq", "m_average")


MOVING_AVERAGE_SQL = f"""
SELECT seq, avg(CASE WHEN NOT isnan(temperature) THEN temperature END)
         OVER (PARTITION BY host, topic ORDER BY time_ns, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m_average
FROM sensor_points WHERE {SELECTED}
"""


def silent_series_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series: active span, longest silence and silences over one hour."""
    gaps = series.series_gaps(point_data(spark, root), ("host", "topic"), "1 hour")
    return gaps.select("host", "topic", "points", "first_time_ns", "last_time_ns", "longest_gap_s",
                       F.col("gaps_over").alias("gaps_over_1h"))


SILENT_SERIES_REPORT_SQL = f"""
SELECT host, topic, count(*) AS points, min(time_ns) AS first_time_ns, max(time_ns) AS last_time_ns,
       max(gap) / 1e9 AS longest_gap_s, count(*) FILTER (WHERE gap > 3600000000000) AS gaps_over_1h
FROM (SELECT host, topic, time_ns, time_ns - lag(time_ns) OVER (PARTITION BY host, topic ORDER BY time_ns) AS gap
      FROM sensor_points WHERE {SELECTED})
GROUP BY host, topic
"""


def log_sensor_context(spark: SparkSession, root: str) -> DataFrame:
    """Every machine log with the last temperature reading known at its host at that moment, for fault diagnosis."""
    logs = read_table(spark, root, "machine_logs").select("seq", "time_ns", "host")
    readings = point_data(spark, root).where(value_present("temperature"))
    found = series.with_latest_reading(logs, readings, "host", ("temperature", "humidity"))
    return found.select("seq", "time_ns", "host", F.col("reading.seq").alias("reading_seq"), "reading.temperature",
                        "reading.humidity", ((F.col("time_ns") - F.col("reading.time_ns")) / F.lit(1e9)).alias("age_s"))


LOG_SENSOR_CONTEXT_SQL = f"""
SELECT l.seq, l.time_ns, l.host, r.seq AS reading_seq, r.temperature, r.humidity, (l.time_ns - r.time_ns) / 1e9 AS age_s
FROM machine_logs l ASOF LEFT JOIN (
  SELECT DISTINCT ON (host, time_ns) host, time_ns, seq, temperature, humidity FROM sensor_points
  WHERE {SELECTED} AND temperature IS NOT NULL AND NOT isnan(temperature)
  ORDER BY host, time_ns, seq DESC) r
ON l.host = r.host AND l.time_ns >= r.time_ns
"""


def learned_band_task(spark: SparkSession, root: str, split: str = "2026-02-15T00:00:00Z") -> DataFrame:
    """Readings from ``split`` on that lie outside their series' own band, learned from its readings before.

    The band runs from the 1st to the 99th percentile and is stored as a table. An
    absent temperature reads as 0.0; a series without past readings has no band.
    """
    run = new_run(spark, "learned_band_task")
    # As a struct, a series with null tags equals itself in joins.
    points = point_data(spark, root).withColumn("series", F.struct("host", "topic"))
    start = timestamp_to_ns(F.lit(split).cast("timestamp"))
    past = points.where((F.col("time_ns") < start) & value_present("temperature"))
    bands = (latency.exact_percentiles(past, ["series"], "temperature", [0.01, 0.99])
             .select("series", F.col("p1").alias("low"), F.col("p99").alias("high")))
    learned = read_back(spark, write_table(bands, run.folder("bands")), bands.schema)
    value = F.coalesce("temperature", F.lit(0.0))
    return (points.where(F.col("time_ns") >= start).join(learned, "series")
            .where(((value < F.col("low")) | (value > F.col("high"))) & ~F.isnan(value))
            .select("seq", "time_ns", "host", "topic", "temperature", "low", "high"))


LEARNED_BAND_SQL = f"""
WITH past AS (
  SELECT host, topic, temperature, row_number() OVER (PARTITION BY host, topic ORDER BY temperature) AS pos,
         count(*) OVER (PARTITION BY host, topic) AS n
  FROM sensor_points
  WHERE {SELECTED} AND time_ns < 1771113600000000000 AND temperature IS NOT NULL AND NOT isnan(temperature)),
bands AS (
  SELECT host, topic, min(temperature) FILTER (WHERE pos = (n + 99) // 100) AS low,
         min(temperature) FILTER (WHERE pos = (99 * n + 99) // 100) AS high
  FROM past GROUP BY host, topic)
SELECT seq, time_ns, p.host, p.topic, temperature, low, high
FROM sensor_points p JOIN bands b ON p.host IS NOT DISTINCT FROM b.host AND p.topic IS NOT DISTINCT FROM b.topic
WHERE {SELECTED} AND time_ns >= 1771113600000000000 AND NOT isnan(coalesce(temperature, 0))
  AND (coalesce(temperature, 0) < low OR coalesce(temperature, 0) > high)
"""


def lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement: how many points arrive behind the latest time already received, and by how much."""
    marked = series.arrival_high_mark(read_table(spark, root, "sensor_points").select("seq", "time_ns", "measurement"))
    late = (F.col("high_mark") - F.col("time_ns")).cast("double") / F.lit(1e9)
    is_late = F.col("time_ns") < F.col("high_mark")
    return marked.groupBy("measurement").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(is_late).alias("late_points"),
        F.max(F.when(is_late, late)).alias("max_lateness_s"),
        F.count_if(is_late & (late > 3600)).alias("late_over_1h"))


LATENESS_PROFILE_SQL = """
SELECT measurement, count(*) AS points, count(*) FILTER (WHERE time_ns < hm) AS late_points,
       max((hm - time_ns) / 1e9) FILTER (WHERE time_ns < hm) AS max_lateness_s,
       count(*) FILTER (WHERE time_ns < hm AND (hm - time_ns) / 1e9 > 3600) AS late_over_1h
FROM (SELECT measurement, time_ns,
             max(time_ns) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm
      FROM sensor_points)
GROUP BY measurement
"""


def clean_levels(alerts: DataFrame) -> DataFrame:
    """Alert events with levels trimmed and upper-cased, empty levels dropped (tables and streams)."""
    level = F.upper(F.regexp_replace("level", r"^\s+|\s+\z", ""))
    return alerts.withColumn("level", level).where(F.col("level").isNotNull() & (F.col("level") != ""))


def clean_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Clean alert events, once per alert_seq."""
    return clean_levels(read_table(spark, root, "alert_events").dropDuplicates(["alert_seq"]))


def state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Alert events whose level differs from the previous level of the same alert (starting from OK)."""
    return changed_levels(clean_alerts(spark, root))


def changed_levels(alerts: DataFrame) -> DataFrame:
    """The clean events at which an alert's level changes."""
    changes = series.state_changes(alerts)
    return changes.where("changed").select("alert_seq", "alert_id", "time_ns", "level", "previous_level")


CLEAN_ALERTS_SQL = """
SELECT DISTINCT alert_seq, alert_id, time_ns, upper(trim(level)) AS level FROM alert_events
WHERE level IS NOT NULL AND trim(level) <> ''
"""

STATE_CHANGES_SQL = f"""
SELECT alert_seq, alert_id, time_ns, level, previous_level FROM (
  SELECT *, coalesce(lag(level) OVER (PARTITION BY alert_id ORDER BY time_ns, alert_seq), 'OK') AS previous_level
  FROM ({CLEAN_ALERTS_SQL}))
WHERE level <> previous_level
"""


def alert_flap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per alert and UTC day: cleaned events and state changes."""
    changes = series.state_changes(clean_alerts(spark, root))
    return (changes.groupBy("alert_id", ns_to_date("time_ns").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("changed").alias("changes")))


ALERT_FLAP_COUNTS_SQL = f"""
SELECT alert_id, make_date(1970, 1, 1) + CAST(time_ns // 86400000000000 AS INTEGER) AS day,
       count(*) AS events, count(*) FILTER (WHERE level <> previous_level) AS changes
FROM (SELECT *, coalesce(lag(level) OVER (PARTITION BY alert_id ORDER BY time_ns, alert_seq), 'OK') AS previous_level
      FROM ({CLEAN_ALERTS_SQL}))
GROUP BY ALL
"""


def with_sensor(alerts: DataFrame) -> DataFrame:
    """Alerts whose id names a kind, host and topic, with ``host`` and ``topic``."""
    rest = F.expr("substring(alert_id, locate(':', alert_id) + 1)")
    return (alerts.where("length(alert_id) - length(replace(alert_id, ':', '')) >= 2").withColumn("_rest", rest)
            .withColumns({"host": F.expr("substring_index(_rest, ':', 1)"), "topic": F.expr("substring(_rest, locate(':', _rest) + 1)")})
            .drop("_rest"))


def alert_incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Every alert's incidents, each with the readings that its sensor took meanwhile, to tell faults from noise.

    An alert's id names its kind, host and topic, joined by colons; the topic may hold more of them.
    """
    found = incidents.incidents(clean_alerts(spark, root))
    sensors = with_sensor(found)
    readings = incidents.readings_during(sensors, point_data(spark, root), "alert_seq", ["host", "topic"])
    return (found.join(readings, "alert_seq", "left")
            .select("alert_seq", "alert_id", "start_ns", "end_ns", "events", F.coalesce("readings", F.lit(0)).alias("readings"),
                    F.col("temperature_min").alias("temp_min"), F.col("temperature_max").alias("temp_max")))


ALERT_INCIDENT_SQL = f"""
WITH e AS (SELECT *, row_number() OVER w AS pos, count(*) FILTER (WHERE level = 'OK') OVER w AS oks
           FROM ({CLEAN_ALERTS_SQL}) WINDOW w AS (PARTITION BY alert_id ORDER BY time_ns, alert_seq)),
runs AS (SELECT alert_id, oks, arg_min(alert_seq, pos) AS alert_seq, min(time_ns) AS start_ns, count(*) AS events
         FROM e WHERE level <> 'OK' GROUP BY alert_id, oks),
i AS (SELECT r.*, e.time_ns AS end_ns, regexp_extract(r.alert_id, '^[^:]*:([^:]*):(.*)$', ['host', 'topic'], 's') AS sensor,
             length(r.alert_id) - length(replace(r.alert_id, ':', '')) >= 2 AS has_sensor
      FROM runs r LEFT JOIN e ON e.alert_id = r.alert_id AND e.level = 'OK' AND e.oks = r.oks + 1),
p AS (SELECT * FROM sensor_points WHERE {SELECTED})
SELECT i.alert_seq, alert_id, start_ns, end_ns, events, count(p.seq) AS readings,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_min, max(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_max
FROM i LEFT JOIN p ON has_sensor AND p.host = i.sensor.host AND p.topic = i.sensor.topic
  AND p.time_ns >= start_ns AND (end_ns IS NULL OR p.time_ns < end_ns)
GROUP BY ALL
"""


def host_critical_time(spark: SparkSession, root: str, start: str = "2026-02-01", end: str = "2026-03-01") -> DataFrame:
    """Per host and UTC day from ``start`` to before ``end``, how long at least one of its alerts was critical, and how many were."""
    alerts = with_sensor(clean_alerts(spark, root))
    first, last = ((date.fromisoformat(text) - date(1970, 1, 1)).days for text in (start, end))
    spans = with_sensor(incidents.incidents(alerts.drop("host", "topic"), ["CRITICAL"]))
    critical = incidents.time_covered(spans, "host", "alert_id", first * NS_PER_DAY, last * NS_PER_DAY)
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)))
    return (alerts.select("host").distinct().withColumn("day", days).join(critical, ["host", "day"], "left")
            .select("host", "day", F.coalesce("covered_ns", F.lit(0)).alias("critical_ns"), F.coalesce("items", F.lit(0)).alias("alerts")))


HOST_CRITICAL_TIME_SQL = f"""
WITH e AS (SELECT *, lead(time_ns) OVER (PARTITION BY alert_id ORDER BY time_ns, alert_seq) AS until, split_part(alert_id, ':', 2) AS host
           FROM ({CLEAN_ALERTS_SQL}) WHERE length(alert_id) - length(replace(alert_id, ':', '')) >= 2),
d AS (SELECT host, 1769904000000000000 + n * 86400000000000 AS low, 1769904000000000000 + (n + 1) * 86400000000000 AS high
      FROM (SELECT DISTINCT host FROM e), range(28) days(n)),
s AS (SELECT d.host, low, alert_id, greatest(time_ns, low) AS a, least(coalesce(until, high), high) AS b
      FROM d JOIN e ON e.host = d.host AND level = 'CRITICAL' AND time_ns < high AND coalesce(until, high) > low),
u AS (SELECT *, max(b) OVER (PARTITION BY host, low ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM s WHERE b > a),
t AS (SELECT host, low, sum(greatest(0, b - greatest(a, coalesce(seen, a)))) AS critical_ns, count(DISTINCT alert_id) AS alerts FROM u GROUP BY ALL)
SELECT d.host, CAST(make_timestamp(d.low // 1000) AS DATE) AS day, CAST(coalesce(critical_ns, 0) AS BIGINT) AS critical_ns, coalesce(alerts, 0) AS alerts
FROM d LEFT JOIN t USING (host, low)
"""


def regular_series_grid(spark: SparkSession, root: str, start: str = "2026-02-01T00:00:00Z", end: str = "2026-03-01T00:00:00Z",
                        step: str = "10 minutes") -> DataFrame:
    """Every series' mean temperature in slots of ten minutes without gaps, for charts, correlation and forecasts."""
    after, before = (timestamp_to_ns(F.lit(text).cast("timestamp")) for text in (start, end))
    finite = value_present("temperature") & (F.abs("temperature") < float("inf"))
    points = point_data(spark, root).where((F.col("time_ns") >= after) & (F.col("time_ns") < before) & finite)
    return grid.regular_grid(points, "temperature", step)


REGULAR_GRID_SQL = f"""
WITH s AS (SELECT host, topic, time_ns // 600000000000 AS slot, count(*) AS readings, avg(temperature) AS mean FROM sensor_points
           WHERE {SELECTED} AND time_ns >= 1769904000000000000 AND time_ns < 1772323200000000000 AND isfinite(temperature) GROUP BY ALL),
b AS (SELECT *, lead(slot) OVER w AS next_slot, lead(mean) OVER w AS next_mean FROM s WINDOW w AS (PARTITION BY host, topic ORDER BY slot)),
g AS (SELECT *, unnest(range(slot, coalesce(next_slot, slot + 1))) AS place FROM b)
SELECT host, topic, make_timestamp(place * 600000000) AS slot_start, CASE WHEN place = slot THEN readings ELSE 0 END AS readings,
       CASE WHEN place = slot THEN mean ELSE mean + (next_mean - mean) * (place - slot) / (next_slot - slot) END AS temperature
FROM g
"""


def udf_calls(spark: SparkSession, root: str) -> DataFrame:
    """Profiling stamps once per seq, with ``processing_ms`` and ``ingest_ms`` where defined."""
    calls = read_table(spark, root, "udf_timings").dropDuplicates(["seq"])
    entry, exit_, ts = F.col("udf_entry_ms"), F.col("udf_exit_ms"), F.col("ts")
    proc = F.when(entry.isNotNull() & exit_.isNotNull() & (exit_ >= entry), exit_ - entry)
    ingest = F.when(entry.isNotNull() & ts.isNotNull() & (ts != 0.0), entry - ts * F.lit(1000.0))
    return calls.withColumn("processing_ms", proc).withColumn("ingest_ms", ingest)


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per task: calls, processing-time mean, exact p50/p95 and max, ingest delay mean and exact p95."""
    run = new_run(spark, "latency_summary")
    calls = udf_calls(spark, root).select("task", "processing_ms", "ingest_ms")
    calls = read_back(spark, write_table(calls, run.folder("calls")), calls.schema)  # repeats are removed once
    basics = calls.groupBy("task").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("processing_ms").alias("proc_n"), F.avg("processing_ms").alias("proc_mean"),
        F.max("processing_ms").alias("proc_max"),
        F.count("ingest_ms").alias("ingest_n"), F.avg("ingest_ms").alias("ingest_mean"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_ms").cast("double").alias("ms")) for kind in ("processing", "ingest")])
    found = latency.exact_percentiles(calls.select("task", F.inline(kinds)), ["task", "kind"], "ms", [0.5, 0.95])
    of = lambda kind, name: F.max(F.when(F.col("kind") == kind, F.col(name)))
    found = found.groupBy("task").agg(of("processing", "p50").cast("long").alias("proc_p50"), of("processing", "p95").cast("long").alias("proc_p95"),
                                      of("ingest", "p95").alias("ingest_p95"))
    return basics.join(found, "task", "left").select(
        "task", "calls", "proc_n", "proc_mean", "proc_p50", "proc_p95", "proc_max", "ingest_n", "ingest_mean", "ingest_p95")


UDF_CALLS_SQL = """
SELECT DISTINCT seq, task, udf, host,
  CASE WHEN udf_entry_ms IS NOT NULL AND udf_exit_ms IS NOT NULL AND udf_exit_ms >= udf_entry_ms
       THEN udf_exit_ms - udf_entry_ms END AS processing_ms,
  CASE WHEN udf_entry_ms IS NOT NULL AND ts IS NOT NULL AND ts <> 0.0 THEN udf_entry_ms - ts * 1000.0 END AS ingest_ms
FROM udf_timings
"""

LATENCY_SUMMARY_SQL = f"""
WITH c AS ({UDF_CALLS_SQL}),
pr AS (SELECT task, processing_ms AS v, row_number() OVER (PARTITION BY task ORDER BY processing_ms) AS pos,
              count(*) OVER (PARTITION BY task) AS n FROM c WHERE processing_ms IS NOT NULL),
ir AS (SELECT task, ingest_ms AS v, row_number() OVER (PARTITION BY task ORDER BY ingest_ms) AS pos,
              count(*) OVER (PARTITION BY task) AS n FROM c WHERE ingest_ms IS NOT NULL)
SELECT task, count(*) AS calls, count(processing_ms) AS proc_n, avg(processing_ms) AS proc_mean,
  (SELECT v FROM pr WHERE pr.task = c.task AND pos = ceil(0.5 * n)) AS proc_p50,
  (SELECT v FROM pr WHERE pr.task = c.task AND pos = ceil(0.95 * n)) AS proc_p95,
  max(processing_ms) AS proc_max, count(ingest_ms) AS ingest_n, avg(ingest_ms) AS ingest_mean,
  (SELECT v FROM ir WHERE ir.task = c.task AND pos = ceil(0.95 * n)) AS ingest_p95
FROM c GROUP BY task
"""


def latency_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per task and UDF: exact count and sketch p50/p90/p99 of processing time (rank error n/accuracy)."""
    calls = udf_calls(spark, root)
    out = latency.approx_percentiles(calls, ["task", "udf"], "processing_ms", [0.5, 0.9, 0.99], accuracy, "p")
    return out.select("task", "udf", "n", F.col("p50").alias("p50_ms"), F.col("p90").alias("p90_ms"),
                      F.col("p99").alias("p99_ms"))


def latency_trailing_percentiles(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Per task and hour, percentiles of processing time over the last ``hours``, from stored hourly sketches."""
    run = new_run(spark, "latency_trailing_percentiles")
    sketches = latency.hourly_sketches(udf_calls(spark, root), ["task"], "processing_ms")
    stored = read_back(spark, write_table(sketches, run.table("latency_by_hour")), sketches.schema)
    found = latency.trailing_percentiles(stored, ["task"], [0.5, 0.9, 0.99], hours)
    return found.select("task", ns_to_timestamp("hour_ns").alias("hour"), "n",
                        *[F.get("percentiles", F.lit(n)).alias(name) for n, name in enumerate(("p50_ms", "p90_ms", "p99_ms"))])


def slowest_udf_calls(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` slowest calls of each task by processing time (ties by seq)."""
    calls = udf_calls(spark, root).where(F.col("processing_ms").isNotNull())
    top = latency.top_k(calls, ["task"], [F.col("processing_ms").desc(), F.col("seq").asc()], k, "slow_rank")
    return top.select("task", "slow_rank", "seq", "host", "processing_ms")


SLOWEST_UDF_CALLS_SQL = f"""
SELECT task, slow_rank, seq, host, processing_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY task ORDER BY processing_ms DESC, seq) AS slow_rank
  FROM ({UDF_CALLS_SQL}) WHERE processing_ms IS NOT NULL)
WHERE slow_rank <= 10
"""
