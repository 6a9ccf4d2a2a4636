"""Reports and stores over stored sensor points.

Inputs are the rows of ``sensor_points``; most reports select
datain.autogen.point_data (null or empty rp read as autogen). A series is
(host, topic) with null tags as their own group. Every report is a
declarative aggregate, so Spark pushes the selection into the Parquet scan,
aggregates partially before the shuffle and needs no Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.points import (
    NS_PER_HOUR, above, band_outlier, duration_ns, effective_rp, floor_to, ns_to_date, ns_to_timestamp, value_present,
)
from pointstream.operators.filters import select_series, subscription_filter
from pointstream.operators.lineproto_format import point_line
from pointstream.operators.points_ops import IDENTITY, dedupe_points as dedupe, to_envelope
from pointstream.operators.windows import periodic_window, window_counts, window_heads
from pointstream.sinks.messages import wide_fields_json
from pointstream.sinks.store import read_back, write_table
from pointstream.sinks.upsert import merge_into
from pointstream.sources.tables import read_table
from pointstream.workspace import new_run

SELECTED = """db = 'datain' AND measurement = 'point_data' AND (rp IS NULL OR rp IN ('', 'autogen'))"""


def point_data(spark: SparkSession, root: str) -> DataFrame:
    return select_series(read_table(spark, root, "sensor_points"), "datain", "autogen", "point_data")


def _ns(text: str) -> int:
    return int(datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).timestamp()) * 10**9


# ----------------------------------------------------------------------------- reads

def read_measurement(spark: SparkSession, root: str, db: str = "datain", rp: str = "autogen",
                     measurement: str = "point_data", start: str = "2026-02-10T00:00:00Z",
                     end: str = "2026-02-11T00:00:00Z") -> DataFrame:
    """One measurement between two times: time_ns, tags and fields in name order, seq; point order."""
    pts = select_series(read_table(spark, root, "sensor_points"), db, rp, measurement)
    pts = pts.where((F.col("time_ns") >= _ns(start)) & (F.col("time_ns") < _ns(end)))
    return pts.select("time_ns", "host", "humidity", "temperature", "topic", "ts", "seq").orderBy("time_ns", "seq")


READ_MEASUREMENT_SQL = f"""
SELECT time_ns, host, humidity, temperature, topic, ts, seq FROM sensor_points
WHERE {SELECTED} AND time_ns >= 1770681600000000000 AND time_ns < 1770768000000000000
ORDER BY time_ns, seq
"""


def list_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (db, measurement) pairs, sorted by code point."""
    pts = read_table(spark, root, "sensor_points")
    return pts.select("db", "measurement").distinct().orderBy("db", "measurement")


LIST_MEASUREMENTS_SQL = """
SELECT DISTINCT db, measurement FROM sensor_points ORDER BY db COLLATE "C", measurement COLLATE "C"
"""


def subscription_filter_points(spark: SparkSession, root: str) -> DataFrame:
    """Stored points whose (db, effective rp) the db_filters rules subscribe."""
    kept = subscription_filter(read_table(spark, root, "sensor_points"), read_table(spark, root, "db_filters"))
    return kept.select("seq", "db", "rp", "measurement")


SUBSCRIPTION_FILTER_SQL = """
WITH p AS (SELECT seq, db, coalesce(nullif(rp, ''), 'autogen') AS rp, measurement FROM sensor_points)
SELECT * FROM p
WHERE (NOT EXISTS (SELECT 1 FROM db_filters WHERE action = 'include')
       OR EXISTS (SELECT 1 FROM db_filters f WHERE f.action = 'include' AND f.db = p.db AND (f.rp IS NULL OR f.rp = p.rp)))
  AND NOT EXISTS (SELECT 1 FROM db_filters f WHERE f.action = 'exclude' AND f.db = p.db AND (f.rp IS NULL OR f.rp = p.rp))
"""


def points_to_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Wide stored points as envelope rows with a tag map and a double field map."""
    pts = read_table(spark, root, "sensor_points").withColumn("rp", effective_rp("rp"))
    env = to_envelope(pts, ["host", "topic"], ["temperature", "humidity", "ts"])
    return env.select("seq", "db", "rp", "measurement", "time_ns", "tags", "fields_double")


def export_line_protocol(spark: SparkSession, root: str) -> DataFrame:
    """Stored points as line-protocol text (sorted keys), written as text files by db and rp."""
    run = new_run(spark, "export_line_protocol")
    pts = read_table(spark, root, "sensor_points").withColumn("rp", effective_rp("rp"))
    lines = pts.select("seq", "db", "rp", point_line("measurement", ["host", "topic"],
                                                       ["humidity", "temperature", "ts"]).alias("line"))
    lines = lines.where(F.col("line").isNotNull())
    staged = write_table(lines, run.folder("staged"))
    exported = read_back(spark, staged, lines.schema)
    write_table(exported.select("db", "rp", F.col("line").alias("value")), run.folder("export"),
                partition_by=["db", "rp"], fmt="text")
    return exported


# ----------------------------------------------------------------------------- windows

def throughput_stats(spark: SparkSession, root: str, interval: str = "10 seconds") -> DataFrame:
    """Points per series in each statistics interval."""
    counts = window_counts(point_data(spark, root), interval)
    return counts.select("host", "topic", F.col("window_start").alias("interval_start"), "points")


def _bucket_sql(width_ns: int) -> str:
    return f"make_timestamp(((time_ns - (time_ns % {width_ns})) // 1000)::BIGINT)"


THROUGHPUT_STATS_SQL = f"""
SELECT host, topic, {_bucket_sql(10 * 10**9)} AS interval_start, count(*) AS points
FROM sensor_points WHERE {SELECTED} GROUP BY ALL
"""


def tumbling_windows(spark: SparkSession, root: str, period: str = "1 hour") -> DataFrame:
    """Every non-empty back-to-back window of each series: count, first and last point time."""
    counts = window_counts(point_data(spark, root), period)
    return counts.select("host", "topic", "window_start", "window_end", "points", "first_time_ns", "last_time_ns")


TUMBLING_WINDOWS_SQL = f"""
SELECT host, topic, {_bucket_sql(NS_PER_HOUR)} AS window_start,
       {_bucket_sql(NS_PER_HOUR)} + INTERVAL 1 HOUR AS window_end,
       count(*) AS points, min(time_ns) AS first_time_ns, max(time_ns) AS last_time_ns
FROM sensor_points WHERE {SELECTED} GROUP BY ALL
"""


def periodic_windows(spark: SparkSession, root: str, period: str = "3 hours", every: str = "4 hours") -> DataFrame:
    """Windows of ``period`` ending at multiples of ``every``; points each window holds."""
    held = periodic_window(point_data(spark, root), period, every)
    end_ns = F.col("window_start_ns") + F.lit(duration_ns(period))
    return (held.groupBy(end_ns.alias("end_ns")).agg(F.count(F.lit(1)).alias("points"))
            .select(ns_to_timestamp("end_ns").alias("window_end"), "points"))


PERIODIC_WINDOWS_SQL = f"""
SELECT make_timestamp(((time_ns - (time_ns % {4 * NS_PER_HOUR}) + {4 * NS_PER_HOUR}) // 1000)::BIGINT) AS window_end,
       count(*) AS points
FROM sensor_points WHERE {SELECTED} AND time_ns % {4 * NS_PER_HOUR} >= {NS_PER_HOUR}
GROUP BY 1
"""


def sliding_windows(spark: SparkSession, root: str, period: str = "2 hours", every: str = "1 hour") -> DataFrame:
    """Overlapping windows per series: point count and mean of present temperatures."""
    from pointstream.operators.windows import assign_windows
    w = assign_windows(point_data(spark, root), period, every)
    temp = F.when(value_present("temperature"), F.col("temperature"))
    return (w.groupBy("host", "topic", "window_start_ns")
            .agg(F.count(F.lit(1)).alias("points"), F.avg(temp).alias("mean_temperature"))
            .select("host", "topic", ns_to_timestamp("window_start_ns").alias("window_start"),
                    "points", "mean_temperature"))


SLIDING_WINDOWS_SQL = f"""
WITH w AS (
  SELECT host, topic, time_ns - (time_ns % {NS_PER_HOUR}) AS s, temperature FROM sensor_points WHERE {SELECTED}
  UNION ALL
  SELECT host, topic, time_ns - (time_ns % {NS_PER_HOUR}) - {NS_PER_HOUR}, temperature FROM sensor_points WHERE {SELECTED})
SELECT host, topic, make_timestamp((s // 1000)::BIGINT) AS window_start, count(*) AS points,
       avg(temperature) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS mean_temperature
FROM w GROUP BY ALL
"""


def window_heads_to_messages(spark: SparkSession, root: str, period: str = "1 hour",
                             topic: str = "window_heads") -> DataFrame:
    """One bus message per non-empty window, built from its first point's fields only."""
    heads = window_heads(point_data(spark, root), period,
                         payload=F.struct("temperature", "humidity", "ts"))
    return heads.select(ns_to_timestamp("window_start_ns").alias("window_start"),
                        F.col("head.seq").alias("seq"), F.lit(topic).alias("topic"),
                        heads_value("head.payload"))


def heads_value(payload: str):
    return wide_fields_json({f: f"{payload}.{f}" for f in ("temperature", "humidity", "ts")}).alias("value")


# ----------------------------------------------------------------------------- summaries

def outlier_rate_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of each host's readings the band classifier flags."""
    pts = point_data(spark, root)
    return (pts.groupBy("host", ns_to_date("time_ns").alias("day"))
            .agg(F.count(F.lit(1)).alias("points"), F.count_if(band_outlier("temperature")).alias("outliers"))
            .withColumn("outlier_rate", F.col("outliers") / F.col("points")))


OUTLIER_RATE_BY_HOST_SQL = f"""
SELECT host, make_date(1970, 1, 1) + CAST(time_ns // {24 * NS_PER_HOUR} AS INTEGER) AS day, count(*) AS points,
  count(*) FILTER (WHERE temperature IS NULL OR ((temperature < 20 OR temperature > 25) AND NOT isnan(temperature))) AS outliers,
  outliers / points AS outlier_rate
FROM sensor_points WHERE {SELECTED} GROUP BY ALL
"""


def routing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per result measurement, routing rule and day: how many points the rule sends there, for sizing result tables."""
    hot, humid = above("temperature", 25.0), above("humidity", 25.0)
    rules = [("point_classifier_results", "band", band_outlier("temperature")),
             ("point_classifier_results", "temperature", hot),
             ("point_classifier_results", "chained", hot & humid),
             ("humidity_classifier_results", "humidity", humid)]
    sent = F.array(*[F.struct(F.lit(measurement).alias("measurement"), F.lit(rule).alias("rule"), F.count_if(passes).alias("points"))
                     for measurement, rule, passes in rules])
    per_day = point_data(spark, root).groupBy(ns_to_date("time_ns").alias("day")).agg(sent.alias("sent"))
    return per_day.select("day", F.inline("sent")).where("points > 0").select("measurement", "rule", "day", "points")


ROUTING_REPORT_SQL = f"""
SELECT destination AS measurement, rule, make_date(1970, 1, 1) + CAST(time_ns // {24 * NS_PER_HOUR} AS INTEGER) AS day, count(*) AS points
FROM sensor_points, (VALUES ('point_classifier_results', 'band'), ('point_classifier_results', 'temperature'),
                            ('point_classifier_results', 'chained'), ('humidity_classifier_results', 'humidity')) r(destination, rule)
WHERE db = 'datain' AND sensor_points.measurement = 'point_data' AND (rp IS NULL OR rp IN ('', 'autogen')) AND CASE rule
  WHEN 'band' THEN temperature IS NULL OR ((temperature < 20 OR temperature > 25) AND NOT isnan(temperature))
  WHEN 'temperature' THEN temperature > 25 AND NOT isnan(temperature)
  WHEN 'chained' THEN temperature > 25 AND NOT isnan(temperature) AND humidity > 25 AND NOT isnan(humidity)
  ELSE humidity > 25 AND NOT isnan(humidity) END
GROUP BY ALL
"""


def hourly_field_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics per series for datain.autogen, written as a table partitioned by day."""
    run = new_run(spark, "hourly_field_summary")
    pts = select_series(read_table(spark, root, "sensor_points"), "datain", "autogen")
    temp = F.when(value_present("temperature"), F.col("temperature"))
    hum = F.when(value_present("humidity"), F.col("humidity"))
    hour_ns = floor_to("time_ns", NS_PER_HOUR)
    summary = (pts.groupBy("measurement", "host", "topic", hour_ns.alias("hour_ns"))
               .agg(F.count(F.lit(1)).alias("points"), F.count(temp).alias("temp_n"), F.min(temp).alias("temp_min"),
                    F.max(temp).alias("temp_max"), F.avg(temp).alias("temp_mean"),
                    F.count(hum).alias("hum_n"), F.avg(hum).alias("hum_mean"))
               .withColumn("hour", ns_to_timestamp("hour_ns")).withColumn("day", ns_to_date("hour_ns"))
               .drop("hour_ns"))
    path = write_table(summary, run.table("hourly_field_summary"), partition_by=["day"])
    return read_back(spark, path, summary.schema).select("measurement", "host", "topic", "hour", "points", "temp_n", "temp_min",
                                           "temp_max", "temp_mean", "hum_n", "hum_mean")


HOURLY_FIELD_SUMMARY_SQL = f"""
SELECT measurement, host, topic, {_bucket_sql(NS_PER_HOUR)} AS hour, count(*) AS points,
  count(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_n,
  min(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_min,
  max(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_max,
  avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_mean,
  count(humidity) FILTER (WHERE NOT isnan(humidity)) AS hum_n,
  avg(humidity) FILTER (WHERE NOT isnan(humidity)) AS hum_mean
FROM sensor_points WHERE db = 'datain' AND (rp IS NULL OR rp IN ('', 'autogen')) GROUP BY ALL
"""


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per host and day: deliveries, distinct points and redelivered copies."""
    pts = read_table(spark, root, "sensor_points").withColumn("rp", effective_rp("rp"))
    per_identity = pts.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("n"))
    return (per_identity.groupBy("host", ns_to_date("time_ns").alias("day"))
            .agg(F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("points"))
            .withColumn("copies", F.col("deliveries") - F.col("points")))


DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT host, day, sum(n)::BIGINT AS deliveries, count(*) AS points, (sum(n) - count(*))::BIGINT AS copies FROM (
  SELECT host, make_date(1970, 1, 1) + CAST(time_ns // {24 * NS_PER_HOUR} AS INTEGER) AS day, count(*) AS n
  FROM sensor_points GROUP BY db, coalesce(nullif(rp, ''), 'autogen'), measurement, host, topic, time_ns, day)
GROUP BY ALL
"""


def dedupe_points(spark: SparkSession, root: str) -> DataFrame:
    """One row per point identity, the earliest delivery, with the effective rp."""
    out = dedupe(read_table(spark, root, "sensor_points"))
    return out.select("seq", "time_ns", "db", "rp", "measurement", "host", "topic", "temperature", "humidity", "ts")


DEDUPE_POINTS_SQL = """
SELECT seq, time_ns, db, rp, measurement, host, topic, temperature, humidity, ts FROM (
  SELECT *, coalesce(nullif(rp, ''), 'autogen') AS rp2,
         row_number() OVER (PARTITION BY db, coalesce(nullif(rp, ''), 'autogen'), measurement, host, topic, time_ns
                            ORDER BY seq) AS rn
  FROM sensor_points) q(seq, time_ns, time, db, rp_raw, measurement, host, topic, temperature, humidity, ts, rp, rn)
WHERE rn = 1
"""


UPSERT_FIELDS = ("temperature", "humidity", "ts")
UPSERT_KEY = IDENTITY


def upsert_points(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Merge point deliveries into a stored table keyed by identity, in several arrival batches.

    The input is cut into ``batches`` arrival-ordered parts by seq, which are
    merged in turn.
    """
    run = new_run(spark, "upsert_points")
    pts = read_table(spark, root, "sensor_points").withColumn("rp", effective_rp("rp"))
    store = run.table("points")
    bounds = []
    if batches > 1:
        bounds = pts.select(F.percentile_approx("seq", [i / batches for i in range(1, batches)], 10000)).first()[0] or []
    edges = [None, *bounds, None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        parts.append(pts.where(cond))
    for part in parts:
        merge_into(spark, store, part, list(UPSERT_KEY), list(UPSERT_FIELDS), run)
    empty = pts.select(*UPSERT_KEY, *UPSERT_FIELDS, "seq").schema
    return read_back(spark, store, empty).select(*UPSERT_KEY, *UPSERT_FIELDS, "seq")


UPSERT_POINTS_SQL = """
SELECT db, rp, measurement, host, topic, time_ns,
  arg_max(temperature, seq) FILTER (WHERE temperature IS NOT NULL) AS temperature,
  arg_max(humidity, seq) FILTER (WHERE humidity IS NOT NULL) AS humidity,
  arg_max(ts, seq) FILTER (WHERE ts IS NOT NULL) AS ts,
  max(seq) AS seq
FROM (SELECT * REPLACE (coalesce(nullif(rp, ''), 'autogen') AS rp) FROM sensor_points)
GROUP BY db, rp, measurement, host, topic, time_ns
"""


def deadman_intervals(spark: SparkSession, root: str, interval: str = "1 hour", threshold: int = 0,
                      start: str = "2026-02-01T00:00:00Z", end: str = "2026-03-01T00:00:00Z") -> DataFrame:
    """Per series and interval in [start, end): point count and 'dead' when count <= threshold."""
    from pointstream.operators.monitor import deadman
    return deadman(point_data(spark, root), interval, threshold, _ns(start), _ns(end))


DEADMAN_INTERVALS_SQL = f"""
WITH s AS (SELECT DISTINCT host, topic FROM sensor_points WHERE {SELECTED}),
g AS (SELECT host, topic, unnest(range(1769904000000000000, 1772323200000000000, {NS_PER_HOUR})) AS t FROM s),
c AS (SELECT host, topic, time_ns - (time_ns % {NS_PER_HOUR}) AS t, count(*) AS n FROM sensor_points
      WHERE {SELECTED} AND time_ns >= 1769904000000000000 AND time_ns < 1772323200000000000 GROUP BY ALL)
SELECT g.host, g.topic, make_timestamp((g.t // 1000)::BIGINT) AS interval_start, coalesce(c.n, 0) AS points,
       CASE WHEN coalesce(c.n, 0) <= 0 THEN 'dead' ELSE 'alive' END AS state
FROM g LEFT JOIN c ON g.host IS NOT DISTINCT FROM c.host AND g.topic IS NOT DISTINCT FROM c.topic AND g.t = c.t
"""


# Temperatures that sensors report when faulty rather than measured.
FAULT_CODES = (-40.0, 150.0, 999.9)


def sensor_fault_report(spark: SparkSession, root: str, fault_codes=FAULT_CODES) -> DataFrame:
    """Per host and UTC day: readings at a fault code, NaN or missing temperatures, and their share."""
    pts = point_data(spark, root)
    t = F.col("temperature")
    return (pts.groupBy("host", ns_to_date("time_ns").alias("day"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.count_if(t.isin(*fault_codes)).alias("fault_codes"),
                 F.count_if(F.isnan(t)).alias("nan_readings"),
                 F.count_if(t.isNull()).alias("missing_readings"))
            .withColumn("faulty_share", (F.col("fault_codes") + F.col("nan_readings")) / F.col("points")))


SENSOR_FAULT_REPORT_SQL = f"""
SELECT host, make_date(1970, 1, 1) + CAST(time_ns // 86400000000000 AS INTEGER) AS day, count(*) AS points,
  count(*) FILTER (WHERE temperature IN (-40.0, 150.0, 999.9)) AS fault_codes,
  count(*) FILTER (WHERE isnan(temperature)) AS nan_readings,
  count(*) FILTER (WHERE temperature IS NULL) AS missing_readings,
  (fault_codes + nan_readings) / points AS faulty_share
FROM sensor_points WHERE {SELECTED} GROUP BY ALL
"""
