"""Ingest jobs: message bus, MQTT collector and line-protocol writes to points.

Each source validates its input with an ordered reject reason, quarantines
what cannot form a point and passes the rest on, so ingest never stops on bad
input. Validation is JSON/regex work in the JVM; the only shuffles are the
aggregations of the reports and the removal of repeated source offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.points import band_outlier, ns_to_timestamp, floor_to, NS_PER_MINUTE, timestamp_to_ns
from pointstream.operators.filters import subscription_filter
from pointstream.operators.lineproto_format import escape, typed_field_entries
from pointstream.sinks.messages import points_to_messages
from pointstream.sinks.store import read_back, record, with_date, write_table
from pointstream.sources import bus, lineproto, mqtt
from pointstream.sources.tables import read_table, stream_folder, stream_table
from pointstream.streaming.runner import run_stream, write_batches, write_counted
from pointstream.workspace import new_run

ENVELOPE_COLUMNS = ["db", "rp", "measurement", "time_ns", "tags", "fields_double", "fields_long",
                    "fields_string", "fields_bool"]


# ----------------------------------------------------------------------------- bus

def bus_points(spark: SparkSession, root: str) -> DataFrame:
    """Points of subscribed, valid bus deliveries (namespace msgbus.autogen), repeats kept."""
    messages = bus.merge_topics(read_table(spark, root, "bus_messages"),
                                read_table(spark, root, "topic_subscriptions"))
    valid, _ = bus.split_invalid(messages)
    return bus.messages_to_points(valid)


def bus_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid delivery once per seq, with its reason, stored in a quarantine table."""
    run = new_run(spark, "bus_message_rejects")
    messages = read_table(spark, root, "bus_messages").dropDuplicates(["seq"])
    _, rejected = bus.split_invalid(messages)
    rejects = rejected.select("seq", "topic", "payload", "reason")
    return read_back(spark, write_table(rejects, run.quarantine("bus")), rejects.schema)


# DuckDB form of the bus validity rules, shared by the bus oracles below.
BUS_REASON_SQL = """
CASE WHEN topic IS NULL OR topic = '' THEN 'empty_topic'
     WHEN payload IS NULL OR NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
     WHEN NOT coalesce(list_bool_or(list_transform(json_keys(payload),
              lambda k: json_type(json_extract(payload, '$."' || k || '"')) <> 'NULL')), false) THEN 'no_fields'
END
"""

BUS_MESSAGE_REJECTS_SQL = f"""
SELECT seq, topic, payload, reason FROM (
  SELECT DISTINCT seq, topic, payload, {BUS_REASON_SQL} AS reason FROM bus_messages)
WHERE reason IS NOT NULL
"""


def ingest_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per subscriber: deliveries received, unsubscribed, valid points passed on, invalid dropped."""
    messages = bus.with_subscribed(read_table(spark, root, "bus_messages"),
                                   read_table(spark, root, "topic_subscriptions"))
    tagged = bus.with_reject_reason(messages)
    sub, valid = F.col("subscribed"), F.col("reason").isNull()
    return tagged.groupBy("subscriber").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(~sub).alias("unsubscribed"),
        F.count_if(sub & valid).alias("points_rx"),
        F.count_if(sub & ~valid).alias("dropped_invalid"),
    )


BUS_SUBSCRIBED_SQL = """
EXISTS (SELECT 1 FROM topic_subscriptions s
        WHERE s.subscriber = m.subscriber AND (s.topic = m.topic OR s.topic = '*'))
"""

INGEST_COUNTERS_SQL = f"""
SELECT subscriber, count(*) AS received,
       count(*) FILTER (WHERE NOT sub) AS unsubscribed,
       count(*) FILTER (WHERE sub AND reason IS NULL) AS points_rx,
       count(*) FILTER (WHERE sub AND reason IS NOT NULL) AS dropped_invalid
FROM (SELECT m.subscriber, {BUS_SUBSCRIBED_SQL} AS sub, {BUS_REASON_SQL} AS reason FROM bus_messages m)
GROUP BY subscriber
"""


def reject_report_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Invalid deliveries per topic and reason, each seq counted once."""
    tagged = bus.with_reject_reason(read_table(spark, root, "bus_messages"))
    return (tagged.where(F.col("reason").isNotNull())
            .groupBy("topic", "reason").agg(F.count_distinct("seq").alias("rejects")))


REJECT_REPORT_BY_TOPIC_SQL = f"""
SELECT topic, reason, count(DISTINCT seq) AS rejects
FROM (SELECT seq, topic, {BUS_REASON_SQL} AS reason FROM bus_messages)
WHERE reason IS NOT NULL GROUP BY topic, reason
"""


def bus_topic_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per topic and UTC minute, split into valid and invalid."""
    tagged = bus.with_reject_reason(read_table(spark, root, "bus_messages"))
    minute = ns_to_timestamp(floor_to(timestamp_to_ns("received_at"), NS_PER_MINUTE))
    return (tagged.groupBy("topic", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid")))


BUS_TOPIC_THROUGHPUT_SQL = f"""
SELECT topic, date_trunc('minute', received_at) AS minute, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid
FROM (SELECT topic, received_at, {BUS_REASON_SQL} AS reason FROM bus_messages)
GROUP BY 1, 2
"""


def bus_ingest_task(spark: SparkSession, root: str) -> DataFrame:
    """Stream bus deliveries: subscribed topics only, rejects quarantined, valid ones stored as points.

    One read of each micro-batch feeds three tables: points (msgbus/autogen,
    by measurement and date), the quarantine and per-subscriber counters.
    """
    run = new_run(spark, "bus_ingest_task")
    subscriptions = read_table(spark, root, "topic_subscriptions")
    stream = bus.with_reject_reason(bus.merge_topics(stream_table(spark, root, "bus_messages"), subscriptions))
    # Running counters, reported with every micro-batch's progress.
    stream = stream.observe("bus_ingest", F.count_if(F.col("reason").isNull()).alias("points_rx"),
                            F.count_if(F.col("reason").isNotNull()).alias("dropped_invalid"))
    points_path = run.table("msgbus", "autogen")
    outputs = {
        "points": (lambda b: with_date(bus.messages_to_points(b.where(F.col("reason").isNull()))),
                   points_path, ["measurement", "date"]),
        "quarantine": (lambda b: b.where(F.col("reason").isNotNull()).select("seq", "topic", "payload", "reason"),
                       run.quarantine("bus"), []),
        "counters": (lambda b: b.groupBy("subscriber").agg(
            F.count_if(F.col("reason").isNull()).alias("points_rx"),
            F.count_if(F.col("reason").isNotNull()).alias("dropped_invalid")),
            run.folder("counters"), []),
    }
    schemas = write_batches(stream, outputs, run.checkpoint("bus"))
    return read_back(spark, points_path, schemas["points"]).select(
        "seq", "subscriber", "db", "rp", "measurement", "time_ns",
        "fields_double", "fields_long", "fields_string", "fields_bool")


def _store_points(points: DataFrame, path: str) -> None:
    """Store a micro-batch's points in place of any that it stored before."""
    (points.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("measurement", "date", "batch_id").parquet(path))


def ingest_counters_stream(spark: SparkSession, root: str, files: int = 12, files_per_batch: int = 3,
                           store: Callable[[DataFrame, str], None] = _store_points, stop_after: int | None = None) -> DataFrame:
    """The running bus ingest's counters per micro-batch and subscriber, failed writes included.

    Each micro-batch stores its points with ``store``, which is called again if it
    fails, and then its counters; ``points_tx`` counts the points found in the
    store. With ``stop_after`` the stream is stopped after so many micro-batches
    and started again.
    """
    run = new_run(spark, "ingest_counters_stream")
    source, subscriptions = read_table(spark, root, "bus_messages"), read_table(spark, root, "topic_subscriptions")
    recording = record(source, run.folder("recording"), files, "seq")
    points_path, counters_path = run.table("msgbus", "autogen"), run.folder("counters")
    taken = F.col("subscribed") & F.col("reason").isNull()

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            points = with_date(bus.messages_to_points(batch.where(taken))).withColumn("batch_id", F.lit(batch_id).cast("long"))
            failed = write_counted(spark, lambda: store(points.repartition("measurement", "date"), points_path), run.folder("attempts"), batch_id)
            stored = (read_back(spark, points_path, points.schema).where(F.col("batch_id") == batch_id)
                      .groupBy("subscriber").agg(F.count("*").alias("points_tx")))
            counters = batch.groupBy("subscriber").agg(
                F.count("*").alias("received"), F.count_if(~F.col("subscribed")).alias("unsubscribed"),
                F.count_if(taken).alias("points_rx"), F.count_if(F.col("subscribed") & F.col("reason").isNotNull()).alias("dropped_invalid"))
            counters = counters.join(stored, "subscriber", "left").fillna(0, ["points_tx"]).withColumns({
                "batches_tx": (F.col("points_tx") > 0).cast("long"), "batches_tx_fail": F.lit(failed).cast("long"), "batch_id": F.lit(batch_id).cast("long")})
            (counters.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(counters_path))
        finally:
            batch.unpersist()

    for batches in (stop_after, None) if stop_after else (None,):
        messages = bus.with_subscribed(stream_folder(spark, recording, source.schema, files_per_batch), subscriptions)
        writer = bus.with_reject_reason(messages).writeStream.foreachBatch(ingest)
        run_stream(writer.option("checkpointLocation", run.checkpoint("ingest")), max_batches=batches)
    names = ["received", "unsubscribed", "points_rx", "dropped_invalid", "points_tx", "batches_tx", "batches_tx_fail"]
    schema = ", ".join(["subscriber string", *(f"{name} long" for name in names), "batch_id long"])
    return read_back(spark, counters_path, schema).select("batch_id", "subscriber", *names)


def widen_bus_points(spark: SparkSession, root: str) -> DataFrame:
    """Bus points of point_data as wide rows; only double fields are read."""
    pts = bus_points(spark, root).where(F.col("measurement") == "point_data")
    d = F.col("fields_double")
    return pts.select("seq", "time_ns", d["temperature"].alias("temperature"),
                      d["humidity"].alias("humidity"), d["ts"].alias("ts"))


def bus_relay_task(spark: SparkSession, root: str, topic: str = "classifier_results") -> DataFrame:
    """Bus to bus: point_data outside the temperature band, published as fields-only messages."""
    run = new_run(spark, "bus_relay_task")
    subscriptions = read_table(spark, root, "topic_subscriptions")
    stream = bus.with_reject_reason(bus.merge_topics(stream_table(spark, root, "bus_messages"), subscriptions))

    def relay(batch: DataFrame) -> DataFrame:
        pts = bus.messages_to_points(batch.where(F.col("reason").isNull()))
        pts = pts.where((F.col("measurement") == "point_data")
                        & band_outlier(F.col("fields_double")["temperature"], 20.0, 25.0))
        return points_to_messages(pts, topic)

    outputs = {
        "messages": (relay, run.folder("messages"), []),
        "quarantine": (lambda b: b.where(F.col("reason").isNotNull()).select("seq", "topic", "payload", "reason"),
                       run.quarantine("bus"), []),
    }
    schemas = write_batches(stream, outputs, run.checkpoint("relay"))
    return read_back(spark, run.folder("messages"), schemas["messages"]).select("seq", "topic", "value")


def bus_namespace_logging_task(spark: SparkSession, root: str, prefix: str = "LOG_PREFIX") -> DataFrame:
    """Log every bus point of msgbus.autogen as prefix, measurement, sorted fields and time."""
    run = new_run(spark, "bus_namespace_logging_task")
    pts = bus_points(spark, root).where((F.col("db") == "msgbus") & (F.col("rp") == "autogen"))
    fields = typed_field_entries(F.col("fields_double"), F.col("fields_long"),
                                 F.col("fields_string"), F.col("fields_bool"))
    lines = pts.select("seq", F.concat_ws(" ", F.lit(prefix), escape("measurement", ", "), fields,
                                          F.col("time_ns").cast("string")).alias("line"))
    staged = read_back(spark, write_table(lines, run.folder("lines")), lines.schema)
    write_table(staged.select(F.col("line").alias("value")), run.folder("log"), fmt="text")
    return staged


# ----------------------------------------------------------------------------- MQTT

MQTT_COLUMNS = ["seq", "measurement", "time_ns", "host", "topic", "temperature", "humidity", "ts", "extra_fields"]


def mqtt_json_ingest_task(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream MQTT readings into datain/autogen/point_data, quarantining bad readings.

    A seq is stored once, however late its repeats arrive.
    """
    run = new_run(spark, "mqtt_json_ingest_task")
    parsed = mqtt.sensor_json_to_points(stream_table(spark, root, "mqtt_readings", files_per_batch))
    table = run.table("datain", "autogen")
    outputs = {
        "points": (lambda b: with_date(b.where(F.col("reason").isNull()).select(*MQTT_COLUMNS)),
                   table, ["measurement", "date"]),
        "quarantine": (lambda b: b.where(F.col("reason").isNotNull()).select("seq", "host", "topic", "payload", "reason"),
                       run.quarantine("mqtt"), []),
    }
    schemas = write_batches(parsed, outputs, run.checkpoint("mqtt"), unique={"points": ["seq"], "quarantine": ["seq"]})
    return read_back(spark, table, schemas["points"]).select(*MQTT_COLUMNS)


def mqtt_reading_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Collector readings that cannot form a point, once per seq, stored in a quarantine table."""
    run = new_run(spark, "mqtt_reading_rejects")
    parsed = mqtt.sensor_json_to_points(read_table(spark, root, "mqtt_readings").dropDuplicates(["seq"]))
    rejects = parsed.where(F.col("reason").isNotNull()).select("seq", "host", "topic", "payload", "reason")
    return read_back(spark, write_table(rejects, run.quarantine("mqtt")), rejects.schema)


MQTT_READING_REJECTS_SQL = """
SELECT seq, host, topic, payload, reason FROM (
  SELECT DISTINCT seq, host, topic, payload,
    CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'not_object'
         WHEN NOT coalesce(list_bool_or(list_transform(json_keys(payload),
              lambda k: json_type(json_extract(payload, '$."' || k || '"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))), false)
         THEN 'no_numeric' END AS reason
  FROM mqtt_readings)
WHERE reason IS NOT NULL
"""


# ----------------------------------------------------------------------------- line protocol

def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-skipped point_lines, once per line_id, parsed (``reason`` null when valid)."""
    return lineproto.parse_lines(read_table(spark, root, "point_lines").dropDuplicates(["line_id"]))


def parse_line_protocol(spark: SparkSession, root: str) -> DataFrame:
    """Valid line-protocol writes as envelope points with typed field maps."""
    return parsed_lines(spark, root).where(F.col("reason").isNull()).select("line_id", *ENVELOPE_COLUMNS)


def line_protocol_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Writes that cannot form a point: the line as received and a reason, in a quarantine table."""
    run = new_run(spark, "line_protocol_rejects")
    rejects = parsed_lines(spark, root).where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return read_back(spark, write_table(rejects, run.quarantine("lines")), rejects.schema)


def line_protocol_points(lines: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored points, rejects) of parsed lines under the database subscription rules."""
    valid = lines.where(F.col("reason").isNull())
    return subscription_filter(valid, rules), lines.where(F.col("reason").isNotNull())


def line_protocol_write_task(spark: SparkSession, root: str) -> DataFrame:
    """Write endpoint: parse, quarantine bad lines, apply db rules, store by namespace and measurement."""
    run = new_run(spark, "line_protocol_write_task")
    stored, rejects = line_protocol_points(parsed_lines(spark, root), read_table(spark, root, "db_filters"))
    write_table(rejects.select("line_id", "line", "reason"), run.quarantine("lines"))
    points = with_date(stored.select("line_id", *ENVELOPE_COLUMNS))
    path = write_table(points, run.table(), partition_by=["db", "rp", "measurement", "date"])
    return read_back(spark, path, points.schema).select("line_id", *ENVELOPE_COLUMNS)


# ----------------------------------------------------------------------------- all sources

def unified_point_store(spark: SparkSession, root: str) -> DataFrame:
    """Bus, MQTT and line-protocol points as streams into one envelope table.

    Each source runs as its own stream with its own checkpoint and quarantine;
    all write into one table partitioned by db, rp, measurement, date and
    source, each replacing only its own micro-batch partitions. Repeated readings
    and lines are stored once, however late they arrive.
    """
    run = new_run(spark, "unified_point_store")
    table = run.table("points")
    parts = ["db", "rp", "measurement", "date", "source"]

    def envelope(points: DataFrame, source: str, id_col: str) -> DataFrame:
        return with_date(points.select(F.lit(source).alias("source"), F.col(id_col).alias("source_id"),
                                       *ENVELOPE_COLUMNS))

    subscriptions = read_table(spark, root, "topic_subscriptions")
    bus_stream = bus.with_reject_reason(bus.merge_topics(stream_table(spark, root, "bus_messages"), subscriptions))
    schemas = write_batches(bus_stream, {
        "points": (lambda b: envelope(bus.messages_to_points(b.where(F.col("reason").isNull())), "bus", "seq"),
                   table, parts),
        "quarantine": (lambda b: b.where(F.col("reason").isNotNull()).select("seq", "topic", "payload", "reason"),
                       run.quarantine("bus"), []),
    }, run.checkpoint("bus"))

    mqtt_stream = mqtt.sensor_json_to_points(stream_table(spark, root, "mqtt_readings"))

    def mqtt_envelope(b: DataFrame) -> DataFrame:
        ok = b.where(F.col("reason").isNull())
        nums = F.map_concat(F.map_filter(F.create_map(
            F.lit("temperature"), F.col("temperature"), F.lit("humidity"), F.col("humidity"), F.lit("ts"), F.col("ts")),
            lambda k, v: v.isNotNull()), F.col("extra_fields"))
        pts = ok.select("seq", F.lit("datain").alias("db"), F.lit("autogen").alias("rp"), "measurement", "time_ns",
                        F.map_filter(F.create_map(F.lit("host"), F.col("host"), F.lit("topic"), F.col("topic")),
                                     lambda k, v: v.isNotNull()).alias("tags"),
                        nums.alias("fields_double"),
                        F.create_map().cast("map<string,bigint>").alias("fields_long"),
                        F.create_map().cast("map<string,string>").alias("fields_string"),
                        F.create_map().cast("map<string,boolean>").alias("fields_bool"))
        return envelope(pts, "mqtt", "seq")

    write_batches(mqtt_stream, {
        "points": (mqtt_envelope, table, parts),
        "quarantine": (lambda b: b.where(F.col("reason").isNotNull()).select("seq", "host", "topic", "payload", "reason"),
                       run.quarantine("mqtt"), []),
    }, run.checkpoint("mqtt"), unique={"points": ["source", "source_id"], "quarantine": ["seq"]})

    rules = read_table(spark, root, "db_filters")
    line_stream = lineproto.parse_lines(stream_table(spark, root, "point_lines"))

    def line_envelope(b: DataFrame) -> DataFrame:
        stored, _ = line_protocol_points(b, rules)
        return envelope(stored, "lines", "line_id")

    write_batches(line_stream, {
        "points": (line_envelope, table, parts),
        "quarantine": (lambda b: b.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"),
                       run.quarantine("lines"), []),
    }, run.checkpoint("lines"), unique={"points": ["source", "source_id"], "quarantine": ["line_id"]})

    return read_back(spark, table, schemas["points"]).select("source", "source_id", *ENVELOPE_COLUMNS)


def bus_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per bus topic and field name: how many points carried it as a double, integer, string or boolean.

    Points are the subscribed, valid deliveries. A field arriving under more
    than one type (an integer temperature among decimals) shows schema drift
    that the double-only readers would turn into missing values.
    """
    pts = bus_points(spark, root)
    typed = [(name, kind) for name, kind in (("fields_double", "doubles"), ("fields_long", "integers"),
                                             ("fields_string", "strings"), ("fields_bool", "booleans"))]
    def tagged_keys(name: str, kind: str):
        return F.transform(F.map_keys(name), lambda k: F.struct(k.alias("field"), F.lit(kind).alias("kind")))

    keys = F.flatten(F.array(*[tagged_keys(name, kind) for name, kind in typed]))
    exploded = pts.select("measurement", F.explode(keys).alias("f")).select("measurement", "f.field", "f.kind")
    counts = exploded.groupBy("measurement", "field").pivot("kind", [k for _, k in typed]).count()
    out = counts.fillna(0, [k for _, k in typed])
    return out.select(F.col("measurement").alias("topic"), "field",
                      *[F.col(k).cast("long").alias(k) for _, k in typed])


BUS_FIELD_PROFILE_SQL = f"""
WITH v AS (SELECT payload, topic FROM bus_messages m WHERE {BUS_SUBSCRIBED_SQL} AND ({BUS_REASON_SQL}) IS NULL),
f AS (SELECT topic, unnest(json_keys(payload)) AS field, payload FROM v),
t AS (SELECT topic, field, json_type(json_extract(payload, '$."' || field || '"')) AS jt FROM f)
SELECT topic, field,
  count(*) FILTER (WHERE jt = 'DOUBLE') AS doubles,
  count(*) FILTER (WHERE jt IN ('BIGINT', 'UBIGINT')) AS integers,
  count(*) FILTER (WHERE jt IN ('VARCHAR', 'OBJECT', 'ARRAY')) AS strings,
  count(*) FILTER (WHERE jt = 'BOOLEAN') AS booleans
FROM t WHERE jt <> 'NULL' GROUP BY topic, field
"""
