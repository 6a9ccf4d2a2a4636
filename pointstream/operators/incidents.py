"""Incidents: spans in which an alert was not OK, and what was measured meanwhile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointstream.functions.points import NS_PER_DAY, duration_ns, floor_to, ns_to_date, value_present
from pointstream.operators.series import BUCKET, WIDEST_BUCKET, bucket_width, state_changes


def with_position(rows: DataFrame, by: str, order: Sequence[str], out: str = "position") -> DataFrame:
    """Add ``out``: each row's place in its series, from 1.

    Rows are numbered within time buckets, after the rows of the buckets before,
    so a hot series is spread over many tasks. The first column of ``order`` is the time (ns).
    """
    rows = rows.withColumn(BUCKET, floor_to(order[0], bucket_width(rows, [by], order[0], WIDEST_BUCKET)))
    earlier = Window.partitionBy(by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(by, BUCKET).count().select(by, BUCKET, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(by, BUCKET).orderBy(*order))
    return rows.join(before, [by, BUCKET]).withColumn(out, F.col("_before") + within).drop(BUCKET, "_before")


def incidents(alerts: DataFrame, levels: Sequence[str] | None = None) -> DataFrame:
    """Longest runs of events that are not 'OK', per ``alert_id`` in order of ``time_ns`` and ``alert_seq``.

    With ``levels`` (without 'OK'), runs of events of these levels. ``alert_seq``
    and ``start_ns`` are those of the first event, ``end_ns`` the time of the event
    after the run (null while the incident is open) and ``events`` the number of
    events in it.
    """
    order = ["time_ns", "alert_seq"]
    placed = state_changes(with_position(alerts, "alert_id", order))
    active = lambda level: F.col(level).isin(*levels) if levels else F.col(level) != "OK"
    edges = placed.where(active("level") != active("previous_level"))
    # An alert starts OK, so its edges are a start, an end, a start and so on.
    edges = with_position(edges.select("alert_id", *order, "position"), "alert_id", order, "edge")
    start, end = F.col("edge") % 2 == 1, F.col("edge") % 2 == 0
    found = edges.groupBy("alert_id", F.expr("(edge + 1) div 2").alias("number")).agg(
        *[F.max(F.when(start, F.col(name))).alias(out) for name, out in (("alert_seq", "alert_seq"), ("time_ns", "start_ns"), ("position", "_first"))],
        F.max(F.when(end, F.col("time_ns"))).alias("end_ns"), F.max(F.when(end, F.col("position"))).alias("_next"))
    totals = alerts.groupBy("alert_id").agg((F.count("*") + 1).alias("_all"))
    return found.join(totals, "alert_id").select("alert_seq", "alert_id", "start_ns", "end_ns",
                                                 (F.coalesce("_next", "_all") - F.col("_first")).alias("events"))


def readings_during(spans: DataFrame, points: DataFrame, key: str, by: Sequence[str], field: str = "temperature",
                    cell: str = "1 hour") -> DataFrame:
    """Per ``key`` of ``spans`` that has any: ``readings``, and ``field_min`` and ``field_max`` over values neither null nor NaN.

    A span (``start_ns`` up to, not including, ``end_ns``, or open) takes in the
    points with equal ``by`` columns. Hours that lie wholly inside it come from one
    summary per series and hour; only in its first and last hour are single points
    compared. So a long span does not meet every point, and a busy series is cut by hours.
    """
    width = duration_ns(cell)
    value = F.when(value_present(field), F.col(field))
    low, high = f"{field}_min", f"{field}_max"
    points = points.select(*by, "time_ns", value.alias(low), value.alias(high), F.lit(1).alias("readings"), floor_to("time_ns", width).alias("_cell"))
    together = [F.sum("readings").alias("readings"), F.min(low).alias(low), F.max(high).alias(high)]
    hours = points.groupBy(*by, "_cell").agg(*together)
    ends = hours.groupBy(*by).agg(F.min("_cell").alias("_from"), F.max("_cell").alias("_to"))

    spans = spans.select(key, *by, "start_ns", "end_ns").join(ends, [*by])
    first, last = floor_to("start_ns", width), floor_to("end_ns", width)
    low_cell, high_cell = F.greatest(first + width, "_from"), F.least(last - width, "_to")  # an open span has no last hour
    inner = spans.where(low_cell <= high_cell).select(key, *by, F.explode(F.sequence(low_cell, high_cell, F.lit(width))).alias("_cell"))
    edges = spans.select(key, *by, "start_ns", "end_ns", F.explode(F.array_distinct(F.array_compact(F.array(first, last)))).alias("_cell"))
    inside = (F.col("time_ns") >= F.col("start_ns")) & (F.col("end_ns").isNull() | (F.col("time_ns") < F.col("end_ns")))
    columns = [key, "readings", low, high]
    found = inner.join(hours, [*by, "_cell"]).select(*columns).unionByName(edges.join(points, [*by, "_cell"]).where(inside).select(*columns))
    return found.groupBy(key).agg(*together)


def time_covered(spans: DataFrame, by: str, item: str, start_ns: int, end_ns: int) -> DataFrame:
    """Per ``by`` and UTC day: ``covered_ns``, how long at least one span lasted, and ``items``, how many of ``item`` did.

    ``start_ns`` and ``end_ns`` are the bounds of whole days; a span without end
    lasts to the last. Days without spans are left out. Overlaps count once: each
    span adds what lies after the latest end of the earlier ones of its day.
    """
    begins, ends = F.greatest("start_ns", F.lit(start_ns)), F.least(F.coalesce("end_ns", F.lit(end_ns)), F.lit(end_ns))
    spans = spans.select(by, item, begins.alias("_from"), ends.alias("_to")).where(F.col("_from") < F.col("_to"))
    days = F.sequence(floor_to("_from", NS_PER_DAY), F.col("_to") - 1, F.lit(NS_PER_DAY))
    parts = spans.withColumn("_day", F.explode(days)).withColumns(
        {"_from": F.greatest("_from", "_day"), "_to": F.least("_to", F.col("_day") + NS_PER_DAY)})
    earlier = Window.partitionBy(by, "_day").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("_to") - F.greatest("_from", F.max("_to").over(earlier))
    return (parts.withColumn("_new", F.greatest(new, F.lit(0))).groupBy(by, ns_to_date("_day").alias("day"))
            .agg(F.sum("_new").alias("covered_ns"), F.count_distinct(item).alias("items")))
