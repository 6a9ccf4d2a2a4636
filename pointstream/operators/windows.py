"""Time windows on epoch-nanosecond time, for tables and streams.

Windows are half-open ``[start, start + period)``. They end at epoch multiples
of ``every``; with ``period > every`` windows overlap and a point lies in
several, with ``period < every`` part of the timeline lies in no window.
Window assignment is integer arithmetic on ``time_ns`` (exact, time-zone
free); aggregation is an ordinary hash aggregate with partial aggregation
before the shuffle, so a hot series costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions.points import duration_ns, floor_to, ns_to_timestamp


def window_starts(time_col: str | Column, period: str | int, every: str | int | None = None) -> Column:
    """Array of the start times (ns) of every window holding ``time_col``."""
    p = duration_ns(period)
    e = duration_ns(every) if every is not None else p
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    first_end = floor_to(t, e) + F.lit(e)
    n = -(-p // e)
    starts = F.array(*[first_end + F.lit(k * e - p) for k in range(n)])
    return F.filter(starts, lambda s: (t >= s) & (t < s + F.lit(p)))


def assign_windows(points: DataFrame, period: str | int, every: str | int | None = None,
                   time_col: str = "time_ns", out: str = "window_start_ns") -> DataFrame:
    """One row per (point, window holding it) with the window start in ``out`` (ns)."""
    return points.withColumn(out, F.explode(window_starts(time_col, period, every)))


def tumbling_window(points: DataFrame, period: str | int, time_col: str = "time_ns") -> DataFrame:
    """Back-to-back windows: each point gets the start of the one window holding it."""
    return points.withColumn("window_start_ns", floor_to(time_col, duration_ns(period)))


def periodic_window(points: DataFrame, period: str | int, every: str | int,
                    time_col: str = "time_ns") -> DataFrame:
    """Windows of ``period`` every ``every``; rows in no window are dropped, rows in several repeat."""
    return assign_windows(points, period, every, time_col)


def window_counts(points: DataFrame, period: str | int, every: str | int | None = None,
                  by: Sequence[str] = ("host", "topic")) -> DataFrame:
    """Points per series and window, with first and last point time."""
    p = duration_ns(period)
    w = assign_windows(points, period, every)
    return (w.groupBy(*by, "window_start_ns").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("time_ns").alias("first_time_ns"),
        F.max("time_ns").alias("last_time_ns"))
        .withColumn("window_start", ns_to_timestamp("window_start_ns"))
        .withColumn("window_end", ns_to_timestamp(F.col("window_start_ns") + F.lit(p))))


def window_heads(points: DataFrame, period: str | int, every: str | int | None = None,
                 by: Sequence[str] = (), payload: Column | None = None) -> DataFrame:
    """The first point of each window, by (time_ns, seq): columns ``window_start_ns``, ``head``.

    ``head`` is a struct of seq and ``payload`` (default: all columns).
    """
    w = assign_windows(points, period, every)
    body = payload if payload is not None else F.struct(*[F.col(c) for c in points.columns])
    return w.groupBy(*by, "window_start_ns").agg(
        F.min_by(F.struct(F.col("seq").alias("seq"), body.alias("payload")),
                 F.struct("time_ns", "seq")).alias("head"))
