"""Monitoring operators: throughput, silence (deadman) and ingest statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.functions.points import duration_ns, floor_to, ns_to_timestamp


def deadman(points: DataFrame, interval: str | int, threshold: int, start_ns: int, end_ns: int,
            by: Sequence[str] = ("host", "topic")) -> DataFrame:
    """Per series and whole interval from ``start_ns`` on, before ``end_ns``: points and 'dead' when points <= threshold.

    Every series seen in the input gets every interval, including empty ones:
    a grid of interval starts generated per series (``sequence``, bounded by
    the time range) is unioned with the counts and summed, so there is no
    join and no cross product beyond the output itself.
    """
    i = duration_ns(interval)
    first = -(-start_ns // i) * i
    in_range = points.where((F.col("time_ns") >= first) & (F.col("time_ns") < end_ns))
    counts = (in_range.groupBy(*by, floor_to("time_ns", i).alias("t"))
              .agg(F.count(F.lit(1)).alias("points")))
    if first >= end_ns:
        return counts.limit(0)
    series = points.select(*by).distinct()
    grid = series.select(*by, F.explode(F.sequence(F.lit(first), F.lit(end_ns - 1), F.lit(i))).alias("t"),
                         F.lit(0).cast("long").alias("points"))
    total = grid.unionByName(counts).groupBy(*by, "t").agg(F.sum("points").alias("points"))
    return total.select(*by, ns_to_timestamp("t").alias("interval_start"), "points",
                        F.when(F.col("points") <= threshold, F.lit("dead")).otherwise(F.lit("alive")).alias("state"))
