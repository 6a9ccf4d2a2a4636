"""Series on a regular grid, with gaps filled in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointstream.functions.points import duration_ns, floor_to, ns_to_timestamp


def regular_grid(points: DataFrame, field: str = "temperature", step: str | int = "10 minutes",
                 by: Sequence[str] = ("host", "topic")) -> DataFrame:
    """One row per series and slot of ``step``, from its first to its last with readings: ``slot_start``, ``readings`` and ``field``.

    ``field`` is the mean of the slot's values, which must be finite. In a gap it
    lies on the straight line between the means on both sides. Slots are summed
    up first, so a series has as many rows to order as slots, however many points.
    """
    width = duration_ns(step)
    slots = points.groupBy(*by, floor_to("time_ns", width).alias("slot")).agg(F.count("*").alias("readings"), F.avg(field).alias("mean"))
    before = F.lag(F.struct("slot", "mean")).over(Window.partitionBy(*by).orderBy("slot"))
    slots = slots.withColumn("before", before)
    # Every slot with readings also brings the empty ones between itself and the slot before it.
    first = F.coalesce(F.col("before.slot") + width, F.col("slot"))
    filled = slots.withColumn("at", F.explode(F.sequence(first, F.col("slot"), F.lit(width))))
    known = F.col("at") == F.col("slot")
    share = (F.col("at") - F.col("before.slot")) / (F.col("slot") - F.col("before.slot"))
    return filled.select(*by, ns_to_timestamp("at").alias("slot_start"), F.when(known, F.col("readings")).otherwise(0).alias("readings"),
                         F.when(known, F.col("mean")).otherwise(F.col("before.mean") * (1 - share) + F.col("mean") * share).alias(field))
