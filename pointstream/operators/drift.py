"""How far groups of values have moved from a reference sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointstream.sinks.store import read_back, write_table
from pointstream.workspace import new_run


def running_sums(ordered: DataFrame, by: Sequence[str], value: str, sums: Sequence[str], part: str = "part") -> DataFrame:
    """Add ``<name>_upto`` for every column of ``sums``: its sum over rows of equal ``by`` whose ``value`` is not greater.

    ``part`` numbers ranges of (some of ``by``, ``value``): rows are summed within
    their range, after the totals of the ranges before it.
    """
    keys = [*by, part]
    earlier = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])
    before = before.select(*keys, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in sums])
    return (ordered.join(before, keys)
            .withColumns({f"{name}_upto": F.col(f"_before_{name}") + F.sum(name).over(within) for name in sums})
            .drop(*[f"_before_{name}" for name in sums]))


def distribution_distance(live: DataFrame, reference: DataFrame, name: str, group: str, value: str = "value") -> DataFrame:
    """The two-sample Kolmogorov-Smirnov distance ``ks`` of every ``group`` of ``live`` from ``reference``, per ``name``.

    Neither ``name`` nor ``group`` may be null. Also gives ``live_n``, ``live_mean``
    and ``reference_mean``. Repeated values count each time; NaN counts as larger
    than every number. Names without reference rows have a null distance. Equal
    values are counted first, then the counts are range-partitioned and added up in
    order, so no task holds all values of a name.
    """
    run = new_run(live.sparkSession, "distribution_distance")
    counts = (live.groupBy(name, group, value).agg(F.count("*").alias("live")).withColumn("reference", F.lit(0).cast("long"))
              .unionByName(reference.groupBy(name, value).agg(F.count("*").alias("reference")), allowMissingColumns=True)
              .fillna(0, ["live"]).repartitionByRange(name, value).withColumn("part", F.spark_partition_id()))
    # Stored, because the numbers of the ranges must stay as they are.
    counts = read_back(live.sparkSession, write_table(counts, run.folder("counts")), counts.schema)

    same = Window.partitionBy(name, "part", value)
    merged = running_sums(counts, [name], value, ["reference"]).withColumn("reference_here", F.sum("reference").over(same))
    merged = running_sums(merged.where(F.col(group).isNotNull()), [name, group], value, ["live"])
    live_totals = live.groupBy(name, group).agg(F.count("*").alias("live_n"), F.avg(value).alias("live_mean"))
    totals = live_totals.join(reference.groupBy(name).agg(F.count("*").alias("_n"), F.avg(value).alias("reference_mean")), name, "left")
    # The groups' share only rises at their own values, so the distance is greatest at one of these or just below it.
    at = F.abs(F.col("live_upto") / F.col("live_n") - F.col("reference_upto") / F.col("_n"))
    below = F.abs((F.col("live_upto") - F.col("live")) / F.col("live_n") - (F.col("reference_upto") - F.col("reference_here")) / F.col("_n"))
    return (merged.join(totals, [name, group]).groupBy(name, group)
            .agg(F.first("live_n").alias("live_n"), F.first("live_mean").alias("live_mean"), F.first("reference_mean").alias("reference_mean"),
                 F.max(F.greatest(at, below)).alias("ks")))
