"""Latency statistics: exact and approximate percentiles, slowest calls.

Exact percentile p of n values is the value at position ceil(p * n) in
ascending order. Sorting a whole group would put a hot task's values in one
task, so the exact value is found in two aggregate passes instead:

1. a quantile sketch (``percentile_approx``, rank error at most n/accuracy)
   brackets the answer between the values at p - 2/accuracy and p + 2/accuracy;
2. an exact count of the values below the bracket and of each (of few) distinct
   value inside it, whose running count finds the value at the exact position.

Each pass is a hash aggregate with partial aggregation; only the narrow
bracket's distinct values are ever ordered.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointstream.functions.points import NS_PER_HOUR, floor_to

#: Size of quantile sketches; larger ones are more exact.
SKETCH_SIZE = 2048


def exact_percentiles(values: DataFrame, by: Sequence[str], value: str, ps: Sequence[float],
                      accuracy: int = 100_000, prefix: str = "p") -> DataFrame:
    """Per group: ``n`` and the exact value at position ceil(p * n) for each p, as ``<prefix><p>``."""
    if not by:
        whole = exact_percentiles(values.withColumn("_all", F.lit(0)), ["_all"], value, ps, accuracy, prefix)
        return whole.drop("_all")
    by = list(by)
    eps = 2.0 / accuracy
    present = values.where(F.col(value).isNotNull())
    lo_ps = [max(0.0, p - eps) for p in ps]
    hi_ps = [min(1.0, p + eps) for p in ps]
    sketch = present.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, lo_ps, accuracy).alias("_lo"),
        F.percentile_approx(value, hi_ps, accuracy).alias("_hi"))
    bands = sketch.select(*by, "_n", F.posexplode(F.arrays_zip(F.col("_lo").alias("lo"),
                                                               F.col("_hi").alias("hi"))).alias("_k", "_b"))
    bands = bands.select(*by, "_n", "_k", F.col("_b.lo").alias("_lo"), F.col("_b.hi").alias("_hi"))
    # One pass counts, per percentile, the values below its bracket and each value inside it.
    inside = F.when((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")), F.col(value))
    counted = present.join(bands, by, "inner").groupBy(*by, "_k", inside.alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(F.col(value) < F.col("_lo")).alias("_below"), F.first("_n").alias("_n"))
    group = Window.partitionBy(*by, "_k")
    upto = F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)).over(group.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    # Decimals, as 0.01 * 700 is more than 7 in floating point.
    target = [F.when(F.col("_k") == i, F.lit(Decimal(str(p)))) for i, p in enumerate(ps)]
    ranked = counted.withColumns({"_upto": F.sum("_below").over(group) + upto, "_pos": F.ceil(F.coalesce(*target) * F.col("_n"))})
    found = ranked.where(F.col("_v").isNotNull() & (F.col("_upto") >= F.col("_pos")))
    return found.groupBy(*by).agg(F.first("_n").alias("n"), *[
        F.min(F.when(F.col("_k") == i, F.col("_v"))).alias(f"{prefix}{_label(p)}") for i, p in enumerate(ps)])


def _label(p: float) -> str:
    return f"{p * 100:g}".replace(".", "_")


def approx_percentiles(values: DataFrame, by: Sequence[str], value: str, ps: Sequence[float],
                       accuracy: int = 10_000, prefix: str = "p") -> DataFrame:
    """Per group: exact ``n`` and sketch percentiles; each is an input value whose rank is
    within n/accuracy of the exact position."""
    agg = values.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(ps), accuracy).alias("_ps"))
    return agg.select(*by, "n", *[F.col("_ps")[i].alias(f"{prefix}{_label(p)}") for i, p in enumerate(ps)])


def top_k(rows: DataFrame, by: Sequence[str], order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their rank 1..k.

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def hourly_sketches(rows: DataFrame, by: Sequence[str], value: str, time_col: str = "time_ns", k: int = SKETCH_SIZE) -> DataFrame:
    """``by, hour_ns, n, sketch``: a mergeable quantile sketch of the non-null ``value`` (a long) per hour."""
    return (rows.where(F.col(value).isNotNull()).groupBy(*by, floor_to(time_col, NS_PER_HOUR).alias("hour_ns"))
            .agg(F.count(value).alias("n"), F.kll_sketch_agg_bigint(value, k).alias("sketch")))


def trailing_percentiles(sketches: DataFrame, by: Sequence[str], probs: Sequence[float], hours: int, k: int = SKETCH_SIZE) -> DataFrame:
    """``by, hour_ns, n, percentiles`` over each hour that has a sketch and the ``hours - 1`` before it, from sketches alone.

    A percentile ``p`` is one of the n values, at place ceil(p * n) exactly while
    a span has at most ``k`` values, and within about 2.5 / k of all places beyond that.
    """
    span = F.sequence(F.col("hour_ns"), F.col("hour_ns") + (hours - 1) * NS_PER_HOUR, F.lit(NS_PER_HOUR))
    ahead = sketches.withColumn("hour_ns", F.explode(span)).join(sketches.select(*by, "hour_ns"), [*by, "hour_ns"], "left_semi")
    merged = ahead.groupBy(*by, "hour_ns").agg(F.sum("n").alias("n"), F.expr(f"kll_merge_agg_bigint(sketch, {k})").alias("_sketch"))
    # Just below p, as p * n may come out a little over a whole number.
    places = F.array(*[F.lit(p - 1e-9) for p in probs])
    return merged.select(*by, "hour_ns", "n", F.kll_sketch_get_quantile_bigint("_sketch", places).alias("percentiles"))
