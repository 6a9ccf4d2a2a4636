"""Series selection and threshold rules on points.

All rules are native column predicates, so on a table they reach the Parquet
scan and on a stream they run inside whole-stage codegen with no Python worker
and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions.points import DEFAULT_RP, above, band_outlier, effective_rp, in_namespace


def select_series(points: DataFrame, db: str, rp: str | None = DEFAULT_RP,
                  measurement: str | None = None) -> DataFrame:
    """Points of one database and retention policy, optionally one measurement.

    A null or empty stored ``rp`` counts as the default policy ``autogen``.
    """
    return points.where(in_namespace(db, rp, measurement))


def band_outliers(points: DataFrame, field: str = "temperature", low: float = 20.0,
                  high: float = 25.0, missing: str = "zero") -> DataFrame:
    """Keep whole points whose ``field`` lies strictly outside ``[low, high]``."""
    return points.where(band_outlier(field, low, high, missing))


def above_threshold(points: DataFrame, field: str, threshold: float,
                    missing: str = "zero") -> DataFrame:
    return points.where(above(field, threshold, missing))


def high_temperature(points: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Keep points hotter than ``threshold``; absent reads as 0.0 and fails."""
    return above_threshold(points, "temperature", threshold)


def high_humidity(points: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Keep points more humid than ``threshold``; absent reads as 0.0 and fails."""
    return above_threshold(points, "humidity", threshold)


def chain_filters(points: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply steps in order, each seeing the last one's output; Catalyst fuses the filters."""
    for step in steps:
        points = points.transform(step)
    return points


def route(points: DataFrame, destinations: Mapping[str, Column],
          name_col: str = "measurement") -> DataFrame:
    """Send each point to every destination whose predicate holds, in one scan.

    A point reaching two destinations appears twice, once per destination
    (named in ``name_col``); one reaching none is dropped. No shuffle.
    """
    targets = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in destinations.items()]))
    return points.withColumn(name_col, F.explode(targets))


def subscription_filter(points: DataFrame, rules: DataFrame, default_rp: str = DEFAULT_RP) -> DataFrame:
    """Keep points whose (db, effective rp) is subscribed and not excluded.

    ``rules`` has columns db, rp (null: any policy) and action ('include' or
    'exclude'). With no include rule at all, everything not excluded passes;
    exclusions always win. The output carries the effective rp.

    Rules are applied with equi-joins on (db, rp) and on db, however many there are.
    """
    pts = points.withColumn("rp", effective_rp("rp", default_rp))
    rules = rules.select("db", "rp", F.lower(F.trim("action")).alias("action"))
    return _subscription_join(pts, rules)


def _subscription_join(pts: DataFrame, rules: DataFrame) -> DataFrame:
    def flags(action: str, name: str):
        chosen = rules.where(F.col("action") == action)
        pairs = (chosen.where(F.col("rp").isNotNull()).select("db", "rp").distinct()
                 .withColumn(f"{name}_pair", F.lit(True)))
        dbs = (chosen.where(F.col("rp").isNull()).select("db").distinct()
               .withColumn(f"{name}_db", F.lit(True)))
        return pairs, dbs

    inc_pairs, inc_dbs = flags("include", "inc")
    exc_pairs, exc_dbs = flags("exclude", "exc")
    any_include = rules.where(F.col("action") == "include").limit(1).count() > 0
    flagged = (pts.join(inc_pairs, ["db", "rp"], "left").join(inc_dbs, ["db"], "left")
               .join(exc_pairs, ["db", "rp"], "left").join(exc_dbs, ["db"], "left"))
    included = F.coalesce(F.col("inc_pair"), F.col("inc_db"), F.lit(not any_include))
    excluded = F.coalesce(F.col("exc_pair"), F.col("exc_db"), F.lit(False))
    return flagged.where(included & ~excluded).drop("inc_pair", "inc_db", "exc_pair", "exc_db")
