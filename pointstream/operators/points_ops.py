"""Point identity, redelivery and shape operators.

A point's identity is its namespace, measurement, tag values and time; null
tags equal each other. Redelivered copies share an identity under a new
``seq``. All operators here are hash aggregates keyed by identity (which
includes ``time_ns``, so even a hot series spreads over many keys) with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions.points import effective_rp

IDENTITY = ("db", "rp", "measurement", "host", "topic", "time_ns")


def with_effective_rp(points: DataFrame) -> DataFrame:
    return points.withColumn("rp", effective_rp("rp"))


def dedupe_points(points: DataFrame, keys: Sequence[str] = IDENTITY) -> DataFrame:
    """Keep one row per identity, the earliest delivery (smallest seq), as stored."""
    pts = with_effective_rp(points)
    first = F.min_by(F.struct(*[F.col(c) for c in pts.columns]), F.col("seq")).alias("_first")
    return pts.groupBy(*keys).agg(first).select("_first.*")


def latest_values(points: DataFrame, fields: Sequence[str], keys: Sequence[str] = IDENTITY,
                  seq_col: str = "seq") -> DataFrame:
    """Per identity, each field's value from the latest row (largest seq) where it is not null.

    NaN counts as a value. Also returns ``seq`` (largest of the key) and, per
    field, ``<field>_seq`` (the seq its value came from), which lets later
    batches merge in any order.
    """
    aggs = []
    for f in fields:
        s = F.col(f"{f}_seq") if f"{f}_seq" in points.columns else F.when(F.col(f).isNotNull(), F.col(seq_col))
        aggs.append(F.max_by(F.col(f), s).alias(f))
        aggs.append(F.max(s).alias(f"{f}_seq"))
    return points.groupBy(*keys).agg(*aggs, F.max(seq_col).alias(seq_col))


def to_envelope(points: DataFrame, tags: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Wide points to the envelope: a tag map (null tags left out) and a double field map.

    Null fields are left out; NaN is kept. Maps are empty, not null.
    """
    tag_map = F.map_filter(F.create_map(*[x for t in tags for x in (F.lit(t), F.col(t))]),
                           lambda k, v: v.isNotNull())
    field_map = F.map_filter(F.create_map(*[x for f in fields for x in (F.lit(f), F.col(f).cast("double"))]),
                             lambda k, v: v.isNotNull())
    return points.withColumn("tags", tag_map).withColumn("fields_double", field_map)


def widen(points: DataFrame, tags: Sequence[str] = (), fields: Sequence[str] = (),
          fields_col: str = "fields_double", tags_col: str = "tags", coerce_ints: bool = False,
          ints_col: str = "fields_long") -> DataFrame:
    """Envelope points to wide columns: named tags and fields read out of their maps.

    Fields are read from the double map only, so an integer-typed value reads
    as null; ``coerce_ints=True`` falls back to the integer map, as a double.
    """
    cols: list[Column] = [F.col(tags_col)[t].alias(t) for t in tags]
    for f in fields:
        value = F.col(fields_col)[f]
        if coerce_ints:
            value = F.coalesce(value, F.col(ints_col)[f].cast("double"))
        cols.append(value.alias(f))
    return points.select("*", *cols)
