"""Flat JSON sensor readings from an MQTT collector to points.

A reading ``(seq, host, topic, payload, received_at)`` becomes a point of the
configured measurement, tagged with the collector ``host`` and MQTT ``topic``.
Every member that is a JSON number (integer or decimal) is a double field;
strings, booleans, nulls and nested values are ignored. A payload that is not
a JSON object is rejected as ``not_object``, one with no numeric member as
``no_numeric``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions import json as J
from pointstream.functions.points import timestamp_to_ns

NOT_OBJECT = "not_object"
NO_NUMERIC = "no_numeric"
WIDE_FIELDS = ("temperature", "humidity", "ts")


def numeric_members(payload: str | Column = "payload") -> Column:
    """MAP<STRING, DOUBLE> of the payload's numeric members; null unless it is an object."""
    m = J.members(J.parse(payload))
    return F.transform_values(F.map_filter(m, lambda k, x: J.is_number(x)),
                              lambda k, x: F.try_variant_get(x, "$", "double"))


def reject_reason(payload: str | Column = "payload") -> Column:
    nums = numeric_members(payload)
    return (F.when(nums.isNull(), F.lit(NOT_OBJECT))
            .when(F.size(nums) == 0, F.lit(NO_NUMERIC)))


def sensor_json_to_points(readings: DataFrame, name: str = "point_data",
                          wide_fields: Sequence[str] = WIDE_FIELDS) -> DataFrame:
    """Wide points from readings, with a ``reason`` column (null for valid readings).

    Fields named in ``wide_fields`` become columns; other numeric members go to
    ``extra_fields``. The caller splits on ``reason``.
    """
    members = J.compute_once(readings, _members=J.members(J.parse("payload")))
    with_nums = members.withColumn("_nums", F.transform_values(
        F.map_filter(F.col("_members"), lambda k, x: J.is_number(x)),
        lambda k, x: F.try_variant_get(x, "$", "double")))
    nums = F.col("_nums")
    wide = {f: nums[f].alias(f) for f in wide_fields}
    extra = F.map_filter(nums, lambda k, v: ~k.isin(*wide_fields))
    return with_nums.select(
        "seq", F.lit(name).alias("measurement"), timestamp_to_ns("received_at").alias("time_ns"),
        "host", "topic", *wide.values(), extra.alias("extra_fields"),
        "payload", "received_at",
        F.when(nums.isNull(), F.lit(NOT_OBJECT)).when(F.size(nums) == 0, F.lit(NO_NUMERIC)).alias("reason"),
    )
