"""Bus sink: points to fields-only JSON messages, built with native functions.

A message holds the point's fields only; name, tags and time are dropped.
Doubles and integers are JSON numbers, booleans JSON booleans, strings JSON
strings (nested JSON kept as text). Non-finite doubles become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_string(c: Column) -> Column:
    """JSON string literal of a STRING column (quoted and escaped)."""
    j = F.to_json(F.array(c))
    return F.substring(j, 2, F.length(j) - 2)


def _entries(m: Column, value_text) -> Column:
    return F.transform(F.map_entries(m), lambda e: F.struct(
        e["key"].alias("k"), F.concat(json_string(e["key"]), F.lit(":"), value_text(e["value"])).alias("t")))


def _double_text(v: Column) -> Column:
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, v.cast("string")).otherwise(F.lit("null"))


def fields_json(fields_double: Column | None = None, fields_long: Column | None = None,
                fields_string: Column | None = None, fields_bool: Column | None = None) -> Column:
    """One JSON object from typed field maps, keys in code-point order."""
    parts = []
    if fields_double is not None:
        parts.append(_entries(fields_double, _double_text))
    if fields_long is not None:
        parts.append(_entries(fields_long, lambda v: v.cast("string")))
    if fields_string is not None:
        parts.append(_entries(fields_string, json_string))
    if fields_bool is not None:
        parts.append(_entries(fields_bool, lambda v: F.when(v, F.lit("true")).otherwise(F.lit("false"))))
    entries = F.array_sort(F.concat(*parts)) if len(parts) > 1 else F.array_sort(parts[0])
    return F.concat(F.lit("{"), F.array_join(F.transform(entries, lambda e: e["t"]), ","), F.lit("}"))


def wide_fields_json(fields: dict[str, str | Column]) -> Column:
    """JSON object of wide double columns (name to column), leaving out null and NaN values."""
    cols = [F.col(c) if isinstance(c, str) else c for c in fields.values()]
    m = F.map_filter(F.map_from_arrays(F.array(*[F.lit(f) for f in fields]),
                                       F.array(*[c.cast("double") for c in cols])),
                     lambda k, v: v.isNotNull() & ~F.isnan(v))
    return fields_json(fields_double=m)


def points_to_messages(points: DataFrame, topic: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One message per envelope point on ``topic``: ``(keep..., topic, value)``."""
    value = fields_json(F.col("fields_double"), F.col("fields_long"), F.col("fields_string"), F.col("fields_bool"))
    return points.select(*keep, F.lit(topic).alias("topic"), value.alias("value"))
