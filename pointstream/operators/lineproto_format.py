"""Formatting points as line-protocol text with native column functions.

A line is ``measurement[,tag=v...] field=v[,field=v...] time_ns``. Keys are
written in the order given (callers pass them sorted). Null tags and null or
NaN fields are left out; a point with no field left formats to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointstream.functions.points import col


def escape(c: str | Column, chars: str = ", =") -> Column:
    """Put a backslash before each of ``chars`` in a name or tag value."""
    cls = "".join("\\\\" + ch if ch in "\\]^-" else ch for ch in chars)
    return F.regexp_replace(col(c), f"([{cls}])", r"\\$1")


def quote_string(c: str | Column) -> Column:
    """A string field value: double quotes, with backslash before quote and backslash."""
    return F.concat(F.lit('"'), F.regexp_replace(col(c), r'(["\\\\])', r"\\$1"), F.lit('"'))


def double_text(c: str | Column) -> Column:
    """Decimal text of a double that parses back to the same value."""
    return col(c).cast("string")


def tag_part(tags: Sequence[str]) -> Column:
    """``,k=v`` for each non-null tag column, in the order given."""
    return F.concat_ws("", *[F.when(F.col(t).isNotNull(), F.concat(F.lit("," + t + "="), escape(t)))
                             for t in tags])


def field_part(fields: Sequence[str]) -> Column:
    """``k=v`` pairs joined by commas for present double fields; null when none is present."""
    pieces = [F.when(F.col(f).isNotNull() & ~F.isnan(F.col(f)),
                     F.concat(F.lit(f + "="), double_text(f))) for f in fields]
    joined = F.concat_ws(",", *pieces)
    return F.when(joined != "", joined)


def point_line(measurement: str | Column, tags: Sequence[str], fields: Sequence[str],
               time_col: str | Column = "time_ns") -> Column:
    """Line protocol for a wide point; null when it has no field to write."""
    fp = field_part(fields)
    return F.when(fp.isNotNull(), F.concat(escape(measurement), tag_part(tags), F.lit(" "), fp,
                                           F.lit(" "), col(time_col).cast("string")))


def typed_field_entries(fields_double: Column, fields_long: Column, fields_string: Column,
                        fields_bool: Column, key_chars: str = ", =") -> Column:
    """All fields of the four typed maps as ``k=v`` text, keys in code-point order, comma-joined.

    Doubles are decimal text, integers carry the suffix ``i``, booleans are
    ``true``/``false`` and strings are quoted. The maps must not be null.
    """
    def entries(m: Column, fmt) -> Column:
        return F.transform(F.map_entries(m), lambda e: F.struct(
            e["key"].alias("k"),
            F.concat(escape(e["key"], key_chars), F.lit("="), fmt(e["value"])).alias("t")))

    all_entries = F.concat(
        entries(fields_double, lambda v: v.cast("string")),
        entries(fields_long, lambda v: F.concat(v.cast("string"), F.lit("i"))),
        entries(fields_string, quote_string),
        entries(fields_bool, lambda v: F.when(v, F.lit("true")).otherwise(F.lit("false"))),
    )
    return F.array_join(F.transform(F.array_sort(all_entries), lambda e: e["t"]), ",")


def tag_map_part(tags: str | Column = "tags") -> Column:
    """``,k=v`` for each entry of a tag map, keys in code-point order."""
    entries = F.array_sort(F.map_entries(col(tags)))
    return F.array_join(F.transform(entries, lambda e: F.concat(
        F.lit(","), escape(e["key"]), F.lit("="), escape(e["value"]))), "")


def envelope_line(measurement: str = "measurement", tags: str = "tags", time_col: str = "time_ns") -> Column:
    """Line protocol for an envelope point (tag map and four typed field maps); null with no field."""
    fields = typed_field_entries(F.col("fields_double"), F.col("fields_long"),
                                 F.col("fields_string"), F.col("fields_bool"))
    return F.when(fields != "", F.concat(escape(measurement), tag_map_part(tags), F.lit(" "), fields,
                                         F.lit(" "), col(time_col).cast("string")))
