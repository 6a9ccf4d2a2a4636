"""JSON payload checks and member typing on Spark's VARIANT type.

``try_parse_json`` gives null for text that is not JSON (including an object
with a repeated key), and ``schema_of_variant`` tells an integer (BIGINT) from
a decimal or exponent number (DECIMAL, DOUBLE), a string, a boolean, a nested
object or array, and JSON null (VOID). All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions.points import col

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def compute_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose (costly) expressions are evaluated exactly once per row.

    A filter on a column derived from a parse would otherwise be pushed below
    the projection with the parse inlined once per use. Producing the
    values through a one-element ``inline`` generator keeps such filters above
    it, so each parse runs once.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def parse(c: str | Column) -> Column:
    """VARIANT of the JSON text, null when the text is not valid JSON.

    The parser stops after the first value; only text that is whole JSON is
    also valid both as an array's element and as an object's member.
    """
    text = col(c)
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(element.isNotNull() & member.isNotNull(), F.try_parse_json(text))


def kind(v: Column) -> Column:
    """Type name of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def members(v: Column) -> Column:
    """Members of a JSON object as MAP<STRING, VARIANT>; null unless ``v`` is an object."""
    return F.when(is_object(v), F.try_variant_get(v, "$", "map<string,variant>"))


def is_integer(x: Column) -> Column:
    return kind(x).isin(*INTEGER_TYPES)


def is_decimal_number(x: Column) -> Column:
    k = kind(x)
    return k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


def is_number(x: Column) -> Column:
    return is_integer(x) | is_decimal_number(x)


def scalar_class(x: Column) -> Column:
    """Cheap class of a VARIANT value from the first character of its JSON text:
    'number', 'string', 'bool', 'null', 'object' or 'array' (null for a missing value)."""
    head = F.substring(F.to_json(x), 1, 1)
    return (F.when(head == '"', F.lit("string")).when(head == "{", F.lit("object"))
            .when(head == "[", F.lit("array")).when(head == "n", F.lit("null"))
            .when(head.isin("t", "f"), F.lit("bool")).when(head.isNotNull(), F.lit("number")))


def is_null_member(x: Column) -> Column:
    return F.is_variant_null(x)


def has_member(m: Column, pred) -> Column:
    """True when some member value satisfies ``pred``; false for an empty or null map."""
    return F.coalesce(F.exists(F.map_values(m), pred), F.lit(False))


def is_nested(x: Column) -> Column:
    return kind(x).startswith("OBJECT") | kind(x).startswith("ARRAY")


def typed_members(m: Column) -> dict[str, Column]:
    """Split object members into the four typed field maps (null members skipped).

    Integers go to ``fields_long``; other numbers to ``fields_double``; strings
    to ``fields_string``, with nested objects and arrays as their JSON text;
    booleans to ``fields_bool``. Maps are empty, not null, for an object.
    """
    typed = F.transform_values(m, lambda k, x: F.struct(kind(x).alias("t"), x.alias("v")))

    def pick(pred, convert) -> Column:
        return F.transform_values(F.map_filter(typed, lambda k, e: pred(e["t"])), lambda k, e: convert(e["t"], e["v"]))

    def decimal(t: Column) -> Column:
        return t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")

    def nested(t: Column) -> Column:
        return t.startswith("OBJECT") | t.startswith("ARRAY")

    return {
        "fields_double": pick(decimal, lambda t, x: F.try_variant_get(x, "$", "double")),
        "fields_long": pick(lambda t: t.isin(*INTEGER_TYPES), lambda t, x: F.try_variant_get(x, "$", "bigint")),
        "fields_string": pick(lambda t: (t == "STRING") | nested(t),
                              lambda t, x: F.when(t == "STRING", F.try_variant_get(x, "$", "string"))
                              .otherwise(F.to_json(x))),
        "fields_bool": pick(lambda t: t == "BOOLEAN", lambda t, x: F.try_variant_get(x, "$", "boolean")),
    }
