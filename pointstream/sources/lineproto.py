"""Line-protocol text to points, as a bulk job with native string functions.

Grammar: ``measurement[,tag=value...] field=value[,field=value...][ time]``.
In the measurement, tag keys, tag values and field keys a backslash escapes a
comma, a space or ``=``. A field value is a double-quoted string (backslash
escapes a quote or a backslash), a boolean (t, T, true, True, TRUE, f, F,
false, False, FALSE), an integer with suffix ``i`` or a decimal number. The
optional time is integer epoch nanoseconds. A repeated key keeps its last
value. Lines that are empty, blank or start with ``#`` are skipped; any other
line that does not follow the grammar is rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions.json import compute_once
from pointstream.functions.points import effective_rp, timestamp_to_ns

# Token patterns (Java regex): a name or tag value is a run of characters other
# than separators, where a backslash escapes a comma, space or equals sign and else stands for itself. Runs are
# possessive so the matcher's depth grows with escapes, not with line length.
_NAME = r"(?:[^,= \\]++|\\[,= ]|\\)++"
_MEASUREMENT = r"(?:[^, \\]++|\\[,= ]|\\)++"
_VALUE = r'(?:"(?:[^"\\]++|\\.)*+"|[^," ]++)'
_TAG = f",{_NAME}={_NAME}"
_FIELD = f"{_NAME}={_VALUE}"
LINE_PATTERN = f"^({_MEASUREMENT})((?:{_TAG})*) ({_FIELD}(?:,{_FIELD})*)(?: (-?[0-9]+))?\\z"
TAG_PATTERN = f",({_NAME})=({_NAME})"
FIELD_PATTERN = f"({_NAME})=({_VALUE})"

# Boolean spellings accepted as field values.
TRUE_WORDS = ["t", "T", "true", "True", "TRUE"]
FALSE_WORDS = ["f", "F", "false", "False", "FALSE"]
INTEGER_PATTERN = r"^[+-]?[0-9]+i\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_skipped(line: Column) -> Column:
    """Empty, all white space, or a comment."""
    return line.isNull() | ~line.rlike(r"\S") | line.startswith("#")


def _unescape_name(c: Column) -> Column:
    return F.regexp_replace(c, r"\\([, =])", "$1")


def _last_wins(entries: Column) -> Column:
    """Drop every (k, v) entry whose key appears again later in the array."""
    return F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["k"] == e["k"]))


def _value_kind(v: Column) -> Column:
    return (F.when(v.startswith('"'), F.lit("string"))
            .when(v.isin(*TRUE_WORDS, *FALSE_WORDS), F.lit("bool"))
            .when(v.rlike(INTEGER_PATTERN), F.lit("long"))
            .when(v.rlike(DECIMAL_PATTERN), F.lit("double")))


def parse_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_id",
                received_col: str = "received_at") -> DataFrame:
    """Parse line-protocol rows; adds point columns and ``reason`` (null when valid).

    Skipped lines (blank or comments) are removed. Output columns: the id,
    db, rp (null or empty read as autogen), measurement, time_ns, tags and the
    four typed field maps, the original line and reason.
    """
    line = F.col(line_col)
    kept = lines.where(~is_skipped(line))
    # The structural match and its groups are computed once per row.
    parsed = compute_once(
        kept,
        _ok=line.rlike(LINE_PATTERN),
        measurement=_unescape_name(F.regexp_extract(line, LINE_PATTERN, 1)),
        _tag_text=F.regexp_extract(line, LINE_PATTERN, 2),
        _field_text=F.regexp_extract(line, LINE_PATTERN, 3),
        _time=F.regexp_extract(line, LINE_PATTERN, 4),
    )
    parsed = compute_once(
        parsed,
        _raw_tags=F.arrays_zip(F.regexp_extract_all(F.col("_tag_text"), F.lit(TAG_PATTERN), 1).alias("k"),
                           F.regexp_extract_all(F.col("_tag_text"), F.lit(TAG_PATTERN), 2).alias("v")),
        _raw_fields=F.arrays_zip(F.regexp_extract_all(F.col("_field_text"), F.lit(FIELD_PATTERN), 1).alias("k"),
                             F.regexp_extract_all(F.col("_field_text"), F.lit(FIELD_PATTERN), 2).alias("v")),
    )
    fields = _last_wins(F.transform(F.col("_raw_fields"), lambda e: F.struct(
        _unescape_name(e["k"]).alias("k"), e["v"].alias("v"), _value_kind(e["v"]).alias("kind"))))
    tags = _last_wins(F.transform(F.col("_raw_tags"), lambda e: F.struct(
        _unescape_name(e["k"]).alias("k"), _unescape_name(e["v"]).alias("v"))))
    parsed = compute_once(parsed, _fields=fields, _tags=tags)

    def typed(kind: str, convert) -> Column:
        chosen = F.filter(F.col("_fields"), lambda e: e["kind"] == kind)
        return F.map_from_entries(F.transform(chosen, lambda e: F.struct(e["k"], convert(e["v"]))))

    def as_long(v: Column) -> Column:
        return F.regexp_replace(v, "i$", "").try_cast("long")

    def as_string(v: Column) -> Column:
        return F.regexp_replace(_strip_quotes(v), r'\\(["\\])', "$1")

    bad_long = F.exists(F.col("_fields"), lambda e: (e["kind"] == "long") & as_long(e["v"]).isNull())
    time_ns = (F.when(F.col("_time") == "", timestamp_to_ns(received_col))
               .otherwise(F.col("_time").try_cast("long")))
    reason = (F.when(~F.col("_ok"), _syntax_reason(line))
              .when(F.exists(F.col("_fields"), lambda e: e["kind"].isNull()), F.lit("unparsable field value"))
              .when(bad_long, F.lit("integer out of range"))
              .when(time_ns.isNull(), F.lit("bad time")))
    return parsed.select(
        id_col, "db", effective_rp("rp").alias("rp"), "measurement", time_ns.alias("time_ns"),
        F.map_from_entries(F.transform(F.col("_tags"), lambda e: F.struct(e["k"], e["v"]))).alias("tags"),
        typed("double", lambda v: v.try_cast("double")).alias("fields_double"),
        typed("long", as_long).alias("fields_long"),
        typed("string", as_string).alias("fields_string"),
        typed("bool", lambda v: v.isin(*TRUE_WORDS)).alias("fields_bool"),
        line.alias("line"), reason.alias("reason"),
    )


def _strip_quotes(v: Column) -> Column:
    return F.substring(v, F.lit(2), F.length(v) - 2)


def _syntax_reason(line: Column) -> Column:
    quotes = F.length(F.regexp_replace(F.regexp_replace(line, r"\\.", ""), r'[^"]', ""))
    return (F.when(line.startswith(",") | line.startswith(" "), F.lit("empty measurement"))
            .when(F.pmod(quotes, F.lit(2)) == 1, F.lit("unclosed quote"))
            .when(~line.contains(" "), F.lit("no fields"))
            .otherwise(F.lit("syntax error")))
