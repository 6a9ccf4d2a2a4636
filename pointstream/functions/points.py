"""Column expressions for points: namespaces, series keys, time and thresholds.

Times stay exact as epoch nanoseconds (``time_ns``); Spark timestamps hold
microseconds, so a timestamp is derived from ``time_ns`` whenever one is shown.
Bucket arithmetic is done on the integer, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RP = "autogen"

NS_PER_SECOND = 1_000_000_000
NS_PER_MINUTE = 60 * NS_PER_SECOND
NS_PER_HOUR = 3600 * NS_PER_SECOND
NS_PER_DAY = 24 * NS_PER_HOUR

_UNITS = {
    "ns": 1, "nanosecond": 1, "nanoseconds": 1,
    "us": 1_000, "microsecond": 1_000, "microseconds": 1_000,
    "ms": 1_000_000, "millisecond": 1_000_000, "milliseconds": 1_000_000,
    "s": NS_PER_SECOND, "second": NS_PER_SECOND, "seconds": NS_PER_SECOND,
    "m": NS_PER_MINUTE, "minute": NS_PER_MINUTE, "minutes": NS_PER_MINUTE,
    "h": NS_PER_HOUR, "hour": NS_PER_HOUR, "hours": NS_PER_HOUR,
    "d": NS_PER_DAY, "day": NS_PER_DAY, "days": NS_PER_DAY,
}


def duration_ns(duration: str | int) -> int:
    """Nanoseconds in a duration such as ``"10 seconds"``, ``"1h"`` or an int of ns."""
    if isinstance(duration, int):
        return duration
    text = duration.strip().lower()
    number = text.rstrip("abcdefghijklmnopqrstuvwxyz ")
    unit = text[len(number):].strip()
    return int(float(number) * _UNITS[unit])


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(c: str | Column, n: int) -> Column:
    """Exact integer division of a BIGINT column, rounding toward zero."""
    return F.call_function("div", col(c), F.lit(n))


def effective_rp(rp: str | Column = "rp", default: str = DEFAULT_RP) -> Column:
    """Retention policy with null or empty read as the default policy."""
    return F.coalesce(F.nullif(col(rp), F.lit("")), F.lit(default))


def rp_is(rp_value: str, rp: str | Column = "rp", default: str = DEFAULT_RP) -> Column:
    """Predicate on the effective retention policy, shaped to reach the Parquet scan."""
    c = col(rp)
    if rp_value == default:
        return c.isNull() | (c == "") | (c == rp_value)
    return c == rp_value


def in_namespace(db: str, rp: str | None = DEFAULT_RP, measurement: str | None = None) -> Column:
    """Predicate selecting points of ``db``.``rp`` (and one measurement if given)."""
    pred = F.col("db") == db
    if rp is not None:
        pred = pred & rp_is(rp)
    if measurement is not None:
        pred = pred & (F.col("measurement") == measurement)
    return pred


def floor_to(c: str | Column, width_ns: int, offset_ns: int = 0) -> Column:
    """Start of the epoch-aligned bucket of ``width_ns`` holding ``c`` (ns), exact for negatives."""
    x = col(c) - F.lit(offset_ns)
    return x - F.pmod(x, F.lit(width_ns)) + F.lit(offset_ns)


def ns_to_timestamp(c: str | Column) -> Column:
    """Epoch nanoseconds to a TIMESTAMP, truncated to microseconds."""
    return F.timestamp_micros(idiv(floor_to(c, 1000), 1000))


def ns_to_date(c: str | Column) -> Column:
    """UTC calendar date of epoch nanoseconds."""
    day = idiv(floor_to(c, NS_PER_DAY), NS_PER_DAY).cast("int")
    return F.date_from_unix_date(day)


def timestamp_to_ns(c: str | Column) -> Column:
    """TIMESTAMP to epoch nanoseconds."""
    return F.unix_micros(col(c)) * F.lit(1000)


def band_outlier(field: str | Column = "temperature", low: float = 20.0, high: float = 25.0,
                 missing: str = "zero") -> Column:
    """True when a reading lies outside ``[low, high]``; NaN never does.

    An absent field reads as 0.0 (``missing="zero"``), so a null passes exactly
    when 0.0 lies outside the band. ``missing="drop"`` never passes a null. The
    shape ``(v IS NULL OR v < low OR v > high) AND NOT isnan(v)`` is kept on
    purpose: Spark pushes it into the Parquet scan.
    """
    v = col(field)
    outside = (v < low) | (v > high)
    if missing == "zero" and (0.0 < low or 0.0 > high):
        outside = v.isNull() | outside
    elif missing not in ("zero", "drop"):
        raise ValueError(f"missing must be 'zero' or 'drop', not {missing!r}")
    return outside & ~F.isnan(v)


def above(field: str | Column, threshold: float, missing: str = "zero") -> Column:
    """True when a reading is strictly greater than ``threshold``; NaN never is."""
    v = col(field)
    pred = v > threshold
    if missing == "zero" and 0.0 > threshold:
        pred = v.isNull() | pred
    return pred & ~F.isnan(v)


def value_present(c: str | Column) -> Column:
    """Neither null nor NaN."""
    v = col(c)
    return v.isNotNull() & ~F.isnan(v)
