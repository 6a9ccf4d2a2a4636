"""Order-dependent operators on series: trailing frames, previous rows, gaps, lateness.

A window partitioned by series alone would put a hot series (possibly a third
of all rows) into one task. Instead each series is cut into time buckets and
every (series, bucket) partition also receives its ``depth`` preceding rows
from earlier buckets, marked as history. A trailing frame of up to ``depth``
rows, or a ``lag``, computed inside a bucket is then exact, and no partition
is larger than one bucket of one series plus a bounded history.

History rows come from the last ``depth`` rows of each non-empty bucket,
copied to the next ``depth`` non-empty buckets of the same series; the bucket
order per series is a window over the distinct (series, bucket) pairs, which is
bounded by the time range, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointstream.functions.points import duration_ns, floor_to, value_present

HISTORY = "_history"
BUCKET = "_bucket"
TARGET_BUCKET_ROWS = 1_000_000
#: Buckets start this wide, so that sparse series have few of them and little history to copy.
WIDEST_BUCKET = "32 days"


def bucket_width(rows: DataFrame, by: Sequence[str], time_col: str = "time_ns", base: str | int = "1 hour",
                 target_rows: int = TARGET_BUCKET_ROWS, passes: int = 6, count: Column | None = None) -> int:
    """Bucket width (ns) that keeps every (series, bucket) under ``target_rows`` rows.

    An aggregate finds the densest (series, bucket) cell and the width is
    divided accordingly, so a hot series gets proportionally finer buckets;
    bursty data is refined again, in at most ``passes`` passes. Rows sharing one
    time cannot be split by time and stay together. ``count`` tells how many rows
    a group of ``rows`` stands for, if these are counts already.
    """
    width = duration_ns(base)
    count = F.count(F.lit(1)) if count is None else count
    for _ in range(passes):
        cells = rows.groupBy(*by, floor_to(time_col, width).alias("_cell")).agg(count.alias("_n"))
        densest = cells.agg(F.max("_n")).first()[0] or 0
        if densest <= target_rows or width == 1:
            break
        width = max(1, width // -(-densest // target_rows))
    return width


def _same(keys: Sequence[str], prefix: str) -> Column:
    """Null-safe equality of each key with its prefixed copy on the other join side."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(prefix + k))
    return cond


def with_history(rows: DataFrame, by: Sequence[str], order: Sequence[str], depth: int,
                 bucket: str | int | None = None, time_col: str = "time_ns") -> DataFrame:
    """``rows`` plus up to ``depth`` preceding rows per (series, bucket), flagged in ``_history``.

    Adds ``_bucket`` (bucket start, ns). Window functions over
    ``partitionBy(*by, "_bucket").orderBy(*order)`` then see each row's
    ``depth`` predecessors in its series; keep ``~_history`` rows afterwards.
    With no ``bucket`` the width is chosen from the data (``bucket_width``).
    """
    width = duration_ns(bucket) if bucket is not None else bucket_width(rows, by, time_col, WIDEST_BUCKET)
    data = rows.withColumn(BUCKET, floor_to(time_col, width)).withColumn(HISTORY, F.lit(False))
    if depth <= 0:
        return data
    by = list(by)
    order_desc = [F.col(c).desc() for c in order]
    tail_rank = F.row_number().over(Window.partitionBy(*by, BUCKET).orderBy(*order_desc))
    tails = data.withColumn("_tail", tail_rank).where(F.col("_tail") <= depth).drop("_tail")

    buckets = data.select(*by, BUCKET).distinct()
    index = buckets.withColumn("_idx", F.row_number().over(Window.partitionBy(*by).orderBy(BUCKET)))
    keyed = index.select(*[F.col(c).alias(f"_k_{c}") for c in [*by, BUCKET]], "_idx")
    tails = tails.join(keyed, _same(by + [BUCKET], "_k_"), "inner").drop(*[f"_k_{c}" for c in by + [BUCKET]])
    ahead = tails.withColumn("_target", F.explode(F.sequence(F.col("_idx") + 1, F.col("_idx") + depth)))
    targets = index.select(*[F.col(c).alias(f"_t_{c}") for c in by], F.col(BUCKET).alias("_t_bucket"),
                           F.col("_idx").alias("_t_idx"))
    history = (ahead.join(targets, _same(by, "_t_") & (F.col("_target") == F.col("_t_idx")), "inner")
               .withColumn(BUCKET, F.col("_t_bucket")).withColumn(HISTORY, F.lit(True))
               .select(*data.columns))
    return data.unionByName(history)


def moving_average(points: DataFrame, field: str = "temperature", size: int = 10,
                   by: Sequence[str] = ("host", "topic"), order: Sequence[str] = ("time_ns", "seq"),
                   out: str = "m_average", bucket: str | int | None = None) -> DataFrame:
    """Mean of ``field`` over each row and up to ``size - 1`` rows before it in its series.

    Null and NaN values are skipped; the first rows average what exists.
    """
    framed = with_history(points, by, order, size - 1, bucket)
    w = Window.partitionBy(*by, BUCKET).orderBy(*order).rowsBetween(-(size - 1), 0)
    value = F.when(value_present(field), F.col(field))
    return (framed.withColumn(out, F.avg(value).over(w))
            .where(~F.col(HISTORY)).drop(HISTORY, BUCKET))


def with_previous(rows: DataFrame, columns: Sequence[str], by: Sequence[str], order: Sequence[str],
                  bucket: str | int | None = None, prefix: str = "previous_") -> DataFrame:
    """Add ``previous_<col>`` from the row just before each row in its series (null for the first)."""
    framed = with_history(rows, by, order, 1, bucket)
    w = Window.partitionBy(*by, BUCKET).orderBy(*order)
    for c in columns:
        framed = framed.withColumn(prefix + c, F.lag(c).over(w))
    return framed.where(~F.col(HISTORY)).drop(HISTORY, BUCKET)


def state_changes(alerts: DataFrame, level: str = "level", by: Sequence[str] = ("alert_id",),
                  order: Sequence[str] = ("time_ns", "alert_seq"), initial: str = "OK",
                  bucket: str | int | None = None) -> DataFrame:
    """All rows with ``previous_level`` (``initial`` before the first) and ``changed``."""
    prev = with_previous(alerts, [level], by, order, bucket)
    prev = prev.withColumn("previous_level", F.coalesce(F.col("previous_" + level), F.lit(initial)))
    if level != "level":
        prev = prev.drop("previous_" + level)
    return prev.withColumn("changed", F.col(level) != F.col("previous_level"))


def series_gaps(points: DataFrame, by: Sequence[str] = ("host", "topic"), gap_over: str | int = "1 hour",
                bucket: str | int | None = None) -> DataFrame:
    """Per series: points, first and last time, longest gap (s) and gaps above ``gap_over``.

    Gaps are differences of consecutive ``time_ns`` in time order (repeated
    times give zero).
    """
    limit = duration_ns(gap_over)
    prev = with_previous(points.select(*by, "time_ns"), ["time_ns"], by, ["time_ns"], bucket)
    gap = F.col("time_ns") - F.col("previous_time_ns")
    return prev.groupBy(*by).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("time_ns").alias("first_time_ns"),
        F.max("time_ns").alias("last_time_ns"),
        (F.max(gap) / F.lit(1e9)).alias("longest_gap_s"),
        F.count_if(gap > limit).alias("gaps_over"),
    )


def with_latest_reading(events: DataFrame, readings: DataFrame, by: str = "host",
                        columns: Sequence[str] = ("seq",), out: str = "reading") -> DataFrame:
    """Add ``out``: the last reading of the same ``by`` at or before each event's ``time_ns``.

    ``out`` is a struct of the reading's ``time_ns``, ``seq`` and ``columns``, null
    if there is none; among equal times the largest ``seq`` counts. Null keys match
    nothing. Each key is cut into time buckets, and what is known when a bucket
    begins comes from one row per bucket, so a hot key is spread over many tasks.
    """
    last = F.struct("time_ns", "seq", *[c for c in columns if c != "seq"])
    both = (events.select(by, "time_ns", F.struct(*events.columns).alias("_event"))
            .unionByName(readings.where(F.col(by).isNotNull()).select(by, "time_ns", last.alias("_reading")),
                         allowMissingColumns=True))
    both = both.withColumn(BUCKET, floor_to("time_ns", bucket_width(both, [by], base=WIDEST_BUCKET)))
    earlier = Window.partitionBy(by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = (both.groupBy(by, BUCKET).agg(F.max("_reading").alias("_last"))
              .select(by, BUCKET, F.max("_last").over(earlier).alias("_before")))
    so_far = Window.partitionBy(by, BUCKET).orderBy("time_ns").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("_within", F.max("_reading").over(so_far)).where(F.col("_event").isNotNull())
            .join(before, [by, BUCKET], "left")
            .select("_event.*", F.coalesce("_within", "_before").alias(out)))


def arrival_high_mark(points: DataFrame, seq_col: str = "seq", time_col: str = "time_ns",
                      rows_per_chunk: int = 2_000_000, max_chunks: int = 100_000) -> DataFrame:
    """Add ``high_mark``: the largest time among all rows that arrived earlier (smaller seq).

    Arrival order is global, so the table is cut into seq ranges (chunks).
    Each chunk's maximum time goes into a small table whose exclusive prefix
    maximum is taken in one window (at most ``max_chunks`` rows, hence safe to
    broadcast); inside a chunk a running maximum over seq finishes the job.
    """
    stats = points.agg(F.min(seq_col).alias("lo"), F.max(seq_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0:
        return points.withColumn("high_mark", F.lit(None).cast("long"))
    chunks = int(min(max_chunks, max(1, -(-stats["n"] // rows_per_chunk))))
    width = max(1, -(-(stats["hi"] - stats["lo"] + 1) // chunks))
    chunked = points.withColumn("_chunk", ((F.col(seq_col) - F.lit(stats["lo"])) / F.lit(width)).cast("long"))
    per_chunk = chunked.groupBy("_chunk").agg(F.max(time_col).alias("_chunk_max"))
    before = per_chunk.withColumn(
        "_prefix", F.max("_chunk_max").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_chunk", "_prefix")
    w = Window.partitionBy("_chunk").orderBy(seq_col).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.max(time_col).over(w))
    joined = local.join(F.broadcast(before), "_chunk", "left")
    return joined.withColumn("high_mark", F.greatest("_local", "_prefix")).drop("_chunk", "_local", "_prefix")
