"""Running totals over a shuffled order, without sorting all rows in one place.

Rows are ordered by a hash of their contents. The hash's leading bits name a
bucket, so buckets are equal shares of the order however the keys are
distributed: a bucket's rows are summed on their own, and a small table holds
what comes before each bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def bucket_bits(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """How many leading bits make buckets of about ``rows_per_bucket`` rows."""
    return max(0, math.ceil(math.log2(max(1, rows / rows_per_bucket))))


def leading_bits(hashed: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def running_totals(rows: DataFrame, value: str, order: str, bits: int, within: str | None = None,
                   into: str = "running") -> DataFrame:
    """Adds ``into``: the sum of ``value`` over this and all earlier rows.

    ``order`` is a 64-bit hash column (rows with equal hashes follow each other
    by ``value``); with ``within``, a column without nulls, each of its values
    has its own total.
    """
    keys = [within] if within else []
    rows = rows.withColumn("_bucket", leading_bits(F.col(order), bits))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_sum"))
              .select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    # The logical order of unsigned leading bits and signed hashes agrees inside one bucket.
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order, value).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(before, [*keys, "_bucket"])
            .withColumn(into, F.col("_before") + F.sum(value).over(inside))
            .drop("_bucket", "_before"))
