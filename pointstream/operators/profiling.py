"""Processing-time stamps around a step of a task.

Spark has no per-row wall clock (``current_timestamp`` is one value per
query), so the stamps are taken in an Arrow-batched Python pass: the entry
stamp when a batch reaches the step, the exit stamp when it leaves. Rows of one
Arrow batch share their stamps.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

ENTRY = "udf_entry_ms"
EXIT = "udf_exit_ms"


def _now_ms() -> int:
    return time.time_ns() // 1_000_000


def _with_long(schema: StructType, name: str) -> StructType:
    return StructType([f for f in schema.fields if f.name != name] + [StructField(name, LongType(), True)])


def mark_time(df: DataFrame, name: str) -> DataFrame:
    """Add a wall-clock column ``name`` (epoch ms), taken as each Arrow batch passes."""
    schema = _with_long(df.schema, name)

    def stamp(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            now = _now_ms()
            if name in batch.schema.names:
                batch = batch.drop_columns([name])
            yield batch.append_column(name, pa.array([now] * batch.num_rows, pa.int64()))

    return df.mapInArrow(stamp, schema)


def stamp_processing_time(points: DataFrame,
                          step: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Pass every point, adding ``udf_entry_ms`` before ``step`` and ``udf_exit_ms`` after it.

    With no step the stamps wrap nothing, as a pure profiling probe does.
    """
    entered = mark_time(points, ENTRY)
    worked = step(entered) if step is not None else entered
    return mark_time(worked, EXIT)
