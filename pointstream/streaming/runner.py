"""Run a streaming write until all available input is processed.

Jobs use ``trigger(availableNow=True)``: the stream reads everything present
when it starts, in bounded micro-batches when the source limits them, then
stops by itself. The checkpoint makes a rerun resume where the last one ended.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_stream(writer: DataStreamWriter, max_batches: int | None = None,
               timeout_s: float | None = None, live: bool = False, quiet_s: float = 0) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait for it.

    ``max_batches`` stops the query once that many micro-batches have
    completed, leaving the rest of the input for a restart from the same
    checkpoint (a planned stop). Failures are raised.

    ``live=True`` is for queries with processing-time timeouts, which always
    ask for another micro-batch and so never finish on their own: they run on
    a one-second processing-time trigger until all available input is
    processed and ``quiet_s`` more seconds have passed, and are then stopped.
    """
    if live:
        query = writer.trigger(processingTime="1 second").start()
        deadline = None if timeout_s is None else time.time() + timeout_s
        fed = None  # the latest micro-batch with input
        while query.isActive and (deadline is None or time.time() < deadline):
            progress = query.recentProgress
            fed = next((p for p in reversed(progress) if p["numInputRows"] > 0), fed)
            idle = bool(progress) and progress[-1]["numInputRows"] == 0
            if idle and (_started(progress[-1]) - _ended(fed) >= quiet_s if fed else not query.status["isDataAvailable"]):
                break
            time.sleep(0.2)
        query.stop()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
        return query
    query = writer.trigger(availableNow=True).start()
    if max_batches is None:
        query.awaitTermination(timeout_s)
    else:
        while query.isActive:
            done = sum(1 for p in query.recentProgress if p.get("numInputRows", 0) >= 0)
            if done >= max_batches:
                query.stop()
                break
            time.sleep(0.05)
        query.awaitTermination(timeout_s)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def _started(progress) -> float:
    return datetime.fromisoformat(progress["timestamp"]).timestamp()


def _ended(progress) -> float:
    return _started(progress) + progress["durationMs"]["triggerExecution"] / 1000


def write_batches(stream, outputs, checkpoint: str, max_batches: int | None = None,
                  unique: dict[str, list[str]] | None = None) -> dict:
    """Fan one stream out to several tables, reading the source once per micro-batch.

    ``outputs`` maps a name to ``(make, path, partition_by)`` or
    ``(make, path, partition_by, format)``: ``make`` turns the micro-batch
    into that table's rows (a text output has one column, ``value``). Each write replaces only the
    partitions of its own ``batch_id`` (dynamic partition overwrite), so a
    micro-batch retried after a failure is stored exactly once. ``unique`` maps
    an output to the columns that identify its rows: copies of a stored row are
    left out however late they come. Returns the schema of each output, for
    reading back outputs that received no rows.
    """
    from pyspark.sql import functions as F

    from pointstream.sinks.store import not_stored

    def handle(batch, batch_id):
        batch.persist()
        try:
            for name, (make, path, partition_by, *fmt) in outputs.items():
                rows = make(batch)
                if unique and name in unique:
                    rows = not_stored(rows, path, unique[name], batch_id)
                (rows.withColumn("batch_id", F.lit(batch_id))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*partition_by, "batch_id").format(fmt[0] if fmt else "parquet").save(path))
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    run_stream(writer, max_batches=max_batches)
    return output_schemas(stream, outputs)


def write_counted(spark, write, journal: str, batch_id: int, attempts: int = 3) -> int:
    """Call ``write``, repeating it if it fails, and return how many attempts at this micro-batch have failed so far.

    Every attempt is noted in the table ``journal`` when it starts and when it
    succeeds, so attempts that ended with the whole job are counted too, and a
    micro-batch that is repeated after it was stored counts no failure. After
    ``attempts`` failures in a row the last error is raised.
    """
    from pyspark.sql import functions as F

    def note(event: str) -> None:
        (spark.range(1).select(F.lit(event).alias("event"), F.lit(batch_id).cast("long").alias("batch_id"))
         .coalesce(1).write.mode("append").partitionBy("batch_id").parquet(journal))

    for left in reversed(range(attempts)):
        note("started")
        try:
            write()
            break
        except Exception:
            if not left:
                raise
    note("stored")
    events = spark.read.schema("event string, batch_id long").parquet(journal).where(F.col("batch_id") == batch_id)
    return events.agg(F.count_if(F.col("event") == "started") - F.count_if(F.col("event") == "stored")).first()[0]


def output_schemas(stream, outputs) -> dict:
    """Schema of each fan-out output (with ``batch_id``), from its function applied to no rows."""
    from pyspark.sql import functions as F

    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.schema)
    return {name: make(empty).withColumn("batch_id", F.lit(0).cast("long")).schema
            for name, (make, *_) in outputs.items()}
