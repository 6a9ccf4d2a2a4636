"""Stored measurements and quarantine tables, on tables and on streams.

Layout of a stored measurement: ``<root>/<db>/<rp>/measurement=<name>/date=<day>``,
Parquet. A stream writes through Spark's file sink with a checkpoint, so a
restart resumes from the last committed micro-batch and a batch is committed
exactly once. Each streaming job owns its root: the file sink keeps one commit
log per folder.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointstream.functions.points import ns_to_date
from pointstream.streaming.runner import run_stream


def measurement_root(root: str, db: str, rp: str) -> str:
    return f"{root.rstrip('/')}/{db}/{rp}"


def with_date(points: DataFrame, time_col: str = "time_ns") -> DataFrame:
    """Add the UTC ``date`` partition column from epoch nanoseconds."""
    return points.withColumn("date", ns_to_date(time_col))


def write_measurement(points: DataFrame, root: str, db: str, rp: str,
                      measurement: str | None = None, checkpoint: str | None = None,
                      max_batches: int | None = None) -> str:
    """Store points under ``db``/``rp``, partitioned by measurement and date.

    With ``measurement`` the points are renamed first; otherwise their own
    ``measurement`` column decides the partition, so one pass can fill several
    measurements. Streams need a checkpoint and run until caught up.
    """
    if measurement is not None:
        points = points.withColumn("measurement", F.lit(measurement))
    out = with_date(points)
    path = measurement_root(root, db, rp)
    if out.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint folder")
        run_stream(out.writeStream.format("parquet").partitionBy("measurement", "date")
                   .option("path", path).option("checkpointLocation", checkpoint),
                   max_batches=max_batches)
    else:
        (out.write.mode("append").partitionBy("measurement", "date").parquet(path))
    return path


def read_stored(spark: SparkSession, root: str, db: str, rp: str,
                measurement: str | None = None, schema=None) -> DataFrame:
    """Read stored points back; a measurement filter prunes partitions.

    ``schema`` (the written rows' schema) is used when nothing was stored.
    """
    path = measurement_root(root, db, rp)
    df = read_back(spark, path, schema) if schema is not None else spark.read.parquet(path)
    if measurement is not None:
        df = df.where(F.col("measurement") == measurement)
    return df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                checkpoint: str | None = None, fmt: str = "parquet",
                max_batches: int | None = None, live: bool = False, quiet_s: float = 0) -> str:
    """Append a table or a stream to ``path`` (a quarantine, a report, messages)."""
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint folder")
        w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
        if partition_by:
            w = w.partitionBy(*partition_by)
        run_stream(w, max_batches=max_batches, live=live, quiet_s=quiet_s)
    else:
        w = df.write.mode("append").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
    return path


def write_text_log(lines: DataFrame, path: str, line_col: str = "line",
                   checkpoint: str | None = None) -> str:
    """Append one text line per row to a log folder (table or stream)."""
    return write_table(lines.select(F.col(line_col).alias("value")), path,
                       checkpoint=checkpoint, fmt="text")


ROWS_PER_FILE = 1_000_000


def record(rows: DataFrame, path: str, files: int, order_col: str = "seq") -> str:
    """Record rows as ``files`` Parquet files in arrival order (by ``order_col``), for replay as a stream.

    Range partitioning by ``order_col`` makes file i hold earlier arrivals than
    file i + 1; a file stream reads them oldest first. Large tables get more
    files, of at most about ``ROWS_PER_FILE`` rows.
    """
    files = max(files, rows.count() // ROWS_PER_FILE)
    (rows.repartitionByRange(files, order_col).sortWithinPartitions(order_col)
     .write.mode("errorifexists").parquet(path))
    _stamp_in_name_order(rows.sparkSession, path)
    return path


def _stamp_in_name_order(spark: SparkSession, path: str) -> None:
    """Give the part files increasing modification times in name (= range) order.

    A file stream takes files oldest first; parallel writers finish in any
    order, so without this a replay would not follow arrival order.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")),
                   key=lambda p: p.getName())
    base = int(time.time() * 1000) - 1000 * (len(parts) + 1)
    for i, part in enumerate(parts):
        fs.setTimes(part, base + 1000 * i, -1)


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored output; an output that received no rows reads as empty with ``schema``."""
    from pointstream.sinks.upsert import path_exists

    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    try:
        found = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # anything but a folder without rows
            raise
        return empty
    # Partition values are text in paths; their declared types keep e.g. a measurement "007" as it is.
    declared = {field.name: field for field in empty.schema}
    return spark.read.schema(StructType([declared.get(field.name, field) for field in found])).parquet(path)


def not_stored(rows: DataFrame, path: str, identity: list[str], batch_id: int) -> DataFrame:
    """``rows`` once each by ``identity``, without those that an earlier micro-batch wrote to ``path``.

    Copies share their ``date``, so a table partitioned by it is read only for the
    days of ``rows``.
    """
    rows = rows.dropDuplicates(identity)
    schema = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).schema
    stored = read_back(rows.sparkSession, path, schema).where(F.col("batch_id") < batch_id)
    if "date" in rows.columns:
        stored = stored.where(F.col("date").isin([day for day, in rows.select("date").distinct().collect()]))
    return rows.join(stored.select(*identity), identity, "left_anti").select(*rows.columns)


def read_measurement_range(spark: SparkSession, root: str, db: str, rp: str, measurement: str,
                           start_ns: int | None = None, end_ns: int | None = None,
                           ordered: bool = True) -> DataFrame:
    """A stored measurement between two times (end exclusive), as a table.

    Columns: ``time_ns`` first, then every other stored column in name order
    (tags and fields side by side). The date partitions outside the range are
    pruned before any file is opened; rows are sorted by (time_ns, seq) only
    when ``ordered``.
    """
    df = read_stored(spark, root, db, rp, measurement)
    if start_ns is not None:
        df = df.where((F.col("date") >= ns_to_date(F.lit(start_ns))) & (F.col("time_ns") >= start_ns))
    if end_ns is not None:
        df = df.where((F.col("date") <= ns_to_date(F.lit(end_ns))) & (F.col("time_ns") < end_ns))
    hidden = {"time_ns", "time", "date", "measurement", "db", "rp", "batch_id"}
    rest = sorted(c for c in df.columns if c not in hidden)
    out = df.select("time_ns", *rest)
    return out.orderBy("time_ns", *(["seq"] if "seq" in rest else [])) if ordered else out
