"""Idempotent merge of point batches into a stored table keyed by identity.

For each key and field the stored value is the one from the latest delivery
(largest seq) whose value is not null. The table keeps, per field, the seq its
value came from, so batches can arrive in any order and merging a batch twice
changes nothing. Only the day partitions a batch touches are rewritten: the
merged rows of those days are staged, then swapped in with dynamic partition
overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.points import ns_to_date
from pointstream.operators.points_ops import latest_values


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def merge_into(spark: SparkSession, store: str, batch: DataFrame, keys: list[str], fields: list[str],
               run, time_col: str = "time_ns") -> None:
    """Merge ``batch`` (keys, fields, seq) into the table at ``store``."""
    rows = batch.select(*keys, *fields, "seq", *[F.when(F.col(f).isNotNull(), F.col("seq")).alias(f"{f}_seq")
                                                for f in fields])
    rows = rows.withColumn("day", ns_to_date(time_col))
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    if not days:
        return
    if path_exists(spark, store):
        existing = spark.read.parquet(store).where(F.col("day").isin(*days)).select(*rows.columns)
        rows = existing.unionByName(rows)
    merged = latest_values(rows, fields, keys).withColumn("day", ns_to_date(time_col))
    staged = run.folder(f"staging/{uuid.uuid4().hex}")
    merged.write.partitionBy("day").parquet(staged)
    (spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store))
