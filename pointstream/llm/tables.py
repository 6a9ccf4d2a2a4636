"""Reading corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.sources.tables import read_table
from pointstream.workspace import new_run


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    path = new_run(df.sparkSession, "llm").folder(name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``saved`` whose tables are removed at the end.

    What is made from them must be stored by then.
    """
    run = new_run(spark, "llm")

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = run.folder(name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run.base)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def fold(column: str, folds: int):
    """The fold of a row: crc32 of the column as text, modulo ``folds`` (null counts as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % folds


def class_sample(df: DataFrame, label: str, rows: int, seed: int = 0) -> DataFrame:
    """About ``rows`` random rows of ``df`` (all, if it has no more), shared equally by the values of ``label``.

    Small classes are taken whole, and larger ones share what these leave over;
    rows without a label are left out.
    Adds ``weight``: how many rows of its class a row stands for.
    """
    name = F.col(label).cast("string")
    sizes = sorted((size, value) for value, size in df.groupBy(name).count().collect() if value is not None)
    weights, left = {"": 1.0}, rows
    for n, (size, value) in enumerate(sizes):
        share = min(size, left / (len(sizes) - n))
        weights[value] = size / share
        left -= share
    weight = F.create_map(*[F.lit(part) for item in weights.items() for part in item])
    return df.withColumn("weight", F.element_at(weight, name)).where(F.rand(seed) * F.col("weight") < 1)


def fitted(sample: DataFrame, fit: Callable[[pd.DataFrame], tuple | None]) -> tuple | None:
    """What ``fit`` learns from all rows of a bounded sample (None without rows).

    It runs in one task, so the driver never holds the rows. The sample should be
    a stored table: one task would otherwise also read all that it is drawn from.
    """

    def run(batches):
        rows = [batch for batch in batches if len(batch)]
        if rows:
            yield pd.DataFrame({"learned": [pickle.dumps(fit(pd.concat(rows, ignore_index=True)))]})

    learned = sample.coalesce(1).mapInPandas(run, "learned binary").first()
    return pickle.loads(learned[0]) if learned else None


def word_count(text: str) -> Column:
    """How many words, separated by ASCII white space, a text has (null: 0)."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.filter(parts, lambda part: part != "")).cast("long")
