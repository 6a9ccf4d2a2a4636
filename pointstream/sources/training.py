"""The labelled training table for the machine-log classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Model features in the order the classifier expects them (training-table column names).
FEATURES = [
    "name1", "name2", "name3", "name4", "name5", "ilsts1", "name6", "name7", "name8", "name9", "name10",
    "name11", "name12", "name13", "name14", "name15", "name16", "name17", "name18", "name19", "name20",
    "name21", "name22", "name23", "name24", "name25", "name26", "name27", "name28", "name29", "name30",
    "name31", "name32", "name33", "name34", "name35", "name36", "name37", "name38",
]


def training_rows(table: DataFrame, id_col: str = "row_id", label_col: str = "label") -> DataFrame:
    """Rows with ``features`` (array of the 39 values in order), ``label`` and a ``reason``.

    A row is valid (reason null) when all features are non-null (NaN counts as
    a value) and the label is 0 or 1.
    """
    missing = F.exists(F.array(*[F.col(f).isNull() for f in FEATURES]), lambda x: x)
    reason = (F.when(F.col(label_col).isNull() | ~F.col(label_col).isin(0, 1), F.lit("bad_label"))
              .when(missing, F.lit("null_feature")))
    return table.select(F.col(id_col).alias("row_id"),
                        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"),
                        F.col(label_col).cast("int").alias("label"), reason.alias("reason"))


def read_training_table(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows: row_id, features, label; rejects: row_id, reason)."""
    rows = training_rows(table)
    return (rows.where(F.col("reason").isNull()).drop("reason"),
            rows.where(F.col("reason").isNotNull()).select("row_id", "reason"))


def read_training_csv(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a headed training CSV: the feature columns, then ``label`` last.

    Header names may carry a prefix such as ``Message.Log.``; dots are not
    allowed in column names downstream, so columns are renamed to the last
    dotted part, lower-cased (``Message.Log.Name1`` becomes ``name1``). Values
    are read as doubles with a declared schema, never inferred. Returns
    (valid rows, rejects) as ``read_training_table`` does; ``row_id`` is a
    unique id that grows in read order.
    """
    header = spark.read.option("header", True).csv(path).columns
    names = [h.split(".")[-1].lower() for h in header]
    schema = ", ".join(f"`{n}` DOUBLE" if n != "label" else "`label` INT" for n in names)
    table = spark.read.option("header", True).option("enforceSchema", True).schema(schema).csv(path)
    table = table.withColumn("row_id", F.monotonically_increasing_id())
    return read_training_table(table)
