"""Stored tables, read as a batch or as a stream.

A table is a Parquet file or folder named ``<root>/<name>.parquet``. A stream
over it reads with the batch table's schema declared up front, so the stream
plan is fixed before any file arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


#: A micro-batch takes about this many bytes of files (at least one file), unless a number of files is given.
BYTES_PER_BATCH = 1 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def _bounded(reader: DataStreamReader, files: int | None) -> DataStreamReader:
    """The first micro-batch would otherwise take in everything that has piled up."""
    return reader.option("maxFilesPerTrigger", files) if files else reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a streaming DataFrame with a declared schema.

    A table stored as a folder is streamed file by file; one stored as a
    single file is streamed from its parent folder through a file-name filter.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = _bounded(spark.readStream.schema(schema), max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent or "/")


def stream_folder(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of recorded Parquet files as a stream, oldest files first."""
    return _bounded(spark.readStream.schema(schema).option("latestFirst", "false"), max_files_per_trigger).parquet(path)
