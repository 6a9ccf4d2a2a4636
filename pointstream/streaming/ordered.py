"""Results that depend on a point's place in its series, right however late points arrive.

A late point changes the results of the points after it. Here the stream's state is
a table of all its points, and a second one that counts them by series and hour.
Every micro-batch finds the hours around its own points in the counts, loads only
these, works out the results that its points change, and stores them as new
versions. Both tables and the versions are written per micro-batch, so a repeated
micro-batch replaces what it wrote before, and a restart goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointstream.functions.points import duration_ns, floor_to, ns_to_date
from pointstream.operators.series import BUCKET, HISTORY, WIDEST_BUCKET, bucket_width, with_history
from pointstream.sinks.store import not_stored
from pointstream.sinks.upsert import path_exists
from pointstream.streaming.runner import run_stream

MARKS = "newest_ns long, watermark_ns long, batch_id long"


@dataclass(frozen=True)
class OrderedResults:
    """Results of each point of ``points`` from itself and up to ``depth`` points before it in its series.

    ``results`` names them: each is a function of a window with the series' points
    in order (``time_ns``, then ``seq``). With ``alert``, one of the results, only
    points where it is true are results; a point that a late one robs of its alert
    is withdrawn.

    With ``delay``, points are held until the watermark (the newest time of all
    earlier micro-batches, less the delay) reaches them. Points that arrive behind
    the watermark are released at once.

    ``by`` names the columns of a series. With ``unique``, points that repeat a
    ``seq`` and its time are taken in once, however late they come.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    depth: int
    results: dict[str, Callable[[WindowSpec], Column]]
    alert: str | None = None
    delay: str | None = None
    by: tuple[str, ...] = ("host", "topic")
    unique: bool = False
    cell: str = "1 hour"

    def run(self, points: DataFrame, checkpoint: str, max_batches: int | None = None) -> None:
        """Take in the stream ``points`` (``seq``, ``time_ns``, the columns ``by`` and fields) until all of it is read."""
        run_stream(points.writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint), max_batches=max_batches)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch and the results that it changes."""
        batch = self._keyed(batch)
        if self.unique:
            batch = not_stored(batch, f"{self.folder}/points", ["seq"], batch_id)
        self._replace(batch, "points", batch_id, "date")
        before, watermark = self._advance(batch_id) if self.delay else (None, None)
        if self.delay and watermark is None:
            return
        points = self._points(batch_id)
        entered = F.col("batch_id") == batch_id
        if self.delay:
            points = points.where((F.col("date") <= ns_to_date(F.lit(watermark))) & (F.col("time_ns") <= watermark))
            if before is None:
                entered = F.lit(True)
            else:
                entered = entered | ((F.col("date") >= ns_to_date(F.lit(before))) & (F.col("time_ns") > before))
        counts = points.where(entered).groupBy("series", "cell").agg(F.count("*").alias("points"))
        self._replace(counts, "cells", batch_id)
        changed = self._changed(points.withColumn("_entered", entered), batch_id)
        if self.alert:
            changed = changed.where(F.col(self.alert) | ~F.col("_entered"))
        self._replace(changed.drop("_entered").withColumn("watermark_ns", F.lit(watermark).cast("long")), "versions", batch_id)

    def current(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Every released point with its latest results; ``watermark_ns`` is the watermark that released them.

        With ``columns``, only these (and ``alert``) are kept beside ``seq``.
        """
        schema = self._result_schema()
        versions = self._stored("versions", schema)
        rest = [name for name in schema.names if name not in ("seq", "batch_id") and (columns is None or name in (*columns, self.alert))]
        latest = versions.groupBy("seq").agg(F.max_by(F.struct(*rest), "batch_id").alias("_latest")).select("seq", "_latest.*")
        return latest.where(self.alert) if self.alert else latest

    def with_held(self, columns: Sequence[str] | None = None) -> DataFrame:
        """:meth:`current`, and the points still held when the input has ended, without a watermark."""
        marks = self._stored("marks", MARKS).agg(F.max("watermark_ns"), F.max("batch_id")).first()
        if marks[1] is None:
            return self.current(columns)
        entered = F.lit(True) if marks[0] is None else F.col("time_ns") > marks[0]
        points = self._points(marks[1]).withColumn("_entered", entered)
        held = points.where("_entered").groupBy("series", "cell").agg(F.count("*").alias("points"), F.lit(marks[1] + 1).alias("batch_id"))
        rest = self._changed(points, marks[1] + 1, held).drop("_entered").withColumn("watermark_ns", F.lit(None).cast("long"))
        released = self.current(columns)
        return released.unionByName(rest.select(released.columns))

    def _keyed(self, batch: DataFrame) -> DataFrame:
        # As a struct, a series with null tags equals itself in joins.
        return (batch.withColumn("series", F.struct(*self.by)).drop(*self.by)
                .withColumns({"cell": floor_to("time_ns", duration_ns(self.cell)), "date": ns_to_date("time_ns")}))

    def _replace(self, rows: DataFrame, name: str, batch_id: int, *partition_by: str) -> None:
        """Store ``rows`` as all that this micro-batch has in table ``name``."""
        if partition_by:
            rows = rows.repartition(*partition_by)
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").parquet(f"{self.folder}/{name}"))

    def _stored(self, name: str, schema: StructType | str) -> DataFrame:
        """What all micro-batches have in table ``name``."""
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    @cached_property
    def _point_schema(self) -> StructType:
        return self._keyed(self.spark.createDataFrame([], self.schema)).withColumn("batch_id", F.lit(0).cast("long")).schema

    def _points(self, batch_id: int) -> DataFrame:
        return self._stored("points", self._point_schema).where(F.col("batch_id") <= batch_id)

    def _advance(self, batch_id: int) -> tuple[int | None, int | None]:
        """The watermarks of the micro-batch before this one and of this one (null while no time is known)."""
        marks = self._stored("marks", MARKS).where(F.col("batch_id") < batch_id)
        newest, before = marks.agg(F.max("newest_ns"), F.max("watermark_ns")).first()
        watermark = None if newest is None else max(newest - duration_ns(self.delay), before if before is not None else newest - duration_ns(self.delay))
        own = self._points(batch_id).where(F.col("batch_id") == batch_id).agg(F.max("time_ns").alias("newest_ns"))
        self._replace(own.withColumn("watermark_ns", F.lit(watermark).cast("long")), "marks", batch_id)
        return before, watermark

    def _changed(self, points: DataFrame, batch_id: int, held: DataFrame | None = None) -> DataFrame:
        """New results of the points that entered, and of up to ``depth`` points after each."""
        key = self._point_schema["series"].dataType.simpleString()
        cells = self._stored("cells", f"series {key}, cell long, points long, batch_id long").where(F.col("batch_id") <= batch_id)
        cells = cells if held is None else cells.unionByName(held)
        near = self._near_cells(cells, batch_id).withColumn("date", ns_to_date("cell"))
        # Only the partitions of these days are read, and no others are moved to the join.
        days = [day for day, in near.select("date").distinct().collect()]
        loaded = points.where(F.col("date").isin(days)).join(near, ["date", "series", "cell"], "left_semi").drop("batch_id", "cell", "date")
        # Most cells hold fewer than ``depth`` points: framed by cell, each point would be copied into several later ones.
        width = max(duration_ns(self.cell), bucket_width(near, ["series"], "cell", WIDEST_BUCKET, count=F.sum("points")))
        framed = with_history(loaded, ["series"], ["time_ns", "seq"], self.depth, width)
        window = Window.partitionBy("series", BUCKET).orderBy("time_ns", "seq")
        found = framed.withColumns({"_touched": F.max("_entered").over(window.rowsBetween(-self.depth, 0)),
                                    **{name: result(window) for name, result in self.results.items()}})
        found = found.where(F.col("_touched") & ~F.col(HISTORY)).drop("_touched", HISTORY, BUCKET)
        return found.select("seq", "time_ns", *[F.col("series")[name].alias(name) for name in self.by],
                            *[name for name in found.columns if name not in ("seq", "time_ns", "series")])

    def _near_cells(self, cells: DataFrame, batch_id: int) -> DataFrame:
        """The cells that points of this micro-batch entered, and those that hold the ``depth`` points before and after.

        A series has at most one cell an hour, however many points it has.
        """
        cells = cells.groupBy("series", "cell").agg(F.sum("points").alias("points"), F.max(F.col("batch_id") == batch_id).alias("entered"))
        by_time = Window.partitionBy("series").orderBy("cell")
        earlier, later = by_time.rowsBetween(Window.unboundedPreceding, -1), by_time.rowsBetween(1, Window.unboundedFollowing)
        cells = cells.withColumn("end", F.sum("points").over(by_time)).withColumn("start", F.col("end") - F.col("points"))
        since = F.col("start") - F.max(F.when(F.col("entered"), F.col("end"))).over(earlier)
        until = F.min(F.when(F.col("entered"), F.col("start"))).over(later) - F.col("end")
        return (cells.withColumns({"_since": since, "_until": until})
                .where(F.col("entered") | (F.col("_since") < self.depth) | (F.col("_until") < self.depth)).select("series", "cell", "points"))

    def _result_schema(self) -> StructType:
        empty = self._keyed(self.spark.createDataFrame([], self.schema)).drop("cell", "date")
        window = Window.partitionBy("series").orderBy("time_ns", "seq")
        found = empty.withColumns({name: result(window) for name, result in self.results.items()})
        rest = [name for name in found.columns if name not in ("seq", "time_ns", "series")]
        return (found.select("seq", "time_ns", *[F.col("series")[name].alias(name) for name in self.by], *rest)
                .withColumns({"watermark_ns": F.lit(None).cast("long"), "batch_id": F.lit(0).cast("long")}).schema)
