"""Removal of lines that several documents repeat, such as menus, footers and notices.

Only hashes of lines are moved: they are range-partitioned and sorted by document
and position, so that each line's first occurrence in that order, which stays, and
the number of documents that hold the line come out of one pass. Every document
that loses lines gets a compressed bitmap of the lines it keeps. All work is done
by Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.functions.json import compute_once
from pointstream.llm.licenses import LOWER, UPPER
from pointstream.llm.tables import documents, saved

SHORTEST_LINE = 20
LEAST_DOCUMENTS = 3
WHITE_SPACE = " \t\n\x0b\f\r"
#: Counters of the sketch that finds frequent lines. A line it misses has at most about this part of all lines,
#: and it never names more lines than it has counters.
COUNTERS = 16_384


def lines_of(text: Column) -> Column:
    """The text's lines; null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space around it and with A-Z in lower case."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.length(key) == F.octet_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def line_hashes(docs: DataFrame, shortest: int = SHORTEST_LINE) -> DataFrame:
    """``line, doc_id, text_id, position`` of every line whose key has at least ``shortest`` characters."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(lines_of(F.col("text"))).alias("position", "_line"))
    keys = lines.select("doc_id", "text_id", "position", line_key(F.col("_line")).alias("_key"))
    return keys.where(F.length("_key") >= shortest).select(F.xxhash64("_key").alias("line"), "doc_id", "text_id", "position")


def keep_bitmaps(docs: DataFrame, shortest: int = SHORTEST_LINE, least_documents: int = LEAST_DOCUMENTS,
                 counters: int = COUNTERS) -> DataFrame:
    """``doc_id, text_id, keep`` for every document that loses lines.

    A line found in ``least_documents`` documents or more stays in the one with
    the largest ``doc_id`` only, there at all its places. ``keep`` is a run-length
    coded bitmap: runs of kept lines, each with its ``first`` line and number of
    ``lines`` (null in the last run: all that follow). ``text_id`` is the text's hash.

    Rows with the same ``doc_id`` count as one document, and so do all rows
    without one, which comes before all others. Lines are compared by 64-bit hashes.
    """
    lines = saved(line_hashes(docs, shortest), "line_hashes")
    sketch = lines.agg(F.expr(f"approx_top_k(line, {counters}, {counters})").alias("_top"))
    # At most ``counters`` lines. They may fill many partitions, so they are counted before they are moved.
    frequent = F.broadcast(saved(sketch.select(F.explode("_top.item").alias("line")), "frequent_lines"))
    held = lines.join(frequent, "line")
    holders = (held.groupBy("line")
               .agg((F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))).alias("_documents"), F.max("doc_id").alias("_last"))
               .where(F.col("_documents") >= least_documents))
    from_frequent = held.join(F.broadcast(holders), "line").where(F.col("doc_id").isNull() | (F.col("doc_id") < F.col("_last")))

    ordered = (lines.join(frequent, "line", "left_anti").repartitionByRange("line")
               .sortWithinPartitions("line", F.col("doc_id").desc(), "position"))
    place = F.dense_rank().over(Window.partitionBy("line").orderBy(F.col("doc_id").desc()))
    from_others = (ordered.withColumn("_place", place).withColumn("_documents", F.max("_place").over(Window.partitionBy("line")))
                   .where((F.col("_place") > 1) & (F.col("_documents") >= least_documents)))

    columns = ["doc_id", "text_id", "position"]
    gone = (from_others.select(*columns).unionByName(from_frequent.select(*columns))
            .groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_set("position")).alias("_gone")))
    starts = F.concat(F.array(F.lit(0)), F.transform("_gone", lambda position: position + 1))
    runs = F.transform(starts, lambda first, n: F.struct(first.alias("first"), (F.get("_gone", n) - first).alias("lines")))
    return gone.select("doc_id", "text_id", F.filter(runs, lambda run: run["lines"].isNull() | (run["lines"] > 0)).alias("keep"))


def without_repeated_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with ``kept_text``, the lines that ``bitmaps`` keep, and the numbers of lines ``n_lines`` and ``n_dropped``.

    Every row stays, with its own columns and text; a null text has an empty ``kept_text``.
    """
    rows = docs.select(F.struct("*").alias("_row"))
    bitmaps = bitmaps.select(F.struct("*").alias("_bitmap"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_bitmap.doc_id")) & (F.xxhash64("_row.text") == F.col("_bitmap.text_id"))
    found = compute_once(rows.join(bitmaps, same, "left"), _lines=lines_of(F.col("_row.text")))
    count = F.size("_lines")
    runs = F.transform("_bitmap.keep", lambda run: F.slice("_lines", run["first"] + 1, F.coalesce(run["lines"], count)))
    found = compute_once(found, _kept=F.coalesce(F.flatten(runs), F.col("_lines")))
    return found.select("_row.*", F.array_join("_kept", "\n").alias("kept_text"), count.cast("long").alias("n_lines"),
                        (count - F.size("_kept")).cast("long").alias("n_dropped"))


def kept_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text that stays."""
    docs = documents(spark, root).select("doc_id", "text")
    kept = without_repeated_lines(docs, saved(keep_bitmaps(docs), "keep_bitmaps"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
