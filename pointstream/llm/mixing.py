"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for as many
passes as allowed. A document's virtual finish time is the source's words up to
and including it, divided by the source's target. Serving documents by finish
time keeps all sources in step with their targets, and the mix ends where the
total budget is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.llm.ordering import bucket_bits, running_totals
from pointstream.llm.tables import documents, saved, word_count

WEIGHTS = (5, 2, 1)
PASSES = 3
SEED = 10


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """Each source's share of all words: ``_source, source_size, target``.

    ``sizes`` has ``_source, source, source_size``. Sources take the weights in
    turn, in code point order with null last. No source gets more than
    ``passes`` times its size; what it leaves goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_full_at", "_source")
    every = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
               .withColumn("_most", F.col("source_size") * float(passes))
               .withColumn("_full_at", F.col("_most") / F.col("_weight"))  # words per weight at which the source is full
               .withColumn("_total", F.sum("source_size").over(every))
               .withColumn("_full", F.sum("_most").over(by_level) - F.col("_most"))
               .withColumn("_open", F.sum("_weight").over(every) - F.sum("_weight").over(by_level) + F.col("_weight"))
               # Words per weight if exactly the sources before this one are full. This grows while those can't
               # bear their share and falls afterwards, so the largest is the level at which all words are dealt.
               .withColumn("_level", (F.col("_total") - F.col("_full")) / F.col("_open")))
    return (sources.withColumn("_level", F.max("_level").over(every))
            .select("_source", "source_size", F.least("_most", F.col("_level") * F.col("_weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = PASSES,
                seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``copies`` says how often the mix takes the document and ``taken`` how many
    words that makes. The budget is the number of words of all documents. Texts
    without words have size 0; they are taken along with their neighbours in the
    queue and add nothing. Repeated rows are separate documents. Documents whose
    finish times are exactly equal are taken or left together.
    """
    rows = saved(docs.select("doc_id", "source", word_count("text").alias("size"))
                 .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
                 .withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id", "size")), "sizes")
    bits = bucket_bits(rows.count())
    sizes = rows.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    queued = saved(running_totals(rows, "size", "_hash", bits, within="_source", into="_words"), "queues")
    targets = source_targets(sizes, weights, passes)

    timed = saved(queued.join(targets, "_source")
                  .withColumn("_finish", F.transform(
                      F.sequence(F.lit(0), F.lit(passes - 1)),
                      lambda turn: F.when(F.col("target") > 0, (turn * F.col("source_size") + F.col("_words")) / F.col("target"))
                      .otherwise(turn.cast("double")))), "finish_times")
    last = _last_finish_time(timed, 64 << bits)
    return timed.select(
        "doc_id", "source", "size", "source_size", "target",
        F.size(F.filter("_finish", lambda t: t <= last)).alias("copies")).withColumn("taken", F.col("size") * F.col("copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it does, with their columns unchanged.

    Rows with the same id and text are taken equally often: their average, rounded.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    # The mix sees the text's hash as part of the id, so that rows with one id stay apart.
    mixed = mix_sources(docs.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text_id"))), **settings)
    copies = (mixed.groupBy("doc_id").agg(F.round(F.avg("copies")).cast("int").alias("_copies")).where("_copies > 0")
              .select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.text_id").alias("_text"), "_copies"))
    return (keyed.join(copies, keyed["doc_id"].eqNullSafe(copies["_id"]) & (keyed["_text"] == copies["_text"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[keyed[name] for name in docs.columns]))


def _last_finish_time(timed: DataFrame, spans: int) -> float:
    """The finish time of the last document within the budget.

    Words are summed by short spans of time; only the span in which the budget
    runs out is put in order.
    """
    served = (timed.select("size", F.explode("_finish").alias("_time")).where(F.col("size") > 0)
              .withColumn("_span", F.floor(F.col("_time") * spans)))
    budget = timed.agg(F.sum("size")).first()[0] or 0
    so_far = Window.orderBy("_span")
    crossed = (served.groupBy("_span").agg(F.sum("size").alias("_sum"))
               .withColumn("_after", F.sum("_sum").over(so_far)).where(F.col("_after") > budget)
               .orderBy("_span").first())
    if crossed is None:
        return float("inf")
    left = budget - (crossed["_after"] - crossed["_sum"])
    within = (served.where(F.col("_span") == crossed["_span"])
              .withColumn("_used", F.sum("size").over(Window.orderBy("_time"))).where(F.col("_used") <= left)
              .agg(F.max("_time")).first()[0])
    # Nothing of this span fits: stop right before it.
    return within if within is not None else crossed["_span"] / spans


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = mix_sources(documents(spark, root))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
