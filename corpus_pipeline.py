"""From raw documents to packed training sequences, in five stages.

``run(spark, root)`` reads the table ``documents`` under ``root`` and returns the
pieces of the packed sequences. Each stage takes the documents that the stage
before it kept and stores what it keeps itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointstream.llm import jaccard_join, language_id, mixing, packing, toxicity
from pointstream.llm.tables import documents, saved
from pointstream.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the corpus itself labels."""
    return language_id.in_known_language(docs, docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the table ``labels`` does not take for toxic."""
    return toxicity.without_toxic(docs, read_table(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word runs agree to at least 80 %."""
    return jaccard_join.one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order, over the whole table ``documents``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
