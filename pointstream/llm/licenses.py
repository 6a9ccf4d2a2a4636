"""Licence scans through a positional index of rare words.

A licence template is a sequence of words. The index holds each template's
rarest words, by how many documents of the corpus hold them, with their
positions. A rare word found in a document points to the places where a template
would have to start; a place counts if all the template's indexed words agree on
it and its key phrase stands there word for word. All work is done by Spark SQL
functions, row by row: after the document frequencies are known nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.llm.tables import documents

#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RARE_WORDS = 3


@dataclass(frozen=True)
class Template:
    """``key`` is the part of ``text`` that must stand word for word (all of it, if empty)."""

    label: str
    text: str
    key: str = ""


BASE = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
MORE = (
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl-3", "gnu affero general public license version 3"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("mpl-2", "mozilla public license v 2"),
    Template("epl", "eclipse public license"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc0", "cc0 1 0 universal"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
             "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
             "distribute this software for any purpose with or without fee"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
             "redistribution and use in source and binary forms"),
)


def words(text: Column) -> Column:
    """The text's words, with A-Z in lower case."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), lambda word: word != "")


def document_frequencies(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """How many documents hold each word of ``vocabulary``."""
    held = F.array_distinct(F.filter(words(F.col("text")), lambda word: word.isin(list(vocabulary))))
    found = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {row["word"]: row["count"] for row in found}


def _rare(template: Template, frequency: dict[str, int], rare_words: int) -> list[tuple[int, str]]:
    """Positions and words of the template's rarest words, rarest first."""
    first = {word: at for at, word in reversed(list(enumerate(template.text.split())))}
    return [(first[word], word) for word in sorted(first, key=lambda w: (frequency[w], first[w]))[:rare_words]]


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = BASE + MORE, rare_words: int = RARE_WORDS) -> DataFrame:
    """``docs`` with ``n_words`` and ``license_places``, an array of ``(template, start, matched)``.

    ``template`` is an index into ``templates``, ``start`` the word (from 0) at
    which it starts, and ``matched`` the share of its words that stand in place.
    Every place where a template stands in full is found, also where places
    overlap. A null text has no words. Columns of ``docs`` with these two names are
    replaced.
    """
    vocabulary = sorted({word for template in templates for word in template.text.split()})
    frequency = document_frequencies(docs, vocabulary)
    rare = [_rare(template, frequency, rare_words) for template in templates]
    anchors = sorted({found[0][1] for found in rare})

    def places(text_words: Column) -> Column:
        hits = F.array_compact(F.transform(text_words, lambda word, at: F.when(word.isin(anchors), at)))
        return F.flatten(F.transform(hits, lambda hit: F.concat(*[
            _place(text_words, hit, number, template, rare[number]) for number, template in enumerate(templates)])))

    def _place(text_words: Column, hit: Column, number: int, template: Template, index: list[tuple[int, str]]) -> Column:
        start = hit - index[0][0]
        expected = template.text.split()
        key = (template.key or template.text).split()
        key_at = next(at for at in range(len(expected)) if expected[at:at + len(key)] == key)
        agrees = start >= 0
        for at, word in [*index, *((key_at + n, word) for n, word in enumerate(key))]:
            agrees = agrees & F.coalesce(F.get(text_words, start + at) == word, F.lit(False))
        in_place = sum((F.coalesce(F.get(text_words, start + at) == word, F.lit(False)).cast("int") for at, word in enumerate(expected)), F.lit(0))
        place = F.struct(F.lit(number).alias("template"), start.cast("long").alias("start"), (in_place / len(expected)).alias("matched"))
        return F.when(agrees, F.array(place)).otherwise(F.array().cast("array<struct<template:int,start:bigint,matched:double>>"))

    # An explode of one element binds the words to a name, so that they are cut once and not again at each use.
    cut = docs.drop("n_words", "license_places").withColumn("_words", F.explode(F.array(words(F.coalesce("text", F.lit(""))))))
    return (cut.withColumn("license_places", places(F.col("_words")))
            .withColumn("n_words", F.size("_words").cast("long")).drop("_words"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in each document.

    ``n_base``, ``first_word`` and ``last_word`` concern the three phrases that
    decide whether a document may be used; ``labels`` names every licence found,
    and ``score`` is the best match of any of them.
    """
    templates = BASE + MORE
    name = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(
        places, lambda place: F.get(F.array(*[F.lit(template.label) for template in templates]), place["template"])))), ",")
    scanned = scan_licenses(documents(spark, root), templates)
    places = F.col("license_places")
    base = F.filter(places, lambda place: place["template"] < len(BASE))
    starts = F.transform(base, lambda place: place["start"])
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        name(base).alias("base_labels"), name(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda place: place["matched"])), F.lit(0.0)).alias("score"))
