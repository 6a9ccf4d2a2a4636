"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. The weights are learned
with follow-the-regularised-leader and elastic-net penalties, which leaves most
of them at zero, and a temperature fitted on rows kept apart turns the scores
into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pointstream.llm.tables import class_sample, documents, fitted, fold, saved

FEATURES = 1 << 15
NGRAMS = (1, 2, 3)
#: About so many labelled documents are used to fit weights and temperature.
TRAINING_ROWS = 6_000
EPOCHS = 3
BATCH = 16
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
UNKNOWN = "und"
#: Below this probability a document counts as being in no known language.
LEAST_PROBABILITY = 0.3


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    bias: np.ndarray
    temperature: float


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of the text's character n-grams and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    rolling = np.zeros(len(codes), np.uint64)
    found = []
    for n in range(max(NGRAMS)):
        rolling = rolling[:len(codes) - n] * np.uint64(0x9E3779B97F4A7C15) + codes[n:] + np.uint64(n + 1)
        if n + 1 in NGRAMS:
            found.append(((rolling ^ (rolling >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - 15))
    counts = np.bincount(np.concatenate(found).astype(np.int64), minlength=FEATURES)
    features = np.flatnonzero(counts)
    return features, counts[features]


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = ngram_counts(text)
    values = (1 + np.log(counts)) * idf[features]
    return features, values / max(np.sqrt(values @ values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Smoothed IDF of every feature, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column("text"):
                held[ngram_counts(text.as_py())[0]] += 1
        yield pa.RecordBatch.from_pydict({"feature": np.append(np.flatnonzero(held), -1), "rows": np.append(held[held > 0], rows)})

    totals = docs.select("text").mapInArrow(count, "feature long, rows long").groupBy("feature").agg(F.sum("rows").alias("rows")).toPandas()
    counts = dict(zip(totals["feature"], totals["rows"]))  # at most FEATURES + 1 rows
    rows = counts.pop(-1, 0)
    held = np.zeros(FEATURES)
    held[list(counts)] = list(counts.values())
    return np.log((1 + rows) / (1 + held)) + 1


def train(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fits a model to ``text, lang``; None if there is nothing to learn from.

    Document frequencies cover all rows; weights and temperature are fitted on
    about ``training_rows`` random rows, in which rare languages have as large a share as there are rows for.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    idf = inverse_document_frequencies(labelled)
    learned = fitted(saved(class_sample(labelled, "lang", training_rows), "labelled_texts"), lambda sample: _fit(sample, idf))
    return LanguageModel(learned[0], idf, *learned[1:]) if learned else None


def _fit(sample: pd.DataFrame, idf: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, float]:
    """Languages, weights, bias and temperature learned from ``text, lang, weight``."""
    languages = sorted(sample["lang"].unique())
    rows = [_tf_idf(text, idf) for text in sample["text"]]
    answers = sample["lang"].map({lang: n for n, lang in enumerate(languages)}).to_numpy()
    kept_apart = np.arange(len(rows)) % 5 == 4

    size = (FEATURES + 1, len(languages))  # the last feature is the bias
    z, squares = np.zeros(size), np.zeros(size)

    def weights(features):
        penalty = L1 * (features < FEATURES)[:, None]
        shrunk = np.sign(z[features]) * np.maximum(np.abs(z[features]) - penalty, 0)
        return -shrunk / ((BETA + np.sqrt(squares[features])) / ALPHA + L2)

    order = np.flatnonzero(~kept_apart)
    for epoch in range(EPOCHS):
        for at in np.random.default_rng(epoch).permutation(order):
            features, values = np.append(rows[at][0], FEATURES), np.append(rows[at][1], 1.0)
            current = weights(features)
            error = _softmax(values @ current)
            error[answers[at]] -= 1
            gradient = values[:, None] * error
            new = squares[features] + gradient**2
            z[features] += gradient - (np.sqrt(new) - np.sqrt(squares[features])) / ALPHA * current
            squares[features] = new
    final = weights(np.arange(FEATURES + 1))
    apart = np.flatnonzero(kept_apart)
    # How much more or less frequent each language is in all rows than in the sample.
    frequency = np.log(np.bincount(answers, sample["weight"]) / np.bincount(answers))
    if not len(apart):
        return languages, final[:-1], final[-1] + frequency, 1.0
    scores = np.array([rows[at][1] @ final[rows[at][0]] + final[-1] for at in apart])
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(apart)), answers[apart]] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    return languages, final[:-1], final[-1] + temperature * frequency, temperature


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the probability of that language.

    A text that is null or has no letter, or any text if there is no model, is
    ``und`` with score 0. Equal texts get equal results. Columns of ``docs`` with
    these names are replaced.
    """

    @arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for text in texts:
            text = text.as_py()
            if model is None or text is None or not any(map(str.isalpha, text)):
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            features, values = _tf_idf(text, model.idf)
            chances = _softmax((values @ model.weights[features] + model.bias) / model.temperature)
            languages.append(model.languages[int(chances.argmax())])
            scores.append(float(chances.max()))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return (docs.withColumn("_predicted", predict("text"))
            .withColumns({"lang_pred": F.col("_predicted.language"), "lang_score": F.col("_predicted.score")}).drop("_predicted"))


def in_known_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` written in a language that ``labelled`` teaches, with their columns unchanged.

    Texts without letters go, and texts for which no language reaches ``LEAST_PROBABILITY``.
    """
    predicted = identify_languages(docs, train(labelled))
    return predicted.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_PROBABILITY)).select(*docs.columns)


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of the rows is held out from learning."""
    docs = documents(spark, root).withColumn("held_out", fold("doc_id", 3) == 1)
    predicted = identify_languages(docs, train(docs.where(~F.col("held_out"))))
    return predicted.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
