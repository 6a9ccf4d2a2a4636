"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is tagged toxic or clean. The field learns from labelled words: in
documents marked toxic, the words that the marks single out. Forward-backward
marginals give each word's probability; together they make the document's score,
and the words above one half are the offending spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pointstream.llm.tables import class_sample, documents, fitted, fold, saved
from pointstream.llm.word_arrays import blocks, lanes, word_hashes
from pointstream.sources.tables import read_table

#: About so many labelled documents are used to fit the field and the document score.
TRAINING_ROWS = 8_000
FEATURES = 1 << 18
#: A word counts as singled out if toxic documents hold it this many times as often, in at least so many of them.
LEAST_RATIO, LEAST_DOCUMENTS = 4.0, 3
PASSES = 12
RATE = 0.5
PENALTY = 1e-4
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    words: np.ndarray  # evidence of each word feature for the tag "toxic"
    moves: np.ndarray  # 2 x 2 weights of neighbouring tags
    levels: np.ndarray  # weights of (1, most toxic word, expected toxic words, their share of all)


def marginals(evidence: np.ndarray, offsets: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and the expected number of each move between tags.

    ``evidence`` is the log-odds that each word brings; all texts move along in
    step, longest first.
    """
    order, active = lanes(offsets)
    first = offsets[:-1][order]
    odds = np.exp(np.clip(evidence, -30, 30))
    (a, b), (c, d) = np.exp(moves)  # from clean to clean, to toxic; from toxic to clean, to toxic
    before, after = np.ones(len(odds)), np.ones(len(odds))  # odds from the words before (itself included) and after
    state = None
    for place, count in enumerate(active):
        at = first[:count] + place
        state = odds[at] if state is None else odds[at] * (b + d * state[:count]) / (a + c * state[:count])
        before[at] = state
    state = np.ones(len(first))
    for place in range(len(active) - 2, -1, -1):
        count = active[place + 1]
        following = odds[first[:count] + place + 1] * state[:count]
        state[:count] = (c + d * following) / (a + b * following)
        after[first[:count] + place] = state[:count]
    toxic = before * after
    pairs = np.ones(len(odds), bool)
    pairs[offsets[1:][np.diff(offsets) > 0] - 1] = False  # a text's last word has no follower
    left = np.flatnonzero(pairs)
    x, y = before[left], odds[left + 1] * after[left + 1]
    joint = np.array([[np.full(len(left), a), b * y], [c * x, d * x * y]])
    return toxic / (1 + toxic), (joint / joint.sum(axis=(0, 1))).sum(axis=2)


def _evidence(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[(words % np.uint64(FEATURES)).astype(np.int64)]


def _levels(chances: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """What a document's score looks at: 1, its most toxic word, log of expected toxic words, their share."""
    filled = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, 4))
    out[:, 0] = 1
    if len(filled):
        total = np.add.reduceat(chances, offsets[filled])
        out[filled, 1] = np.maximum.reduceat(chances, offsets[filled])
        out[filled, 2] = np.log1p(total)
        out[filled, 3] = np.sqrt(total / np.diff(offsets)[filled])
    return out


def _singled_out(parts: list[tuple[np.ndarray, np.ndarray]], toxic: list[np.ndarray]) -> np.ndarray:
    """Features of words that toxic documents hold far more often than clean ones."""
    bad, good = np.zeros(FEATURES), np.zeros(FEATURES)
    for (features, offsets), marked in zip(parts, toxic):
        text, held = np.divmod(np.unique(np.repeat(np.arange(len(marked)), np.diff(offsets)) * FEATURES + features), FEATURES)
        bad += np.bincount(held, marked[text], FEATURES)
        good += np.bincount(held, 1 - marked[text], FEATURES)
    count = sum(marked.sum() for marked in toxic)
    ratio = (bad / max(1, count)) / ((good + 1) / max(1, sum(map(len, toxic)) - count))
    return (ratio >= LEAST_RATIO) & (bad >= LEAST_DOCUMENTS)


def marked_texts(docs: DataFrame, marks: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, toxic, weight`` of about ``rows`` random documents that ``marks(doc_id, toxic)`` covers.

    Toxic ones are taken first, up to half. Documents are chosen by id alone, so no other texts are moved.
    """
    known = marks.where("toxic is not null").join(docs.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    chosen = F.broadcast(class_sample(known.select("doc_id", "toxic"), "toxic", rows))
    return saved(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic", "weight"), "marked_texts")


def train(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel | None:
    """Fits a model to ``text, toxic`` (0 or 1); None if only one kind is there.

    It uses about ``training_rows`` random rows, toxic ones first, up to half.
    """
    marked = labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull()).select("text", "toxic")
    return train_on_sample(class_sample(marked, "toxic", training_rows))


def train_on_sample(sample: DataFrame) -> ToxicityModel | None:
    """Fits a model to all rows of a bounded sample ``text, toxic, weight``; None if only one kind is there."""
    learned = fitted(sample, _fit)
    return ToxicityModel(*learned) if learned else None


def _fit(sample: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """The parts of a model learned from ``text, toxic, weight``; None if only one kind is there."""
    if sample["toxic"].nunique() < 2:
        return None
    toxic = sample["toxic"].to_numpy(float)
    # Word features and text boundaries, a block of texts at a time: the field is fitted to one block after the other.
    parts = [((words % np.uint64(FEATURES)).astype(np.int32), offsets)
             for words, offsets in map(word_hashes, blocks(pa.array(sample["text"], pa.string())))]
    marked = np.split(toxic, np.cumsum([len(offsets) - 1 for _, offsets in parts])[:-1])
    offending = _singled_out(parts, marked)
    tags = [offending[features] & (np.repeat(kind, np.diff(offsets)) == 1) for (features, offsets), kind in zip(parts, marked)]

    weights, moves = _fit_field(parts, tags)
    levels = np.concatenate([_levels(marginals(weights[features], offsets, moves)[0], offsets) for features, offsets in parts])
    fitted_levels = _fit_logistic(levels, toxic)
    # Toxic documents are more frequent in the sample than in all rows.
    standing_for = sample.groupby("toxic")["weight"].mean()
    fitted_levels[0] += np.log(standing_for[1] / standing_for[0])
    return weights, moves, fitted_levels


def _fit_field(parts: list[tuple[np.ndarray, np.ndarray]], tags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Maximises the likelihood of the tags by gradient steps scaled to each weight (AdaGrad)."""
    told, per_feature, held = np.zeros((2, 2)), np.zeros(FEATURES), np.zeros(FEATURES)
    for (features, offsets), tag in zip(parts, tags):
        last = offsets[1:][np.diff(offsets) > 0] - 1
        inner = np.setdiff1d(np.arange(len(tag)), last, assume_unique=True)
        told += np.bincount(tag[inner] * 2 + tag[inner + 1], minlength=4).reshape(2, 2)
        per_feature += np.bincount(features, tag, FEATURES)
        held += np.bincount(features, minlength=FEATURES)
    start = np.log((per_feature + 0.01) / (held - per_feature + 1))
    weights, moves = np.where(held > 0, start, start[held > 0].mean()), np.zeros((2, 2))
    squares = np.full((2, 2), 1e-8)
    for _ in range(PASSES):
        expected, moved = np.zeros(FEATURES), np.zeros((2, 2))
        for features, offsets in parts:
            chances, between = marginals(weights[features], offsets, moves)
            expected += np.bincount(features, chances, FEATURES)
            moved += between
        weights += RATE * ((per_feature - expected) / (held + 1) - PENALTY * weights)
        gradient = (told - moved) / held.sum()
        squares += gradient**2
        moves += 0.1 * gradient / np.sqrt(squares)
    return weights, moves


def _fit_logistic(inputs: np.ndarray, answers: np.ndarray) -> np.ndarray:
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):  # Newton's method
        chances = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        bent = (inputs * (chances * (1 - chances))[:, None]).T @ inputs + 1e-2 * np.eye(len(weights))
        weights += np.linalg.solve(bent, inputs.T @ (answers - chances) - 1e-2 * weights)
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_words``, the places (from 0) of offending words.

    Null and empty texts have no offending words and the score of a text
    without any; without a model every score is 0. Columns of ``docs`` with these
    names are replaced.
    """

    @arrow_udf("struct<score:double,words:array<int>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, places, ends = [], [], [np.zeros(1, np.int64)]
        for block in blocks(texts):
            words, offsets = word_hashes(block)
            if model is None:
                chances, total = np.zeros(len(words)), np.zeros(len(block))
            else:
                chances, _ = marginals(_evidence(words, model.words), offsets, model.moves)
                total = 1 / (1 + np.exp(-np.clip(_levels(chances, offsets) @ model.levels, -30, 30)))
            found = np.flatnonzero(chances > 0.5)
            scores.append(total)
            places.append(found - offsets[np.searchsorted(offsets, found, "right") - 1])
            ends.append(ends[-1][-1] + np.searchsorted(found, offsets[1:]))
        offenders = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate([[], *places]), pa.int32()))
        return pa.StructArray.from_arrays([pa.array(np.concatenate([[], *scores]), pa.float64()), offenders], ["score", "words"])

    return (docs.withColumn("_scored", score("text"))
            .withColumns({"toxicity": F.col("_scored.score"), "toxic_words": F.col("_scored.words")}).drop("_scored"))


def without_toxic(docs: DataFrame, marks: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``threshold``, with their columns unchanged.

    ``marks(doc_id, toxic)`` says which documents to learn from.
    """
    return score_toxicity(docs, train_on_sample(marked_texts(docs, marks))).where(F.col("toxicity") < threshold).select(*docs.columns)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a quarter of the rows is held out from learning."""
    docs = documents(spark, root).withColumn("held_out", fold("doc_id", 4) == 2)
    model = train_on_sample(marked_texts(docs.where(~F.col("held_out")), read_table(spark, root, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_words")
