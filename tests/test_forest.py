"""Forests that are too large to be fitted at once."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from pointstream.operators import forest, tree_growth


def test_trees_fitted_in_parts_vote_as_their_models_do(spark, tmp_path, monkeypatch):
    # Made-up rows: the label follows two features, with some labels turned round.
    rng = random.Random(5)
    rows = []
    for n in range(300):
        values = [round(rng.uniform(0, 9), 1) for _ in range(6)]
        rows.append((n, values, int((values[0] + values[1] > 9) != (rng.random() < 0.1))))
    table = spark.createDataFrame(rows, "row_id long, features array<double>, label int")
    monkeypatch.setattr(forest, "ROWS_PER_FIT", 300 * 4)
    path = str(tmp_path / "forest")
    model = forest.train_forest(table, num_trees=10, path=path)
    again = forest.train_forest(table.repartition(5), num_trees=10)
    parts = [RandomForestClassificationModel.load(f"{path}/models/{first}") for first in (0, 4, 8)]
    assert [part.getNumTrees for part in parts] == [4, 4, 2]

    votes = dict.fromkeys(range(300), 0.0)
    for part in parts:
        found = part.setFeaturesCol("vector").transform(table.withColumn("vector", array_to_vector("features")))
        for row in found.select("row_id", vector_to_array("rawPrediction").alias("raw")).collect():
            votes[row.row_id] += row.raw[1] - row.raw[0]
    scored = {row.row_id: row.prediction for row in forest.score(table, model).collect()}
    assert all(scored[n] == float(vote > 0) for n, vote in votes.items() if abs(vote) > 1e-9)
    assert scored == {row.row_id: row.prediction for row in forest.score(table, again).collect()}
    assert forest.score(table.where(F.col("row_id") < 0), forest.load_or_train(spark, path, table)).count() == 0


def test_a_loaded_forest_has_few_bytes_for_each_node(spark):
    """It passes through the driver and to every executor, and grows with the training table."""
    rng = random.Random(6)
    rows = [([rng.random() for _ in range(5)], n % 2) for n in range(1_000)]  # made up, without any rule to learn
    model = forest.train_forest(spark.createDataFrame(rows, "features array<double>, label int"), num_trees=3).value
    nodes = len(model.feature)
    assert nodes > 600
    assert sum(array.nbytes for array in vars(model).values()) < 20 * nodes


def _large_table(spark, count=1_500):
    rng = random.Random(7)
    rows = []  # made up: the label follows two features, some labels are turned round, and some rows are copies
    for n in range(count):
        values = [round(rng.uniform(0, 9), 1) for _ in range(5)] + [1.0]
        if n % 50 == 0:
            values[2] = float("nan")
        rows += [(values, int((values[0] + values[1] > 9) != (rng.random() < 0.05)))] * (1 + n % 3)
    return spark.createDataFrame(rows, "features array<double>, label int")


def test_large_tables_give_the_same_trees_wherever_nodes_are_split(spark, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_OF_LARGE_TABLE", 1_000)
    monkeypatch.setattr(tree_growth, "ROWS_PER_BLOCK", 900)
    table = _large_table(spark)
    in_one_task = forest.train_forest(table, num_trees=12).value
    monkeypatch.setattr(tree_growth, "ROWS_PER_NODE", 150)
    monkeypatch.setattr(tree_growth, "NODES_PER_JOB", 40)
    monkeypatch.setattr(tree_growth, "NODES_PER_GROUP", 7)
    by_all_tasks = forest.train_forest(table.repartition(5), num_trees=12).value
    assert len(in_one_task.roots) == 12
    for name, array in vars(in_one_task).items():
        assert np.array_equal(array, getattr(by_all_tasks, name)), name


def test_trees_over_large_tables_keep_to_their_limits_and_learn(spark, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_OF_LARGE_TABLE", 1_000)
    table = _large_table(spark)
    model = forest.train_forest(table, num_trees=30)
    report = forest.classification_report(forest.score(table, model)).collect()
    assert min(row.f1 for row in report) > 0.95
    stump = forest.train_forest(table, num_trees=4, max_depth=1).value
    assert len(stump.feature) <= 4 * 3
    assert len(forest.train_forest(table, num_trees=4, min_rows_per_node=200).value.feature) < 4 * 2 * 3_000 / 200
