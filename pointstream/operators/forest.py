"""Seeded shuffling, exact stratified splitting, and the random-forest classifier.

Shuffle order is the hash ``md5('<seed>:<row_id>')``: it depends only on the
seed and the row, never on partitioning. Positions 1..n are assigned without
a global sort into one task: rows are grouped by the first 4 hex digits of the
hash (65,536 buckets, even by construction), bucket sizes give each bucket's
starting offset (a window over at most 65,536 rows), and rows are numbered
inside their bucket.

Trees that grow until they are pure have about as many nodes as there are rows
they find hard, so a forest grows with its training table. Over small tables
MLlib fits a bounded number of trees at a time; over large ones ``grow_trees``
finishes small nodes in single tasks, as most of the work is in them. A forest is
stored as a table of nodes, and sent once to the executors as flat arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pointstream.operators.tree_growth import grow_trees
from pointstream.sinks.upsert import path_exists
from pointstream.workspace import new_run

HASH_PREFIX_DIGITS = 4
#: Trees are fitted together as long as trees times training rows stay below this: it bounds the nodes held at a time.
ROWS_PER_FIT = 10_000_000
#: Trees over more training rows than these are grown node by node.
ROWS_OF_LARGE_TABLE = 5_000
#: Scoring follows so many rows down a tree at a time, or fewer rows down several trees.
WALKS_PER_STEP = 40_000


def shuffle_key(id_col: str, seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")))


def _positions(rows: DataFrame, id_col: str, seed: int, by: Sequence[str] = ()) -> DataFrame:
    """Add ``_key`` and ``pos`` (1..n within each ``by`` group) in hash order."""
    keyed = rows.withColumn("_key", shuffle_key(id_col, seed)).withColumn(
        "_bucket", F.conv(F.substring("_key", 1, HASH_PREFIX_DIGITS), 16, 10).cast("int"))
    sizes = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.sum("_size").over(
        Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["_offset"])
    # At most 65,536 buckets per group, so the offsets table is bounded and broadcast.
    numbered = keyed.join(F.broadcast(offsets.select(*by, "_bucket", "_offset")), [*by, "_bucket"])
    inner = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy("_key", id_col))
    return numbered.withColumn("pos", F.col("_offset") + inner).drop("_bucket", "_offset")


def shuffle_rows(rows: DataFrame, id_col: str = "row_id", seed: int = 20) -> DataFrame:
    """``id_col`` and ``shuffle_pos``: a seeded permutation 1..n."""
    return _positions(rows, id_col, seed).select(id_col, F.col("pos").cast("long").alias("shuffle_pos"))


def split_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(test_size * n) in total, floors first, then the largest remainders.

    Ties go to the lower label. Exact integer arithmetic.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    share = Fraction(str(test_size))
    num, den = share.numerator, share.denominator
    total = -(-n * num // den)
    quotas = {c: (total * k) // n for c, k in class_counts.items()}
    left = total - sum(quotas.values())
    by_remainder = sorted(class_counts, key=lambda c: (-((total * class_counts[c]) % n), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(rows: DataFrame, label: str = "label", id_col: str = "row_id", test_size: float = 0.2,
                     seed: int = 20) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping class proportions exactly.

    Class counts are one small aggregate (one row per class); each class's
    first ``quota`` rows in seeded hash order are its test rows.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(counts, test_size)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == c, F.lit(q)).otherwise(quota)
    ranked = _positions(rows, id_col, seed, [label])
    return ranked.withColumn("split", F.when(F.col("pos") <= quota, F.lit("test")).otherwise(F.lit("train"))) \
        .drop("pos", "_key")


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees. A leaf's feature is -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray  # where rows go whose feature is at most the threshold; for a leaf, its place in ``votes``
    right: np.ndarray
    votes: np.ndarray  # shares of the classes in a leaf; leaves of a tree with equal shares have one row

    def predict(self, values: np.ndarray) -> np.ndarray:
        """The class with the most votes for each row of ``values`` (the lower one, if equal)."""
        count = len(values)
        total, flat = np.zeros((count, self.votes.shape[1])), values.ravel()
        # Few trees at a time, whose nodes stay in the processor's cache.
        together = max(1, WALKS_PER_STEP // max(1, count))
        for first in range(0, len(self.roots), together):
            roots = self.roots[first:first + together]
            node, row = np.repeat(roots, count), np.tile(np.arange(count) * values.shape[1], len(roots))
            at, feature, moving = node, self.feature.take(node), np.arange(len(node))
            while len(on := np.flatnonzero(feature >= 0)):
                at, feature, row, moving = at.take(on), feature.take(on), row.take(on), moving.take(on)
                low = flat.take(row + feature) <= self.threshold.take(at)
                node[moving] = at = np.where(low, self.left.take(at), self.right.take(at))
                feature = self.feature.take(at)
            for leaves in node.reshape(len(roots), count):
                total += self.votes[self.left[leaves]]
        return total.argmax(axis=1).astype(np.float64)


def _nodes(spark: SparkSession, path: str, first: int) -> DataFrame:
    """The nodes of a saved model whose first tree has number ``first`` in the forest."""
    node, split = F.col("nodeData"), F.col("nodeData.split")
    stats = node["impurityStats"]
    total = F.aggregate(stats, F.lit(0.0), lambda a, b: a + b)
    return spark.read.parquet(f"{path}/data").select(
        (F.col("treeID") + first).alias("tree"), node["id"].alias("node"),
        F.when(node["leftChild"] < 0, -1).otherwise(split["featureIndex"]).alias("feature"),
        F.coalesce(F.get(split["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)).alias("threshold"),
        node["leftChild"].alias("left"), node["rightChild"].alias("right"),
        F.transform(stats, lambda n: n / total).alias("votes"))


#: Kinds of the arrays that make up one tree.
TREE = {"feature": np.int16, "threshold": np.float64, "left": np.int32, "right": np.int32, "votes": np.float64}


def _packed(nodes: pa.Table) -> pa.Table:
    """One row for the tree of ``nodes``: its arrays as bytes, with nodes and votes numbered from 0."""
    nodes = nodes.sort_by("node").combine_chunks()
    arrays = {name: nodes[name].to_numpy() for name in ("feature", "threshold", "left", "right")}
    leaf = arrays["feature"] < 0
    for side in ("left", "right"):
        arrays[side] = np.searchsorted(nodes["node"].to_numpy(), arrays[side])
    votes = nodes["votes"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    arrays["votes"], places = np.unique(votes[leaf], axis=0, return_inverse=True)
    arrays["left"][leaf] = places.ravel()
    return pa.table({"tree": nodes["tree"][:1], "classes": pa.array([votes.shape[1]], pa.int32())}
                    | {name: [arrays[name].astype(kind).tobytes()] for name, kind in TREE.items()})


def load_forest(spark: SparkSession, path: str) -> Broadcast[Forest]:
    """The forest that ``train_forest`` stored at ``path``, sent to the executors once for all jobs that score with it."""
    schema = "tree int, classes int, " + ", ".join(f"{name} binary" for name in TREE)
    trees = spark.read.parquet(f"{path}/nodes").groupBy("tree").applyInArrow(_packed, schema).toArrow().sort_by("tree")
    parts = {name: [np.frombuffer(tree.as_buffer(), kind) for tree in trees[name]] for name, kind in TREE.items()}
    classes = trees["classes"][0].as_py()
    roots = np.cumsum([0, *map(len, parts["feature"])])
    kinds = np.cumsum([0, *(len(votes) // classes for votes in parts["votes"])])
    left = [np.where(feature < 0, kind, root) + own for feature, kind, root, own in zip(parts["feature"], kinds, roots, parts["left"])]
    right = [root + own for root, own in zip(roots, parts["right"])]
    return spark.sparkContext.broadcast(Forest(
        roots[:-1].astype(np.int32), np.concatenate(parts["feature"]), np.concatenate(parts["threshold"]),
        np.concatenate(left, dtype=np.int32, casting="same_kind"), np.concatenate(right, dtype=np.int32, casting="same_kind"),
        np.concatenate(parts["votes"]).reshape(-1, classes)))


def train_forest(train: DataFrame, num_trees: int = 600, seed: int = 20, max_depth: int = 30,
                 min_rows_per_node: int = 1, path: str | None = None) -> Broadcast[Forest]:
    """Fit a random forest on array ``features`` and ``label`` (sqrt feature subsets per split) and store it at ``path``.

    Every tree learns from all rows. Trees grow until pure or until a node
    would have fewer than ``min_rows_per_node`` rows; raise it to keep the model
    small. Without ``path`` the forest is stored in a new folder.
    """
    spark = train.sparkSession
    path = path or new_run(spark, "forest").folder("model")
    rows = train.select(array_to_vector("features").alias("_vector"), F.col("label").cast("double").alias("_label"))
    count = train.count()
    if count > ROWS_OF_LARGE_TABLE:
        grow_trees(train, count, num_trees, seed, max_depth, min_rows_per_node, path)
        return load_forest(spark, path)
    together = max(1, min(num_trees, ROWS_PER_FIT // max(1, count)))
    if together < num_trees:
        # Sorted, so that a forest does not depend on the order in which rows arrive.
        keys = ["features", "label"]
        dealt = train.select(keys).repartition(spark.sparkContext.defaultParallelism, *keys).sortWithinPartitions(*keys)
        rows = dealt.select(array_to_vector("features").alias("_vector"), F.col("label").cast("double").alias("_label")).persist()
    parts = []
    for first in range(0, num_trees, together):
        # With cached node ids, tasks are not sent the trees grown so far at every level.
        fit = RandomForestClassifier(featuresCol="_vector", labelCol="_label", numTrees=min(together, num_trees - first),
                                     maxDepth=max_depth, seed=seed + first, featureSubsetStrategy="sqrt",
                                     minInstancesPerNode=min_rows_per_node, cacheNodeIds=True)
        part = f"{path}/models/{first}"
        fit.fit(rows).write().overwrite().save(part)
        parts.append(_nodes(spark, part, first))
    if together < num_trees:
        rows.unpersist()
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(f"{path}/nodes")
    return load_forest(spark, path)


def score(rows: DataFrame, model: Broadcast[Forest], features: str = "features") -> DataFrame:
    """Add ``prediction`` (0.0 or 1.0) from array ``features``: the class most trees vote for."""

    @arrow_udf("double")
    def predict(arrays: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1) if len(arrays) else np.empty((0, 1))
        return pa.array(model.value.predict(values))

    return rows.withColumn("prediction", predict(features))


def classification_report(scored: DataFrame, classes: Sequence[int] = (0, 1), label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class; a zero denominator gives 0.0."""
    pairs = scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    rows = []
    for c in classes:
        rows.append(pairs.agg(
            F.lit(c).alias("label"),
            F.sum(F.when(F.col(label) == c, F.col("n")).otherwise(0)).alias("support"),
            F.sum(F.when((F.col(label) == c) & (F.col(prediction) == float(c)), F.col("n")).otherwise(0)).alias("tp"),
            F.sum(F.when(F.col(prediction) == float(c), F.col("n")).otherwise(0)).alias("predicted")))
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    report = (report.withColumn("precision", ratio(F.col("tp"), F.col("predicted")))
              .withColumn("recall", ratio(F.col("tp"), F.col("support"))))
    report = report.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall")))
    return report.select(F.col("label").cast("int"), F.col("support").cast("long"), "precision", "recall", "f1")


def load_or_train(spark: SparkSession, path: str, train: DataFrame, **params) -> Broadcast[Forest]:
    """Load the forest saved at ``path``, or fit it on ``train`` and save it there."""
    if path_exists(spark, f"{path}/nodes/_SUCCESS"):
        return load_forest(spark, path)
    return train_forest(train, path=path, **params)


def prediction_points(scored: DataFrame, measurement: str = "rfc_results", tags_from: str = "own",
                      window_col: str = "window_start_ns", tag_cols: Sequence[str] = ("host",)) -> DataFrame:
    """Scores as envelope points: tag ``assetId`` plus the point's tags, one double field ``prediction``.

    Each point keeps its own time and, with ``tags_from="own"``, its own tags.
    ``tags_from="last"`` gives every point of a window the tags of the window's
    last point (by time_ns, seq), as a scorer that reuses one response per
    window would.
    """
    rows = scored
    if tags_from == "last":
        last = F.max_by(F.struct(*[F.col(t) for t in tag_cols]), F.struct("time_ns", "seq"))
        heads = scored.groupBy(window_col).agg(last.alias("_last"))
        rows = scored.drop(*tag_cols).join(heads, window_col).select("*", *[F.col(f"_last.{t}").alias(t)
                                                                            for t in tag_cols])
    elif tags_from != "own":
        raise ValueError("tags_from must be 'own' or 'last'")
    tags = F.map_filter(F.create_map(F.lit("assetId"), F.col("asset_id"),
                                     *[x for t in tag_cols for x in (F.lit(t), F.col(t))]),
                        lambda k, v: v.isNotNull())
    return rows.select("seq", "time_ns", F.lit(measurement).alias("measurement"), tags.alias("tags"),
                       F.create_map(F.lit("prediction"), F.col("prediction")).alias("fields_double"))
