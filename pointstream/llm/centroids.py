"""Centroid clustering of vectors in whole numbers, with a tree over the centroids.

Each round builds a vantage-point tree over the current centroids and sends it to
all tasks. There every vector looks for its nearest centroid, taking the most
promising branch first and leaving out branches that cannot hold one as near.
Distances are exact integers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.llm.tables import saved
from pointstream.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
SEED = 3
DIMENSIONS = 64
SCALE = 1024
#: Square roots are rounded; a branch within this share of the limit is still searched.
SLACK = 1e-12


def largest_component(dimensions: int) -> int:
    """Up to this size of the scaled components, every squared distance fits into 64 bits."""
    return int((2**62 / dimensions)**0.5) // 2


class VantagePointTree:
    """Every node has one centroid and, for each of its two branches, the nearest and farthest distance to it."""

    def __init__(self, centroids: np.ndarray):
        count = len(centroids)
        self.centroids = centroids
        self.branches = np.full((count, 2), -1)
        self.near, self.far = np.full((count, 2), np.inf), np.zeros((count, 2))
        self.root = self._add(np.arange(count))

    def _add(self, members: np.ndarray) -> int:
        """Node numbers are those of their centroids."""
        node, others = int(members[0]), members[1:]
        away = np.sqrt(((self.centroids[others] - self.centroids[node])**2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        for branch, part in enumerate(np.array_split(order, 2)):
            if len(part):
                self.near[node, branch], self.far[node, branch] = away[part[0]], away[part[-1]]
                self.branches[node, branch] = self._add(np.sort(others[part]))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, the number of its nearest centroid (the smallest of several) and the squared distance.

        All vectors take their steps side by side, but each opens its own best
        branch. A branch exactly as far as the best centroid is searched too: it
        may hold one with a smaller number.
        """
        number = np.full(len(vectors), len(self.centroids))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        rows = np.arange(len(vectors))
        bounds, nodes = np.zeros((len(rows), 1)), np.full((len(rows), 1), self.root)
        while len(rows):
            slot = bounds.argmin(axis=1)
            bound = bounds[np.arange(len(rows)), slot]
            searched = bound <= np.sqrt(best[rows])
            rows, bounds, nodes, slot, bound = (part[searched] for part in (rows, bounds, nodes, slot, bound))
            at = np.arange(len(rows))
            node = nodes[at, slot]
            distance = ((vectors[rows] - self.centroids[node])**2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (node < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], node[better]
            away = np.sqrt(distance)[:, None]
            # No centroid of a branch is nearer than this, by the triangle inequality.
            least = np.maximum(self.near[node] - away, away - self.far[node]) - SLACK * (away + self.far[node])
            least = np.where(self.branches[node] < 0, np.inf, np.maximum(least, bound[:, None]))
            bounds[at, slot], nodes[at, slot] = least[:, 0], self.branches[node, 0]
            bounds, nodes = np.column_stack([bounds, least[:, 1]]), np.column_stack([nodes, self.branches[node, 1]])
        return number, best


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id, components``: floor(``scale`` * x) for each component x of every vector that can take part.

    Vectors that are null, have another number of components, or hold null or
    non-finite ones are left out, and so are those too large for 64-bit distances.
    """
    limit = largest_component(dimensions) / scale
    fits = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))
    return (vectors.where(fits)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("components")))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``seed:vec_id``; a null id counts as empty text."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row.components for row in vectors.orderBy(order, "components").limit(clusters).collect()], np.int64)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sent(spark: SparkSession, centroids: np.ndarray) -> Broadcast:
    """The tree over ``centroids``, packed with its own code for all tasks."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(VantagePointTree(centroids)))


def _sums(vectors: DataFrame, sent: Broadcast, clusters: int, dimensions: int) -> list:
    """How many vectors are nearest to each centroid, and their component sums; each task adds up its own rows first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = pickle.loads(sent.value)
        counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, dimensions), np.int64)
        for batch in batches:
            if batch.num_rows:
                components = _matrix(batch.column(0))
                number, _ = tree.nearest(components)
                counts += np.bincount(number, minlength=clusters)
                np.add.at(sums, number, components)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used, "n": counts[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = vectors.select("components").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    exact = [F.sum(F.get("sums", F.lit(n)).cast("decimal(38,0)")) for n in range(dimensions)]
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("sums")).collect()


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Each row's ``vec_id, cluster, distance`` after ``rounds`` rounds, and the final centroids.

    ``vectors`` are those of :func:`whole_vectors`. A round assigns every vector to its nearest centroid and moves
    each centroid to the floored mean of its vectors; one without vectors stays. With fewer vectors than
    ``clusters`` there are as many centroids as vectors. Repeated rows count each time, and equally near
    centroids give way to the one with the smallest number. Only centroids reach the driver.
    """
    spark = vectors.sparkSession
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], vectors.select("vec_id").schema.add("cluster", "integer").add("distance", "long")), centroids
    for _ in range(rounds):
        sent = _sent(spark, centroids)
        moved = centroids.copy()
        for row in _sums(vectors, sent, *centroids.shape):
            moved[row.cluster] = [int(total) // row.n for total in row.sums]
        sent.unpersist()
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved
    sent = _sent(spark, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = pickle.loads(sent.value)
        for batch in batches:
            if batch.num_rows:
                number, distance = tree.nearest(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), centroids


def cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster and squared distance, with the spread of its cluster and a digest of the centroid."""
    assigned, centroids = cluster(saved(whole_vectors(read_table(spark, root, "embeddings")), "whole_vectors"))
    assigned = saved(assigned, "clusters")
    spreads = {row.cluster: row.spread for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    rows = [(number, spread, sum(spreads.values()), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
            for number, spread in spreads.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
