"""Exact search for the highest inner products with M-trees.

Vectors are dealt by hash into trees of bounded size. A tree's pages are metric
nodes: a centre, the radius that covers everything below, and for each entry its
distance to the centre above it. A best-first search opens the most promising
page next, skips entries by the triangle inequality on stored distances, and
stops when no page can hold a better vector.

With one more coordinate that gives all of a tree's vectors the same length, the
highest inner product is the shortest distance, so inner products can be searched
in a metric space.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.llm.ordering import bucket_bits, leading_bits
from pointstream.llm.tables import saved
from pointstream.sources.tables import read_table

NEIGHBOURS = 10
QUERY_STEP = 100
ROWS_PER_TREE = 8_192
QUERIES_PER_BLOCK = 1_024
ENTRIES_PER_PAGE = 256
CENTRES = 16
SCALE = 1024
#: Distances are floating-point numbers; pages within this share of the limit are still opened.
SLACK = 1e-9


class MTree:
    """Pages of one tree; the first is the root.

    A page is ``(entries, distances, radii, children)``: row numbers of its
    entries' vectors, their distances to the page's own centre and, in inner
    pages, each entry's covering radius and page.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, unnamed: np.ndarray):
        self.vectors, self.ids, self.unnamed, self.pages = vectors, ids, unnamed, []
        squares = (vectors.astype(float)**2).sum(axis=1)
        self.length = float(squares.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(self.length - squares)])
        self._add(np.arange(len(ids)), 0, np.random.default_rng(0))

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[centre])**2).sum(axis=1))

    def _add(self, rows: np.ndarray, centre: int, random: np.random.Generator) -> int:
        page = len(self.pages)
        self.pages.append(None)
        if len(rows) <= ENTRIES_PER_PAGE:
            self.pages[page] = (rows, self._distances(rows, centre), None, None)
            return page
        centres = random.choice(rows, CENTRES, replace=False)
        nearest = np.stack([self._distances(rows, c) for c in centres]).argmin(axis=0)
        if np.bincount(nearest).max() == len(rows):  # all equal: no centre tells them apart
            nearest = np.arange(len(rows)) % CENTRES
        groups = [(centre, rows[nearest == n]) for n, centre in enumerate(centres) if (nearest == n).any()]
        entries = np.array([c for c, _ in groups])
        radii = np.array([self._distances(group, c).max() for c, group in groups])
        self.pages[page] = (entries, self._distances(entries, centre), radii, [self._add(group, c, random) for c, group in groups])
        return page

    def search(self, query: np.ndarray, own: int | None, count: int) -> list[tuple[int, int]]:
        """The ``count`` best ``(score, -id)`` for ``query``, without the row of number ``own``; rows without an id have -infinity."""
        if not len(self.ids):
            return []
        square = float((query.astype(float)**2).sum()) + self.length
        away = lambda score: np.sqrt(max(0.0, square - 2.0 * score))  # the distance at which a vector has this score
        best: list[tuple[int, int]] = []
        limit = np.inf
        waiting = [(0.0, 0, float(away(int(self.vectors[0] @ query))))]
        while waiting:
            nearest, number, to_centre = heapq.heappop(waiting)
            if nearest > limit:
                break
            entries, distances, radii, children = self.pages[number]
            reach = np.abs(distances - to_centre) - (0 if radii is None else radii)
            near = np.flatnonzero(reach <= limit)
            scores = self.vectors[entries[near]] @ query
            if radii is None:
                others = entries[near] != own
                rows = entries[near][others]
                names = [-math.inf if unnamed else -id_ for id_, unnamed in zip(self.ids[rows].tolist(), self.unnamed[rows].tolist())]
                best = heapq.nlargest(count, [*best, *zip(scores[others].tolist(), names)])
                if len(best) == count:
                    limit = away(best[-1][0]) * (1 + SLACK) + SLACK * np.sqrt(square)
                continue
            for entry, score in zip(near.tolist(), scores.tolist()):
                distance = float(away(score))
                if (bound := max(0.0, distance - radii[entry])) <= limit:
                    heapq.heappush(waiting, (bound, children[entry], distance))
        return best

    def row_of(self, query: np.ndarray, id_: int | None) -> int | None:
        """The number of one row with this id, if possible one with this vector; without an id only the vector tells."""
        rows = np.flatnonzero(self.unnamed if id_ is None else ~self.unnamed & (self.ids == id_))
        same = (self.vectors[rows] == query).all(axis=1)
        return int(rows[same.argmax()]) if same.any() or id_ is not None and len(rows) else None


def nearest_vectors(index: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``count`` rows of ``index`` with the highest inner products.

    Both tables have ``vec_id`` and ``vector``, an array of longs. A query is
    never its own result; equal scores rank by the smaller id; with fewer rows
    all are returned. Vectors are only compared with vectors of their size.
    Repeated rows are results of their own, also for a query that is one of them;
    a repeated query is answered once. Rows without an id are found as well, with
    a null ``vec_id``, and rank last among equal scores. An empty index or no
    query gives an empty result.
    """
    # Rows without an id are dealt out by their vectors, as there may be many; pandas would turn ids next to nulls into floats.
    index = index.select(F.coalesce("vec_id", F.lit(0)).cast("long").alias("vec_id"), F.isnull("vec_id").alias("unnamed"), "vector", F.size("vector").alias("size"),
                         F.xxhash64(F.coalesce("vec_id", F.xxhash64("vector"))).alias("dealt"))
    bits = bucket_bits(index.count(), ROWS_PER_TREE)

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        tree = MTree(np.stack(rows["vector"]).astype(np.int64), rows["vec_id"].to_numpy(), rows["unnamed"].to_numpy())
        return pd.DataFrame({"size": [int(rows["size"].iloc[0])], "part": [int(rows["part"].iloc[0])], "tree": [pickle.dumps((tree.vectors, tree.ids, tree.unnamed, tree.points, tree.length, tree.pages))]})

    trees = saved(index.withColumn("part", leading_bits(F.col("dealt"), bits)).drop("dealt").groupBy("size", "part").applyInPandas(grow, "size int, part long, tree binary"), "trees")
    queries = queries.select("vec_id", "vector").distinct()
    blocks = (queries.withColumns({"size": F.size("vector"), "version": F.xxhash64("vector")})
              .withColumn("block", leading_bits(F.xxhash64(F.lit(1), "vec_id"), bucket_bits(queries.count(), QUERIES_PER_BLOCK)))
              .groupBy("size", "block").agg(F.collect_list(F.struct("vec_id", "vector", "version")).alias("queries"))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit((1 << bits) - 1).cast("long")))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, block in zip(batch.column("tree"), batch.column("queries")):
                tree = MTree.__new__(MTree)
                tree.vectors, tree.ids, tree.unnamed, tree.points, tree.length, tree.pages = pickle.loads(packed.as_py())
                found = []
                for query in block.as_py():
                    vector = np.array(query["vector"], np.int64)
                    found += [(query["vec_id"], query["version"], None if negative == -math.inf else -negative, score) for score, negative in tree.search(vector, tree.row_of(vector, query["vec_id"]), count)]
                yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in found], pa.int64()) for n in range(4)], ["query_id", "version", "vec_id", "score"])

    # Blocks go to the trees in a shuffle by tree: a broadcast would leave the search to as many tasks as trees have files.
    found = trees.join(blocks.hint("merge"), ["size", "part"]).select("tree", "queries").mapInArrow(search, "query_id long, version long, vec_id long, score long")
    best = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with each component as ``floor(scale * x)``.

    Rows without a vector, or with a component that is null, infinite or not a
    number, are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def neighbour_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
