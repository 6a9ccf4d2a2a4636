"""Growing the trees of a random forest over a large training table.

Near the root a tree's nodes hold many rows. There every task counts classes by
feature value in its own rows, and Spark adds up the tasks. As soon as a node
holds few enough rows, they are sent to one task, which grows all that is below.

Rows are stored once with small integers for their values: a feature's values
are cut at quantiles, and only these cuts can be thresholds. Equal rows are
stored once with their number. Each tree draws its own rows with replacement,
always the same ones for the same seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values of a feature are told apart by so many ranges.
RANGES = 32
#: Nodes with at most so many rows (as drawn) are finished in one task.
ROWS_PER_NODE = 50_000
#: Training rows are stored in blocks of about so many.
ROWS_PER_BLOCK = 4_000
#: Rows times trees that are followed at a time.
WALKS = 100_000
#: Classes are counted for so many nodes in one job, and summed for so many in one group.
NODES_PER_JOB, NODES_PER_GROUP = 20_000, 200

NODES = "tree int, node long, feature int, threshold double, left long, right long, votes array<double>"


@dataclass(frozen=True)
class Growth:
    """What holds for all trees."""

    cuts: list[np.ndarray]  # thresholds of each feature
    classes: int
    seed: int
    max_depth: int
    least_rows: int

    def candidates(self, tree: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The features among which each node chooses: a random subset, as many as the root of their number."""
        features = np.arange(1, len(self.cuts) + 1, dtype=np.uint64)
        node = _scattered(tree.astype(np.uint64) << np.uint64(32) ^ number.astype(np.uint64) ^ _scattered(np.array([self.seed], np.uint64)))
        return np.argsort(_scattered(node[:, None] + features), axis=1)[:, :math.ceil(math.sqrt(len(self.cuts)))]

    def counted(self, values: np.ndarray, row: np.ndarray, node: np.ndarray, weight: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Rows by node, candidate feature, range and class. The last column of ``values`` is the class."""
        width, size = candidates.shape[1], RANGES * self.classes
        place = candidates[node]
        place += (row * values.shape[1])[:, None]
        place = values.ravel().take(place) * np.int64(self.classes)
        place += (node * (width * size) + values[row, -1])[:, None]
        place += np.arange(width) * size
        found = np.bincount(place.ravel(), np.repeat(weight, width), candidates.size * size)
        return found.reshape(len(candidates), width, RANGES, self.classes)

    def best(self, counts: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each node's feature (-1: none parts its classes) and last range on the left, by Gini impurity, and its classes on the left and in all."""
        left = counts.cumsum(axis=2)
        right = left[:, :, -1:] - left
        lefts, rights = left.sum(axis=3), right.sum(axis=3)
        purity = (left**2).sum(axis=3) / np.maximum(lefts, 1) + (right**2).sum(axis=3) / np.maximum(rights, 1)
        purity[np.minimum(lefts, rights) < max(1, self.least_rows)] = 0
        whole = left[:, 0, -1]
        purity, nodes = purity.reshape(len(counts), -1), np.arange(len(counts))
        place = purity.argmax(axis=1)
        gains = purity[nodes, place] > (whole**2).sum(axis=1) / whole.sum(axis=1) * (1 + 1e-12)
        feature, cut = np.divmod(place, RANGES)
        return np.where(gains, candidates[nodes, feature], -1), cut, left[nodes, feature, cut], whole

    def table(self, tree: np.ndarray, number: np.ndarray, feature: np.ndarray, cut: np.ndarray, totals: np.ndarray) -> pa.Table:
        """Rows of ``NODES``. The nodes below node n are 2n and 2n + 1."""
        thresholds = np.zeros((len(self.cuts) + 1, RANGES))  # the last row is for leaves
        for place, cuts in enumerate(self.cuts):
            thresholds[place, :len(cuts)] = cuts
        split, votes = feature >= 0, totals / totals.sum(axis=1, keepdims=True)
        return pa.table({
            "tree": tree.astype(np.int32), "node": number, "feature": feature.astype(np.int32), "threshold": thresholds[feature, np.where(split, cut, 0)],
            "left": np.where(split, 2 * number, -1), "right": np.where(split, 2 * number + 1, -1),
            "votes": pa.ListArray.from_arrays(pa.array(np.arange(len(votes) + 1) * self.classes, pa.int32()), votes.ravel())})

    def below(self, tree: int, number: int, values: np.ndarray, weight: np.ndarray) -> pa.Table:
        """All nodes from node ``number`` down, grown level by level from its rows."""
        numbers, row, node, found = np.array([number]), np.arange(len(values)), np.zeros(len(values), np.int64), []
        weight = weight.astype(float)
        while len(numbers):
            totals = np.bincount(node * self.classes + values[row, -1], weight, len(numbers) * self.classes).reshape(-1, self.classes)
            feature, cut = np.full(len(numbers), -1), np.zeros(len(numbers), np.int64)
            mixed = np.flatnonzero(((totals > 0).sum(axis=1) > 1) & (numbers < 1 << self.max_depth))
            place = np.full(len(numbers), -1)
            place[mixed] = np.arange(len(mixed))
            stay = place[node] >= 0
            row, node, weight = row[stay], node[stay], weight[stay]
            if len(mixed):
                candidates = self.candidates(np.full(len(mixed), tree), numbers[mixed])
                feature[mixed], cut[mixed], *_ = self.best(self.counted(values, row, place[node], weight, candidates), candidates)
            found.append((numbers, feature, cut, totals))
            split = np.flatnonzero(feature >= 0)
            place = np.full(len(numbers), -1)
            place[split] = 2 * np.arange(len(split))
            stay = place[node] >= 0
            row, node, weight = row[stay], node[stay], weight[stay]
            node = place[node] + (values[row, feature[node]] > cut[node])
            numbers = np.stack([2 * numbers[split], 2 * numbers[split] + 1], axis=1).ravel()
        numbers, *others = map(np.concatenate, zip(*found))
        return self.table(np.full(len(numbers), tree), numbers, *others)


@dataclass
class Top:
    """The nodes near the roots, tree by tree at first: node t is the root of tree t."""

    tree: np.ndarray
    number: np.ndarray
    totals: np.ndarray  # rows by class, as drawn (as expected, until the root is split)
    feature: np.ndarray  # -1: not split here
    cut: np.ndarray
    left: np.ndarray  # the node on the right is the next one

    def reached(self, values: np.ndarray, first: int, last: int) -> np.ndarray:
        """The nodes that rows come to in trees ``first`` to ``last`` - 1, tree by tree."""
        node, row = np.repeat(np.arange(first, last), len(values)), np.tile(np.arange(len(values)), last - first)
        moving = np.flatnonzero(self.feature[node] >= 0)
        while len(moving):
            at = node[moving]
            node[moving] = at = self.left[at] + (values[row[moving], self.feature[at]] > self.cut[at])
            moving = moving[self.feature[at] >= 0]
        return node

    def split(self, nodes: np.ndarray, feature: np.ndarray, cut: np.ndarray, lefts: np.ndarray) -> None:
        self.feature[nodes], self.cut[nodes], self.left[nodes] = feature, cut, len(self.tree) + 2 * np.arange(len(nodes))
        below = np.stack([lefts, self.totals[nodes] - lefts], axis=1).reshape(-1, lefts.shape[1])
        numbers = np.stack([2 * self.number[nodes], 2 * self.number[nodes] + 1], axis=1).ravel()
        none = np.full(len(numbers), -1)
        for name, more in (("tree", np.repeat(self.tree[nodes], 2)), ("number", numbers), ("totals", below), ("feature", none), ("cut", none), ("left", none)):
            setattr(self, name, np.concatenate([getattr(self, name), more]))


def _scattered(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _stored_blocks(train: DataFrame, rows: int, cuts: list[np.ndarray], path: str) -> DataFrame:
    """``block, values`` (a byte for each feature's range and one for the class) and ``copies`` of each row."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(cuts))
            # Values beyond the last cut, NaN among them, are in the last range.
            places = [np.searchsorted(cut, features[:, n]) for n, cut in enumerate(cuts)]
            values = np.stack([*places, batch["label"].to_numpy()], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"values": _cut(values, np.arange(len(values) + 1))})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([TaskContext.get().partitionId() << 32 | number], pa.int64()),
                "values": [b"".join(batch["values"].to_pylist())], "copies": [batch["copies"].to_numpy().tobytes()]})

    # Sorted, so that what trees draw does not depend on the order in which rows arrive.
    distinct = train.mapInArrow(ranges, "values binary").groupBy("values").agg(F.count("*").alias("copies"))
    dealt = distinct.repartition(math.ceil(rows / ROWS_PER_BLOCK), "values").sortWithinPartitions("values")
    dealt.mapInArrow(pack, "block long, values binary, copies binary").write.mode("overwrite").parquet(path)
    return train.sparkSession.read.parquet(path)


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of the rows of ``values``, as one binary value from each of ``ends`` to the next."""
    offsets = (ends * values[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _drawn(batches: Iterator[pa.RecordBatch], growth: Growth, trees: int) -> Iterator[tuple[np.ndarray, int, int, np.ndarray]]:
    """Each block's values with some trees (first, last + 1) and how often these draw each row, tree by tree."""
    for batch in batches:
        for block, values, copies in zip(*(batch[name].to_pylist() for name in ("block", "values", "copies"))):
            values, copies = np.frombuffer(values, np.uint8).reshape(-1, len(growth.cuts) + 1), np.frombuffer(copies, np.int64)
            together = max(1, WALKS // len(values))
            for first in range(0, trees, together):
                last = min(trees, first + together)
                draws = np.random.default_rng([growth.seed, block, first]).poisson(copies, (last - first, len(copies)))
                yield values, first, last, draws.ravel()


def _split_top(blocks: DataFrame, growth: Growth, top: Top, trees: int, nodes: np.ndarray) -> np.ndarray:
    """Splits ``nodes`` of ``top``, which are in the order of their trees, and returns those below them."""
    candidates = growth.candidates(top.tree[nodes], top.number[nodes])
    place = np.full(len(top.tree), -1)
    place[nodes] = np.arange(len(nodes))
    starts = np.searchsorted(top.tree[nodes], np.arange(trees + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(nodes), candidates.shape[1], RANGES, growth.classes))
        for values, first, last, draws in _drawn(batches, growth, trees):
            begin, end = starts[first], starts[last]
            if begin < end:
                at = place[top.reached(values, first, last)]
                held = np.flatnonzero((at >= 0) & (draws > 0))
                total[begin:end] += growth.counted(values, held % len(values), at[held] - begin, draws[held], candidates[begin:end])
        if total.any():
            groups = range(0, len(nodes), NODES_PER_GROUP)
            yield pa.RecordBatch.from_pydict({"first": pa.array(groups, pa.int64()), "counts": [
                total[group:group + NODES_PER_GROUP].astype(np.int64).tobytes() for group in groups]})

    def choose(parts: pa.Table) -> pa.Table:
        first = parts["first"][0].as_py()
        among = candidates[first:first + NODES_PER_GROUP]
        counts = sum(np.frombuffer(part.as_buffer(), np.int64) for part in parts["counts"])
        feature, cut, left, whole = growth.best(counts.reshape(len(among), -1, RANGES, growth.classes).astype(float), among)
        return pa.table({"place": first + np.arange(len(among)), "feature": feature, "cut": cut, "lefts": list(left), "totals": list(whole)})

    found = blocks.mapInArrow(count, "first long, counts binary").groupBy("first").applyInArrow(
        choose, "place long, feature long, cut long, lefts array<double>, totals array<double>").toArrow().sort_by("place")
    feature, cut = found["feature"].to_numpy(), found["cut"].to_numpy()
    lefts, top.totals[nodes] = (found[name].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1) for name in ("lefts", "totals"))
    split, before = feature >= 0, len(top.tree)
    top.split(nodes[split], feature[split], cut[split], lefts[split])
    return np.arange(before, len(top.tree))


def grow_trees(train: DataFrame, rows: int, num_trees: int, seed: int, max_depth: int, min_rows_per_node: int, path: str) -> None:
    """Grow ``num_trees`` trees on array ``features`` and ``label`` (0, 1, ...) and store their nodes at ``path``/nodes."""
    spark = train.sparkSession
    train = train.select("features", "label").persist()
    width = train.select(F.size("features")).first()[0]
    shares = [n / RANGES for n in range(1, RANGES)]
    found = train.agg(F.max("label"), *[F.percentile_approx(F.nanvl(F.col("features")[n], F.lit(None)), shares) for n in range(width)]).first()
    cuts = [np.unique(np.array(values or [], float)) for values in found[1:]]
    growth = Growth(cuts, int(found[0]) + 1, seed, max_depth, min_rows_per_node)
    blocks = _stored_blocks(train, rows, cuts, f"{path}/rows")

    none = np.full(num_trees, -1)
    labels = dict(train.groupBy("label").count().collect())
    train.unpersist()
    expected = np.array([labels.get(label, 0) for label in range(growth.classes)], float)
    top = Top(np.arange(num_trees), np.ones(num_trees, np.int64), np.tile(expected, (num_trees, 1)), none.copy(), none.copy(), none.copy())

    def large(nodes: np.ndarray) -> np.ndarray:
        totals = top.totals[nodes]
        return nodes[(totals.sum(axis=1) > ROWS_PER_NODE) & ((totals > 0).sum(axis=1) > 1) & (top.number[nodes] < 1 << max_depth)]

    level = large(np.arange(num_trees))
    while len(level):
        level = level[np.argsort(top.tree[level], kind="stable")]
        parts = np.array_split(level, math.ceil(len(level) / NODES_PER_JOB))
        level = large(np.concatenate([_split_top(blocks, growth, top, num_trees, part) for part in parts]))

    sizes = top.totals.sum(axis=1)
    leaf = (sizes > ROWS_PER_NODE) | ((top.totals > 0).sum(axis=1) < 2) | (top.number >= 1 << max_depth)
    known = np.flatnonzero((top.feature >= 0) | leaf)
    near_roots = growth.table(*(getattr(top, name)[known] for name in ("tree", "number", "feature", "cut", "totals")))
    unfinished = (top.feature < 0) & ~leaf

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, first, last, draws in _drawn(batches, growth, num_trees):
            node = top.reached(values, first, last)
            held = np.flatnonzero(unfinished[node] & (draws > 0))
            held = held[np.argsort(node[held], kind="stable")]
            nodes, starts = np.unique(node[held], return_index=True)
            ends = np.append(starts, len(held))
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array(top.tree[nodes], pa.int32()), "node": top.number[nodes],
                "values": _cut(values[held % len(values)], ends), "draws": _cut(draws[held, None].astype(np.int32), ends)})

    def finish(parts: pa.Table) -> pa.Table:
        values, draws = (np.concatenate([np.frombuffer(part.as_buffer(), kind) for part in parts[name]])
                         for name, kind in (("values", np.uint8), ("draws", np.int32)))
        return growth.below(parts["tree"][0].as_py(), parts["node"][0].as_py(), values.reshape(len(draws), -1), draws)

    sent = blocks.mapInArrow(send, "tree int, node long, values binary, draws binary")
    # Several nodes for each task, so that tasks take about the same time.
    grown = sent.repartition(4 * spark.sparkContext.defaultParallelism, "tree", "node").groupBy("tree", "node").applyInArrow(finish, NODES)
    grown.unionByName(spark.createDataFrame(near_roots, NODES)).write.mode("overwrite").parquet(f"{path}/nodes")
