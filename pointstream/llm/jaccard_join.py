"""Joining documents whose sets of word n-grams are nearly equal, exactly.

Two sets that are similar enough differ in at most so many n-grams. If the
n-grams are dealt by hash into more segments than that, at least one segment is
the same in both (the pigeonhole principle), so sets only need to meet where a
segment agrees. A segment that is also indexed with each of its n-grams left out
bears one difference, and so stands for two. Which segments get that is decided
by cost, for each band of set sizes.

Equal sets are one node. In a few turns, every segment offers one of its nodes to
those of other groups, and each node is compared with the most alike of all it is
offered. Only nodes that are still apart afterwards are compared in full, so large
groups of near copies are joined without listing all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pointstream.llm.components import connected_components
from pointstream.llm.tables import documents, passing, saved
from pointstream.llm.word_arrays import MULTIPLIER, blocks, mix, shingle_hashes, word_hashes

#: Comparing two sets' sketches costs this much of what it costs to index one segment.
PAIR_COST = 0.03
#: How often an n-gram of one document is the same as a given one of an unrelated document.
COMMON = 1e-3
#: Longs in a sketch: each n-gram flips one of its bits, so sets differ at least in as many n-grams as sketches in bits.
SKETCH = 8
#: At most so many rows of two numbers are sent to all executors; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: So often each node is compared with one node of another group before all that are still apart are compared.
TURNS = 3


def size_band(size: int, percent: int) -> tuple[int, int, int]:
    """Number, smallest and largest size of the band that ``size`` lies in.

    A set's similar partners lie in its own band or a neighbouring one.
    """
    band, low = 0, 1
    while (high := low * 100 // percent) < size:
        band, low = band + 1, high + 1
    return band, low, high


def allocation(low: int, high: int, percent: int, rows: int) -> tuple[int, int, int]:
    """Number of segments, how many are also indexed with one n-gram left out, and how many may be thin.

    This is for sets of ``low`` to ``high`` n-grams and their longer partners.
    Thin segments, which would meet in their emptiness, are not indexed, so there
    are as many segments more as sets usually have thin ones. Of all splits that
    outnumber the largest difference the one with the least expected cost is taken.
    """
    differences = (100 - percent) * (high + high * 100 // percent) // (100 + percent)
    options = []
    for plain in range((differences + 2) // 2, differences + 2):
        twice = differences + 1 - plain
        size = low / plain
        thin = (plain + twice * size) * math.exp(-size)
        spare = math.ceil(thin + 4 * math.sqrt(thin))
        segments = plain + spare * (2 if twice else 1)
        meetings = rows / 2 * COMMON * (size * math.exp(-size))**2 * (segments + twice * 2 * size)
        options.append((segments + twice * size + PAIR_COST * meetings, segments, twice, spare))
    return min(options)[1:]


def signatures(shingles: np.ndarray, percent: int, rows: int, known: dict) -> np.ndarray:
    """Keys of a sorted set's segments, as a member of its own size band and as a longer partner of the band below.

    ``known`` keeps the allocations found so far, by size band.
    """
    band, low, high = size_band(len(shingles), percent)
    schemes = [(band, low, high)]
    if band:
        schemes.append(size_band(low - 1, percent))
    mixed = mix(shingles + MULTIPLIER)
    sums = np.append(np.uint64(0), np.cumsum(mixed))
    keys = []
    for number, smallest, largest in schemes:
        if number not in known:
            known[number] = allocation(smallest, largest, percent, rows)
        segments, twice, spare = known[number]
        edges = np.arange(1, segments, dtype=np.uint64) * np.uint64((2**64 - 1) // segments)
        bounds = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        sizes = np.diff(bounds)
        # Two sets that both have more thin segments than expected meet in these; otherwise some other segment agrees.
        thin = (sizes == 0).sum() + (sizes[:twice] == 1).sum()
        least = 0 if thin > spare else 1
        names = mix(np.arange(segments, dtype=np.uint64) + np.uint64(number << 32) + np.uint64(1))
        keys.append(mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ names)[sizes >= least])
        if twice:
            of = np.repeat(np.arange(twice), sizes[:twice])
            left_out = (sums[bounds[of + 1]] - sums[bounds[of]] - mixed[:len(of)]) ^ names[of]
            keys.append(mix(left_out)[sizes[of] > least])
    return np.unique(np.concatenate(keys))


def whole_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch with two to four bits for each n-gram (at least ``SKETCH`` longs), which tells large sets apart too."""
    bits = max(64 * SKETCH, 2 << max(0, len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def folded(sketch: np.ndarray, longs: int) -> np.ndarray:
    """The same set's sketch of only so many longs."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, longs), axis=0)


def _index(docs: DataFrame, words: int, percent: int, rows: int) -> DataFrame:
    """``doc_id, text_id, n_shingles, node, s0.., sketch, keys`` for every document; ``node`` names its set.

    Of equal sets in one task only the first has keys, so copies don't pile up at their segments.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        seen: set = set()  # sets whose keys this task has given
        for batch in batches:
            first = 0
            for block in blocks(batch.column("text")):
                sizes, nodes, sketches, whole, keys = [], [], [], [], []
                for shingles in shingle_hashes(*word_hashes(block), words):
                    sizes.append(len(shingles))
                    nodes.append(mix(np.sum(mix(shingles ^ MULTIPLIER), dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0])
                    sketch = whole_sketch(shingles)
                    sketches.append(folded(sketch, SKETCH))
                    whole.append(sketch.tobytes())
                    first_time = len(shingles) and nodes[-1] not in seen
                    keys.append(signatures(shingles, percent, rows, known).view(np.int64) if first_time else np.empty(0, np.int64))
                    seen.add(nodes[-1])
                sketches = np.array(sketches)
                ends = np.append(0, np.cumsum([len(k) for k in keys]))
                rest = batch.slice(first, len(block)).drop_columns(["text"])
                first += len(block)
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(sizes, pa.int64()), pa.array(np.array(nodes, np.uint64).view(np.int64)),
                     *(pa.array(sketches[:, n]) for n in range(SKETCH)), pa.array(whole, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))],
                    [*rest.schema.names, "n_shingles", "node", *_sketch(), "sketch", "keys"])

    rows_in = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    return rows_in.mapInArrow(index, f"doc_id {dict(docs.dtypes)['doc_id']}, text_id long, n_shingles long, node long, "
                              + ", ".join(f"{name} long" for name in _sketch()) + ", sketch binary, keys array<long>")


def _sketch(prefix: str = "") -> list[str]:
    return [f"{prefix}s{n}" for n in range(SKETCH)]


def _unlike() -> Column:
    """In how many bits the sketches of ``a_`` and ``b_`` differ."""
    return sum((F.bit_count(F.col(x).bitwiseXOR(F.col(y))) for x, y in zip(_sketch("a_"), _sketch("b_"))), F.lit(0))


def _may_link(percent: int) -> Column:
    """Whether the sketches of ``a_`` and ``b_`` allow their sets to be similar enough."""
    return _unlike() * (100 + percent) <= (100 - percent) * (F.col("a_n_shingles") + F.col("b_n_shingles"))


def _with_prefix(nodes: DataFrame, prefix: str) -> DataFrame:
    return nodes.select(*[F.col(name).alias(prefix + name) for name in ("node", "n_shingles", *_sketch())])


def _verified(pairs: DataFrame, index: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows ``a, b`` of ``pairs`` whose n-gram sets are similar enough, found from the texts and stored.

    Whole sketches rule out most others first, so few texts are moved: each
    ``a`` to its ``b``, and each ``b`` once.
    """

    @arrow_udf("boolean")
    def may_be(left: pa.Array, right: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for x, y, size in zip(left, right, sizes.to_pylist()):
            x, y = (np.frombuffer(sketch.as_py(), np.int64) for sketch in (x, y))
            longs = min(len(x), len(y))
            unlike = int(np.bitwise_count((folded(x, longs) ^ folded(y, longs)).view(np.uint64)).sum())
            out.append(unlike * (100 + percent) <= (100 - percent) * size)
        return pa.array(out, pa.bool_())

    @arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = (next(shingle_hashes(*word_hashes(next(blocks(pa.array([text.as_py()], pa.string())))), words)) for text in (x, y))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(out, pa.bool_())

    with passing(docs.sparkSession) as keep:
        pairs = keep(pairs.distinct(), "offered_pairs")
        side = lambda name: (nodes.join(pairs.select(F.col(name).alias("node")).distinct(), "node", "left_semi")
                             .select(F.col("node").alias(name), F.col("n_shingles").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch")))
        alike = keep(pairs.join(side("a"), "a").join(side("b"), "b")
                     .where(may_be("a_sketch", "b_sketch", F.col("a_size") + F.col("b_size"))).select("a", "b"), "pairs")
        wanted = alike.select(F.col("a").alias("node")).unionByName(alike.select(F.col("b").alias("node"))).distinct()
        # One document stands for each node.
        wanted = keep(index.select("node", "doc_id", "text_id").join(wanted, "node").groupBy("node")
                      .agg(F.min(F.struct("doc_id", "text_id")).alias("of")).select("node", "of.*"), "wanted")
        number = wanted.count()
        few = F.broadcast(wanted) if number <= BROADCAST_ROWS else wanted
        texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
        texts = keep(texts.join(few, texts["doc_id"].eqNullSafe(few["doc_id"]) & (texts["text_id"] == few["text_id"])).select("node", "text"), "texts")
        if texts.count() > number:  # some rows are repeated
            texts = keep(texts.dropDuplicates(["node"]), "different_texts")
        right = texts.join(alike.select(F.col("b").alias("node")).distinct(), "node", "left_semi")
        return saved(alike.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
                     .join(right.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
                     .where(similar("left", "right")).select("a", "b"), "similar_pairs")


def _most_alike(members: DataFrame, nodes: DataFrame, percent: int, turn: int) -> DataFrame:
    """``a, b``: for each node the most alike, by sketch, of the nodes of other groups that its segments offer.

    A segment offers one node, so this grows with the segments and not with their pairs. In
    the first turn it is the smallest, around which groups form; later it is any.
    """
    order = F.xxhash64("node", "key", F.lit(turn)) if turn else F.lit(0)
    offered = members.groupBy("key").agg(F.min(F.struct(order.alias("order"), "node", "group")).alias("offered"))
    pairs = (members.join(offered, "key").where(F.col("group") != F.col("offered.group"))
             .select(F.col("node").alias("a_node"), F.col("offered.node").alias("b_node")).distinct())
    return (pairs.join(_with_prefix(nodes, "a_"), "a_node").join(_with_prefix(nodes, "b_"), "b_node").where(_may_link(percent))
            .groupBy(F.col("a_node").alias("a")).agg(F.min_by("b_node", F.struct(_unlike(), "b_node")).alias("b")))


def _between_groups(members: DataFrame) -> DataFrame:
    """The rows ``key, node, group`` of segments that hold several groups; of segments with the same nodes one is enough."""
    same = [F.bit_xor(F.xxhash64("node", F.lit(n))).alias(f"nodes{n}") for n in range(2)]
    segments = members.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most"), *same).where("least <> most")
    return members.join(segments.groupBy("nodes0", "nodes1").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, text_id, n_shingles, group`` for every row of ``docs(doc_id, text)``, stored; sets without n-grams have no group."""
    with passing(docs.sparkSession) as keep:
        with passing(docs.sparkSession) as keep_keys:
            keyed = keep_keys(_index(docs, words, percent, docs.count()), "segments")
            index = keep(keyed.select("doc_id", "text_id", "n_shingles", "node"), "index")
            nodes = keep(keyed.drop("keys", "doc_id", "text_id").where("n_shingles > 0").dropDuplicates(["node"]), "nodes")
            segment = Window.partitionBy("key")
            shared = keep(keyed.select("node", F.explode("keys").alias("key"))
                          .withColumns({"first": F.min("node").over(segment), "last": F.max("node").over(segment)})
                          .where("first <> last").select("key", "node").distinct(), "shared_segments")

        links, members = None, shared.select("key", "node", F.col("node").alias("group"))
        for turn in range(TURNS):
            found = _verified(_most_alike(members, nodes, percent, turn), index, nodes, docs, words, percent)
            links = found if links is None else links.unionByName(found)
            grouped = saved(connected_components(links), "groups")
            members = keep(_between_groups(shared.join(grouped, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group"))),
                           f"still_apart_{turn}")

        members = members.join(nodes.drop("sketch"), "node")
        side = lambda prefix: members.select("key", *[F.col(name).alias(prefix + name) for name in ("node", "group", "n_shingles", *_sketch())])
        apart = (side("a_").join(side("b_"), "key").where((F.col("a_node") < F.col("b_node")) & (F.col("a_group") != F.col("b_group")) & _may_link(percent))
                 .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
        component = connected_components(links.unionByName(_verified(apart, index, nodes, docs, words, percent)))
        group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("group")
        return saved(index.join(component, "node", "left").select("doc_id", "text_id", "n_shingles", group), "groups_of_rows")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    A document's set holds its distinct runs of ``words`` words (all its words,
    if it has fewer; nothing without words). Documents are linked if their sets'
    intersection is at least ``percent`` % of their union; empty sets are linked
    with nothing. ``component_id`` is the smallest id reachable over links.
    Repeated rows are linked like any equal texts. Rows without an id are linked
    too, but name no group unless all its ids are null. Other columns take no
    part. An empty table gives an empty result.
    """
    rows = _grouped(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), words, percent)
    least = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (rows.join(least, "group", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each linked group only one row stays, that with the smallest id.

    Ids may repeat or be null (these come last); texts without words all stay.
    """
    rows = _grouped(docs.select("doc_id", "text"), words, percent).where("group is not null")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id")
    groups = rows.groupBy("group").agg(F.min(first).alias("stays"), F.count("*").alias("size")).where("size > 1")
    # Ids and texts name the rows, so that no text needs to be stored again. Few are named by both alike.
    named = saved(rows.join(groups, "group").groupBy(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id"))
                  .agg(F.bool_or(first == F.col("stays")).alias("_stays"), F.count("*").alias("_rows")).where("not _stays or _rows > 1"), "copies")
    texts = docs.withColumn("_text", F.xxhash64("text"))
    same = texts["doc_id"].eqNullSafe(named["_id"]) & (texts["_text"] == named["_text_id"])
    repeated = texts.join(named.where("_stays"), same, "left_semi").dropDuplicates(["doc_id", "_text"])
    return texts.join(named, same, "left_anti").unionByName(repeated).select(*docs.columns)


def near_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word runs agree to at least 90 %."""
    return link_documents(documents(spark, root), words=3, percent=90)
