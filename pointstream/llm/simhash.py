"""SimHash fingerprints of documents, and the search for close ones.

Every pair of neighbouring words is a term. A term's 64-bit hash votes for or
against each bit of the fingerprint, once for each time the term occurs, so
texts that share most of their terms get fingerprints that differ in few bits.
All work is done by Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.llm.tables import documents, saved

BITS = 64
#: Votes are counted four bits at a time: each 16-bit field of a long counts for one bit of the hash.
FIELDS = 0x0001000100010001
#: So many terms can vote before the top field, which holds the long's sign, could overflow.
TERMS_PER_COUNT = 32_767
RADIUS = 3
BLOCKS = 6
#: Rows that are put in order together when documents are lined up by id, and the most ranges of ids.
ROWS_PER_RANGE = 4096
MOST_RANGES = 100_000
PERCENTILES = 256


def terms(text: Column) -> Column:
    """Hashes of the text's terms: each word with the one after it; the last word stands alone."""
    words = F.split(text, r"[\x00-\x20]+")
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda word, following: F.xxhash64(word, following))


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys, fingerprint`` (a long) for every row; ``keys`` together must be unique.

    Null texts count as empty; an empty text has a fingerprint like any other.
    """
    votes = [F.sum(F.shiftrightunsigned("_term", shift).bitwiseAND(F.lit(FIELDS))).alias(f"_v{shift}") for shift in range(16)]
    counted = (texts.select(*keys, F.posexplode(terms(F.coalesce(text, F.lit("")))).alias("_at", "_term"))
               .groupBy(*keys, F.floor(F.col("_at") / TERMS_PER_COUNT).alias("_part")).agg(F.count("*").alias("_terms"), *votes))
    per_bit = [F.sum(F.shiftrightunsigned(f"_v{bit % 16}", bit // 16 * 16).bitwiseAND(F.lit(0xFFFF))).alias(f"_b{bit}") for bit in range(BITS)]
    summed = counted.groupBy(*keys).agg(F.sum("_terms").alias("_terms"), *per_bit)
    ones = [F.shiftleft((F.col(f"_b{bit}") * 2 > F.col("_terms")).cast("long"), bit) for bit in range(BITS)]
    return summed.select(*keys, reduce(Column.bitwiseOR, ones).alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """The share of equal bits, 0 to 1."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs ``query, fingerprint, distance`` of distinct fingerprints at most ``radius`` bits apart.

    Both tables have a column ``fingerprint``. The bits are cut into ``blocks``;
    two fingerprints within the radius agree on at least ``blocks - radius``
    whole blocks. There is one table for each choice of so many blocks, keyed
    by their bits, and a pair is reported from the first table that finds it.
    """
    edges = [BITS * block // blocks for block in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in
              (sum(chosen) for chosen in combinations(masks, blocks - radius))]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        return (rows.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
                .select(name, F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(mask)) for mask in signed])).alias("_table", "_key")))

    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    earlier = F.exists(F.slice(F.array(*map(F.lit, signed)), 1, F.col("_table")), lambda mask: differ.bitwiseAND(mask) == 0)
    return (tables(queries, "query").join(tables(index, "fingerprint"), ["_table", "_key"])
            .where((F.bit_count(differ) <= radius) & ~earlier)
            .select("query", "fingerprint", F.bit_count(differ).alias("distance")))


def _id_ranges(docs: DataFrame, rows_per_range: int) -> Column:
    """A column that numbers ranges of ``doc_id``, in order, each of about ``rows_per_range`` rows.

    Percentiles cut the ids coarsely; each part is cut evenly, so ids need not be dense.
    """
    count = docs.count()
    coarse = min(PERCENTILES, max(1, count // rows_per_range))
    fine = max(1, min(count // rows_per_range, MOST_RANGES) // coarse)
    cuts = docs.select(F.percentile_approx("doc_id", [n / coarse for n in range(coarse + 1)], 10_000)).first()[0]
    cuts = F.array(*map(F.lit, sorted(set(cuts or [0]))))
    part = F.greatest(F.size(F.filter(cuts, lambda cut: cut <= F.col("doc_id"))), F.lit(1))
    low, high = F.get(cuts, part - 1), F.get(cuts, part)
    within = F.least(F.floor((F.col("doc_id") - low) / (high - low) * fine), F.lit(fine - 1))
    return F.coalesce(part * fine + F.coalesce(within, F.lit(0)), F.lit(0)).cast("long")


def lined_up(docs: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Documents by descending id, each with the next one's text; the first follows the last.

    Returns ``span, place, guest, doc_id, text, next_text``. Each range of ids
    is ordered on its own. The first row of a range also stands, as a guest, at
    the end of the range before it, where it is the next document of the last
    row; guests are not results. Null ids come last; null texts count as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("span", _id_ranges(docs, rows_per_range))
    by_span = Window.orderBy("span")
    heads = (docs.groupBy("span").agg(F.max("doc_id").alias("doc_id"))
             .select("doc_id", F.coalesce(F.lead("span").over(by_span), F.min("span").over(Window.partitionBy())).alias("_before")))
    # At most MOST_RANGES (and one part per percentile) rows of two numbers.
    guests = docs.join(F.broadcast(heads), docs["doc_id"].eqNullSafe(heads["doc_id"])).select(
        docs["doc_id"], "text", F.col("_before").alias("span"), F.lit(True).alias("guest"))
    order = Window.partitionBy("span").orderBy("guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    return (docs.withColumn("guest", F.lit(False)).unionByName(guests)
            .select("span", F.row_number().over(order).alias("place"), "guest", "doc_id", "text", F.lead("text").over(order).alias("next_text")))


def half_replaced(text: Column, other: Column) -> Column:
    """``text`` with its last half (rounded down) replaced by as many first characters of ``other``, or all it has."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.left(text, F.length(text) - half), F.left(F.coalesce(other, F.lit("")), half))


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edited copy from another document.

    ``near_edited`` compares a document with a copy whose last half comes from
    the next document, ``near_next`` with that next document. For every 50th id,
    ``near_documents`` counts the other documents within the search radius.
    """
    pairs = (lined_up(documents(spark, root))
             .withColumn("edited", half_replaced(F.col("text"), F.col("next_text")))
             .select("span", "place", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                     F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("version")),
                                       F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("version")))).alias("_version")))
    keys = ["span", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    versions = fingerprints(pairs.select(*keys, "_version.*"), [*keys, "is_edited"], "version")
    own, edited = (F.max(F.when(F.col("is_edited") == flag, F.col("fingerprint"))) for flag in (False, True))
    following = F.lead("fingerprint").over(Window.partitionBy("span").orderBy("place"))
    rows = saved(versions.groupBy(*keys).agg(own.alias("fingerprint"), edited.alias("edited")).withColumn("_next", following)
                 .where(~F.col("guest")), "fingerprints")

    copies = rows.groupBy("fingerprint").agg(F.count("*").alias("_documents"))
    found = (near_fingerprints(rows.where(F.col("doc_id") % 50 == 0), copies).join(copies, "fingerprint")
             .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("_documents").alias("_found")))
    as_text = lambda name: F.lpad(F.lower(F.hex(name)), BITS // 4, "0")
    return (rows.join(found, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", as_text("fingerprint").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
                    F.when(F.col("doc_id") % 50 == 0, F.col("_found") - 1).alias("near_documents")))
