"""Shuffling documents into shards through a permutation that can be computed.

Every row has a global row number; a Feistel network maps the numbers
``0 .. rows - 1`` onto themselves. The permuted number alone tells a row's shard
and slot, so a loader can find any row, or the row at any place, without an
index, and the same seed always gives the same shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pointstream.llm.ordering import bucket_bits, running_totals
from pointstream.llm.tables import documents, saved

SHARDS = 16
SEED = 20
ROUNDS = 6


def _half_bits(rows: int) -> int:
    """Bits in each half of the smallest even-width block that holds ``rows`` numbers."""
    return max(1, (max(rows - 1, 1).bit_length() + 1) // 2)


def _round_value(half: np.ndarray, key: int, mask: int) -> np.ndarray:
    mixed = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)) & np.uint64(mask)


def _network(numbers: np.ndarray, rows: int, seed: int, inverse: bool) -> np.ndarray:
    bits = _half_bits(rows)
    mask = (1 << bits) - 1
    keys = [int(k) for k in np.random.default_rng(seed).integers(1, 2**62, ROUNDS)]
    left, right = numbers >> np.uint64(bits), numbers & np.uint64(mask)
    for key in reversed(keys) if inverse else keys:
        if inverse:
            left, right = right ^ _round_value(left, key, mask), left
        else:
            left, right = right, left ^ _round_value(right, key, mask)
    return (left << np.uint64(bits)) | right


def permute(numbers: np.ndarray, rows: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """Permutes numbers of ``0 .. rows - 1`` among themselves; ``inverse`` undoes it.

    The network works on the next power of four; a number that lands at or
    beyond ``rows`` walks on along its cycle until it is back in range.
    """
    out = _network(np.asarray(numbers).astype(np.uint64), rows, seed, inverse)
    while (outside := out >= rows).any():
        out[outside] = _network(out[outside], rows, seed, inverse)
    return out.astype(np.int64)


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, row_number, shard, slot``.

    Shards differ by at most one row and slots run from 0 without gaps. A null
    text counts as empty, a null id is an ordinary value, and repeated rows each
    get a place of their own. An empty table gives an empty result. Other
    columns of ``docs`` take no part.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.lit(1).alias("_one"))
                 .withColumn("_hash", F.xxhash64("doc_id", "text_crc32", "size")), "row_keys")
    count = rows.count()

    @pandas_udf("long")
    def permuted(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), count, seed))

    numbered = running_totals(rows, "_one", "_hash", bucket_bits(count), into="_running")
    return (numbered.withColumn("row_number", F.col("_running") - 1)
            .withColumn("_place", permuted("row_number"))
            .select("doc_id", "size", "text_crc32", "row_number", (F.col("_place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("_place") / shards).cast("long").alias("slot")))


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes when the corpus is shuffled into 16 shards of equally many rows."""
    placed = shard_documents(documents(spark, root))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")
