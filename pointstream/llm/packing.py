"""Packing documents into training sequences of several permitted lengths.

Best-fit packing with bins of variable capacity: pieces go, longest first, into
the open sequence they fill best; if none has room, a sequence of the length that
costs least for what can still fill it is opened; in the end each sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.llm.ordering import ROWS_PER_BUCKET, bucket_bits, leading_bits
from pointstream.llm.tables import documents, saved, word_count

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: What a sequence costs besides its words, in words: starting it, and attention, which grows with the square of the length.
SEQUENCE_COST = 16
ATTENTION_SPAN = 65_536
PIECES = "sequence_id long, sequence_length int, position int, doc_id long, start long, length int"


def sequence_cost(length: int) -> float:
    return length + SEQUENCE_COST + length**2 / ATTENTION_SPAN


def best_fit(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece, and each bin's final length.

    No piece may be longer than the longest permitted length.
    """
    lengths = sorted(lengths)
    left = int(sizes.sum())
    bins = np.empty(len(sizes), np.int64)
    used, room = [], []
    by_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    open_rooms = 0  # bit r is set while some bin has room r
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        fitting = open_rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = by_room[free].pop()
            if not by_room[free]:
                open_rooms ^= 1 << free
        else:
            free = min((n for n in lengths if n >= size), key=lambda n: (sequence_cost(n) / min(n, left), n))
            at = len(used)
            used.append(0)
            room.append(0)
        bins[piece] = at
        used[at] += size
        room[at] = free - size
        if room[at]:
            by_room[room[at]].append(at)
            open_rooms |= 1 << room[at]
        left -= size
    return bins, np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, int)


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, rows_per_group: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per piece of a document: ``sequence_id, sequence_length, position, doc_id, start, length``.

    A document is its words and one closing mark, so that empty and null texts
    take one place. A document longer than the longest sequence is cut into full
    sequences and a rest; ``start`` is the piece's first word. Documents are dealt
    by hash into groups of about ``rows_per_group``, each packed on its own: only
    a group's last few sequences stay partly empty. Repeated rows are packed each.
    """
    longest = max(lengths)
    sized = saved(docs.select("doc_id", (word_count("text") + 1).alias("size")), "sizes")
    bits = bucket_bits(sized.count(), rows_per_group)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        size = group["size"].to_numpy()
        pieces = -(-size // longest)
        row = np.repeat(np.arange(len(group)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
        length = np.minimum(size[row] - start, longest)
        bins, final = best_fit(length, lengths)
        out = pd.DataFrame({"sequence_id": (int(group["_group"].iloc[0]) << 32) + bins, "sequence_length": final[bins],
                            "doc_id": group["doc_id"].astype("Int64").to_numpy()[row], "start": start, "length": length})
        out["position"] = out.groupby("sequence_id").cumcount()
        return out[["sequence_id", "sequence_length", "position", "doc_id", "start", "length"]]

    return (sized.withColumn("_group", leading_bits(F.xxhash64("doc_id", "size"), bits))
            .groupBy("_group").applyInPandas(pack, PIECES))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 512 to 8,192 words that together hold every document once."""
    return pack_documents(documents(spark, root))
