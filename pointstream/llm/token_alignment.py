"""Alignment of two tokenizers' tokens through sparse incidence matrices.

A tokenizer cuts a text's bytes into tokens, which is a matrix with a row for each
token and a one for each of its bytes. The product of one tokenizer's matrix with
the other's transpose has an entry wherever two tokens share bytes. Where both end
a token at the same byte, a group ends; the product of the matrices of tokens and
groups links all tokens that share a group.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.llm.tables import documents, saved
from pointstream.llm.word_arrays import blocks

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: How byte-level tokenizers cut texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder fails on longer runs of white space; such texts take the slower one.
LONGEST_SPACE = 100_000
BLOCK_BYTES = 1_000_000


@dataclass
class Matrix:
    """Ones of a sparse matrix in CSR form: row ``r`` has them in the columns ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_spans(cls, ends: np.ndarray) -> Matrix:
        """Row ``r`` covers the columns from the end of the row before it to ``ends[r]``."""
        return cls(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))

    def transposed(self, width: int) -> Matrix:
        ascending = (self.columns[1:] >= self.columns[:-1]).all()
        order = slice(None) if ascending else np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Matrix(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))]), rows[order])

    def times(self, other: Matrix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product's entries, in order.

        Each row of the product is the sum of the rows of ``other`` that this matrix's row names.
        """
        sizes = np.diff(other.starts)[self.columns]
        first = np.cumsum(sizes) - sizes
        picked = other.columns[np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - first, sizes)]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        width = int(other.columns.max(initial=0)) + 1
        entries = rows * width + picked
        if (entries[1:] < entries[:-1]).any():
            entries = np.sort(entries)
        new = np.concatenate([[True], entries[1:] != entries[:-1]])[:len(entries)]
        at = np.flatnonzero(new)
        return entries[at] // width, entries[at] % width, np.diff(np.append(at, len(entries)))


class TokenTables:
    """What is known of each token id: its bytes, how many they are, and its number as text after a separator."""

    def __init__(self, tokens: dict[int, bytes]):
        count = max(tokens) + 1
        pieces = [tokens.get(number, b"") for number in range(count)]
        self.lengths = np.array([len(piece) for piece in pieces])
        self._bytes, self._starts = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(self.lengths) - self.lengths
        self.numbers = {before: np.array([f"{before}{number}" for number in range(count)], object) for before in ",;|"}

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, one after the other."""
        sizes = self.lengths[ids]
        before = np.cumsum(sizes) - sizes
        return self._bytes[np.arange(sizes.sum()) + np.repeat(self._starts[ids] - before, sizes)].tobytes()


class ByteLevelTokenizer(TokenTables):
    """A byte-level BPE tokenizer without special tokens, read from a ``tokenizers`` file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"] for token in model["added_tokens"] if token["special"]}
        letters = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
        others = [byte for byte in range(256) if byte not in letters]
        byte_of = {chr(byte): byte for byte in letters} | {chr(256 + n): byte for n, byte in enumerate(others)}
        vocabulary = {bytes(byte_of[c] for c in token): number for token, number in model["model"]["vocab"].items() if token not in special}
        super().__init__({number: token for token, number in vocabulary.items()})
        self._path = path
        # Merges are ranked by the numbers of the tokens that they make.
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})

    @cached_property
    def _slow(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) > LONGEST_SPACE and re.search(r"\s{%d}" % LONGEST_SPACE, text):
            return self._slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceTokenizer(TokenTables):
    """A SentencePiece tokenizer with byte fallback. It puts a space before the text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(number) for number in range(self._model.get_piece_size())]
        super().__init__({number: bytes([int(piece[3:5], 16)]) if self._model.is_byte(number) else piece.replace("▁", " ").encode()
                          for number, piece in enumerate(pieces)})

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


@dataclass
class Alignment:
    """Tokens of several texts, one after the other, and what connects them.

    ``a`` and ``b`` are the token ids, ``a_text`` and ``b_text`` where each text's
    tokens start. ``links`` holds the positions in ``a`` and ``b`` of every two
    tokens that share bytes, and how many. ``a_group`` and ``b_group`` number the
    groups; a group's tokens are consecutive, so the tokens of ``b`` that share a
    group with ``a[n]`` are ``b[group_links[0][n]:group_links[1][n]]``.
    """

    a: np.ndarray
    b: np.ndarray
    a_text: np.ndarray
    b_text: np.ndarray
    links: tuple[np.ndarray, np.ndarray, np.ndarray]
    a_group: np.ndarray
    b_group: np.ndarray
    group_links: tuple[np.ndarray, np.ndarray]


def align(texts: list[str], first: TokenTables, second: TokenTables) -> Alignment:
    """Aligns the tokens of ``first`` (for a space and the text) with those of ``second`` (which adds the space itself).

    Empty texts have no tokens, and neither have texts whose bytes the tokens of either tokenizer don't give back.
    """
    expected = [f" {text}".encode() if text else b"" for text in texts]
    sides = []
    for one, before in ((first, " "), (second, "")):
        found = [one.encode(before + text) if text else [] for text in texts]
        sides.append((np.fromiter(chain.from_iterable(found), np.int64), np.array([len(ids) for ids in found], np.int64)))
    whole = np.ones(len(texts), bool)
    for one, (ids, counts) in zip((first, second), sides):
        given = one.decode(ids)
        ends = np.append(0, np.cumsum(one.lengths[ids]))[np.append(0, np.cumsum(counts))].tolist()
        whole &= [given[low:high] == text for low, high, text in zip(ends, ends[1:], expected)]
    a, b = (ids[np.repeat(whole, counts)] for ids, counts in sides)
    a_text, b_text = (np.append(0, np.cumsum(counts * whole)) for _, counts in sides)
    a_ends, b_ends = (np.cumsum(one.lengths[ids]) for one, ids in ((first, a), (second, b)))
    width = int(a_ends[-1]) if len(a_ends) else 0
    links = Matrix.of_spans(a_ends).times(Matrix.of_spans(b_ends).transposed(width))

    ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
    # The rows of the tokens' group matrix have one column each, so a row of the product is a row of the other's transpose.
    members = Matrix(np.arange(len(b) + 1), b_group).transposed(len(ends))
    return Alignment(a, b, a_text, b_text, links, a_group, b_group, (members.starts[a_group], members.starts[a_group + 1]))


def group_texts(found: Alignment, first: TokenTables, second: TokenTables) -> list[str]:
    """Each text's groups, such as ``a1,a2|b1;a3|b2,b3``: the token ids of both tokenizers, in order."""
    parts = np.empty(len(found.a) + len(found.b), object)
    b_first = np.searchsorted(found.b_group, found.a_group)
    a_last = np.searchsorted(found.a_group, found.b_group, "right")
    for one, ids, group, places, opening in ((first, found.a, found.a_group, np.arange(len(found.a)) + b_first, ";"),
                                             (second, found.b, found.b_group, np.arange(len(found.b)) + a_last, "|")):
        opens = np.diff(group, prepend=-1) > 0
        parts[places] = np.where(opens, one.numbers[opening][ids], one.numbers[","][ids])
    starts = (found.a_text + found.b_text).tolist()
    return ["".join(parts[low:high])[1:] for low, high in zip(starts, starts[1:])]


ALIGNED = ("row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a_ids array<int>, b_ids array<int>, times array<int>")


def _summary(found: Alignment, first: TokenTables, second: TokenTables) -> list:
    """The columns of ``ALIGNED`` after the first: token ids that are linked in a text, each pair once, with how often."""
    link_a, link_b, _ = found.links
    count = len(found.a_text) - 1
    text = np.repeat(np.arange(count), np.diff(found.a_text))
    pairs = (text[link_a] << 40) + (found.a[link_a] << 20) + found.b[link_b]
    pairs, times = np.unique(pairs, return_counts=True)
    edges = pa.array(np.searchsorted(pairs >> 40, np.arange(count + 1)), pa.int32())
    lists = (pa.ListArray.from_arrays(edges, pa.array(values, pa.int32()))
             for values in ((pairs >> 20) & 0xFFFFF, pairs & 0xFFFFF, times))
    of_group = np.flatnonzero(np.diff(found.a_group, prepend=-1) > 0)
    digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in group_texts(found, first, second)]
    return [np.diff(found.a_text), np.diff(found.b_text), np.bincount(text[of_group], minlength=count),
            np.bincount(text[link_a], minlength=count), digests, *lists]


def aligned_documents(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """``doc_id`` and the columns of ``ALIGNED`` for every row of ``docs``.

    ``row`` tells rows apart. ``a_ids`` and ``b_ids`` are the pairs of token ids
    linked in the text, each once, and ``times`` says how often.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteLevelTokenizer(first_path), PieceTokenizer(second_path)
        for batch in batches:
            done = 0
            for part in blocks(batch.column(2), BLOCK_BYTES):
                columns = _summary(align(part.to_pylist(), first, second), first, second)
                ids = [batch.column(n).slice(done, len(part)) for n in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], ["doc_id", *(field.split()[0] for field in ALIGNED.split(", "))])
                done += len(part)

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    return rows.mapInArrow(run, f"doc_id {id_type}, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a_id, b_id, documents, best``: in how many texts two token ids are linked, and if that is the most for ``a_id``."""
    pairs = aligned.select(F.inline(F.arrays_zip(F.col("a_ids").alias("a_id"), F.col("b_ids").alias("b_id"))))
    counts = pairs.groupBy("a_id", "b_id").agg(F.count("*").alias("documents"))
    # Both vocabularies bound what one token can be linked with.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")))


def alignment_scores(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """How each document's tokens of two tokenizers line up, and how usual its links are in all of ``docs``.

    ``n_best`` counts links to a token that the first tokenizer's token is linked
    with in the most documents (several may tie); ``count_sum`` adds up, over all
    links, in how many documents the two tokens are linked. Null and empty texts,
    and those that a tokenizer changes, have no tokens. Repeated rows count each time.
    """
    aligned = saved(aligned_documents(docs, first_path, second_path), "aligned_documents")
    counts = saved(pair_counts(aligned), "pair_counts")
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("a_ids").alias("a_id"), F.col("b_ids").alias("b_id"), F.col("times").alias("times"))))
    sums = (links.join(counts, ["a_id", "b_id"]).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    return (aligned.join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def alignment_report(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The alignment of all documents' byte-level tokens with their SentencePiece tokens.

    ``tokenizers`` is the folder of both files; the environment variable TOKENIZER_DIR names it if it isn't given.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment_scores(documents(spark, root), os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
