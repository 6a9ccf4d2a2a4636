"""Alignment of two tokenizers' tokens against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pointstream.llm import token_alignment
from pointstream.llm.token_alignment import Matrix

SCHEMA = "doc_id long, text string, row string, a_ids string, n_a string, documents string"
FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE))


def _csr(dense):
    rows, columns = np.nonzero(dense)
    return Matrix(np.searchsorted(rows, np.arange(len(dense) + 1)), columns)


@pytest.mark.parametrize("rows, inner, columns", [(4, 5, 6), (1, 1, 1), (20, 7, 9), (3, 0, 2), (0, 3, 3)])
def test_product_matches_dense_matrices(rows, inner, columns):
    rng = np.random.default_rng(rows)
    a, b = rng.random((rows, inner)) < 0.4, rng.random((columns, inner)) < 0.4
    at_row, at_column, value = _csr(a).times(_csr(b).transposed(inner))
    found = np.zeros((rows, columns), int)
    found[at_row, at_column] = value
    assert (found == a.astype(int) @ b.T.astype(int)).all() and (value > 0).all()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = "The house über naïve 12345 don't  tokenization ﬁne 東京 👍🏽 x\ty <|endoftext|> </s> <unk> <0x41> ▁ https://example.com/a?b=c \n\n".split(" ")
    made = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    return [*made, made[0], made[0], None, "", " ", "a", "  lead", "trail  ", "nul\x00", "long words " * 20_000, "é", " " * 200_000 + "x", "\n" * 50]


def _expected(texts):
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in letters} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in letters)}

    def spans(pieces):
        end = 0
        for number, piece in pieces:
            end += len(piece)
            yield number, end - len(piece), end

    found = []
    for text in texts:
        whole = f" {text}"
        a = [(n, bytes(byte_of[c] for c in first.id_to_token(n))) for n in first.encode(whole, add_special_tokens=False).ids] if text else []
        b = [(n, bytes([int(second.id_to_piece(n)[3:5], 16)]) if second.is_byte(n) else second.id_to_piece(n).replace("▁", " ").encode())
             for n in second.encode(text)] if text else []
        if any(b"".join(piece for _, piece in side) != whole.encode() for side in (a, b)):
            a, b = [], []
        a, b = list(spans(a)), list(spans(b))
        ends = sorted({end for *_, end in a} & {end for *_, end in b})
        groups, starts = [], [0, *ends]
        owner = {}
        for side, tokens in enumerate((a, b)):
            at = 0
            for number, low, high in tokens:
                while high > ends[at]:
                    at += 1
                owner.setdefault(at, ([], []))[side].append(number)
        groups = ";".join("|".join(",".join(map(str, side)) for side in owner[n]) for n in range(len(starts) - 1))
        links, first_b = [], 0
        for x, low, high in a:
            while first_b < len(b) and b[first_b][2] <= low:
                first_b += 1
            at = first_b
            while at < len(b) and b[at][1] < high:
                links.append((x, b[at][0]))
                at += 1
        found.append((len(a), len(b), len(ends), links, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    best = {}
    for (x, _), count in counts.items():
        best[x] = max(best.get(x, 0), count)
    return [(n, *row[:3], len(row[3]), sum(counts[pair] == best[pair[0]] for pair in row[3]), sum(counts[pair] for pair in row[3]), row[4])
            for n, row in enumerate(found)]


def test_alignment_matches_brute_force(spark, texts):
    docs = spark.createDataFrame([(n, text, *"abcd") for n, text in enumerate(texts)], SCHEMA)
    got = sorted(map(tuple, token_alignment.alignment_scores(docs, FIRST, SECOND).collect()))
    expected = _expected(texts)
    assert got == expected
    assert sum(row[1] > 0 for row in got) > 30


def test_tokens_that_share_a_group(texts):
    first, second = token_alignment.ByteLevelTokenizer(FIRST), token_alignment.PieceTokenizer(SECOND)
    found = token_alignment.align([text for text in texts[:70] if text], first, second)
    low, high = found.group_links
    for n in range(0, len(found.a), 7):
        assert np.flatnonzero(found.b_group == found.a_group[n]).tolist() == list(range(low[n], high[n]))


def test_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two", *"abcd"), (1, "one two", *"abcd"), (None, "one", *"abcd"), (None, None, *"abcd")], SCHEMA)
    got = Counter((row.doc_id, row.n_a, row.n_best) for row in token_alignment.alignment_scores(docs, FIRST, SECOND).collect())
    assert got == Counter({(1, 2, 2): 2, (None, 1, 1): 1, (None, 0, 0): 1})
    assert not token_alignment.alignment_scores(docs.limit(0), FIRST, SECOND).collect()
