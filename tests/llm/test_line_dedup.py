"""Removal of repeated lines against brute force. All documents are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from pointstream.llm import line_dedup

SCHEMA = "doc_id long, text string, keep string, line string, _keep string, _lines string, position string"
WHITE_SPACE = " \t\n\x0b\f\r"


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _keys(text):
    return [_lower(line.strip(WHITE_SPACE)) for line in (text or "").split("\n")]


def _expected(rows, shortest=20, least=3):
    held = defaultdict(set)
    for doc_id, text in rows:
        for key in _keys(text):
            if len(key) >= shortest:
                held[key].add((doc_id is not None, doc_id or 0))
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, _keys(text))
                if len(held.get(key, ())) < least or (doc_id is not None, doc_id or 0) == max(held[key])]
        out[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def _got(spark, rows, counters=line_dedup.COUNTERS):
    docs = spark.createDataFrame([(doc_id, text, *"abcde") for doc_id, text in rows], SCHEMA)
    kept = line_dedup.without_repeated_lines(docs, line_dedup.keep_bitmaps(docs, counters=counters))
    assert kept.columns == [*docs.columns, "kept_text", "n_lines", "n_dropped"]
    return Counter((row[0], row[-2], row[-1], row[-3]) for row in kept.collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    shared = [f"this line stands in several documents {n}" for n in range(25)]
    exact, short, accents = "x" * 20, "y" * 19, "É" * 20
    rows = []
    for n in range(120):
        lines = rng.choices([*shared, exact, short, accents, "", "own", "accept all cookies to go on"], k=rng.randint(1, 12))
        lines = [rng.choice([str, str.upper, lambda line: f" \t{line}\r", lambda line: line + "\f"])(line) for line in lines]
        rows.append((n, "\n".join([*lines, f"only document {n} holds this line", *rng.choices(["", " " + exact], k=1)])))
    rows += [(200, "é" * 20), (201, "é" * 20), (202, "twice only, so this line stays"), (203, "twice only, so this line stays"),
             (7, rows[7][1]), (7, exact), (None, shared[0] + "\n" + exact), (None, shared[1]), (204, None), (205, ""), (206, "\n\n"),
             (207, "\n".join(shared * 2_000)), (-5, shared[3])]
    return rows


@pytest.mark.parametrize("counters", [16, line_dedup.COUNTERS])
def test_repeated_lines_match_brute_force(spark, rows, counters):
    """With few counters most lines take the way of the infrequent ones."""
    assert _got(spark, rows, counters) == _expected(rows)


def test_all_documents_repeat_one_line(spark):
    rows = [(n, "a line that every document holds") for n in range(50)]
    assert _got(spark, rows) == _expected(rows)
    assert _got(spark, rows[:2]) == _expected(rows[:2])


def test_empty_table(spark):
    assert not _got(spark, [])


def test_report(spark, rows, tmp_path):
    unique = list(dict(rows[:130]).items())
    spark.createDataFrame(unique, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = Counter(map(tuple, line_dedup.kept_lines_report(spark, str(tmp_path)).collect()))
    assert got == Counter((i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in _expected(unique))
