"""Corpus operators against brute force, exact round trips and held-out accuracy.

All documents here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointstream.llm import (jaccard_join, language_id, licenses, metric_search, mixing, packing, sharding,
                             simhash, toxicity)
from pointstream.llm.tables import class_sample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, node string"
ENGLISH = "the house and garden with this river that was over there when they came from town".split()
GERMAN = "der garten und das haus mit dem fluss wenn sie aus der stadt nicht über kamen für".split()
INSULTS = ["fool", "idiot", "trash"]


def _table(spark, texts, sources=("a",)):
    """Rows with nulls and with extra columns whose names operators use inside."""
    rows = [(n, text, None if n % 7 == 6 else "en", sources[n % len(sources)], None, "x", "y") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    made = [" ".join(rng.choices(ENGLISH, k=rng.randint(1, 60))) for _ in range(60)]
    near = " ".join(f"w{n}" for n in range(80))
    made += [near, near, near.replace("w40", "other"), near.replace("w10", "else"), near.upper(), near + " tail"]
    return [*made, None, "", "   ", "É", "long " * 30_000, "a b", "a b", "\t\n a\tb"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _table(spark, texts, ("a", "b", None, "c"))


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def _linked(texts, words, percent):
    """``(set size, smallest linked row)`` of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[n:n + words]) for n in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return {n: (len(sets[n]), group[n]) for n in range(len(sets))}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_match_brute_force(docs, texts, nothing, words, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs, words, percent).collect()}
    assert got == _linked(texts, words, percent)
    if words == 3:
        assert jaccard_join.link_documents(nothing, words, percent).count() == 0


def test_copies_near_the_limit_are_compared_few_times(spark, monkeypatch):
    """200 edited copies of a text that is itself missing, many of them just too different from each other."""
    rng = random.Random(12)
    made = []
    for _ in range(200):
        copy = [f"w{n}" for n in range(200)]
        for place in rng.sample(range(200), rng.randint(1, 6)):
            copy[place] = f"x{rng.random()}"
        made.append(" ".join(copy))
    compared = []
    verified = jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda pairs, *rest: compared.append(pairs.distinct().count()) or verified(pairs, *rest))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(_table(spark, made), 3, 90).collect()}
    assert got == _linked(made, 3, 90)
    assert sum(compared) < 5 * len(made)


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, null ids, and an id shared by a copy and another text."""
    one, two, three, four = (" ".join(f"{name}{n}" for n in range(40)) for name in "abcd")
    rows = [(5, one), (5, one), (1, two), (7, two), (7, three), (None, four), (None, four + " tail"), (None, three), (8, None), (8, None)]
    kept = jaccard_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, (r.text or "")[:2]) for r in kept) == Counter([(5, "a0"), (1, "b0"), (7, "c0"), (None, "d0"), (8, ""), (8, "")])


def test_near_copies_leave_no_texts_behind(spark, tmp_path, monkeypatch):
    """The shared folder keeps less than the texts themselves once the groups are known."""
    monkeypatch.setattr("pointstream.workspace.shared_root", lambda session: str(tmp_path))
    rng = random.Random(5)
    made = [" ".join(f"w{rng.random()}" for _ in range(300)) for _ in range(60)]
    made += [text + " tail" for text in made[:20]]
    assert jaccard_join.one_of_each_group(_table(spark, made)).count() == 60
    kept = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet") if file.is_file())
    assert kept < sum(map(len, made)) / 4


def test_whole_sketches_tell_large_sets_apart():
    """Sketches never differ in more bits than the sets in n-grams, and in most of them when half of a large set differs."""
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2**63, 6000).astype(np.uint64)
    for changes, least in ((300, 250), (3000, 3500)):
        other = np.append(one[changes:], rng.integers(0, 2**63, changes).astype(np.uint64))
        unlike = jaccard_join.whole_sketch(one) ^ jaccard_join.whole_sketch(other)
        assert least <= np.bitwise_count(unlike.view(np.uint64)).sum() <= 2 * changes


def test_segments_agree_for_similar_sets():
    """With so many rows in view that segments are also indexed with one n-gram left out."""
    rng = np.random.default_rng(0)
    known: dict = {}
    for _ in range(300):
        size = int(rng.integers(5, 120))
        one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        changes = int(rng.integers(0, size * 20 // 180 + 1))
        other = np.unique(np.append(one[changes:], rng.integers(0, 2**63, changes).astype(np.uint64)))
        shared = len(np.intersect1d(one, other))
        if 100 * shared >= 80 * (len(one) + len(other) - shared):
            assert len(np.intersect1d(*(jaccard_join.signatures(s, 80, 10**13, known) for s in (one, other))))
    assert any(twice for _, twice, _ in known.values())


def test_shards(docs, texts, nothing):
    placed = sharding.shard_documents(docs, shards=4).collect()
    slots = sorted((r.shard, r.slot) for r in placed)
    counts = Counter(shard for shard, _ in slots)
    assert len(placed) == len(texts) and max(counts.values()) - min(counts.values()) <= 1
    assert slots == [(shard, slot) for shard in sorted(counts) for slot in range(counts[shard])]
    assert set(placed) == set(sharding.shard_documents(docs.repartition(3), shards=4).collect())
    assert sharding.shard_documents(nothing).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 5, 1000, 4097])
def test_permutation_is_undone_by_its_inverse(rows):
    places = sharding.permute(np.arange(rows), rows)
    assert sorted(places) == list(range(rows))
    assert (sharding.permute(places, rows, inverse=True) == np.arange(rows)).all()


def test_mix_meets_targets(spark, nothing):
    rng = random.Random(3)
    rows = _table(spark, [" ".join(["w"] * rng.randint(0, 30)) for _ in range(3000)], ("a", "b", "b", "b", "c", None))
    mixed = mixing.mix_sources(rows).toPandas()
    total = mixed["size"].sum()
    for _, part in mixed.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 60
        assert part["target"].iloc[0] <= 3 * part["source_size"].iloc[0] + 1e-6
    assert abs(mixed.groupby("source", dropna=False)["target"].first().sum() - total) < 1e-3
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    assert mixing.mix_sources(nothing).count() == 0 and mixing.mixed_documents(rows).columns == rows.columns


def test_packing_holds_every_word_once(docs, texts, nothing):
    packed = packing.pack_documents(docs, lengths=(64, 256, 1024)).toPandas()
    for _, bin_ in packed.groupby("sequence_id"):
        length = bin_["sequence_length"].iloc[0]
        assert bin_["length"].sum() <= length and (length == 64 or bin_["length"].sum() > length / 4)
    for doc_id, pieces in packed.sort_values("start").groupby("doc_id"):
        assert pieces["length"].sum() == len((texts[doc_id] or "").split()) + 1
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]
    assert packing.pack_documents(nothing).count() == 0


def test_license_places(spark, nothing):
    texts = ["Released UNDER the MIT-License. under the mit license", "cc by nc by nc, CC BY NC", "the mit license under", None, "",
             "Apache License,\nVersion 2.0", "mit", "x Permission is hereby granted, free of charge, to any person obtaining a copy of this"
             " software and associated documentation files"]
    found = licenses.scan_licenses(_table(spark, texts)).orderBy("doc_id").collect()
    templates = licenses.BASE + licenses.MORE
    got = [sorted((templates[p.template].label, p.start) for p in r.license_places) for r in found]
    assert got == [[("mit", 1), ("mit", 5)], [("cc-by-nc", 0), ("cc-by-nc", 5)], [], [], [], [("apache-2", 0)], [], [("mit", 1)]]
    assert [r.n_words for r in found][:5] == [9, 8, 4, 0, 0]
    assert licenses.scan_licenses(nothing).count() == 0


def test_fingerprints_follow_the_votes(docs, texts):
    got = {r.doc_id: r.fingerprint for r in simhash.fingerprints(docs.select("doc_id", "text"), ["doc_id"], "text").collect()}
    hashes = docs.select("doc_id", simhash.terms(F.coalesce("text", F.lit(""))).alias("terms")).collect()
    for row in hashes:
        votes = [sum(1 if term >> bit & 1 else -1 for term in row.terms) for bit in range(64)]
        assert got[row.doc_id] & (2**64 - 1) == sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def test_a_word_may_repeat_any_number_of_times(spark):
    made = spark.createDataFrame([(1, "long " * 70_000), (2, "long long long long")], "doc_id long, text string")
    one, two = simhash.fingerprints(made, ["doc_id"], "text").collect()
    assert one.fingerprint == two.fingerprint


def test_near_fingerprints_match_brute_force(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5))) for p in prints]
    table = spark.createDataFrame([(p,) for p in [*prints, prints[0], None]], "fingerprint long")
    got = sorted((r.query, r.fingerprint, r.distance) for r in simhash.near_fingerprints(table, table).collect())
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert got == sorted((a, b, distance(a, b)) for a in set(prints) for b in set(prints) if distance(a, b) <= 3)


@pytest.mark.parametrize("rows_per_range", [1, 7, 4096])
def test_documents_line_up_by_descending_id(docs, texts, rows_per_range):
    rows = {r.doc_id: r.next_text for r in simhash.lined_up(docs, rows_per_range).where("not guest").collect()}
    assert rows == {n: texts[n - 1] or "" for n in range(len(texts))}
    edited = docs.limit(1).select(simhash.half_replaced(F.lit("abcde"), F.lit("x")).alias("t")).first().t
    assert hashlib.sha256(edited.encode()).hexdigest() == hashlib.sha256(b"abcx").hexdigest()


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-500, 500, (900, 12))
    vectors[300:600] = vectors[0]  # one very common vector
    index = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = metric_search.nearest_vectors(index, index.where("vec_id % 100 = 0")).collect()
    wanted = set()
    for query in range(0, 900, 100):
        scores = vectors @ vectors[query]
        best = [n for n in np.lexsort((np.arange(900), -scores)) if n != query][:10]
        wanted |= {(query, rank + 1, int(n), int(scores[n])) for rank, n in enumerate(best)}
    assert {tuple(r) for r in got} == wanted
    odd = spark.createDataFrame([(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [0.5, -0.0001])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.vector) for r in metric_search.whole_vectors(odd).collect()] == [(4, [512, -1])]


def test_repeated_vectors_are_found_once_each(spark):
    rows = [(n, [100 - n, 1]) for n in range(20)]
    table = spark.createDataFrame([*rows, rows[0], rows[0]], "vec_id long, vector array<long>")
    got = metric_search.nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == list(enumerate([0, 0, *range(1, 9)], 1))


def test_vectors_without_or_with_very_large_ids(spark):
    """Ids above 2**53 have no exact floating-point number."""
    large = 2**53 + 1
    rows = [(large, [9, 0]), (large + 1, [9, 0]), (None, [9, 0]), (None, [9, 0]), (None, [1, 1]), (3, [5, 5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = metric_search.nearest_vectors(table, table.where("vec_id > 3 OR vector[0] = 1")).collect()
    found = {query: [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] for query in (large, large + 1, None)}
    assert found == {
        large: [(large + 1, 81), (None, 81), (None, 81), (3, 45), (None, 9)],
        large + 1: [(large, 81), (None, 81), (None, 81), (3, 45), (None, 9)],
        None: [(3, 10), (large, 9), (large + 1, 9), (None, 9), (None, 9)]}
    assert metric_search.nearest_vectors(table.limit(0), table).count() == 0
    assert metric_search.nearest_vectors(table, table.limit(0)).count() == 0


def test_languages_are_told_apart(spark, nothing):
    rng = random.Random(6)
    rows = [(" ".join(rng.choices(words, k=12)), lang) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for _ in range(150)]
    labelled = spark.createDataFrame([*rows[:100], *rows[150:250], (None, "en"), ("x", None)], "text string, lang string")
    asked = spark.createDataFrame([*rows[100:150], *rows[250:], (None, "und"), ("", "und"), ("12 !", "und")], "text string, lang string")
    found = language_id.identify_languages(asked, language_id.train(labelled)).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(r.lang_pred == "und" for r in found if r.lang == "und") and all(0 <= r.lang_score <= 1 for r in found)
    assert language_id.train(nothing) is None
    assert {r.lang_pred for r in language_id.identify_languages(asked, None).collect()} == {"und"}


def test_rare_classes_are_learned(spark):
    """Three rows in 15,000 are in a language, or toxic; all of them must be in the sample."""
    rng = random.Random(11)
    rows = [(" ".join(rng.choices(GERMAN if n < 3 else ENGLISH, k=12)), "de" if n < 3 else "en", int(n < 3)) for n in range(15_000)]
    labelled = spark.createDataFrame(rows, "text string, lang string, toxic int")
    assert language_id.train(labelled).languages == ["de", "en"]
    sample = toxicity.class_sample(labelled, "toxic", toxicity.TRAINING_ROWS).toPandas()
    assert sample["toxic"].sum() == 3 and 7_500 < len(sample) < 8_500
    assert abs(sample["weight"].sum() - 15_000) < 1_000


def test_toxic_words_are_found(spark, nothing):
    rng = random.Random(7)

    def made(toxic):
        words = rng.choices(ENGLISH, k=30)
        places = sorted(rng.sample(range(30), 3)) if toxic else []
        for place in places:
            words[place] = rng.choice(INSULTS)
        return " ".join(words), int(toxic), places

    schema = "text string, toxic int, places array<int>"
    labelled = spark.createDataFrame([made(n % 4 == 0) for n in range(400)], schema)
    asked = spark.createDataFrame([*(made(n % 4 == 0) for n in range(100)), (None, 0, []), ("", 0, [])], schema)
    found = toxicity.score_toxicity(asked, toxicity.train(labelled)).collect()
    assert all((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in found)
    assert sum(r.toxic_words == r.places for r in found) >= 0.95 * len(found)
    assert toxicity.train(nothing.select("text", F.lit(1).alias("toxic"))) is None


def test_marginals_sum_over_all_taggings():
    rng = np.random.default_rng(8)
    evidence, offsets, moves = rng.normal(0, 1, 6), np.array([0, 5, 5, 6]), rng.normal(0, 1, (2, 2))
    chances, moved = toxicity.marginals(evidence, offsets, moves)
    weights = {}
    for tags in itertools.product((0, 1), repeat=5):
        weights[tags] = math.exp(sum(e * t for e, t in zip(evidence, tags)) + sum(moves[a, b] for a, b in itertools.pairwise(tags)))
    total = sum(weights.values())
    for place in range(5):
        assert math.isclose(chances[place], sum(w for tags, w in weights.items() if tags[place]) / total, rel_tol=1e-9)
    assert math.isclose(moved.sum(), 4, rel_tol=1e-9)


def test_samples_stay_bounded_with_an_empty_label(spark):
    """Most rows have an empty label, some have none."""
    rows = spark.range(20_000).select("id", F.expr("CASE WHEN id % 100 = 1 THEN 'rare' WHEN id % 100 = 2 THEN NULL ELSE '' END").alias("label"))
    found = Counter(row.label for row in class_sample(rows, "label", 1_000).collect())
    assert found["rare"] == 200 and 700 < found[""] < 900 and set(found) == {"rare", ""}
