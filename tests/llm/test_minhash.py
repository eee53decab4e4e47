"""Groups of overlapping documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from emporia.llm import minhash

SCHEMA = "doc_id long, text string, node long, key string"


def shingles(text, width=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def compared(documents, percent=80):
    """All pairs, with the lowest id spread along the links."""
    sets = [shingles(t) for _, t in documents]
    lowest = [i for i, _ in documents]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min((x for x in (lowest[a], lowest[b]) if x is not None), default=None)
            moved |= (lowest[a], lowest[b]) != (low, low)
            lowest[a] = lowest[b] = low
    return sorted(((i, len(s), low, i is not None and i == low) for (i, _), s, low in zip(documents, sets, lowest)), key=repr)


def made_up_documents(rng):
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "one", "ONE\t", "one two", "Two one", "one two one two", "Ünï Cödé", "ünï cödé", "a\x0bb", "A B",
             "a\x1cb", "a b"]
    for n in (5, 6, 11, 40, 200, 700):
        base = rng.choices(vocabulary, k=n)
        for _ in range(25):
            copy = list(base)
            # Around the limit, and in chains whose ends no longer overlap enough.
            for at in rng.sample(range(n), k=rng.randint(0, max(1, n // 8))):
                copy[at] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
            base = rng.choice([base, copy])
    return texts


@pytest.mark.parametrize("seed,pairwise", [(1, minhash.PAIRWISE), (2, minhash.PAIRWISE), (2, 2)])
def test_equals_all_pairs(spark, monkeypatch, seed, pairwise):
    monkeypatch.setattr(minhash, "PAIRWISE", pairwise)
    rng = random.Random(seed)
    texts = made_up_documents(rng)
    texts += rng.choices(texts, k=30)
    rng.shuffle(texts)
    documents = [(i * 3, t) for i, t in enumerate(texts)]
    documents += [documents[4], documents[4], (9, texts[8]), (None, texts[9]), (None, "alone here")]
    table = spark.createDataFrame([(*d, 1, "x") for d in documents], SCHEMA).repartition(6)
    assert sorted((tuple(r) for r in minhash.near_duplicates(table).collect()), key=repr) == compared(documents)


def test_shared_buckets_are_found_in_one_shuffle(spark):
    nodes = spark.createDataFrame([(1, 5, [10, 20, 30]), (2, 6, [11, 20, 30]), (3, 7, [12, 21, 30]), (4, 8, [13, 22, 31]), (5, 9, [])],
                                  "node long, n_shingles long, bands array<long>")
    found = minhash.shared_buckets(nodes)
    assert sorted(map(tuple, found.collect())) == [(20, 1, 5), (20, 2, 6), (30, 1, 5), (30, 2, 6), (30, 3, 7)]
    assert minhash.shared_buckets(nodes)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_large_star_and_those_it_leaves_out(spark, monkeypatch):
    monkeypatch.setattr(minhash, "STAR", 4)
    words = [f"w{i}" for i in range(100)]
    # A chain: each text has one word less at the front and one more at the end, so only neighbours are linked.
    documents = [((i * 37) % 101, " ".join(words[i:] + [f"x{j}" for j in range(i)])) for i in range(60)]
    got = minhash.near_duplicates(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in got), key=repr) == compared(documents)


def test_texts_beside_a_large_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    def edited(base, name, places):
        words = [f"{base}{i}" for i in range(100)]
        for at in places:
            words[at] = f"{name}at{at}"
        return " ".join(words)

    rng = random.Random(5)
    texts = [edited(base, f"{base}{i}", [rng.randrange(1, 99)]) for base, n in (("a", 300), ("b", 600)) for i in range(n)]
    # Seven edits far from each other leave fourteen shingles of their own: too many for a link with any other text.
    texts += [edited("a", f"apart{i}", range(3 + i % 10, 99, 13)) for i in range(10)]
    compared_pairs, confirmed = [], minhash.confirmed

    def counted(pairs, *rest):
        compared_pairs.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(minhash, "confirmed", counted)
    got = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in got.where("kept").collect()} == {0, 300, *range(900, 910)}
    assert compared_pairs[-1] < 300


@pytest.mark.parametrize("percent", [80, 87])
def test_rare_shingles_find_every_link(spark, percent):
    rng = random.Random(percent)
    texts = [t for t in made_up_documents(rng) if shingles(t)]
    nodes = [(i, i, i % 3 > 0, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(nodes, "node long, root long, outside boolean, text string")
    found = minhash.sharing_rare_shingles(table.drop("text"), table.select("node", "text"), 2, percent)
    pairs = {tuple(r) for r in found.collect()}
    sets = [shingles(t) for t in texts]
    links = {(a, b) for b in range(len(sets)) for a in range(b) if (a % 3 or b % 3)
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    assert links <= pairs and len(pairs) < 3 * len(links)


def test_text_ids_and_no_documents(spark):
    rows = [("b", "same words here"), ("a", "Same words  here"), ("c", "")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted(map(tuple, got)) == [("a", 2, "a", True), ("b", 2, "a", False), ("c", 0, "c", True)]
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_very_long_texts():
    """Words and texts longer than the stretches that are hashed at a time."""
    word = "ab" * 700_000
    text = " ".join(f"w{i}" for i in range(400_000))
    sets = list(minhash.ShingleSets().of(pa.array([text, f"{word} c", "w0 w1", f"x {text}", f"{word} C", f"b{word} c"])))
    assert [len(s) for s in sets] == [399_999, 1, 1, 400_000, 1, 1]
    assert len(np.intersect1d(sets[0], sets[3])) == 399_999 and sets[2][0] in sets[0]
    assert sets[1] == sets[4] and sets[1] != sets[5]


def test_bins_agree_as_often_as_sets_overlap():
    rng, signatures = np.random.default_rng(3), minhash.Signatures()
    for size in (5, 50, 2000):
        same = []
        for _ in range(40):
            pool = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
            rng.shuffle(pool)
            cut = len(pool) // 5
            same.append(np.mean(signatures.lowest(np.sort(pool)) == signatures.lowest(np.sort(pool[cut:]))))
        assert abs(np.mean(same) - 0.8) < 0.05
