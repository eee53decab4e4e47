"""Near-duplicate groups, repeated passages and benchmark leaks, against brute force."""

import random

import pytest
import xxhash

from emporia.llm import components, decontamination, lines, simhash


def words(rng, n):
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi pi rho".split())
            + str(rng.randrange(40)) for _ in range(n)]


def test_fingerprint_counts_every_shingle():
    text = "One  two\tTHREE four\nfour four ünï"
    parts = "one two three four four four ünï".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + 3]), 42) for i in range(len(parts) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text) % 2**64 == want
    assert simhash.text_fingerprint("Only two") % 2**64 == xxhash.xxh64_intdigest("only two", 42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \n") == 0


def signed(x):
    return x - 2**64 if x >> 63 else x


@pytest.mark.parametrize("bucket", [simhash.PAIRED_BUCKET, 1])
@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_join_what_brute_force_joins(spark, monkeypatch, bucket, max_bits):
    """A bucket size of 1 sends every pair through the shared-neighbour way."""
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", bucket)
    rng = random.Random(5)
    marks = {0}
    for _ in range(12):
        mark = rng.getrandbits(64)
        for _ in range(6):
            marks.add(mark)
            for _ in range(rng.choice((1, 2, 3))):
                mark ^= 1 << rng.randrange(64)
    marks = sorted(map(signed, marks))
    root = {m: m for m in marks}

    def top(m):
        while root[m] != m:
            m = root[m]
        return m

    for a in marks:
        for b in marks:
            if bin((a ^ b) % 2**64).count("1") <= max_bits:
                root[max(top(a), top(b))] = min(top(a), top(b))
    found = simhash.links(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), max_bits)
    got = {r.node: r.root for r in components.connected_components(found).collect()}
    assert {m: got.get(m, m) for m in marks} == {m: top(m) for m in marks}


def test_near_duplicates_of_odd_rows(spark):
    rows = [(3, "same words in here"), (1, "Same  words in HERE"), (None, "same words in here"), (9, None), (8, ""),
            (7, "a" * 300_000), (3, "same words in here"), (None, "nobody else says this")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = sorted((r.doc_id or -1, r.component_id or -1) for r in got)
    assert groups == [(-1, -1), (-1, 1), (1, 1), (3, 1), (3, 1), (7, 7), (8, 8), (9, 8)]
    assert {r.fingerprint for r in got if r.doc_id in (8, 9)} == {"0" * 16}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    """Repeated ids, missing ids and a column named like one of the operator's own, all made up for the test."""
    rows = [(3, "same words in here", "a"), (1, "Same  words in HERE", "b"), (None, "same words in here", "c"), (9, None, "d"),
            (8, "", "e"), (1, "another text under a used id", "f"), (None, "nobody else says this", "g"),
            (None, "nobody else says this", "g"), (5, "told once and only once", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, document string")
    got = simhash.without_near_duplicates(documents)
    assert got.columns == documents.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((rows[i] for i in (1, 4, 5, 6, 8)), key=repr)
    assert simhash.without_near_duplicates(documents.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def deduplicated(documents, least):
    """Brute force: a line goes if a run of ``least`` words or more that holds it stands earlier in the corpus."""
    texts = [text.split("\n") for text in documents]
    full = [[i for i, row in enumerate(rows) if row.split()] for rows in texts]
    told = [[rows[i].strip() for i in at] for rows, at in zip(texts, full)]
    out = []
    for b, later in enumerate(told):
        gone = set()
        for a, earlier in enumerate(told[:b + 1]):
            for shift in range(1 if a == b else 1 - len(earlier), len(later)):
                run = []
                for j in range(max(shift, 0), len(later) + 1):
                    if j < len(later) and j - shift < len(earlier) and later[j] == earlier[j - shift]:
                        run.append(j)
                        continue
                    if sum(len(later[k].split()) for k in run) >= least:
                        gone.update(run)
                    run = []
        lost = {full[b][j] for j in gone}
        for j in gone & {j - 1 for j in gone}:
            lost.update(range(full[b][j], full[b][j + 1]))
        out.append("\n".join(row for i, row in enumerate(texts[b]) if i not in lost))
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    pool = [" ".join(words(rng, rng.randrange(1, 9))) for _ in range(30)] + ["", "  "]
    passages = [[rng.choice(pool) for _ in range(rng.randrange(2, 9))] for _ in range(8)]
    texts = []
    for _ in range(60):
        rows = []
        for _ in range(rng.randrange(1, 5)):
            rows += rng.choice(passages) if rng.random() < 0.6 else [" ".join(words(rng, 6)) for _ in range(3)]
        texts.append("\n".join(rows))
    texts = list(dict.fromkeys(texts))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.without_repeated_passages(documents, min_words=12).collect()}
    assert [got[i] for i in range(len(texts))] == deduplicated(texts, 12)


def test_repeated_passages_go_to_their_last_line(spark):
    rng = random.Random(8)
    passage = [" ".join(words(rng, n)) for n in (20, 49, 18, 2)]
    long = [" ".join(words(rng, 60)) for _ in range(3)]
    rows = [(1, "\n".join(["one", *passage, "two"])), (2, "\n".join(passage)), (3, "\n".join(["three", *passage, "", "four"])),
            (4, "\n\n".join(long)), (5, "\n\n".join(["five", *long]))]
    got = lines.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {1: rows[0][1], 2: "", 3: "three\n\nfour", 4: rows[3][1], 5: "five\n"}


def test_repeated_passages_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(2, long, "x"), (1, long, "y"), (3, None, None), (4, "", "z"), (None, "short", "q"), (5, long + "\nnew", "r"),
            (2, long, "x"), (6, "short\nshort", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = lines.without_repeated_passages(documents)
    assert got.columns == documents.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(2, "", "x"), (1, long, "y"), (3, None, None), (4, "", "z"), (None, "short", "q"), (5, "new", "r"), (2, "", "x"),
         (6, "short\nshort", "s")], key=repr)
    assert lines.without_repeated_passages(documents.limit(0)).count() == 0


def test_alignment_scores_match_a_plain_table():
    rng = random.Random(1)

    def plain(a, b):
        table, best = [[0] * (len(b) + 1)], 0
        for x in a:
            row = [0]
            for j, y in enumerate(b):
                row.append(max(0, table[-1][j] + (1 if x == y else -1), table[-1][j + 1] - 1, row[-1] - 1))
            table.append(row)
            best = max(best, *row)
        return best / len(a)

    pairs = [([rng.randrange(4) for _ in range(rng.randrange(1, 12))], [rng.randrange(4) for _ in range(rng.randrange(0, 15))])
             for _ in range(80)]
    to_array = decontamination.np.array
    got = decontamination.alignment_scores([to_array(a, dtype="int64") for a, _ in pairs],
                                           [to_array(b, dtype="int64") for _, b in pairs])
    assert got.tolist() == [plain(a, b) for a, b in pairs]


def test_leaks_are_found_in_edited_copies(spark):
    rng = random.Random(9)
    item, other = words(rng, 40), words(rng, 40)
    edited = [w if i % 9 else "changed" for i, w in enumerate(item)]
    del edited[20]
    rows = [(1, " ".join(words(rng, 300) + item + words(rng, 50))), (2, " ".join(words(rng, 30) + edited).upper()),
            (3, " ".join(words(rng, 400))), (4, None), (5, ""), (1, " ".join(item[:12])), (None, ", ".join(item))]
    items = [(7, " ".join(item)), (8, " ".join(other)), (8, " ".join(other)), (9, "two words"), (10, None), (11, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.leaked_items(
        documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert set(got) == {(1, 7), (2, 7), (None, 7)}
    assert got[1, 7] == got[None, 7] == 1 and 0.5 < got[2, 7] < 1
    kept = decontamination.without_leaks(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted((rows[i] for i in (2, 3, 4, 5)), key=repr)
    assert decontamination.leaked_items(documents.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_edited_copies_are_found_beside_exact_ones(spark):
    rng = random.Random(6)
    items = {n: words(rng, n) for n in (20, 40, 60)}
    rows = [(n, " ".join(item)) for n, item in items.items()]
    for every in (4, 5, 6):
        rows += [(100 * every + n, " ".join(words(rng, 30) + [w if (i + 1) % every else f"new{i}" for i, w in enumerate(item)]))
                 for n, item in items.items()]
    got = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == sorted((i, i % 100) for i, _ in rows)
