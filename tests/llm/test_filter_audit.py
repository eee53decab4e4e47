"""Filter interactions against a run of every filter order, document by document."""

import random
import re
from collections import Counter
from itertools import permutations

from emporia.llm import filter_audit

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def failed(doc_id, text, documents):
    text = text or ""
    words = SPACE.findall(text)
    return {name for name, fails in {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": any(other is not None and doc_id is not None and other < doc_id and (t or "") == text for other, t, _ in documents),
    }.items() if fails}


def walked(documents, labels):
    """Every order run over every document."""
    fails = [(lang or "", failed(i, text, documents), labels.get(i, (0, 0))) for i, text, lang in documents]
    out, removals = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {p for p, _, _ in fails}:
            left = [(f, label) for p, f, label in fails if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                out[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in f for f, _ in gone),
                    sum(f == {name} for p, f, _ in fails if p == part),
                    sum(label[0] == 1 for _, label in removed), sum(label[1] == 1 for _, label in removed))
                gone += removed
                removals[part, name] += len(removed)
    return {(*key, *row, removals[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def made_up_documents():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "x y", " "]
    texts = [None, "", " \t\n", "#", "ÀÉ", "one two", " ".join(["same"] * 120), "\x1c".join("ab" * 60)]
    for _ in range(40):
        text = rng.choice([" ", "\n", "  "]).join(rng.sample(words, rng.choice([50, 99, 100, 101, 300])))
        texts.append(rng.choice([text, text.upper(), text + " 50%", text + " " + text, " " + text + "\n"]))
    texts.append(" ".join(f"v{i}" for i in range(200_000)))
    texts += rng.choices(texts, k=20)
    documents = [(i, t, rng.choice(["en", "de", "", None])) for i, t in enumerate(texts)]
    return documents + [documents[9], (None, texts[9], "en"), (None, "alone", "en")]


def test_every_order_of_filters(spark, tmp_path):
    documents = made_up_documents()
    labels = {i: (i % 2, i % 3 % 2) for i, _, _ in documents if i is not None and i % 5}
    spark.createDataFrame([(*d, "x", 0) for d in documents], "doc_id long, text string, lang string, part string, failed int"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(1, None, None)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    got = [tuple(r) for r in filter_audit.filter_interactions(spark, str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == walked(documents, labels)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_audit.filter_interactions(spark, str(tmp_path)).count() == 0


def test_orders_through_an_edge():
    orders = filter_audit.orders_through(4)
    assert orders == Counter((sum(1 << f for f in o[:i]), o[i]) for o in permutations(range(4)) for i in range(4))
