"""Vector codes against plain k-means with a full comparison of every part and entry."""

import hashlib
import math

import numpy as np
import pytest

from emporia.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, v string, code int"


def plain(rows, parts, entries, rounds):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max(len(v) for _, v, _ in kept) // parts)
    kept = [(i, v + [0] * (width * parts - len(v)), label) for i, v, label in kept]
    first = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:entries]
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in first] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    codes = lambda: [[min((away(cut(v, p), e), n) for n, e in enumerate(books[p])) for p in range(parts)] for _, v, _ in kept]
    for _ in range(rounds):
        found = codes()
        for p in range(parts):
            for n in range(len(books[p])):
                if mine := [cut(v, p) for (_, v, _), c in zip(kept, found) if c[p][1] == n]:
                    books[p][n] = [sum(x) // len(mine) for x in zip(*mine)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    out = [(i, "".join(f"{n:02x}" for _, n in c), sum(d for d, _ in c), label) for (i, _, label), c in zip(kept, codes())]
    return sorted(((i, code, error, sum(e for _, _, e, other in out if other == label), digest)
                   for i, code, error, label in out), key=repr)


@pytest.mark.parametrize("parts, entries, n", [(4, 8, 300), (3, 64, 40), (16, 5, 90)])
def test_equals_plain_clustering(spark, parts, entries, n):
    rng = np.random.default_rng(n)
    # Coarse steps make equal distances, equal entries and equal vectors.
    rows = [(i, [float(x) / 8 for x in rng.integers(-6, 6, 16)], [None, 1, 2][i % 3]) for i in range(n)]
    rows += [rows[3], rows[3], (None, rows[5][1], 1), (n, [0.5, -0.25], 9), (-1, [], None), (-2, None, 1),
             (-3, [1.0, None] * 8, 1), (-4, [float("nan")] * 16, 1), (-5, [float("-inf")] + [0.0] * 15, 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    got = vector_codes.compressed(table, parts, entries).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain(rows, parts, entries, 2)


def test_very_long_vectors(spark):
    rng = np.random.default_rng(1)
    books = vector_codes.Codebooks(rng.integers(-999, 999, (2, 256, 5000)))
    vectors = rng.integers(-999, 999, (20, 10000))
    away = ((vectors.reshape(20, 2, 1, 5000) - books.entries) ** 2).sum(axis=3)
    entry, distance = books.nearest(vectors)
    assert (entry == away.argmin(axis=2)).all() and (distance == away.min(axis=2)).all()


def test_no_vectors(spark):
    for rows in ([], [(1, None, 2, "x", 1)]):
        assert vector_codes.compressed(spark.createDataFrame(rows, SCHEMA)).collect() == []
