"""Near-identical documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it; documents whose fingerprints differ in few bits are
linked.  Links are found by a generalised pigeonhole: the fingerprint's bits
are dealt into parts, correlated bits into the same part, and part ``i`` gets a
threshold ``t_i`` so that the sum of ``t_i + 1`` exceeds the allowed distance
by one.  Two linked fingerprints then agree up to ``t_i`` bits in at least one
part.  Bit statistics and collision counts over all fingerprints choose the
parts and thresholds that leave the fewest candidates to verify.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.components import connected_components
from emporia.llm.storage import stored
from emporia.sources.feeds import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
PART_COUNTS = (1, 2, 3, 4)
PAIRED_BUCKET = 256
"""Buckets of up to so many fingerprints are compared pair by pair; larger ones are linked through shared neighbours."""


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with the ``fingerprint`` of each row in place of its ``text``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select(*(c for c in documents.columns if c != "text"), of("text").alias("fingerprint"))


def _bit_matrix(values: pd.Series) -> np.ndarray:
    return np.unpackbits(values.to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _bits_together(marks: DataFrame) -> np.ndarray:
    """How often each two bits are set together, over all fingerprints."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            x = _bit_matrix(batch["fingerprint"]).astype(np.float64)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.astype(np.int64).ravel()})

    cells = marks.select("fingerprint").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for cell, n in cells.collect():  # BITS * BITS rows
        together[cell] = n
    return together.reshape(BITS, BITS)


def grouped_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` of near-equal size, each grown around its most correlated bits."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(share * (1 - share))
    cov = together / max(n, 1) - np.outer(share, share)
    linked = np.abs(cov) / np.maximum(np.outer(spread, spread), 1e-9)
    np.fill_diagonal(linked, 0)
    left, out = set(range(BITS)), []
    for i in range(parts):
        size = BITS * (i + 1) // parts - BITS * i // parts
        part = [max(left, key=lambda b: (linked[b, list(left)].sum(), -b))]
        left.discard(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda b: (linked[b, part].sum(), -b)))
            left.discard(part[-1])
        out.append(sorted(part))
    return out


def _masked(bits: list[int]) -> int:
    """The bits as a signed 64-bit mask."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def allocated(costs: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """Thresholds, one per part, with the least total cost such that the sum of ``t + 1`` is ``max_bits + 1``.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` in part ``i``; -1 leaves the part out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for extra in range(max_bits + 2 - used):
                option = (cost + row[extra], [*chosen, extra - 1])
                if used + extra not in step or option < step[used + extra]:
                    step[used + extra] = option
        best = step
    return best[max_bits + 1]


def chosen_parts(marks: DataFrame, max_bits: int) -> list[tuple[int, list[int], int]]:
    """The cheapest ``(mask, bits, threshold)`` parts for these fingerprints.

    Pairs that agree on a whole part are counted over all fingerprints.  Pairs
    that agree up to ``t`` bits are estimated from them by how often each bit
    of the part differs.
    """
    n = marks.count()
    together = _bits_together(marks)
    share = np.diag(together) / max(n, 1)
    same = share ** 2 + (1 - share) ** 2
    dealt = {k: grouped_bits(together, n, k) for k in PART_COUNTS}
    masks = {(k, i): _masked(bits) for k, parts in dealt.items() for i, bits in enumerate(parts)}
    keys = F.explode(F.array(*(
        F.struct(F.lit(f"{k}/{i}").alias("part"),
                 F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("key"))
        for (k, i), mask in masks.items())))
    sizes = marks.select(keys.alias("k")).groupBy("k").count()
    pairs = dict(sizes.groupBy("k.part").agg(F.sum(F.expr("double(count) * (count - 1) / 2"))).collect())
    options = []
    for k, parts in dealt.items():
        costs = []
        for i, bits in enumerate(parts):
            odds = float(((1 - same[bits]) / same[bits]).sum())
            row, near = [0.0], 0.0
            for t in range(max_bits + 1):
                near += pairs.get(f"{k}/{i}", 0.0) * odds ** t / (1, 1, 2)[t]
                row.append(n * sum(comb(len(bits), j) for j in range(t + 1)) + near)
            costs.append(row)
        options.append((*allocated(costs, max_bits), k))
    _, thresholds, k = min(options)
    return [(masks[k, i], dealt[k][i], t) for i, t in enumerate(thresholds) if t >= 0]


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of ``bits``, the empty one first."""
    return [_masked(list(c)) if c else 0 for j in range(most + 1) for c in combinations(bits, j)]


def links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints differing in up to ``max_bits`` bits.

    ``marks`` holds distinct fingerprints.  Each part probes its buckets with
    every key within the part's threshold, and pairs are verified on all bits.
    A bucket of more than ``PAIRED_BUCKET`` fingerprints is not paired: there,
    each fingerprint is tied to the 64 values one bit away.  Two fingerprints
    are tied to a common value exactly if they differ in at most two bits, so
    no link is lost and the work stays in proportion to the bucket's size.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    probes = None
    for mask, bits, threshold in chosen_parts(marks, max_bits):
        flips = F.explode(F.array(*(F.lit(f).cast("long") for f in _flips(bits, threshold))))
        part = marks.select("fingerprint", flips.alias("flip")).select(
            F.lit(bits[0]).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
            .bitwiseXOR(F.col("flip")).alias("key"), "fingerprint", (F.col("flip") == 0).alias("own"))
        probes = part if probes is None else probes.union(part)
    sizes = stored(probes.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    shared = stored(probes.join(sizes, ["part", "key"]), "probes")
    small, large = shared.where(F.col("n") <= PAIRED_BUCKET), shared.where(F.col("n") > PAIRED_BUCKET)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = (small.select("part", "key", F.col("fingerprint").alias("a"))
             .join(small.where("own").select("part", "key", F.col("fingerprint").alias("b")), ["part", "key"])
             .where((F.col("a") != F.col("b")) & near).select("a", "b"))
    around = F.explode(F.array(*(F.lit(f).cast("long") for f in _flips(list(range(BITS)), 1))))
    tied = (large.select("fingerprint").distinct().select("fingerprint", around.alias("flip"))
            .select(F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("b")))
    if max_bits == 2:
        meeting = tied.groupBy("b").agg(F.min("a").alias("low"), F.count("*").alias("n")).where("n > 1")
        tied = tied.join(meeting, "b").select("a", F.col("low").alias("b"))
    else:
        tied = tied.join(marks.select(F.col("fingerprint").alias("b")), "b").where(near).select("a", "b")
    return pairs.union(tied)


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``documents`` with ``fingerprint``, ``root`` and ``component_id`` in place of ``text``; ``root`` names the group."""
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    marks = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(links(marks.select("fingerprint"), max_bits))
    placed = marks.join(roots, marks["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(placed.join(names, "root").select("fingerprint", "root", "component_id"), "components")
    return marked.join(named, "fingerprint")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents(doc_id, text)``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` reachable over links, the row's own included.  NULL and empty
    texts have fingerprint 0 and are linked like others.  Rows without a
    ``doc_id`` take part but cannot name a component; it is NULL if no row in
    it has an id.  Repeated rows stay repeated; further columns are ignored.
    """
    return _grouped(documents.select("doc_id", "text"), shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``documents`` for every group of near duplicates, with all its columns.

    The row with the lowest ``doc_id`` stays; rows without an id stay only in
    groups where none has one.  Different texts that share a ``doc_id`` are
    different documents.
    """
    # An id holds no colon, so no two different documents have the same name.
    name = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"),
                          F.coalesce("text", F.lit(""))).cast("binary"))
    grouped = _grouped(documents.select("doc_id", "text", name.alias("document")), shingle_words, max_bits)
    first = grouped.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "document"))
                                        .alias("first")).select("first.document")
    rows = documents.select(F.struct("*").alias("row"), name.alias("document"))
    return rows.join(first, "document", "left_semi").dropDuplicates(["document"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate groups of the landed ``documents``."""
    return near_duplicates(read_table(spark, root, "documents"))
