"""Exact search for the vectors with the largest inner products.

Vectors are visited by descending length.  All vectors are rotated onto the
principal axes of the collection, so that the first few coordinates carry most
of an inner product; what the others can add is at most the product of the
remaining lengths (Cauchy-Schwarz).  A pair is computed in full only if that
bound reaches the query's current k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emporia.llm.storage import stored
from emporia.sources.feeds import read_table

QUERY_BLOCK = 4096
LONGEST = 2048
STEP = 1024
FIRST_STEP = 64
SCALE = 1024
K = 10


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, v)``: each component ``x`` of ``embedding`` as ``floor(scale * x)``.

    Vectors that are NULL or hold NULL or non-finite components, and rows
    without ``vec_id``, are left out.  Of rows that share a ``vec_id``, the one
    with the lowest vector counts.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~broken)
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")
                       ).groupBy("vec_id").agg(F.min("v").alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal axes of all vectors, the strongest first."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch["v"], width).astype(float)
            total += x.T @ x
        yield pd.DataFrame({"row": np.arange(width), "cells": list(total)})

    sums = (vectors.select("v").mapInPandas(moments, "row int, cells array<double>")
            .select("row", F.posexplode("cells").alias("column", "x")).groupBy("row", "column").agg(F.sum("x").alias("x")).toPandas())
    total = np.zeros((width, width))
    total[sums["row"], sums["column"]] = sums["x"]
    return np.linalg.svd(total)[0]


class _Best:
    """The k best candidates of each query so far, ties to the lower id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.queries, self.axes, self.k = ids, queries, axes, k
        self.head = max(1, axes.shape[1] // 4)
        self.turned = queries @ axes
        self.rest = np.linalg.norm(self.turned[:, self.head:], axis=1)
        self.length = np.linalg.norm(self.turned, axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.found = np.zeros((3, 0), np.int64)  # query, score, candidate

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take candidates into account, longest first."""
        turned = vectors @ self.axes
        rest, length = np.linalg.norm(turned[:, self.head:], axis=1), np.linalg.norm(turned, axis=1)
        # Rounding must never rule out a candidate.
        slack = 1e-9 * (self.length * length.max(initial=0) + 1)
        near = np.flatnonzero(self.length * length.max(initial=0) + slack >= self.least)
        bound = self.turned[near, :self.head] @ turned[:, :self.head].T + np.outer(self.rest[near], rest)
        within = (bound + slack[near, None] >= self.least[near, None]) & (self.ids[near, None] != ids)
        rows = np.flatnonzero(within.any(axis=0))
        if not len(rows):
            return
        # Whole numbers stay exact in floating point as long as no sum passes 2 ** 53.
        exact = float if self.length.max() * length.max() < 2 ** 52 else np.int64
        scores = (self.queries[near].astype(exact) @ vectors[rows].astype(exact).T).astype(np.int64)
        query, row = np.nonzero(within[:, rows] & (scores >= self.least[near, None]))
        new = np.stack((near[query], scores[query, row], ids[rows[row]]))
        found = np.concatenate((self.found, new), axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.k]
        last = rank == self.k - 1
        self.least[found[0, last]] = np.maximum(self.least[found[0, last]], found[1, last])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors for every query.

    Both tables hold ``(vec_id, v array<long>)`` with distinct ids, as from
    ``whole_vectors``.  Ties go to the lower id; with fewer than ``k`` other
    vectors, all are returned.  Queries are taken in blocks of about
    ``QUERY_BLOCK``; each block goes to all executors and meets every vector
    once.  Inner products must fit into 64 bits.
    """
    spark = vectors.sparkSession
    width = max(vectors.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    axes = _axes(vectors, width)
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    lengths = vectors.withColumn("length", length)
    ordered = stored(lengths.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")), "by-length")
    longest = ordered.orderBy(F.desc("length"), "vec_id").limit(LONGEST).toPandas()
    queries = stored(queries, "queries")
    blocks = -(-queries.count() // QUERY_BLOCK)
    results = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        # The longest vectors give every query a first threshold.
        first = _Best(asked["vec_id"].to_numpy(np.int64), _matrix(asked["v"], width), axes, k)
        for at in range(0, len(longest), FIRST_STEP):
            part = longest[at:at + FIRST_STEP]
            first.see(part["vec_id"].to_numpy(np.int64), _matrix(part["v"], width))
        shared = spark.sparkContext.broadcast((first.ids, first.queries, axes, first.least))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, asked, axes, least = shared.value
            best = _Best(ids, asked, axes, k)
            best.least = least.copy()
            for batch in batches:
                for at in range(0, len(batch), STEP):
                    part = batch[at:at + STEP]
                    best.see(part["vec_id"].to_numpy(np.int64), _matrix(part["v"], width))
            query, score, found = best.found
            yield pd.DataFrame({"query_id": ids[query], "vec_id": found, "score": score})

        found = ordered.select("vec_id", "v").mapInPandas(search, "query_id long, vec_id long, score long")
        place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        best = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        results = results.unionByName(stored(best, "best"))
    return results


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches for every hundredth of the landed ``embeddings``."""
    vectors = stored(whole_vectors(read_table(spark, root, "embeddings")), "vectors")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
