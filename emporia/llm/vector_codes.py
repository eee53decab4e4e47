"""Compression of vectors into short codes, one sign for each part of a vector.

Every part position has a codebook of entries, and a part is stored as the
number of its nearest entry.  The entry is found by Orchard's search: each
entry keeps a list of all entries by distance from it.  The search walks the
list of the best entry so far, jumps to another list as soon as an entry is
nearer, skips those it has visited, and stops where the list passes twice the
current distance: by the triangle inequality nothing beyond can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.storage import stored
from emporia.sources.feeds import read_table

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
_ROWS = 4096


class Codebooks:
    """``entries[part, entry]``: whole numbers; with every entry's neighbours by distance.

    Entries are numbered through over all parts in ``near`` and ``apart``.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        parts, size, self.width = entries.shape
        apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=3)
        order = np.argsort(apart, axis=2, kind="stable")
        self.near = (order + size * np.arange(parts)[:, None, None]).reshape(parts * size, size)
        self.apart = np.take_along_axis(apart, order, axis=2).reshape(parts * size, size)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(entry, squared distance)`` of each part of ``vectors``, ties to the lower entry."""
        parts, size, width = self.entries.shape
        sought, flat = vectors.reshape(-1, width), self.entries.reshape(-1, width)
        best = np.tile(size * np.arange(parts), len(vectors))
        least = ((sought - flat[best]) ** 2).sum(axis=1)
        place, seen = np.ones(len(sought), np.int64), np.zeros((len(sought), size), bool)
        seen[:, 0] = True
        active = np.arange(len(sought))
        while len(active):
            active = active[place[active] < size]
            active = active[self.apart[best[active], place[active]] <= 4 * least[active]]
            other = self.near[best[active], place[active]]
            place[active] += 1
            new = ~seen[active, other % size]
            row, other = active[new], other[new]
            seen[row, other % size] = True
            distance = ((sought[row] - flat[other]) ** 2).sum(axis=1)
            nearer = (distance < least[row]) | (distance == least[row]) & (other < best[row])
            row = row[nearer]
            best[row], least[row], place[row] = other[nearer], distance[nearer], 1
        return (best % size).reshape(-1, parts), least.reshape(-1, parts)

    def digest(self) -> str:
        """SHA-256 of all entries, written as decimals with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def whole_parts(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, v)``: each component ``x`` of ``embedding`` as ``floor(scale * x)``.

    Vectors that are NULL or hold NULL or non-finite components are left out.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where("embedding is not null").where(~broken).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def fitted(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for ``vectors(vec_id, v)``; None if there are no vectors.

    They start as the parts of the ``entries`` vectors with the lowest ids (all,
    if fewer).  Each round moves every entry to the mean of the parts nearest to
    it, rounded down; entries without parts stay.  All vectors take part in
    every round, and only sums for each entry reach the driver.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).select("v").toArrow()["v"].combine_chunks()
    longest = vectors.agg(F.max(F.size("v"))).first()[0]
    if not longest:
        return None
    width = -(-longest // parts)
    books = Codebooks(np.ascontiguousarray(_matrix(first, parts * width).reshape(-1, parts, width).swapaxes(0, 1)))
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def sums(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            books = shared.value
            size, cells = books.entries.shape[1], books.entries[..., 0].size
            total, counts = np.zeros(cells * width, np.int64), np.zeros(cells, np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, _ROWS):
                    rows = _matrix(batch["v"].slice(at, _ROWS), parts * width)
                    cell = (books.nearest(rows)[0] + size * np.arange(parts)).ravel()
                    counts += np.bincount(cell, minlength=cells)
                    np.add.at(total, (cell[:, None] * width + np.arange(width)).ravel(), rows.ravel())
            used = np.flatnonzero(np.repeat(counts, width))
            yield pa.RecordBatch.from_pydict({"place": used, "n": counts[used // width], "total": total[used]})

        means = vectors.select("v").mapInArrow(sums, "place long, n long, total long").groupBy("place").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()  # one row for each component of an entry
        moved = books.entries.copy()
        moved.ravel()[means["place"]] = means["total"] // means["n"]
        books = Codebooks(moved)
    return books


def coded(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``(vec_id, label, code, error)`` of ``vectors(vec_id, label, v)``.

    ``code`` has two hexadecimal digits for each part; ``error`` is the squared
    distance between the vector and the entries that stand for it.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        parts, _, width = books.entries.shape
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                entry, distance = books.nearest(_matrix(part["v"], parts * width))
                digits = entry.astype(np.uint8).tobytes().hex()
                codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["label"], pa.array(codes, pa.string()),
                                                  pa.array(distance.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    kinds = vectors.schema
    return vectors.select("vec_id", "label", "v").mapInArrow(
        encode, f"vec_id {kinds['vec_id'].dataType.simpleString()}, label {kinds['label'].dataType.simpleString()}, "
                "code string, error long")


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` of ``vectors(vec_id, embedding, label)``.

    Vectors are cut into ``parts`` equal parts; where that leaves a rest, and
    for vectors shorter than the longest, zeros are added at the end.
    ``label_error`` is the error of all vectors with the same label; those
    without a label count together.  Unusable vectors (see ``whole_parts``) have
    no row, repeated rows stay repeated, and further columns are ignored.
    Squared distances must fit into 64 bits; a codebook has at most 256 entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = stored(whole_parts(vectors), "vectors")
    books = fitted(rows, parts, entries, rounds)
    if books is None:
        return rows.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                           F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    codes = stored(coded(rows, books), "vector-codes")
    # Stored, so that the planner knows the size: few labels are broadcast, and no task gets all rows of a common one.
    errors = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(errors, codes["label"].eqNullSafe(errors["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The landed ``embeddings`` as codes of sixteen parts."""
    return compressed(read_table(spark, root, "embeddings"))
