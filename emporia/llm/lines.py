"""Removal of passages that repeat across documents.

Documents are sequences of lines.  A window starts at every line and takes
lines until it holds ``min_words`` words; its fingerprint is the lowest line
hash in it.  Two copies of a passage contain the same windows and so choose the
same fingerprints: whatever repeats over ``min_words`` words is found from the
windows whose fingerprint occurs more than once.  Those windows are compared
whole, which extends each match forward over the lines that still agree.

The last lines of a passage may hold too few words to start a window in it.
Documents with a match are therefore read a second time from their ends, with
windows that reach back from every line.  A line of a passage has ``min_words``
words before it or after it, or lies in the passage's first window, so both
readings together cover whole passages.  Every occurrence but the first is
deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emporia.llm.storage import stored, text_key
from emporia.sources.feeds import read_table

MIN_WORDS = 50
_MIX = np.uint64(0x9E3779B97F4A7C15)


def line_windows(text: str, min_words: int = MIN_WORDS,
                 backward: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, fingerprint, content)`` of every window of a text, as arrays.

    ``end`` is exclusive; ``content`` hashes the window's lines in order.
    Windows start at lines with words, and the text's last lines start none
    once fewer than ``min_words`` words are left.  With ``backward``, the text
    is read from its last line to its first, and ``content`` hashes that order.
    """
    lines = text.split("\n")[::-1 if backward else 1]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x.strip().encode("utf-8", "surrogatepass")) for x in lines),
                         np.uint64, len(lines))
    words = np.fromiter((len(x.split()) for x in lines), np.int64, len(lines))
    total = np.concatenate(([0], np.cumsum(words)))
    start = np.flatnonzero((words > 0) & (total[-1] - total[:-1] >= min_words))
    end = np.searchsorted(total, total[start] + min_words)
    if not len(start):
        return start, end, hashes[:0].view(np.int64), hashes[:0].view(np.int64)
    # Blank lines take no part in fingerprints, nor in what a window holds.
    ranked = np.where(words > 0, hashes, np.uint64(2**64 - 1))
    size = end - start
    lowest, content = ranked[start], ranked[start] * _MIX
    for i in range(1, int(size.max())):
        reach = np.flatnonzero(size > i)
        here = ranked[start[reach] + i]
        lowest[reach] = np.minimum(lowest[reach], here)
        full = words[start[reach] + i] > 0
        content[reach[full]] = ((content[reach[full]] ^ (content[reach[full]] >> np.uint64(29))) + here[full]) * _MIX
    if backward:
        start, end = len(lines) - end, len(lines) - start
    return start, end, lowest.view(np.int64), content.view(np.int64)


def _windows(documents: DataFrame, min_words: int, backward: bool) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_windows(t or "", min_words, backward) for t in batch["text"]]
            counts = [len(x[0]) for x in found]
            start, end, lowest, content = (np.concatenate([x[i] for x in found]) for i in range(4))
            yield pd.DataFrame({"doc_id": batch["doc_id"].repeat(counts).to_numpy(), "text_key": batch["text_key"].repeat(counts).to_numpy(),
                                "start": start, "end": end, "fingerprint": lowest, "content": content})

    return documents.select("doc_id", "text", text_key().alias("text_key")).mapInPandas(
        scan, "doc_id long, text_key string, start int, end int, fingerprint long, content long")


def _recurring(documents: DataFrame, min_words: int, backward: bool) -> DataFrame:
    """``(doc_id, text_key, start, end, later)`` of every window that occurs more than once; the first is not ``later``."""
    windows = stored(_windows(documents, min_words, backward), "windows")
    place = F.struct("doc_id", "text_key", "start")
    spots = windows.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    repeated = stored(spots.where("low != high").select("fingerprint"), "fingerprints")
    matched = windows.join(repeated, "fingerprint")
    first = stored(matched.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first != last").select("content", "first"), "first-windows")
    return stored(windows.join(first, "content").select("doc_id", "text_key", "start", "end", (place > F.col("first")).alias("later")),
                  "recurring-windows")


def repeated_windows(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, text_key, start, end)`` of every window, forward or backward, whose lines occur earlier.

    Documents are ordered by ``doc_id`` (NULL first), then text.
    """
    forward = _recurring(documents, min_words, backward=False)
    matched = forward.select(F.struct("doc_id", "text_key").alias("document")).distinct()
    again = documents.join(matched, F.struct("doc_id", text_key().alias("text_key")).eqNullSafe(matched["document"]), "left_semi")
    return (forward.union(_recurring(again, min_words, backward=True)).where("later")
            .select("doc_id", "text_key", "start", "end"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without the lines in the given ranges and the blank lines between them."""
    def cut(text: str | None, start, end) -> str | None:
        if text is None or start is None or not len(start):
            return text
        lines = text.split("\n")
        edge = np.zeros(len(lines) + 1, np.int64)
        np.add.at(edge, np.asarray(start, np.int64), 1)
        np.add.at(edge, np.asarray(end, np.int64), -1)
        gone = np.cumsum(edge) > 0
        full = [i for i, x in enumerate(lines) if x.strip()]
        for i, following in zip(full, full[1:]):
            if gone[i] and gone[following]:
                gone[i:following] = True
        return "\n".join(x for x, out in zip(lines, gone) if not out)

    return pd.Series([cut(*row) for row in zip(texts, starts, ends)], dtype=object)


def without_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with every later copy of a passage deleted from ``text``.

    A passage is a run of whole lines with at least ``min_words`` words; lines
    compare without the white space around them, and blank lines do not break
    a run and go with it.  The first occurrence stays, also within one document.  All columns
    and rows are kept: a document that consists of copies keeps an empty text,
    and NULL texts stay NULL.  Rows that agree in ``doc_id`` and ``text`` count
    as one document and stay alike.
    """
    gone = repeated_windows(documents.select(F.col("doc_id").cast("long"), "text"), min_words).groupBy(
        "doc_id", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    gone = gone.select(F.struct("doc_id", "text_key").alias("document"), "starts", "ends")
    rows = documents.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                                                                 text_key().alias("text_key")).alias("document"))
    cleaned = rows.join(gone, rows["document"].eqNullSafe(gone["document"]), "left").select(
        "row", _without("row.text", "starts", "ends").alias("text"))
    return cleaned.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c)
                            for c in documents.columns))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The landed ``documents`` without later copies of repeated passages."""
    return without_repeated_passages(read_table(spark, root, "documents"))
