"""Documents that contain benchmark items, also paraphrased or edited ones.

Every word n-gram that an item shares with a document seeds the search, however
common it is, since an edit may leave no other.  Where one occurs and the text
around it holds enough of the item's words, the item is aligned with that text
(Smith-Waterman over words), so that changed, added and missing words lower the
score instead of hiding the copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.storage import stored, text_key
from emporia.sources.feeds import read_table

SEED_WORDS = 3
MIN_SCORE = 0.5
SLOT_BITS = 22
_SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 1 << 22


def word_hashes(text: str | None) -> np.ndarray:
    """One number per word, whatever its case and the ASCII punctuation around it."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACED).split()
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, by position."""
    if len(words) < size:
        return words[:0]
    grams = words[:len(words) - size + 1] * _MIX
    for i in range(1, size):
        grams = ((grams ^ (grams >> np.uint64(31))) + words[i:len(words) - size + 1 + i]) * _MIX
    return grams


def _item_ngrams(items: DataFrame, seed_words: int) -> DataFrame:
    """``(item_id, item, at, ngram)``; ``item`` is the item's text."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"]):
                grams = ngram_hashes(word_hashes(text), seed_words)
                yield pd.DataFrame({"item_id": item_id, "item": text, "at": np.arange(len(grams)),
                                    "ngram": grams.view(np.int64)})

    rows = items.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    return rows.mapInPandas(scan, "item_id string, item string, at int, ngram long")


def _occurrences(documents: DataFrame, ngrams: DataFrame, seed_words: int) -> DataFrame:
    """``(text_key, ngram, at)`` wherever an item's n-gram occurs in a document.

    A table of ``2 ** SLOT_BITS`` flags, the same size for any benchmark, drops
    most other n-grams where the text is read; a join drops the rest.
    """
    slots = np.zeros(1 << SLOT_BITS, bool)
    taken = ngrams.select(F.shiftrightunsigned("ngram", 64 - SLOT_BITS).cast("int").alias("slot")).distinct().toPandas()
    slots[taken["slot"]] = True
    flags = documents.sparkSession.sparkContext.broadcast(slots)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, shift = flags.value, np.uint64(64 - SLOT_BITS)
        for batch in batches:
            grams = [ngram_hashes(word_hashes(t), seed_words) for t in batch["text"]]
            at = [np.flatnonzero(known[g >> shift]) for g in grams]
            yield pd.DataFrame({"text_key": batch["text_key"].repeat([len(x) for x in at]).to_numpy(),
                                "ngram": np.concatenate([g[x] for g, x in zip(grams, at)]).view(np.int64),
                                "at": np.concatenate(at)})

    found = documents.select("text", text_key().alias("text_key")).mapInPandas(
        scan, "text_key string, ngram long, at int")
    return found.join(ngrams.select("ngram").distinct(), "ngram")


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of items against passages, pair by pair.

    A matching word counts 1, a changed, added or missing one -1; the best
    local alignment's total is divided by the item's length.
    """
    scores = np.zeros(len(items))
    order = sorted(range(len(items)), key=lambda i: (len(items[i]), len(passages[i])))
    while order:
        width = max(len(passages[i]) for i in order[-1:]) + 1
        block = [order.pop()]
        while order and (len(block) + 1) * max(width, len(passages[order[-1]]) + 1) <= _CELLS and len(block) < 4096:
            width = max(width, len(passages[order[-1]]) + 1)
            block.append(order.pop())
        a = np.full((len(block), max(len(items[i]) for i in block)), -1, np.int64)
        b = np.full((len(block), width - 1), -2, np.int64)
        for row, i in enumerate(block):
            a[row, :len(items[i])] = items[i]
            b[row, :len(passages[i])] = passages[i]
        column = np.arange(width, dtype=np.int32)
        last, best = np.zeros((len(block), width), np.int32), np.zeros(len(block), np.int32)
        for i in range(a.shape[1]):
            here = np.maximum(last - 1, 0)
            here[:, 1:] = np.maximum(here[:, 1:], last[:, :-1] + np.where(a[:, i:i + 1] == b, 1, -1))
            last = np.maximum.accumulate(here + column, axis=1) - column
            best = np.maximum(best, last.max(axis=1))
        scores[block] = best / np.array([max(len(items[i]), 1) for i in block])
    return scores


def _aligned(candidates: DataFrame, min_score: float) -> DataFrame:
    """Scores of ``(text_key, text, items)``, where an item comes with the offsets at which its seeds fit.

    Passages that hold too few of an item's words to reach ``min_score`` are left out.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, ids, items, passages = [], [], [], []
            for key, text, found in zip(batch["text_key"], batch["text"], batch["items"]):
                words = word_hashes(text).view(np.int64)
                for item in found:
                    sought = word_hashes(item["item"]).view(np.int64)
                    slack, spans = len(sought) // 2 + 1, []
                    for offset in sorted(item["offsets"]):
                        if not spans or offset > spans[-1][1] + slack:
                            spans.append([offset, offset])
                        spans[-1][1] = offset
                    for first, last in spans:
                        passage = words[max(first - slack, 0):last + len(sought) + slack]
                        if np.isin(sought, passage).sum() >= min_score * len(sought):
                            keys.append(key), ids.append(item["item_id"]), items.append(sought), passages.append(passage)
            yield pd.DataFrame({"text_key": pd.Series(keys, dtype=object), "item_id": pd.Series(ids, dtype=object),
                                "score": alignment_scores(items, passages)})

    return candidates.mapInPandas(align, "text_key string, item_id string, score double")


def _leaks(documents: DataFrame, items: DataFrame, min_score: float, seed_words: int) -> DataFrame:
    """``(text_key, item_id, score)`` for every distinct text that holds most of an item; ``item_id`` is text."""
    ngrams = stored(_item_ngrams(items, seed_words), "item-ngrams")
    occurrences = stored(_occurrences(documents, ngrams, seed_words).distinct(), "occurrences")
    seeds = ngrams.select("item_id", "item", F.col("at").alias("item_at"), "ngram")
    offsets = (occurrences.join(seeds, "ngram").groupBy("text_key", "item_id", "item")
               .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("offsets")))
    sought = stored(offsets.groupBy("text_key").agg(F.collect_list(F.struct("item_id", "item", "offsets"))
                                                    .alias("items")), "candidates")
    texts = documents.select("text", text_key().alias("text_key")).join(sought.select("text_key"), "text_key", "left_semi")
    scores = _aligned(texts.dropDuplicates(["text_key"]).join(sought, "text_key"), min_score)
    return stored(scores.where(F.col("score") >= min_score).groupBy("text_key", "item_id")
                  .agg(F.max("score").alias("score")), "leaks")


def leaked_items(documents: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, seed_words: int = SEED_WORDS) -> DataFrame:
    """``(doc_id, item_id, score)`` for every document that holds most of an item.

    ``documents(doc_id, text)`` and ``items(item_id, text)`` may hold NULLs and
    repeated rows; equal texts are aligned once and reported for each distinct
    ``doc_id``.  ``score`` is the aligned share of the item (1: word for word)
    and at least ``min_score``.  Items of fewer than ``seed_words`` words are
    too short to tell a copy from chance and are not searched.
    """
    leaks = _leaks(documents, items, min_score, seed_words)
    return (documents.select("doc_id", text_key().alias("text_key")).distinct().join(leaks, "text_key")
            .select("doc_id", F.col("item_id").cast(items.schema["item_id"].dataType).alias("item_id"), "score"))


def without_leaks(documents: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, seed_words: int = SEED_WORDS) -> DataFrame:
    """The rows of ``documents`` whose text leaks none of ``items``, judged as in ``leaked_items``."""
    leaks = _leaks(documents, items, min_score, seed_words).select("text_key").distinct()
    rows = documents.select(F.struct("*").alias("row"), text_key().alias("text_key"))
    return rows.join(leaks, "text_key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The landed ``documents`` that leak items of the landed ``benchmark``."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
