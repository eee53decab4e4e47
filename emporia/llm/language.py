"""Language identification by naive Bayes over hashed character n-grams.

A text is a bag of lower-cased character n-grams (one to three characters),
hashed into a fixed number of buckets.  Training sums bucket counts per
language over all labelled documents; the model is a matrix of log
probabilities whose size depends on the buckets and languages only, so it can
be sent to every executor whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.sources.feeds import read_table

BUCKET_BITS = 16
UNDETERMINED = "und"
HELD_OUT_FOLDS = 5
_PRIMES = tuple(np.uint32(p) for p in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
_CHARS = 1 << 20
_LONGEST = 3


@dataclass(frozen=True)
class LanguageModel:
    """``weights[l, b]``: log probability of bucket ``b`` in language ``l``; ``priors``: log share of each language."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def hashed_ngrams(texts: Sequence[str], bucket_bits: int = BUCKET_BITS) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """``(rows, starts, grams)`` for stretches of about a million characters.

    ``grams`` holds the buckets of all one-, two- and three-character n-grams
    by position; those from ``starts[i]`` on belong to text ``rows[i]``.  Where
    no n-gram of that size begins, the bucket is one past the last.  Long texts
    come in several stretches, each n-gram in one of them.
    """
    gap = "\0" * (_LONGEST - 1)

    def stretches() -> Iterator[tuple[int, int, str]]:
        for row, text in enumerate(texts):
            text = text.lower()
            for at in range(0, len(text), _CHARS):
                lead = min(at, len(gap))
                yield row, lead, text[at - lead:at + _CHARS]

    def hashed(group: list[tuple[int, int, str]]) -> tuple[np.ndarray, np.ndarray, list]:
        codes = np.frombuffer((gap.join(x for *_, x in group) + 2 * gap).encode("utf-32-le", "surrogatepass"), np.uint32)
        size = np.array([len(x) for *_, x in group])
        starts, lead = np.cumsum(size + len(gap)) - size - len(gap), np.array([lead for _, lead, _ in group])
        mixed, grams, shift = codes * _PRIMES[0], [], np.uint32(32 - bucket_bits)
        for n in range(1, _LONGEST + 1):
            if n > 1:
                mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint32(15))) * _PRIMES[n - 1] + codes[n - 1:]
            # Those within the lead were counted in the stretch before; none reaches beyond its text.
            first = starts + np.maximum(lead - n + 1, 0)
            edges = np.zeros(len(codes) - len(gap) + 1, np.int8)
            edges[first] += 1
            np.subtract.at(edges, np.maximum(first, starts + size - n + 1), 1)
            within = np.cumsum(edges[:-1], dtype=np.int8) > 0
            grams.append(np.where(within, (mixed[:len(within)] * _PRIMES[0]) >> shift, 1 << bucket_bits))
        return np.array([row for row, *_ in group]), starts, grams

    group, size = [], 0
    for stretch in stretches():
        group.append(stretch)
        size += len(stretch[2])
        if size >= _CHARS:
            yield hashed(group)
            group, size = [], 0
    if group:
        yield hashed(group)


def train(labelled: DataFrame, bucket_bits: int = BUCKET_BITS) -> LanguageModel:
    """Fit the model on all rows of ``labelled(text, lang)``.

    Rows without text or language are ignored.  What reaches the driver is one
    count per language and bucket.
    """
    buckets = 1 << bucket_bits

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, names = pd.factorize(batch["lang"])
            table = np.zeros((len(names), buckets + 1), np.int64)
            for rows, starts, grams in hashed_ngrams(batch["text"].tolist(), bucket_bits):
                at = np.repeat(langs[rows] * table.shape[1], np.diff(starts, append=len(grams[0])))
                for g in grams:
                    table += np.bincount(at + g, minlength=table.size).reshape(table.shape)
            # The last column is for documents.
            table[:, buckets] = np.bincount(langs, minlength=len(names))
            for name, row in zip(names, table):
                totals[name] = totals.get(name, 0) + row
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = (rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket")
              .agg(F.sum("n").alias("n")).toPandas())
    langs, names = pd.factorize(counts["lang"], sort=True)
    table = np.zeros((len(names), buckets + 1))
    table[langs, counts["bucket"]] = counts["n"]
    smooth, documents = table[:, :buckets] + 0.5, table[:, buckets]
    return LanguageModel(list(names), np.log(smooth / smooth.sum(axis=1, keepdims=True)),
                         np.log(documents / max(documents.sum(), 1)))


def predict(texts: Sequence[str | None], languages: list[str], weights: np.ndarray, priors: np.ndarray) -> pd.DataFrame:
    """The most probable language of each text and its posterior probability."""
    scores = np.tile(priors, (len(texts), 1))
    bits = int(weights.shape[1]).bit_length() - 1
    for rows, starts, grams in hashed_ngrams([t or "" for t in texts], bits):
        for lang, row in enumerate(np.pad(weights, ((0, 0), (0, 1)))):
            for g in grams:
                np.add.at(scores[:, lang], rows, np.add.reduceat(row[g], starts))
    known = np.array([bool(languages) and any(map(str.isalpha, t or "")) for t in texts], bool)
    if not languages:
        return pd.DataFrame({"lang_pred": UNDETERMINED, "score": np.zeros(len(texts))})
    best = scores.argmax(axis=1)
    sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return pd.DataFrame({"lang_pred": np.where(known, np.array(languages, object)[best], UNDETERMINED),
                         "score": np.where(known, sure, 0.0)})


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and its posterior probability ``score``.

    Only ``text`` is looked at.  Texts that are NULL or hold no letter get
    ``und`` and score 0.  Ties go to the alphabetically first language.
    Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.priors))

    @F.pandas_udf("lang_pred string, score double")
    def find(texts: pd.Series) -> pd.DataFrame:
        return predict(texts.tolist(), *shared.value)

    rows = documents.select(F.struct("*").alias("row"), find("text").alias("found"))
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    return rows.select(*(F.col("row").getField(c).alias(c) for c in kept), "found.lang_pred", "found.score")


def held_out() -> F.Column:
    """Whether a document is kept from training: a fifth of all, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for the landed ``documents``."""
    documents = read_table(spark, root, "documents")
    model = train(documents.where(~held_out()))
    return with_language(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
