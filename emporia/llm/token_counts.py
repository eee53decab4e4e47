"""Token totals of a corpus, kept current by signed changes.

Every batch of changes adds its own totals to a ledger: +1 for a document that
arrives, -1 for one that goes, and both for one that is revised.  Totals by
source, language and tokenizer version are sums over the ledger, so nothing is
counted again when documents come and go.  A batch has one place in the ledger;
delivering it twice replaces it and changes nothing.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from pathlib import Path

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.storage import stored
from emporia.session import run_dir
from emporia.sources.feeds import read_table
from emporia.streaming.batches import read_batches, write_batch

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEDGER = "source string, lang string, tokenizer string, documents long, tokens long"


def rank_tokenizer(path: str, split: str = SPLIT) -> tuple[str, Callable[[str], int]]:
    """The version of a byte-pair rank file, from its content, and a function that counts a text's tokens.

    The file is read once here; tasks get its content, not its path.
    """
    content = Path(path).read_bytes()
    version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
    held: list[tiktoken.Encoding] = []

    def count(text: str) -> int:
        if not held:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
            held.append(tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={}))
        return len(held[0].encode_ordinary(text))

    return version, count


def tokens_in(text: str | Column, count: Callable[[str], int]) -> Column:
    """The number of tokens in ``text``; none in NULL and empty texts."""
    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([count(t) if t else 0 for t in texts], dtype="int64")

    return tokens(text)


def commit(changes: DataFrame, ledger: str, batch_id: int) -> None:
    """Put the totals of ``changes(source, lang, tokenizer, tokens, sign)`` into the ledger.

    ``sign`` is 1 for a document that is added and -1 for one that is taken
    away; rows whose sign is NULL change nothing.  A revised document is both,
    and belongs into one batch, so that no reader sees it missing.  NULL sources
    and languages form groups.  A batch that is there already is replaced.
    """
    signed = changes.where("sign is not null").groupBy("source", "lang", "tokenizer").agg(
        F.sum(F.col("sign").cast("long")).alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    write_batch(signed, ledger, batch_id)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)`` over all batches; groups without documents left are gone."""
    sums = read_batches(spark, ledger, LEDGER).groupBy("source", "lang", "tokenizer").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of the landed ``documents`` after withdrawals and revisions.

    All documents arrive as one batch and those labelled toxic leave as a
    second, which is delivered twice.  Of the others, those that repeat a line
    are revised to hold each line once: one batch withdraws their old counts and
    adds the new texts as a newer tokenizer counts them.  Texts are read and
    counted once; everything after works on the counts.
    """
    (version, count), (newer, count_newer) = (
        rank_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
        for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"))
    once = F.array_join(F.array_distinct(F.split("text", "\n")), "\n")
    revised = F.when(once != F.col("text"), once)
    counts = stored(read_table(spark, root, "documents").select(
        "doc_id", "source", "lang", F.lit(version).alias("tokenizer"), tokens_in("text", count).alias("tokens"),
        revised.isNotNull().alias("revised"), tokens_in(revised, count_newer).alias("new_tokens")), "token-counts")
    toxic = read_table(spark, root, "labels").where("toxic = 1").select("doc_id")
    ledger = run_dir(spark, "token-ledger")
    commit(counts.withColumn("sign", F.lit(1)), ledger, 0)
    for _ in range(2):
        commit(counts.join(toxic, "doc_id", "left_semi").withColumn("sign", F.lit(-1)), ledger, 1)
    both = F.inline(F.array(F.struct("tokenizer", "tokens", F.lit(-1).alias("sign")),
                            F.struct(F.lit(newer).alias("tokenizer"), F.col("new_tokens").alias("tokens"), F.lit(1).alias("sign"))))
    commit(counts.where("revised").join(toxic, "doc_id", "left_anti").select("source", "lang", both), ledger, 2)
    return totals(spark, ledger)
