"""Preparation of a text corpus, from raw documents to encoded training text.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept and the folder of landed tables, and returns the
documents it keeps; the last returns them encoded.  ``run`` applies all steps
and stores each result, so that a step reads a table and not a long plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import decontamination, language, lines, pieces, simhash
from emporia.llm.storage import stored
from emporia.sources.feeds import read_table


def in_known_language(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents with a recognisable language, which is set in ``lang``; texts without letters go."""
    model = language.train(documents)
    found = language.with_language(documents, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*documents.columns)


def without_repeats(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those that consist of such passages go."""
    cleaned = lines.without_repeated_passages(documents)
    return cleaned.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast(
        documents.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    return simhash.without_near_duplicates(documents)


def without_benchmarks(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that leak no benchmark item."""
    return decontamination.without_leaks(documents, read_table(spark, root, "benchmark"))


def encoded(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents with their piece ids."""
    return pieces.encoded(documents, pieces.PieceVocabulary.load(pieces.vocabulary_path()))


STAGES = [
    ("language", in_known_language),
    ("repeated passages", without_repeats),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmarks),
    ("pieces", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the landed ``documents``."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, root), name.replace(" ", "-"))
    return documents
