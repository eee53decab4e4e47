"""How the filters of a corpus interact, for every order in which they can run.

A document is a set of filters that it fails; which filter removes it depends
on the order.  All orders together are the paths through the lattice of filter
sets: a state is the set of filters that have run, an edge runs one more.  What
an edge removes is counted once, however many orders use it.  Counting the
paths that reach an edge and those that leave it (forward and backward) gives
the number of orders through it, and so a filter's removals over all orders
without walking them; each order's steps are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emporia.llm.storage import stored, text_key
from emporia.sources.feeds import read_table

FILTERS = "ABCDE"
FEWEST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKUP_SIGNS = "[#$%&*|]"
_SPACES = r"[\x20\x09-\x0D]+"


def orders_through(filters: int) -> dict[tuple[int, int], int]:
    """For every edge ``(state, filter)`` the number of orders that use it; a state is a bit set of filters."""
    states = 1 << filters
    edges = [(state, f) for state in range(states) for f in range(filters) if not state >> f & 1]
    reaching, leaving = [1] + [0] * (states - 1), [0] * (states - 1) + [1]
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state, f in edges}


def interactions(documents: DataFrame, filters: Sequence[str], watched: Sequence[str] = ()) -> DataFrame:
    """What every filter does at every place of every order, per part of the corpus.

    ``documents`` has ``part``, ``failed`` (a bit set: bit ``i`` for
    ``filters[i]``) and the boolean columns ``watched``.  Returns ``part,
    filter_order, step, kept, removed, redundant, unique_fails``, one
    ``<name>_lost`` for each watched column and ``shapley``, the filter's
    removals summed over all orders.  Zeros are included; a part without
    documents has no rows.  The result grows with the factorial of the number of
    filters and is meant for up to seven.
    """
    edges = F.explode(F.array(*(F.struct(F.lit(state).alias("state"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"),
                                         F.lit(n).alias("orders"))
                                for (state, f), n in orders_through(len(filters)).items())))
    # At most one row for each part and set of failed filters, whatever the size of the corpus.
    groups = documents.groupBy("part", "failed").agg(
        F.count("*").alias("n"), *(F.count_if(F.col(c)).alias(c) for c in watched))
    at = groups.select("*", edges.alias("edge")).select(*groups.columns, "edge.*")
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    gone = F.col("failed").bitwiseAND(F.col("state")) != 0

    def total(which: Column, of: str = "n") -> Column:
        return F.sum(F.when(which, F.col(of)).otherwise(0))

    steps = at.groupBy("part", "state", "filter", "orders").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        *(total(fails & ~gone, c).alias(f"{c}_lost") for c in watched))
    everywhere = Window.partitionBy("part", "filter")
    steps = steps.withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(everywhere))
    places = [("".join(filters[f] for f in order), i + 1, sum(1 << f for f in order[:i]), order[i])
              for order in permutations(range(len(filters))) for i in range(len(order))]
    placed = documents.sparkSession.createDataFrame(places, "filter_order string, step int, state int, filter int")
    return steps.join(F.broadcast(placed), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        *(f"{c}_lost" for c in watched), "shapley")


def failed_by_text(text: Column) -> Column:
    """The filters among the first four that a text fails, as a bit set; words are split at white space."""
    words = F.array_remove(F.split(text, _SPACES), "")
    n, capitals = F.size(words), F.regexp_count(text, F.lit("[A-Z]"))
    fails = [n < FEWEST_WORDS, F.size(F.array_distinct(words)) * 100 < n * LEAST_DISTINCT_PERCENT,
             capitals * 100 > F.length(text) * MOST_CAPITALS_PERCENT, text.rlike(MARKUP_SIGNS)]
    return sum((F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failures(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)`` of ``documents(doc_id, text, lang)`` for five filters.

    A: fewer than 100 words.  B: less than 80 % of the words are distinct.
    C: more than 10 % of the characters are capitals A-Z.  D: a sign of markup.
    E: the text of a document with a smaller ``doc_id``.  NULL texts are empty
    and an empty text fails A alone, besides E; a NULL ``lang`` is the part
    ``''``.  A row without ``doc_id`` never fails E; rows that repeat the same
    ``doc_id`` and text fail it together or not at all.
    """
    text = F.coalesce("text", F.lit(""))
    marked = stored(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_key().alias("text_key"),
                                     failed_by_text(text).alias("failed")), "failed-filters")
    # Copies are joined by id as well, so that a text held by many documents is spread over all tasks.
    first = marked.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return marked.join(first, ["doc_id", "text_key"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copied, F.lit(1 << 4)).otherwise(0)).alias("failed"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How five text filters interact over the landed ``documents``, per language and order.

    ``good_lost`` and ``toxic_lost`` count what ``labels`` call of good quality
    and toxic; documents without a label are neither.
    """
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = failures(read_table(spark, root, "documents")).join(labels, "doc_id", "left")
    return interactions(labelled, FILTERS, ["good", "toxic"])
