"""The code dictionary (``base_dic``): status, payment, rating and refund codes
with their display names.

The dictionary is configuration-sized: one row per code, a few hundred at
most.  Lookups therefore broadcast it, after collapsing any repeated code so
a lookup can never multiply fact rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def dictionary_relation(base_dic: DataFrame) -> DataFrame:
    """``(dic_code, info STRUCT<dic_name>)``: the dictionary as a keyed relation."""
    return base_dic.select("dic_code", F.struct(F.col("dic_name").alias("dic_name")).alias("info"))


def code_names(base_dic: DataFrame) -> DataFrame:
    """``(dic_code, dic_name)`` with one row per code, ready to broadcast."""
    return (base_dic.where(F.col("dic_code").isNotNull())
            .groupBy("dic_code").agg(F.max("dic_name").alias("dic_name")))


def decode(df: DataFrame, code_col: str, names: DataFrame, name_col: str, how: str = "inner") -> DataFrame:
    """Add ``name_col``: the dictionary name of ``code_col``.

    ``how="inner"`` drops rows whose code is unknown or NULL; ``"left"`` keeps
    them with a NULL name.
    """
    lookup = F.broadcast(names.select(F.col("dic_code").alias(f"__{name_col}_code"),
                                      F.col("dic_name").alias(name_col)))
    return (df.join(lookup, F.col(code_col) == F.col(f"__{name_col}_code"), how)
            .drop(f"__{name_col}_code"))


def camel_case(name: str) -> str:
    """``snake_case`` column name to ``camelCase``."""
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


def camel_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[camel_case(c) for c in df.columns])


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str, properties: dict,
                       predicates: Sequence[str] | None = None, column: str | None = None,
                       lower: int | None = None, upper: int | None = None, partitions: int = 4,
                       camel: bool = False) -> DataFrame:
    """A database table read over JDBC in parallel ranges.

    Either ``predicates`` (one WHERE clause per partition, for text keys) or a
    numeric ``column`` with ``lower``/``upper`` bounds splits the read.
    """
    if predicates:
        df = spark.read.jdbc(url, table, predicates=list(predicates), properties=properties)
    elif column is not None:
        df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    return camel_columns(df) if camel else df


def code_range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """WHERE clauses splitting a text key into ranges at ``boundaries``."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", column):
        raise ValueError(f"not a column name: {column!r}")
    quoted = ["'" + b.replace("'", "''") + "'" for b in boundaries]
    preds = []
    lo = None
    for q in quoted + [None]:
        parts = []
        if lo is not None:
            parts.append(f"{column} >= {lo}")
        if q is not None:
            parts.append(f"{column} < {q}")
        preds.append(" AND ".join(parts) if parts else "1=1")
        lo = q
    preds.append(f"{column} IS NULL")
    return preds


def dictionary_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The code dictionary as a keyed relation from code to ``info.dic_name``."""
    from emporia.sources.feeds import read_table
    return dictionary_relation(read_table(spark, root, "base_dic"))


def dictionary_camel_snapshot(spark: SparkSession, root: str, partitions: int = 4) -> DataFrame:
    """The code dictionary with camelCase column names, read in parallel ranges.

    From a database this is ``read_jdbc_snapshot(..., camel=True)``; from a
    landed copy the scan is split by file ranges and spread by code range.
    """
    from emporia.sources.feeds import read_table
    df = read_table(spark, root, "base_dic").select("dic_code", "dic_name", "parent_code", "create_time",
                                                     "operate_time")
    return camel_columns(df.repartitionByRange(partitions, "dic_code"))
