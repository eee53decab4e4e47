"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

import collections
import datetime
import decimal
import glob
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(root):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(root, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


def diff(df, root, sql):
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    exp = collections.Counter(tuple(_norm(x) for x in r) for r in duck(root).sql(sql).fetchall())
    return list((got - exp).elements())[:5], list((exp - got).elements())[:5], sum(got.values())
