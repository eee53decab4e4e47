import json
import os
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from emporia.sources.feeds import FEED_SCHEMA

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark = (SparkSession.builder.master("local[4]")
             .config("spark.sql.shuffle.partitions", "8")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.01"


def feed(spark, records):
    """A feed DataFrame from ``(seq, record)`` pairs; dict records become JSON text."""
    rows = []
    for seq, rec in records:
        text = json.dumps(rec) if isinstance(rec, dict) else rec
        rows.append((seq, 0, datetime(2026, 3, 2), text))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def change(table, type_, ts, data, old=None, database="shopdb"):
    rec = {"database": database, "table": table, "type": type_, "ts": ts, "data": data}
    if old is not None:
        rec["old"] = old
    return rec


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
