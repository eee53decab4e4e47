"""Analytic serving table loaded in labelled batches.

Each load writes its rows under the folder of its label and records the
label; loading a label that was already recorded writes nothing, so retried
or replayed loads never duplicate rows.  In deployment the same contract maps
onto a bulk-load API's label; here the table is Parquet under one folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LABEL = re.compile(r"^[A-Za-z0-9_.-]+$")


class ServingTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # An append without rows: a table without loads is no error, and any error is a real one.
        spark.createDataFrame([], "label string").write.mode("append").parquet(self._labels_path())

    def _labels_path(self) -> str:
        return f"{self.root}/_labels"

    def labels(self) -> set[str]:
        return {r.label for r in self.spark.read.schema("label string").parquet(self._labels_path()).collect()}

    def load(self, df: DataFrame, label: str) -> bool:
        """Write ``df`` under ``label``; False (and no write) if the label is known."""
        if not _LABEL.match(label):
            raise ValueError(f"bad load label: {label!r}")
        if label in self.labels():
            return False
        df.withColumn("load_label", F.lit(label)).write.mode("overwrite").parquet(f"{self.root}/data/label={label}")
        self.spark.createDataFrame([(label,)], "label string").write.mode("append").parquet(self._labels_path())
        return True

    def read(self) -> DataFrame:
        """Rows of every recorded label."""
        labels = sorted(self.labels())
        if not labels:
            raise ValueError("nothing loaded")
        paths = [f"{self.root}/data/label={lab}" for lab in labels]
        return self.spark.read.parquet(*paths)
