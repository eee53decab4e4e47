"""Many tables that are published together.

A build writes every table below the folder of its version.  Only when all are
complete does one small write to the manifest publish them, so readers see
either the whole new version or the whole old one.  A version is named by what
it was built from: building the same input again finds it published and
changes nothing, and a build that failed half-way is written over.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "version string, name string, path string, schema string, published_at timestamp"


def input_version(inputs: Sequence[DataFrame]) -> str:
    """A name for the content of ``inputs``, whatever the order of their rows."""
    def content(rows: DataFrame) -> str:
        # A sum does not depend on the order; 128 bits of two hashes tell inputs apart.
        hashes = (F.xxhash64(*rows.columns), F.xxhash64(F.lit("second"), *rows.columns))
        found = rows.agg(F.count(F.lit(1)), *(F.sum(h.cast("decimal(20,0)")) for h in hashes)).first()
        return "-".join(f"{int(x or 0) % (1 << 64):x}" for x in found)

    return "_".join(map(content, inputs))


class Warehouse:
    """Published tables below one folder: ``versions/`` and ``manifest/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # An append without rows: reading the manifest before anything is published is no error.
        spark.createDataFrame([], MANIFEST).write.mode("append").parquet(f"{self.root}/manifest")

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest")

    def build(self, version: str, tables: Callable[[], Mapping[str, tuple[DataFrame, Sequence[str]]]]) -> bool:
        """Write and publish ``tables()``, each with the columns it is partitioned by; False if ``version`` is published already."""
        if self._manifest().where(F.col("version") == version).limit(1).count():
            return False
        rows = []
        for name, (table, partitions) in tables().items():
            path = f"{self.root}/versions/{version}/{name}"
            table.write.mode("overwrite").partitionBy(*partitions).parquet(path)
            rows.append((version, name, path, table.schema.json()))
        published = self.spark.createDataFrame(rows, "version string, name string, path string, schema string").coalesce(1)
        published.withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(f"{self.root}/manifest")
        return True

    def tables(self, version: str | None = None) -> dict[str, DataFrame]:
        """The tables of ``version``, by default of the one published last."""
        entries = self._manifest()
        version = version or entries.agg(F.max_by("version", "published_at")).first()[0]
        return {e["name"]: self.spark.read.schema(StructType.fromJson(json.loads(e["schema"]))).parquet(e["path"])
                for e in entries.where(F.col("version") == version).collect()}
