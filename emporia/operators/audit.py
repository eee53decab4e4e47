"""Counts of dropped records, taken in the pass that drops them.

A step that rejects rows names its source and reason; the caller reads one row
for each step after the jobs have run.  Spark gathers the counts with the work
itself, so nothing is read again for them.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class DropAudit:
    def __init__(self) -> None:
        self._steps: list[tuple[str, str, Observation]] = []

    def passing(self, df: DataFrame, source: str, reason: str, fails: Column) -> DataFrame:
        """The rows of ``df`` for which ``fails`` is not true; all rows and those that fail are counted."""
        step = Observation(f"{source}: {reason}")
        self._steps.append((source, reason, step))
        fails = F.coalesce(fails, F.lit(False))
        return df.observe(step, F.count(F.lit(1)).alias("seen"), F.count_if(fails).alias("dropped")).where(~fails)

    def report(self, spark: SparkSession) -> DataFrame:
        """``(source, reason, seen, dropped)`` of every step, zeros included.

        The results of all steps must have been written or collected before.
        """
        def counted(step: Observation) -> dict[str, int]:
            try:
                return step.get
            except Py4JJavaError as error:
                # The planner leaves a step out when it finds that no row reaches it; its result then has no fields to read.
                if "toPyRow" not in str(error):
                    raise
                return {"seen": 0, "dropped": 0}

        counts = [(source, reason, *(counted(step)[c] for c in ("seen", "dropped"))) for source, reason, step in self._steps]
        return spark.createDataFrame(counts, "source string, reason string, seen long, dropped long")
