"""Keyed joins with an event-time range condition.

Every join here has an equality key, so Spark plans a hash-partitioned join
(or a broadcast when the measured side is small) and evaluates the time range
as a residual filter inside each key - never a Cartesian product.  The same
conditions, with watermarks, drive the streaming forms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def within(a: Column, b: Column, lower_ms: int, upper_ms: int) -> Column:
    """``b`` lies in ``[a + lower_ms, a + upper_ms]``, both ends inclusive."""
    return (b >= a + F.lit(lower_ms)) & (b <= a + F.lit(upper_ms))


def interval_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], left_time: str,
                  right_time: str, lower_ms: int, upper_ms: int, how: str = "inner") -> DataFrame:
    """Join rows whose keys match and whose ``right_time`` lies within
    ``[left_time + lower_ms, left_time + upper_ms]``.

    Column names must not clash; rename before joining.
    """
    cond = [left[a] == right[b] for a, b in on]
    cond.append(within(left[left_time], right[right_time], lower_ms, upper_ms))
    return left.join(right, on=cond, how=how)
