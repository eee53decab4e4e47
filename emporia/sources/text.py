"""Demo text feeds: delimited sensor readings and lines of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIGNED_INT = r"^[+-]?[0-9]+$"


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1))


def reading_parts(lines: DataFrame) -> DataFrame:
    """Add ``id, ts, vc`` (NULL when the line is malformed) and ``valid``.

    A line is split on ``,``; it is valid with at least three fields whose
    second is a 64-bit and third a 32-bit signed integer (digits with an
    optional sign, no spaces).  Extra fields are ignored; ``id`` is the first
    field unchanged.
    """
    parts = F.split(F.col("line"), ",", -1)
    ts_text, vc_text = _field(parts, 1), _field(parts, 2)
    ts = F.when(ts_text.rlike(_SIGNED_INT), ts_text.try_cast("bigint"))
    vc = F.when(vc_text.rlike(_SIGNED_INT), vc_text.try_cast("int"))
    df = lines.withColumn("__parts", parts)
    valid = (F.size("__parts") >= 3) & ts.isNotNull() & vc.isNotNull()
    return df.select("*", valid.alias("valid"), F.when(valid, _field(F.col("__parts"), 0)).alias("id"),
                     F.when(valid, ts).alias("ts"), F.when(valid, vc).alias("vc")).drop("__parts")


def readings(sensor_feed: DataFrame) -> DataFrame:
    """``seq, id, ts, vc`` of valid lines; invalid ones are counted in the
    observation ``malformed_readings``."""
    df = reading_parts(sensor_feed.select("seq", "line"))
    df = df.observe("malformed_readings", F.count(F.when(~F.col("valid"), 1)).alias("malformed"))
    return df.where("valid").select("seq", "id", "ts", "vc")


def rejected_readings(sensor_feed: DataFrame) -> DataFrame:
    """Lines set aside as malformed, for their own table."""
    return reading_parts(sensor_feed.select("seq", "line")).where(~F.col("valid")).select("seq", "line")


def tokens(line: Column) -> Column:
    """Split on single spaces like Java's ``String.split(" ")``.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty
    line gives one empty token and a line of spaces none.
    """
    stripped = F.regexp_replace(line, " +$", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))
