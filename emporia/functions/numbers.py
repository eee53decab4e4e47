"""Reading integers and money from JSON value text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^-?[0-9]+$"
_SIGNED_INT_TEXT = r"^[+-]?[0-9]+$"

MONEY = "decimal(16,2)"
SUM_MONEY = "decimal(18,2)"


def int_value(text: Column, kind: str = "int") -> Column:
    """``text`` as an integer of ``kind`` (int or bigint) when it is one.

    JSON number text such as ``2`` qualifies; ``2.0``, ``"2 "`` or values out of
    range give NULL, so callers can drop rather than fail.
    """
    return F.when(text.rlike(_INT_TEXT), text.try_cast(kind))


def signed_int_value(text: Column, kind: str = "int") -> Column:
    """Like ``int_value`` but also accepts a leading ``+``."""
    return F.when(text.rlike(_SIGNED_INT_TEXT), text.try_cast(kind))


def money(text: Column) -> Column:
    """Exact decimal amount from JSON number text; NULL when absent or not a number."""
    return text.try_cast(MONEY)


def numeric_delta(is_insert: Column, new: Column, old: Column) -> Column:
    """New value for an insert, else the change from ``old`` to ``new``."""
    return F.when(is_insert, new).otherwise(new - old)
