"""Calendar columns at a fixed zone, independent of the session time zone.

Event times are epoch milliseconds; business text times are local
``yyyy-MM-dd HH:mm:ss`` at the shop's zone (UTC+8 by default).  The zone is a
parameter everywhere: any id Java accepts, e.g. ``+08:00`` or ``Asia/Shanghai``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE = "yyyy-MM-dd"
DATETIME = "yyyy-MM-dd HH:mm:ss"
DATE_KEY = "yyyyMMdd"
DAY_MS = 86_400_000


def local_time(ts_ms: Column, zone: str) -> Column:
    """Wall-clock TIMESTAMP_NTZ at ``zone`` of an epoch-ms instant."""
    return F.convert_timezone(None, F.lit(zone), F.timestamp_millis(ts_ms))


def local_text(ts_ms: Column, zone: str, pattern: str = DATE) -> Column:
    """Epoch ms rendered at ``zone`` with ``pattern`` (seconds truncated)."""
    return F.date_format(local_time(ts_ms, zone), pattern)


def local_date(ts_ms: Column, zone: str) -> Column:
    """``yyyy-MM-dd`` day of an epoch-ms instant at ``zone``."""
    return local_text(ts_ms, zone, DATE)


def prev_day(ts_ms: Column, zone: str) -> Column:
    """Day of the instant 24 hours earlier."""
    return local_date(ts_ms - F.lit(DAY_MS), zone)


def text_to_epoch_ms(text: Column, zone: str, pattern: str = DATETIME) -> Column:
    """Epoch ms of local time ``text`` in ``pattern`` at ``zone``; NULL if it does not parse."""
    return F.unix_millis(F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(pattern + " VV")))


def date_text_to_epoch_ms(text: Column, zone: str) -> Column:
    """Epoch ms of local midnight of ``yyyy-MM-dd`` text at ``zone``."""
    return text_to_epoch_ms(text, zone, DATE)


def day_of_text(text: Column) -> Column:
    """The ``yyyy-MM-dd`` day of a local date-time text: its first ten characters."""
    return F.substring(text, 1, 10)
