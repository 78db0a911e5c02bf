"""Epoch-millisecond time columns and their text forms.

All jobs run in a UTC session (see ``shoptide.session``).  A ``tz`` argument
renders the same instant at another fixed zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
PARTITION_FORMAT = "yyyyMMdd"
HOUR_FORMAT = "yyyy-MM-dd HH:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a TIMESTAMP."""
    return F.timestamp_millis(_col(ms))


def ms_to_text(ms, fmt: str = DATE_FORMAT, tz: str = "UTC") -> Column:
    """Epoch milliseconds to text in ``fmt`` at zone ``tz`` (UTC session)."""
    ts = ms_to_timestamp(ms)
    if tz != "UTC":
        ts = F.from_utc_timestamp(ts, tz)
    return F.date_format(ts, fmt)


def utc_date(ms) -> Column:
    """'yyyy-MM-dd' of an epoch-ms instant."""
    return ms_to_text(ms, DATE_FORMAT)


def utc_datetime(ms) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an epoch-ms instant."""
    return ms_to_text(ms, DATETIME_FORMAT)


def utc_day_number(ms) -> Column:
    """Whole days since the epoch (UTC) of an epoch-ms instant."""
    return F.floor(_col(ms) / F.lit(86_400_000)).cast("bigint")


def window_start_ms(ms, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ms``."""
    c = _col(ms)
    return (c - F.pmod(c, F.lit(size_ms))).cast("bigint")


def window_labels(start_ms, size_ms: int) -> list[Column]:
    """``stt``, ``edt`` and ``cur_date`` for windows starting at ``start_ms``."""
    s = _col(start_ms)
    return [
        utc_datetime(s).alias("stt"),
        utc_datetime(s + F.lit(size_ms)).alias("edt"),
        utc_date(s).alias("cur_date"),
    ]


def local_text_to_epoch_ms(text, tz: str = "Asia/Shanghai") -> Column:
    """Local 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' text at zone ``tz`` to epoch ms.

    Text of any other shape gives null.  Requires a UTC session.
    """
    t = _col(text)
    local = F.coalesce(
        F.try_to_timestamp(t, F.lit(DATETIME_FORMAT)),
        F.try_to_timestamp(t, F.lit(DATE_FORMAT)),
    )
    return F.unix_millis(F.to_utc_timestamp(local, tz))
