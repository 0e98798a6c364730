"""Time helpers on epoch milliseconds that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_HOUR = 3_600_000
_MS_PER_DAY = 86_400_000


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(ts)


def window_start(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(_MS_PER_DAY)).try_cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_MS_PER_HOUR * 1000)))


def utc_hour_label(ts: Column) -> Column:
    """``yyyyMMddHH`` of a timestamp in UTC."""
    ms = F.unix_millis(ts)
    day = F.date_format(utc_day(ms), "yyyyMMdd")
    hour = F.lpad((F.pmod(ms, F.lit(_MS_PER_DAY)) / _MS_PER_HOUR).cast("int").cast("string"), 2, "0")
    return F.concat(day, hour)


def local_midnight_ms(as_of: str | _dt.datetime, tz: str = "UTC") -> int:
    """Epoch milliseconds of local midnight, in ``tz``, of the day holding ``as_of``.

    ``as_of`` is an ISO-8601 instant; the cut-off is a query parameter, so it is
    fixed once per query rather than recomputed for each row.
    """
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    local = as_of.astimezone(ZoneInfo(tz))
    midnight = _dt.datetime(local.year, local.month, local.day, tzinfo=ZoneInfo(tz))
    return int(midnight.timestamp() * 1000)
