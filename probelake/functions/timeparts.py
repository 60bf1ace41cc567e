"""UTC calendar arithmetic on timestamp columns that ignores the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; the
helpers here work on microseconds since the epoch, so a job's dates and hours
are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_floor(ts, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    step = seconds * _MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_ceil(ts, seconds: int) -> Column:
    """The first multiple of ``seconds`` at or after a timestamp (UTC-aligned)."""
    step = seconds * _MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros + F.pmod(F.lit(step) - F.pmod(micros, F.lit(step)), F.lit(step)))


def date_parts(ts) -> dict[str, Column]:
    """``year``, ``month`` and ``day`` of a timestamp's UTC date, for partitioning."""
    d = utc_date(ts)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. ``'2026-06-02'`` or ``'2026-04-01T00:00:00Z'``."""
    from datetime import datetime, timezone

    value = text.rstrip("Z")
    dt = datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
    micros = int(dt.timestamp()) * _MICROS_PER_SECOND + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date_literal(text: str) -> Column:
    """A date literal, e.g. ``'2026-06-02'``."""
    return F.lit(text).cast("date")


def shift_days(ts, days: int) -> Column:
    """A timestamp moved by whole 24-hour days, independent of the session's daylight-saving rules."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(days * _MICROS_PER_DAY))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / float(_MICROS_PER_SECOND)
