"""Time helpers: epoch milliseconds, report windows and hour labels."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def epoch_ms(c: Column) -> Column:
    """Whole epoch milliseconds from a string or number; null if not an integer."""
    return c.try_cast("bigint")


def epoch_ms_to_timestamp(c: Column) -> Column:
    """Timestamp (UTC) from epoch milliseconds held as a string or number; null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(in_timestamp_range(epoch_ms(c)), epoch_ms(c)))


def in_timestamp_range(ms: Column) -> Column:
    """Whether epoch milliseconds lie in the years 1 to 9999."""
    return ms.between(-62_135_596_800_000, 253_402_300_799_999)


def to_utc_datetime(value: datetime | str) -> datetime:
    """Parse ``as_of`` (ISO text or datetime); naive values are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def report_bounds(as_of: datetime | str, hours: int, lag_hours: int = 1) -> tuple[datetime, datetime]:
    """Trailing report window ``(start, end)`` for a run at ``as_of``.

    ``end`` is ``as_of`` truncated to the hour minus ``lag_hours``; ``start`` is
    ``hours`` before it.  Both bounds are excluded by the report filters.
    """
    now = to_utc_datetime(as_of)
    end = now.replace(minute=0, second=0, microsecond=0) - timedelta(hours=lag_hours)
    return end - timedelta(hours=hours), end


def to_epoch_ms(value: datetime) -> int:
    return int(value.timestamp() * 1000)


def hour_label(value: datetime) -> str:
    """Unpadded hour without date, e.g. ``7:00`` or ``13:00``."""
    return f"{value.hour}:00"


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / F.lit(HOUR_MS)) * F.lit(HOUR_MS))


def utc_date_of_ms(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))
