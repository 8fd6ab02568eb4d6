"""Trading-day instants and lookback bounds.

A bar date stands for the instant of its local midnight in a zone (London by
default). A lookback of ``d`` days ending on ``end_date`` keeps every date
whose midnight lies between ``end_midnight - d * 24h`` and ``end_midnight``,
both inclusive; the subtraction is on the time line, so across a daylight
saving change the first date can move by one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400 * 1_000_000


def day_start(date: Column, tz: Column | str = "Europe/London") -> Column:
    """Instant (TIMESTAMP) of 00:00 local time on ``date`` in ``tz``.

    Independent of the session time zone: the date's UTC midnight is shifted
    by the zone's offset.
    """
    tz_col = F.lit(tz) if isinstance(tz, str) else tz
    return F.to_utc_timestamp(F.timestamp_seconds(F.unix_date(date).cast("long") * 86_400), tz_col)


def _local_date(instant_us: Column, tz: Column) -> Column:
    """Calendar date in ``tz`` of an instant given as epoch microseconds."""
    shifted = F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(instant_us), tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_DAY_US)).cast("int"))


def lookback_columns(end_date: Column, lookback_days: Column, tz: Column) -> dict[str, Column]:
    """Bounds of a lookback as columns: instants, first and last kept dates.

    ``first_date`` is the earliest date whose local midnight is not before the
    start instant.
    """
    end_us = F.unix_micros(day_start(end_date, tz))
    start_us = end_us - lookback_days.cast("long") * F.lit(_DAY_US)
    d0 = _local_date(start_us, tz)
    d0_us = F.unix_micros(day_start(d0, tz))
    first = F.when(d0_us >= start_us, d0).otherwise(F.date_add(d0, 1))
    return {
        "start_instant": F.timestamp_micros(start_us),
        "end_instant": F.timestamp_micros(end_us),
        "first_date": first,
        "last_date": end_date,
        "n_dates": (F.datediff(end_date, first) + 1).cast("int"),
    }


@dataclass(frozen=True)
class Lookback:
    """Lookback bounds worked out once on the driver from three parameters."""

    start_instant: dt.datetime
    end_instant: dt.datetime
    first_date: dt.date
    last_date: dt.date

    @property
    def n_dates(self) -> int:
        return (self.last_date - self.first_date).days + 1


def lookback(end_date: dt.date, lookback_days: int, tz: str = "Europe/London") -> Lookback:
    """The same bounds as :func:`lookback_columns`, as Python values.

    Used for a single request so the date filter stays two literals that
    Spark can push down.
    """
    zone = ZoneInfo(tz)
    utc = dt.timezone.utc
    end = dt.datetime.combine(end_date, dt.time(), zone).astimezone(utc)
    start = end - dt.timedelta(days=lookback_days)
    d0 = start.astimezone(zone).date()
    if dt.datetime.combine(d0, dt.time(), zone).astimezone(utc) < start:
        d0 = d0 + dt.timedelta(days=1)
    return Lookback(start, end, d0, end_date)
