"""Wall-clock time helpers.

All grid timestamps are ``TIMESTAMP_NTZ``: every day has 24 hours and no value
is ever shifted by the session time zone. ``date_trunc`` returns a zoned
timestamp (and moves 02:30 to 03:00 on a spring-forward day), so flooring takes
the start of the timestamp's hour window instead, which is plain arithmetic.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts: Column | str) -> Column:
    """``ts`` with minutes, seconds and fractions set to zero (wall clock).

    A ``select`` can floor one time column only. Filters on the hour are evaluated for every row
    of a feed, several times each, so this has to be cheap.
    """
    ts = _col(ts)
    # A window drops rows without a time, which here stay.
    known = F.coalesce(ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(ts.isNotNull(), F.window(known, "1 hour")["start"])


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """``ts`` plus a whole number of hours, staying in wall-clock time."""
    hours = F.lit(hours) if isinstance(hours, int) else hours
    return _col(ts) + F.make_dt_interval(F.lit(0), hours.cast("int"))


def to_ntz_value(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Parse a bound given as text, date or datetime into a naive datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            raise ValueError("grid times carry no time zone")
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip().replace("T", " "))


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal. A text cast keeps it zone-free."""
    v = to_ntz_value(value)
    return F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_hour_value(value: dt.datetime) -> dt.datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def ceil_hour(value: dt.datetime) -> dt.datetime:
    floored = floor_hour_value(value)
    return floored if floored == value else floored + dt.timedelta(hours=1)


def hours_between(start: dt.datetime, end: dt.datetime) -> float:
    """Fractional hours from ``start`` to ``end``."""
    return (end - start).total_seconds() / 3600.0


def whole_hours_fraction(start: dt.datetime, end: dt.datetime, fraction: float) -> dt.datetime:
    """``start`` plus ``floor(fraction * hours(start, end))`` hours."""
    return start + dt.timedelta(hours=math.floor(fraction * hours_between(start, end)))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` (both ``TIMESTAMP_NTZ``).

    ``timestampdiff`` would first cast its inputs to zoned timestamps, so a
    difference spanning a daylight-saving change would depend on the session
    time zone. Subtracting two NTZ values gives a zone-free day-time interval,
    which is added up here field by field.
    """
    i = _col(end) - _col(start)

    def part(field):
        return F.extract(F.lit(field), i)

    whole_minutes = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return whole_minutes.cast("bigint") * 60_000_000 + (part("SECOND") * 1_000_000).cast("bigint")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional wall-clock hours from ``start`` to ``end``."""
    return elapsed_micros(start, end).cast("double") / 3_600_000_000.0


def ntz_to_instant(ts: Column | str) -> Column:
    """The wall-clock time read as UTC, as a ``TIMESTAMP`` (for event-time watermarks).

    Built from the wall-clock fields, so hour windows over the result align
    with wall-clock hours whatever the session time zone.
    """
    ts = _col(ts)
    secs = F.extract(F.lit("SECOND"), ts)
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), secs, F.lit("UTC"))


def instant_to_ntz(ts: Column | str) -> Column:
    """Inverse of ``ntz_to_instant``: the UTC wall clock of an instant."""
    secs = F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
