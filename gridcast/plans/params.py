"""Default time parameters of the jobs.

``start`` and ``end`` default to the first and last metered hour. The cutoff
between training and test hours defaults to ``start`` plus 80% of the span in
whole hours, and the validation start inside the training hours to ``start``
plus 75% of the training span.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.columns import H
from gridcast.functions.time import floor_hour_value, to_ntz_value, whole_hours_fraction

TRAIN_FRACTION = 0.8
FIT_FRACTION = 0.75


@dataclass(frozen=True)
class Span:
    start: dt.datetime
    end: dt.datetime
    cutoff: dt.datetime

    @property
    def hours(self) -> tuple[dt.datetime, dt.datetime]:
        return (self.start, self.end)


def metered_hours(readings: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """First and last hour of a meter feed (one small aggregate).

    Reads the raw ``ts`` column when present: flooring is monotonic, so the
    extremes are floored once on the driver instead of on every row.
    """
    col = "ts" if "ts" in readings.columns else H
    row = readings.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("no meter readings to take the default span from")
    return floor_hour_value(row["lo"]), floor_hour_value(row["hi"])


def resolve_span(readings: DataFrame | None, start=None, end=None, cutoff=None) -> Span:
    if start is None or end is None:
        lo, hi = metered_hours(readings)
        start = lo if start is None else start
        end = hi if end is None else end
    start, end = to_ntz_value(start), to_ntz_value(end)
    cutoff = whole_hours_fraction(start, end, TRAIN_FRACTION) if cutoff is None else to_ntz_value(cutoff)
    return Span(start, end, cutoff)


def default_validation_start(start, cutoff) -> dt.datetime:
    return whole_hours_fraction(to_ntz_value(start), to_ntz_value(cutoff), FIT_FRACTION)
