"""Estimates of what meters delivered in hours that they did not report.

A meter's value is taken as the usual value of its hour of day, from the days around, plus a
deviation that fades from hour to hour. A deviation inside a gap is its expected value given
those at both ends, as a Kalman smoother of a first-order process gives it.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.columns import H
from gridcast.functions.time import hour_floor

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Days on either side that make up an hour's usual value, and after how many their weight falls to a third.
DAYS_AROUND, FADING_DAYS = 28, 10.0


def usual_values(y: np.ndarray, first_hour: int) -> np.ndarray:
    """The weighted mean of the same hour on the days around, each hour's own value left out; NaN is missing."""
    days = -(-(len(y) + first_hour) // 24)
    table = np.full(days * 24, np.nan)
    table[first_hour : first_hour + len(y)] = y
    table = table.reshape(days, 24)
    known, values = ~np.isnan(table), np.nan_to_num(table)
    weight, total = np.zeros(table.shape), np.zeros(table.shape)
    for k in range(1, min(DAYS_AROUND, days - 1) + 1):
        w = np.exp(-k / FADING_DAYS)
        for to, of in ((slice(k, None), slice(None, -k)), (slice(None, -k), slice(k, None))):
            weight[to] += w * known[of]
            total[to] += w * values[of]
    usual = np.where(weight > 0, total / np.where(weight > 0, weight, 1), np.nanmean(y))
    return usual.ravel()[first_hour : first_hour + len(y)]


def bridged(r: np.ndarray) -> np.ndarray:
    """Deviations with the missing ones (NaN) replaced by their expectation given the nearest known ones."""
    known = np.flatnonzero(~np.isnan(r))
    pairs = known[:-1][np.diff(known) == 1]
    power = float(np.sum(r[pairs] ** 2))
    fading = float(np.clip(np.sum(r[pairs] * r[pairs + 1]) / power, 0, 0.9999)) if power else 0.0
    at = np.flatnonzero(np.isnan(r))
    after = np.searchsorted(known, at)
    left, right = known[np.maximum(after - 1, 0)], known[np.minimum(after, len(known) - 1)]
    before, beyond = after > 0, after < len(known)
    a, b = np.where(before, fading ** np.abs(at - left), 0), np.where(beyond, fading ** np.abs(right - at), 0)
    out = r.copy()
    out[at] = (a * (1 - b * b) * np.where(before, r[left], 0) + b * (1 - a * a) * np.where(beyond, r[right], 0)) / np.maximum(1 - a * a * b * b, 1e-12)
    return out


def estimates(y: np.ndarray, first_hour: int = 0) -> np.ndarray:
    """``y``, one value an hour from ``first_hour`` o'clock on, with the missing ones (NaN) estimated."""
    usual = usual_values(y, first_hour)
    return usual + bridged(y - usual)


def meter_hours(readings: DataFrame) -> DataFrame:
    """Hourly sum and last bid mapping of each meter from its current readings; null where no value came."""
    return readings.groupBy("meter_id", hour_floor("ts").alias(H)).agg(
        F.sum("actual").alias("actual"), F.max_by("BidMapping", "ts").alias("BidMapping"),
    )


def estimated_hours(hours: DataFrame, held_out: F.Column) -> DataFrame:
    """An estimate for each meter's hours that have no value or are ``held_out``, between its first and its last.

    ``hours`` are those of ``meter_hours``. Returns ``meter_id, ts_hour_floor, BidMapping,
    actual, estimate``, where ``actual`` is the held-out value, which no estimate uses. Meters
    without any other value have no rows. A group holds one row an hour of one meter.
    """
    rows = hours.withColumn("held", held_out & F.col("actual").isNotNull())

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(H)
        at = pd.to_datetime(rows[H]).to_numpy().astype("datetime64[h]").astype(np.int64)
        place = at - at[0]
        n = place[-1] + 1
        actual, held = np.full(n, np.nan), np.zeros(n, bool)
        actual[place], held[place] = rows["actual"].to_numpy(float), rows["held"].to_numpy(bool)
        known = np.where(held, np.nan, actual)
        asked = np.flatnonzero(np.isnan(known))
        if len(asked) == n:
            asked = asked[:0]
            known = np.zeros(n)
        mapping = np.searchsorted(place, asked, side="right") - 1
        return pd.DataFrame({
            "meter_id": rows["meter_id"].iloc[0], H: (at[0] + asked).astype("datetime64[h]").astype("datetime64[us]"),
            "BidMapping": rows["BidMapping"].to_numpy()[mapping], "actual": actual[asked], "estimate": estimates(known, int(at[0] % 24))[asked],
        })

    found = rows.groupBy("meter_id").applyInPandas(fill, f"meter_id long, {H} timestamp_ntz, BidMapping string, actual double, estimate double")
    return found.withColumn("actual", F.nanvl("actual", F.lit(None).cast("double")))
