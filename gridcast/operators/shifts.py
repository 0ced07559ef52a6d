"""Changes of level in daily output, found by optimal cutting with pruning."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.columns import H, S, TARGET

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A run of days below this share of the median day is an outage.
OUTAGE_SHARE = 0.1


def change_penalty(y: np.ndarray) -> float:
    """What a further run costs: three times the day-to-day variance times the logarithm of the days."""
    return 3 * float(np.mean(np.diff(y) ** 2)) / 2 * np.log(len(y)) if len(y) > 1 else 0.0


def level_runs(y: np.ndarray, penalty: float) -> np.ndarray:
    """Where the runs begin that minimize squared deviations from their means plus ``penalty`` a run.

    Equal costs go to fewer runs. A beginning that is already dearer than the best cutting up
    to some day can't be the last one of any later day, and is dropped.
    """
    n = len(y)
    y = y - y.mean()
    total, squares = np.append(0, np.cumsum(y)), np.append(0, np.cumsum(y * y))
    slack = 1e-9 * (squares[-1] + penalty) + 1e-300
    cost, runs, last = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    starts = np.zeros(1, int)
    for end in range(1, n + 1):
        inside = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        costs = cost[starts] + np.maximum(inside, 0)
        near = np.flatnonzero(costs <= costs.min() + slack)
        best = near[np.argmin(runs[starts[near]])]
        cost[end], runs[end], last[end] = costs[best] + penalty, runs[starts[best]] + 1, starts[best]
        starts = np.append(starts[costs <= cost[end] + slack], end)
    cuts = []
    while n:
        n = last[n]
        cuts.append(n)
    return np.array(cuts[::-1])


def level_shifts(totals: DataFrame) -> DataFrame:
    """Runs of days of one output level per substation.

    Returns ``Substation, period_start, period_end, days, daily_energy, outage``; periods go
    from their first day's first hour to their last day's last. A group holds one number a day
    of one substation.
    """
    daily = totals.groupBy(S, F.to_date(H).alias("day")).agg(F.sum(TARGET).alias("energy"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        y = days["energy"].to_numpy(float)
        starts = level_runs(y, change_penalty(y))
        ends = np.append(starts[1:], len(y))
        means = np.array([y[a:z].mean() for a, z in zip(starts, ends)])
        day = pd.to_datetime(days["day"]).to_numpy()
        return pd.DataFrame({
            S: days[S].iloc[0], "first": day[starts], "last": day[ends - 1], "days": ends - starts,
            "daily_energy": means, "outage": means < OUTAGE_SHARE * np.median(y),
        })

    found = daily.groupBy(S).applyInPandas(cut, f"{S} string, first date, last date, days long, daily_energy double, outage boolean")
    last_hour = F.col("last").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(23))
    return found.select(S, F.col("first").cast("timestamp_ntz").alias("period_start"), last_hour.alias("period_end"), "days", "daily_energy", "outage")


def outage_periods(shifts: DataFrame) -> DataFrame:
    """Outages in the layout of exclusion periods."""
    reason = F.concat(F.lit("output below a tenth of the usual for "), "days", F.lit(" days"))
    return shifts.where("outage").select(S, "period_start", "period_end", reason.alias("reason"))
