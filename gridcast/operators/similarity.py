"""Substations whose days run alike, by time-warping distance of their day curves.

Each substation's curves are packed into one row. Rows are dealt into cells so that every two
substations meet in one, and a cell returns each one's nearest only. A cheap lower bound orders
the others; the search ends where no bound is below the distances already found.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.columns import H, S, TARGET

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Hours by which curves may be shifted against each other, and substations of a block.
BAND, BLOCK = 3, 128
#: Distances equal to so many decimals are ties.
DECIMALS = 9
#: Day curves that are compared together, about, and tasks that share the cells, at most.
COMPARED_DAYS, MOST_TASKS = 1 << 13, 4096


def warped_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest sum of differences along a path through each pair of curves (rows), within the band."""
    n = a.shape[1]
    a, b = np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)
    before = np.full((n + 1, a.shape[1]), np.inf)
    before[0] = 0
    for i in range(n):
        now = np.full((n + 1, a.shape[1]), np.inf)
        for j in range(max(0, i - BAND), min(n, i + BAND + 1)):
            now[j + 1] = np.abs(a[i] - b[j]) + np.minimum(np.minimum(before[j], before[j + 1]), now[j])
        before = now
    return before[n]


def _mean_per_pair(pair: np.ndarray, distance: np.ndarray, n: int) -> np.ndarray:
    """Mean distance over the days of each of ``n`` pairs, infinite without a day."""
    days = np.bincount(pair, minlength=n)
    return np.where(days > 0, np.bincount(pair, distance, n) / np.maximum(days, 1), np.inf)


def least_distances(curves: np.ndarray, at: np.ndarray, a: int, others: np.ndarray) -> np.ndarray:
    """Bounds no greater than the mean ``warped_distance`` of ``a`` and each of ``others``.

    They tell how far the others' curves lie outside what the curve of ``a`` reaches within the
    band. ``at`` holds the row in ``curves`` of each substation and day, -1 if there is none.
    """
    wide = np.pad(curves[at[a]], ((0, 0), (BAND, BAND)), mode="edge")
    near = np.lib.stride_tricks.sliding_window_view(wide, 2 * BAND + 1, axis=1)
    low, high = near.min(axis=2), near.max(axis=2)
    bounds = []
    for some in np.array_split(others, len(others) * at.shape[1] // COMPARED_DAYS + 1):
        pair, day = np.nonzero((at[some] >= 0) & (at[a] >= 0))
        x = curves[at[some][pair, day]]
        bounds.append(_mean_per_pair(pair, np.abs(x - np.clip(x, low[day], high[day])).sum(axis=1), len(some)))
    return np.concatenate(bounds)


def _distances(curves: np.ndarray, at: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Mean distance of each pair of substations over the days that both have."""
    found = [np.zeros(0)]
    for x, y in zip(*(np.array_split(c, len(a) * at.shape[1] // COMPARED_DAYS + 1) for c in (a, b))):
        pair, day = np.nonzero((at[x] >= 0) & (at[y] >= 0))
        found.append(_mean_per_pair(pair, warped_distance(curves[at[x][pair, day]], curves[at[y][pair, day]]), len(x)))
    return np.round(np.concatenate(found), DECIMALS)


def _next_pairs(bounds: np.ndarray, distance: np.ndarray, known: np.ndarray, k: int) -> np.ndarray:
    """Of each row the ``k`` unknown pairs of lowest bound that may still be among its ``k`` nearest."""
    worst = np.sort(distance, axis=1)[:, k - 1 : k] if distance.shape[1] >= k else np.inf
    bounds = np.where(~known & (bounds <= worst + 10.0**-DECIMALS), bounds, np.inf)
    chosen = np.zeros(bounds.shape, bool)
    np.put_along_axis(chosen, np.argsort(bounds, axis=1)[:, :k], True, axis=1)
    return chosen & (bounds < np.inf)


def nearest_in(names: list[str], curves: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` nearest in ``high`` of each one in ``low`` and the reverse: name, neighbour, distance and days compared."""
    bounds = np.array([least_distances(curves, at, a, high) for a in low.tolist()]).reshape(len(low), len(high))
    # Two substations of one block meet twice: once is enough.
    once = low[:, None] < high if np.array_equal(low, high) else np.ones(bounds.shape, bool)
    bounds[low[:, None] == high] = np.inf
    distance, known = np.full(bounds.shape, np.inf), np.zeros(bounds.shape, bool)
    while True:
        wanted = _next_pairs(bounds, distance, known, k) | _next_pairs(bounds.T, distance.T, known.T, k).T
        if not once.all():
            wanted = (wanted | wanted.T) & once
        x, y = np.nonzero(wanted)
        if not len(x):
            break
        distance[x, y], known[x, y] = _distances(curves, at, low[x], high[y]), True
        if not once.all():
            distance[y, x], known[y, x] = distance[x, y], True
    found = []
    for of, others, far, seen in [(low, high, distance, known), (high, low, distance.T, known.T)][: 2 if once.all() else 1]:
        for i, a in enumerate(of.tolist()):
            near = sorted((float(far[i, j]), names[others[j]], int(others[j])) for j in np.flatnonzero(seen[i]))[:k]
            found += [(names[a], name, d, int(((at[a] >= 0) & (at[b] >= 0)).sum())) for d, name, b in near]
    return found


def similar_substations(totals: DataFrame, k: int = 5) -> DataFrame:
    """Each substation's ``k`` nearest by mean distance over the days that both have in full.

    Returns ``Substation, rank, neighbour, distance, days``. Totals are taken relative to the
    substation's largest; those with only zeros, and days that lack an hour, are left out.
    """
    scale = totals.groupBy(S).agg(F.max(F.abs(TARGET)).alias("most"))
    day = totals.groupBy(S, F.to_date(H).alias("day")).agg(F.array_sort(F.collect_list(F.struct(F.hour(H).alias("hour"), F.col(TARGET).alias("value")))).alias("hours"))
    whole = day.where(F.size("hours") == 24).join(scale.where("most > 0"), S)
    curve = F.transform("hours", lambda h: h["value"] / F.col("most"))
    packed = whole.groupBy(S).agg(F.array_sort(F.collect_list(F.struct(F.datediff("day", F.lit("1970-01-01")).alias("day"), curve.alias("curve")))).alias("days"))
    packed = packed.select(S, F.col("days.day").alias("days"), F.flatten("days.curve").alias("curves"))
    blocks = scale.count() // BLOCK + 1
    block = F.pmod(F.xxhash64(S), F.lit(blocks)).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    cells = packed.select(S, "days", "curves", block.alias("block"), met).select(S, "days", "curves", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        counts = cell["days"].map(len).to_numpy()
        every, day = np.unique(np.concatenate(cell["days"].tolist()), return_inverse=True)
        at = np.full((len(cell), len(every)), -1)
        at[np.repeat(np.arange(len(cell)), counts), day] = np.arange(len(day))
        curves = np.concatenate(cell["curves"].tolist()).reshape(-1, 24)
        block, low, high = cell["block"].to_numpy(), cell["low"].iloc[0], cell["high"].iloc[0]
        found = nearest_in(cell[S].tolist(), curves, at, np.flatnonzero(block == low), np.flatnonzero(block == high), k)
        return pd.DataFrame(found, columns=[S, "neighbour", "distance", "days"])

    # Cells take long for their size, so they are dealt to a task each, not to few large tasks.
    dealt = cells.repartition(min(blocks * (blocks + 1) // 2, MOST_TASKS), "low", "high")
    near = dealt.groupBy("low", "high").applyInPandas(search, f"{S} string, neighbour string, distance double, days long")
    rank = F.row_number().over(Window.partitionBy(S).orderBy("distance", "neighbour"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select(S, "rank", "neighbour", "distance", "days")
