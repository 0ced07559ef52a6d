"""What features tell about generation: how much, and how many hours ahead."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.columns import FEATURES, H, S, TARGET
from gridcast.functions.values import nan_to_null
from gridcast.operators.selection import numeric_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bins of equally many rows, and the fewest hours on which a lead is judged.
BINS, MIN_HOURS = 10, 48


def feature_information(rows: DataFrame) -> DataFrame:
    """Mutual information of every numeric feature with the total, per substation: ``information`` and ``rank``.

    ``rows`` are complete. Feature and total are cut into ``BINS`` bins by the share of the
    substation's rows with a smaller value (to 6 decimals), so any relation counts, not only
    straight ones. One shuffle by substation serves all features; after it only counts of bin
    pairs are shuffled.
    """
    features = numeric_columns(rows, exclude=[TARGET])
    own = Window.partitionBy(S)
    smaller = lambda c: F.rank().over(own.orderBy(F.round(F.col(f"`{c}`").cast("double"), 6))) - 1
    every = F.count(F.lit(1)).over(own)
    bins = rows.select(S, every.alias("n"), *[F.floor(BINS * smaller(c) / every).cast("int").alias(f"bin_{i}") for i, c in enumerate([TARGET, *features])])
    long = bins.select(S, "n", "bin_0", F.posexplode(F.array(*[f"bin_{i + 1}" for i in range(len(features))])).alias("place", "bin"))
    pairs = long.groupBy(S, "n", "place", "bin", "bin_0").agg(F.count(F.lit(1)).alias("both"))
    of = Window.partitionBy(S, "place", "bin"), Window.partitionBy(S, "place", "bin_0")
    ratio = F.col("both").cast("double") * F.col("n") / F.sum("both").over(of[0]) / F.sum("both").over(of[1])
    shares = pairs.select(S, "place", (F.col("both") / F.col("n") * F.log(ratio)).alias("part"))
    found = shares.groupBy(S, "place").agg((F.round(F.sum("part"), 9) + 0.0).alias("information"))
    rank = F.row_number().over(Window.partitionBy(S).orderBy(F.desc("information"), "place"))
    names = F.element_at(F.array(*map(F.lit, features)), F.col("place") + 1)
    return found.select(S, names.alias("feature"), "information", rank.alias("rank"))


def lead_correlations(x: np.ndarray, y: np.ndarray, max_lead: int) -> list[tuple[int, float, int]]:
    """Lead, correlation and hours of ``x`` with the ``y`` that follows it by each lead; NaN is missing."""
    out = []
    for lead in range(min(max_lead, len(x) - 1) + 1):
        a, b = x[: len(x) - lead], y[lead:]
        both = ~np.isnan(a) & ~np.isnan(b)
        a, b = a[both], b[both]
        if len(a) >= MIN_HOURS and np.ptp(np.round(a, 6)) > 0 and np.ptp(np.round(b, 6)) > 0:
            a, b = a - a.mean(), b - b.mean()
            out.append((lead, float(a @ b / np.sqrt((a @ a) * (b @ b))), len(a)))
    return out


def best_leads(rows: DataFrame, max_lead: int = 168) -> DataFrame:
    """Per substation and feature, the lead at which it correlates most with the total that many hours later.

    ``rows`` are those of the feature table. Equal correlations (to 9 decimals) go to the
    shorter lead; features without a lead that can be judged have no row. A group holds one
    row an hour of one substation.
    """
    hourly = rows.where(F.col(S).isNotNull()).groupBy(S, H).agg(
        F.max(nan_to_null(TARGET)).alias("total"), *[F.avg(nan_to_null(f)).alias(f) for f in FEATURES],
    )

    def search(hours: pd.DataFrame) -> pd.DataFrame:
        at = pd.to_datetime(hours[H]).to_numpy().astype("datetime64[h]").astype(np.int64)
        place, n = at - at.min(), at.max() - at.min() + 1
        series = {}
        for c in ("total", *FEATURES):
            series[c] = np.full(n, np.nan)
            series[c][place] = hours[c].to_numpy(float)
        found = []
        for f in FEATURES:
            leads = lead_correlations(series[f], series["total"], max_lead)
            if leads:
                found.append((hours[S].iloc[0], f, *min(leads, key=lambda r: (-round(abs(r[1]), 9), r[0]))))
        return pd.DataFrame(found, columns=[S, "feature", "lead_hours", "corr", "hours"])

    return hourly.groupBy(S).applyInPandas(search, f"{S} string, feature string, lead_hours int, corr double, hours long")
