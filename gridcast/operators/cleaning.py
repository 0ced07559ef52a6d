"""Row cleaning, exclusion periods, zero band, chronological split and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from gridcast.columns import FEATURES, H, S, TARGET
from gridcast.functions.time import ntz
from gridcast.functions.values import case_key
from gridcast.operators.joins import broadcast_if_bounded


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any floating column."""
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cond = cond & c.isNotNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def nonzero_actual_rows(df: DataFrame, column: str = TARGET) -> DataFrame:
    """Rows whose ``column`` is not 0; null (missing, not zero) and negatives are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(0.0)))


def drop_time_key(df: DataFrame) -> DataFrame:
    """Drop ``ts_hour_floor``, or an ``index`` column when there is no hour key.

    With both present only the hour key goes, and ``index`` stays a
    candidate feature.
    """
    if H in df.columns:
        return df.drop(H)
    if "index" in df.columns:
        return df.drop("index")
    return df


def model_rows(df: DataFrame, column: str = TARGET) -> DataFrame:
    """Complete rows with a non-zero total: the rows correlation and fitting use."""
    return nonzero_actual_rows(complete_rows(df), column)


def apply_zero_band(df: DataFrame, band: float = 1.0, column: str = TARGET) -> DataFrame:
    """Set ``column`` to exactly 0.0 where ``|column| <= band``; null stays null."""
    if band < 0:
        raise ValueError("zero band must be non-negative")
    c = F.col(column)
    return df.withColumn(column, F.when(F.abs(c) <= F.lit(float(band)), F.lit(0.0)).otherwise(c))


def exclude_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Drop rows inside any ``[period_start, period_end]`` of their substation or of the fleet.

    A period with a null substation applies to every substation; names match
    upper-cased, untrimmed. This is a range join, so periods are cut into
    calendar-day buckets: rows meet only the periods overlapping their own day
    through an equi-join on the day (plus the substation key), and the exact
    bounds are checked on those pairs. A period with start after end has no
    bucket and excludes nothing; overlapping periods exclude a row once.
    """
    p = periods.where(F.col("period_start") <= F.col("period_end")).select(
        case_key(S).alias("_key"),
        F.col("period_start").alias("_ps"),
        F.col("period_end").alias("_pe"),
        F.explode(F.sequence(F.to_date("period_start"), F.to_date("period_end"))).alias("_day"),
    )
    rows = df.withColumn("_day", F.to_date(H))
    inside = (F.col(H) >= F.col("_ps")) & (F.col(H) <= F.col("_pe"))
    per_sub = broadcast_if_bounded(p.where(F.col("_key").isNotNull()))
    fleet = broadcast_if_bounded(p.where(F.col("_key").isNull()).drop("_key"))
    rows = rows.withColumn("_rkey", case_key(S))
    rows = rows.join(per_sub, (rows["_day"] == per_sub["_day"]) & (rows["_rkey"] == per_sub["_key"]) & inside, "left_anti")
    rows = rows.join(fleet, (rows["_day"] == fleet["_day"]) & inside, "left_anti")
    return rows.drop("_day", "_rkey")


def train_test_split(df: DataFrame, start, cutoff, end) -> DataFrame:
    """Add ``split``: 'train' for ``start <= H < cutoff``, 'test' for ``cutoff <= H <= end``; drop the rest."""
    h = F.col(H)
    split = (
        F.when((h >= ntz(start)) & (h < ntz(cutoff)), F.lit("train"))
        .when((h >= ntz(cutoff)) & (h <= ntz(end)), F.lit("test"))
    )
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def standardize_features(
    split_rows: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (S,),
) -> DataFrame:
    """Z-score each feature per group with the training rows' mean and population deviation.

    Statistics come from ``split == 'train'`` rows only. A feature that is
    constant over its group's training values is only centred; a group with no
    training value of a feature gets null for it.

    The statistics are whole-group window aggregates, so the input is computed
    once and shuffled by the group keys, instead of being computed a second
    time for a statistics table joined back to it. A group holds one
    substation's feature hours, bounded by the time span rather than by the
    number of raw readings behind them.
    """
    by = list(by)
    group = Window.partitionBy(*by)
    is_train = F.col("split") == "train"
    stats = []
    for f in features:
        train_x = F.when(is_train, F.col(f))
        stats += [
            F.avg(train_x).over(group).alias(f"_m_{f}"),
            F.stddev_pop(train_x).over(group).alias(f"_s_{f}"),
            (F.min(train_x).over(group) < F.max(train_x).over(group)).alias(f"_v_{f}"),
        ]
    out = []
    for c in split_rows.columns:
        if c in features:
            centred = F.col(c) - F.col(f"_m_{c}")
            out.append(F.when(F.col(f"_v_{c}"), centred / F.col(f"_s_{c}")).otherwise(centred).alias(c))
        else:
            out.append(F.col(c))
    return split_rows.select("*", *stats).select(*out)
