"""Inputs for forecasting an hour a day ahead: only what is known 24 hours before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.columns import H, RENEW_TOTAL, S, TARGET

DAY, WEEK = 24, 168
INPUTS = ("previous_day_total", "previous_week_total", "renew_forecast", "previous_renew_forecast", "hour", "weekday")


def day_ahead_rows(totals: DataFrame, renew_totals: DataFrame) -> DataFrame:
    """Each substation-hour total that has one 24 hours earlier, with the inputs of its forecast.

    These are the totals a day and a week earlier (a day, if there is none a week earlier), the
    renewable forecasts for the hour and for the day before (0 if none), and the clock. Each
    substation's hours are put in order once and looked back on, so no value is copied to the
    hours that use it.
    """
    none = F.lit(None).cast("double")
    values = totals.select(H, S, F.col(TARGET).alias("total"), none.alias("renew")).unionByName(
        renew_totals.select(H, S, none.alias("total"), F.col(RENEW_TOTAL).alias("renew")),
    )

    def at(value: str, hours: int) -> str:
        bound = f"interval {hours} hours preceding" if hours else "current row"
        return f"max({value}) over (partition by {S} order by {H} range between {bound} and {bound})"

    rows = values.select(
        H, S, F.col("total").alias(TARGET),
        F.expr(at("total", DAY)).alias("previous_day_total"),
        F.expr(at("total", WEEK)).alias("previous_week_total"),
        F.expr(at("renew", 0)).alias("renew_forecast"),
        F.expr(at("renew", DAY)).alias("previous_renew_forecast"),
    )
    return rows.where(F.col(TARGET).isNotNull() & F.col("previous_day_total").isNotNull()).select(
        H, S, TARGET, "previous_day_total",
        F.coalesce("previous_week_total", "previous_day_total").alias("previous_week_total"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("renew_forecast", "previous_renew_forecast")],
        F.hour(H).cast("double").alias("hour"), F.dayofweek(H).cast("double").alias("weekday"),
    )
