"""Forecasts of substations, zones and the fleet that add up.

Each level is forecast by itself. Of all values that add up, those closest to the forecasts in
squares are taken. A zone's change is shared equally by its substations, so each zone comes down
to one number with a weight, and the fleet ties these together: sums per zone and hour suffice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.columns import H, S, TARGET
from gridcast.models.day_ahead import INPUTS

CLOCK = ("hour", "weekday")


def one_zone_each(metadata: DataFrame) -> DataFrame:
    """The first zone by name of each substation; ``NONE`` if it has none."""
    return metadata.where(F.col(S).isNotNull()).groupBy(S).agg(F.coalesce(F.min("zone"), F.lit("NONE")).alias("zone"))


def rolled_up(rows: DataFrame, name: str) -> DataFrame:
    """Day-ahead rows summed over all substations with one ``name`` in an hour, which takes the substation's place."""
    values = [c for c in (TARGET, *INPUTS) if c not in CLOCK]
    return rows.groupBy(H, F.col(name).alias(S), "split").agg(*[F.sum(c).alias(c) for c in values], *[F.first(c).alias(c) for c in CLOCK])


def reconciled(stations: DataFrame, zones: DataFrame, fleet: DataFrame) -> DataFrame:
    """``ts_hour_floor, level, name, actual, forecast, reconciled`` from scored rows of the three levels.

    All have ``ts_hour_floor, Substation`` (their name), the actual total and ``prediction``;
    ``stations`` has each one's ``zone`` too.
    """
    sums = stations.groupBy(H, "zone").agg(F.count(F.lit(1)).alias("n"), F.sum("prediction").alias("below"))
    joined = zones.withColumnRenamed(S, "zone").join(sums, [H, "zone"])
    # Moving a zone by x costs weight * x ** 2 around the centre of its own forecast and its substations'.
    weight = 1 + 1 / F.col("n")
    pulled = joined.withColumn("weight", weight).withColumn("centre", (F.col("below") / F.col("n") + F.col("prediction")) / weight)
    whole = pulled.groupBy(H).agg(F.sum("centre").alias("centres"), F.sum(1 / F.col("weight")).alias("give"))
    tied = fleet.join(whole, H).withColumn("excess", (F.col("centres") - F.col("prediction")) / (1 + F.col("give")))
    moved = pulled.join(tied.select(H, "excess"), H).withColumn("reconciled", F.col("centre") - F.col("excess") / F.col("weight"))
    shares = moved.select(H, "zone", ((F.col("reconciled") - F.col("below")) / F.col("n")).alias("share"))
    row = lambda df, level, name, value: df.select(
        H, F.lit(level).alias("level"), F.col(name).alias("name"), F.col(TARGET).alias("actual"), F.col("prediction").alias("forecast"), value.alias("reconciled"),
    )
    return (
        row(stations.join(shares, [H, "zone"]), "substation", S, F.col("prediction") + F.col("share"))
        .unionByName(row(moved, "zone", "zone", F.col("reconciled")))
        .unionByName(row(tied, "fleet", S, F.col("centres") - F.col("excess") * F.col("give")))
    )
