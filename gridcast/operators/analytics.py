"""Market and operations reports over substation-hour totals.

Every report pre-aggregates to the substation-hour (or finer) before joining or
rolling up, so the wide reading tables are shuffled once, as partial
aggregates, and the joins see only hours x substations rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.columns import H, RENEW_TOTAL, S, TARGET
from gridcast.functions.values import case_key, nan_to_null
from gridcast.operators.joins import broadcast_if_bounded
from gridcast.operators.rollup import _sum_or_zero


def substation_profile(metadata: DataFrame) -> DataFrame:
    """Per substation: distinct units, their summed capacity and their fuel types.

    Each unit contributes its largest capacity listing once, so repeated rows
    and restated capacities do not inflate the total.
    """
    units = (
        metadata.where(F.col(S).isNotNull())
        .groupBy(S, "unit_id")
        .agg(
            F.max(nan_to_null("capacity")).alias("cap"),
            F.collect_set(F.upper("fuel_type")).alias("fuels"),
        )
    )
    return units.groupBy(S).agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.sum("cap").alias("total_capacity"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("fuels")))).alias("fuel_types"),
    )


def _priced_hours(totals: DataFrame, prices: DataFrame) -> DataFrame:
    return totals.join(prices, [H, S], "left")


def generation_revenue_daily(totals: DataFrame, prices: DataFrame) -> DataFrame:
    """Per substation and day: energy, priced hours and revenue at the hourly price."""
    rows = _priced_hours(totals, prices)
    return rows.groupBy(S, F.to_date(H).alias("day")).agg(
        F.sum(TARGET).alias("energy"),
        F.count("lmp").alias("priced_hours"),
        F.coalesce(F.sum(F.col(TARGET) * F.col("lmp")), F.lit(0.0)).alias("revenue"),
    )


def negative_price_generation(totals: DataFrame, prices: DataFrame) -> DataFrame:
    """Per substation: hours, energy and cost of generation delivered at negative prices."""
    rows = totals.join(prices, [H, S], "inner").where((F.col("lmp") < 0) & (F.col(TARGET) > 0))
    return rows.groupBy(S).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum(TARGET).alias("energy"),
        F.sum(F.col(TARGET) * F.col("lmp")).alias("cost"),
    )


def capacity_factor_daily(totals: DataFrame, profile: DataFrame) -> DataFrame:
    """Daily energy over 24 hours of installed capacity, per substation."""
    daily = totals.groupBy(S, F.to_date(H).alias("day")).agg(F.sum(TARGET).alias("energy"))
    caps = broadcast_if_bounded(profile.select(S, F.col("total_capacity").alias("capacity")), source=profile)
    cap = F.col("capacity")
    return daily.join(caps, S, "left").select(
        S, "day", "energy", "capacity",
        F.when(cap.isNotNull() & (cap != 0), F.col("energy") / (cap * 24.0)).alias("capacity_factor"),
    )


def daily_energy_by_zone_fuel(readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Daily energy per (zone, fuel), with zone subtotals and a daily total.

    The readings are summed to (day, zone, fuel) first; the roll-up then runs
    over that small table instead of expanding every reading four times.
    """
    mapping = broadcast_if_bounded(
        metadata.where(F.col("BidMapping").isNotNull() & F.col("zone").isNotNull() & F.col("fuel_type").isNotNull())
        .select("BidMapping", "zone", F.upper("fuel_type").alias("fuel_type"))
        .distinct(),
        source=metadata,
    )
    fine = (
        readings.where(F.col("BidMapping").isNotNull())
        .join(mapping, "BidMapping")
        .groupBy(F.to_date(H).alias("day"), "zone", "fuel_type")
        .agg(_sum_or_zero("actual").alias("energy"))
    )
    rolled = fine.rollup("day", "zone", "fuel_type").agg(
        F.sum("energy").alias("energy"), F.grouping_id().alias("_g")
    )
    return rolled.where(F.col("_g") < 7).select("day", "zone", "fuel_type", "energy")


def peak_hour_per_substation(totals: DataFrame) -> DataFrame:
    """Per substation and day, the hour of the largest total (ties to the earliest hour)."""
    best = F.min(F.struct((-F.col(TARGET)).alias("neg"), F.col(H).alias("h")))
    return (
        totals.groupBy(S, F.to_date(H).alias("day"))
        .agg(best.alias("b"))
        .select(S, "day", F.col("b.h").alias("peak_hour"), (-F.col("b.neg")).alias("peak_total"))
    )


def top_substations_by_energy(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` substations with the most energy, ranked 1..k (ties by name)."""
    energy = totals.groupBy(S).agg(F.sum(TARGET).alias("energy"))
    top = energy.orderBy(F.desc("energy"), F.asc(S)).limit(k)
    w = Window.orderBy(F.desc("energy"), F.asc(S))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), S, "energy")


def renew_forecast_error(renew_totals: DataFrame, totals: DataFrame) -> DataFrame:
    """Per substation: hours, MAE, bias and RMSE of the forecast against metered totals."""
    err = F.col(RENEW_TOTAL) - F.col(TARGET)
    rows = renew_totals.join(totals, [H, S], "inner").select(S, err.alias("e"))
    return rows.groupBy(S).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg("e").alias("bias"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
    )


def approx_price_quantiles(nodal_prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per resource node."""
    lmp = nan_to_null("lmp")
    q = F.percentile_approx(F.col("lmp"), [0.05, 0.5, 0.95], accuracy)
    return (
        nodal_prices.select("ResourceNode", lmp.alias("lmp"))
        .where(F.col("lmp").isNotNull())
        .groupBy("ResourceNode")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("ResourceNode", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def approx_hourly_profile_median(totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median total per substation and hour of day."""
    return totals.groupBy(S, F.hour(H).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx(TARGET, 0.5, accuracy).alias("median_total"),
    )


def approx_meters_per_mapping_daily(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Readings and approximate distinct meters per bid mapping and day.

    Distinct meters come from an HLL sketch (``lgConfigK`` 14: about 0.8%
    relative error), which keeps exact coupons while a group is small, so small
    counts come out exact. Sketches merge across tasks as partial aggregates.
    """
    return (
        readings.where(F.col("BidMapping").isNotNull())
        .groupBy("BidMapping", F.to_date(H).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.round(F.hll_sketch_estimate(F.hll_sketch_agg("meter_id", lg_config_k))).cast("bigint").alias("meters"),
        )
    )


def voltage_hourly_mean(voltages: DataFrame) -> DataFrame:
    """One voltage per substation-hour: the mean of its snapshots, dropouts (0.0) and missing excluded.

    ``snapshots`` counts every reading of the hour; ``voltage`` is null when no
    usable snapshot remains. Joining this instead of the raw snapshots keeps one
    feature row per substation-hour.
    """
    v = nan_to_null("voltage")
    usable = F.when(v != 0.0, v)
    return voltages.groupBy(H, S).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg(usable).alias("voltage"),
    )


def zone_share_daily(totals: DataFrame, metadata: DataFrame, zonal_demand: DataFrame) -> DataFrame:
    """Daily metered energy of each substation as a share of its load zone's daily demand.

    A substation listed in two zones gets a row per zone; days without demand
    data have a null share. Repeated demand rows of a zone and hour count once.
    """
    from gridcast.operators.align import zone_map

    daily = totals.groupBy(S, F.to_date(H).alias("day")).agg(F.sum(TARGET).alias("energy"))
    zones = broadcast_if_bounded(zone_map(metadata), source=metadata)
    demand = (
        zonal_demand.where(F.col("zone").isNotNull())
        .groupBy("zone", H).agg(F.max(nan_to_null("zonal_demand")).alias("hour_demand"))
        .groupBy("zone", F.to_date(H).alias("day")).agg(F.sum("hour_demand").alias("zone_demand"))
    )
    rows = daily.join(zones, S, "inner").join(demand, ["zone", "day"], "left")
    d = F.col("zone_demand")
    return rows.select(
        S, "zone", "day", "energy", "zone_demand",
        F.when(d.isNotNull() & (d != 0), F.col("energy") / d).alias("share"),
    )


def zone_net_load(zonal_demand: DataFrame, renew: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per zone and hour: demand less the wind and solar output forecast for the zone's units.

    Repeated rows count once: demand and each unit's forecast are means, and a unit belongs to
    a zone and fuel once. A fuel without any forecast stays null and subtracts nothing.
    """
    fuel = F.upper("fuel_type")
    units = metadata.select("unit_id", "zone", fuel.alias("fuel")).where(F.col("fuel").isin("WIND", "SOLAR") & F.col("zone").isNotNull()).distinct()
    forecasts = renew.groupBy("unit_id", H).agg(F.avg(nan_to_null("renew_forecast")).alias("forecast"))
    of = lambda name: F.sum(F.when(F.col("fuel") == name, F.col("forecast")))
    output = forecasts.join(broadcast_if_bounded(units, source=metadata), "unit_id").groupBy("zone", H).agg(
        of("WIND").alias("wind_forecast"), of("SOLAR").alias("solar_forecast"),
    )
    demand = zonal_demand.where(F.col("zone").isNotNull()).groupBy("zone", H).agg(F.avg(nan_to_null("zonal_demand")).alias("zonal_demand"))
    known = F.coalesce("wind_forecast", "solar_forecast").isNotNull()
    subtracted = F.coalesce("wind_forecast", F.lit(0.0)) + F.coalesce("solar_forecast", F.lit(0.0))
    return demand.where("zonal_demand is not null").join(output, ["zone", H], "left").select(
        "zone", H, "zonal_demand", "wind_forecast", "solar_forecast",
        F.when(known, F.col("zonal_demand") - subtracted).alias("net_load"),
    )
