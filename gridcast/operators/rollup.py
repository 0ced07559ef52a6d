"""Roll meter, report and forecast rows up to substation-hours.

Readings reach substations through the unit metadata's bid mappings. The
mapping table is small and is broadcast, so the big side is never shuffled
before aggregation: the join runs map-side and Spark's partial aggregation
collapses each task's rows to one per ``(hour, substation)`` before the single
shuffle. A hot bid mapping therefore costs nothing extra: its rows are spread
over the map tasks and the reduce key is the substation-hour, not the mapping.

Rules of the roll-up:

* a bid mapping listed on two resource nodes, or under two spellings of a
  substation, counts twice (mappings are deduplicated on all three columns only);
* a null bid mapping matches metadata rows whose bid mapping is null;
* rows that map to no substation drop out of the totals;
* a sum skips null and NaN, and an all-missing group totals 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.columns import H, RENEW_TOTAL, S, TARGET
from gridcast.functions.time import hour_floor
from gridcast.functions.values import case_key, nan_to_null
from gridcast.operators.joins import broadcast_if_bounded, join_on

MAPPING_COLUMNS = ("ResourceNode", S, "BidMapping")


def distinct_bid_mappings(metadata: DataFrame) -> DataFrame:
    """Distinct ``(ResourceNode, Substation, BidMapping)``; nulls compare equal."""
    return metadata.select(*MAPPING_COLUMNS).distinct()


def actuals_with_mapping(readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each reading once per matching mapping, or once with null node and substation."""
    maps = broadcast_if_bounded(distinct_bid_mappings(metadata), source=metadata)
    rows = readings.select("meter_id", H, "BidMapping", nan_to_null("actual").alias("actual"))
    return join_on(rows, maps, ["BidMapping"], "left").select(
        "meter_id", H, "BidMapping", "actual", "ResourceNode", S
    )


def _sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))


def rollup_to_substations(
    rows: DataFrame,
    metadata: DataFrame,
    *,
    measure: str = "actual",
    out: str = TARGET,
    key: str = "BidMapping",
) -> DataFrame:
    """Sum ``measure`` per ``(ts_hour_floor, Substation)`` through distinct mappings on ``key``."""
    maps = distinct_bid_mappings(metadata).where(F.col(S).isNotNull()).select(key, S)
    pairs = join_on(
        rows.where(F.col(H).isNotNull()).select(H, key, measure),
        broadcast_if_bounded(maps, source=metadata),
        [key],
        "inner",
    )
    return pairs.groupBy(H, S).agg(_sum_or_zero(measure).alias(out))


def substation_actual_totals(readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Hourly metered generation per substation: ``ts_hour_floor, Substation, actuals_substation_total``."""
    return rollup_to_substations(readings, metadata)


def report_substation_totals(hourly_reports: DataFrame, metadata: DataFrame) -> DataFrame:
    """Hourly generation per substation from unpivoted daily reports.

    ``hourly_reports`` has ``dispatch_date, settlement_point, actual``; each
    settlement point is read as a bid mapping and rows without a date drop out.
    """
    rows = hourly_reports.where(F.col("dispatch_date").isNotNull()).select(
        F.col("dispatch_date").alias(H),
        F.col("settlement_point").alias("BidMapping"),
        "actual",
    )
    return rollup_to_substations(rows, metadata)


def mapped_stations(metadata: DataFrame) -> DataFrame:
    """Each bid mapping once per station, whose name is in upper case without outer spaces."""
    return metadata.select("BidMapping", F.trim(case_key(S)).alias(S)).where(F.col(S).isNotNull()).distinct()


def settled_generation(hourly_reports: DataFrame, latest_readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """One generation figure per station and hour: the report's value, or the meters' where it has none.

    ``hourly_reports`` holds each report once, ``latest_readings`` each meter interval once. A
    bid mapping's value counts once per station, whatever nodes and spellings list it; stations
    compare in upper case without outer spaces.
    """
    none = F.lit(None).cast("double")
    reports = hourly_reports.select(
        F.col("settlement_point").alias("BidMapping"), F.col("dispatch_date").alias(H), nan_to_null("actual").alias("report"), none.alias("metered"),
    )
    meters = latest_readings.select("BidMapping", hour_floor("ts").alias(H), none.alias("report"), nan_to_null("actual").alias("metered"))
    values = (
        reports.unionByName(meters).where(F.col("BidMapping").isNotNull() & F.col(H).isNotNull())
        .groupBy("BidMapping", H).agg(F.max("report").alias("report"), F.sum("metered").alias("metered"))
        .where("report is not null or metered is not null")
    )
    return values.join(broadcast_if_bounded(mapped_stations(metadata), source=metadata), "BidMapping").groupBy(H, S).agg(
        F.sum(F.coalesce("report", "metered")).alias("generation"),
        F.count("report").alias("from_reports"),
        F.count_if(F.col("report").isNull()).alias("from_meters"),
    )


def renew_with_metadata(renew: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each forecast once per metadata listing of its unit (no deduplication)."""
    meta = broadcast_if_bounded(metadata, source=metadata)
    rows = renew.select(H, "unit_id", nan_to_null("renew_forecast").alias("renew_forecast"))
    return join_on(rows, meta, ["unit_id"], "left").select(
        H, "unit_id", "renew_forecast", "BidMapping", "ResourceNode", S,
        "capacity", "fuel_type", "zone",
    )


def substation_renew_totals(renew: DataFrame, metadata: DataFrame) -> DataFrame:
    """Hourly renewable forecast per substation over every metadata listing of each unit."""
    meta = broadcast_if_bounded(metadata.where(F.col(S).isNotNull()).select("unit_id", S), source=metadata)
    pairs = join_on(renew.where(F.col(H).isNotNull()).select(H, "unit_id", "renew_forecast"),
                    meta, ["unit_id"], "inner")
    return pairs.groupBy(H, S).agg(_sum_or_zero("renew_forecast").alias(RENEW_TOTAL))
