"""Feed quality checks: coverage, repeats, late and restated data, unmapped keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.columns import H, S, TARGET
from gridcast.functions.time import elapsed_hours, elapsed_micros, ntz
from gridcast.functions.values import is_missing, nan_to_null
from gridcast.operators.align import substation_hour_grid
from gridcast.operators.joins import broadcast_if_bounded, join_on
from gridcast.operators.rollup import _sum_or_zero

MICROS_PER_HOUR = 3_600_000_000


def feed_quality(raw: DataFrame, feed: str, measure: str, ts: str = "ts") -> DataFrame:
    """One row: rows, repeated rows, missing measures and stored time range of a raw feed.

    Identical rows are grouped first (null equals null, NaN equals NaN); every
    figure is then read off the groups, so the feed is shuffled once.
    """
    groups = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(feed).alias("feed"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_n") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(is_missing(measure), F.col("_n"))), F.lit(0)).cast("bigint").alias("missing_measure"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    )


def feed_quality_summary(raw_feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``feed_quality`` for each ``name -> (raw table, measure column)``, as one table."""
    parts = [feed_quality(df, name, measure) for name, (df, measure) in raw_feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped_reading_rows(raw_readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Readings whose bid mapping no metadata row has (null equals null), unchanged."""
    known = broadcast_if_bounded(metadata.select("BidMapping").distinct(), source=metadata)
    return join_on(raw_readings, known, ["BidMapping"], "left_anti")


def summarize_unmapped(unmapped: DataFrame) -> DataFrame:
    """Per unmapped bid mapping (null as one group): count, time range and summed actual."""
    return unmapped.groupBy("BidMapping").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        _sum_or_zero("actual").alias("actual_sum"),
    )


def late_readings_by_day(raw_readings: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per bid mapping and day: readings, readings later than the threshold, worst delay in hours."""
    delay = elapsed_hours("ts", "received_at")
    return (
        raw_readings.where(F.col("BidMapping").isNotNull())
        .select("BidMapping", F.to_date("ts").alias("day"), delay.alias("_d"))
        .groupBy("BidMapping", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("_d") > late_after_hours, True)).alias("late_readings"),
            F.max("_d").alias("max_delay_hours"),
        )
    )


def restated_readings(raw_readings: DataFrame) -> DataFrame:
    """Meter intervals delivered at two or more arrival times, with first and latest value."""
    a = nan_to_null("actual")
    return (
        raw_readings.groupBy("meter_id", "ts")
        .agg(
            F.size(F.collect_set("received_at")).cast("bigint").alias("versions"),
            F.min_by(a, F.col("received_at")).alias("first_actual"),
            F.max_by(a, F.col("received_at")).alias("last_actual"),
        )
        .where(F.col("versions") >= 2)
    )


def double_counted_mappings(metadata: DataFrame) -> DataFrame:
    """Bid mappings listed under more than one (resource node, substation) pair."""
    pairs = metadata.where(F.col("BidMapping").isNotNull()).select("BidMapping", "ResourceNode", S).distinct()
    return (
        pairs.groupBy("BidMapping")
        .agg(
            F.count(F.lit(1)).alias("mapping_count"),
            F.array_sort(F.collect_set("ResourceNode")).alias("resource_nodes"),
            F.array_sort(F.collect_set(S)).alias("substations"),
        )
        .where(F.col("mapping_count") > 1)
    )


def actuals_coverage_gaps(totals: DataFrame, metadata: DataFrame, start, end) -> DataFrame:
    """Maximal runs of consecutive grid hours in which a substation has no total.

    Missing cells are numbered by hour offset ``k``; within a run ``k`` minus
    the cell's rank is constant, which identifies the run. The window holds one
    substation's missing hours, at most the span's length.
    """
    grid = substation_hour_grid(metadata, start, end)
    missing = grid.join(totals.select(H, S), [H, S], "left_anti")
    k = F.floor(elapsed_micros(ntz(start), F.col(H)) / MICROS_PER_HOUR)
    w = Window.partitionBy(S).orderBy(H)
    runs = missing.select(S, H, (k - F.row_number().over(w)).alias("_run"))
    return runs.groupBy(S, "_run").agg(
        F.min(H).alias("gap_start"), F.max(H).alias("gap_end"), F.count(F.lit(1)).alias("gap_hours")
    ).drop("_run")


def reports_vs_meters(hourly_reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Hourly energy per bid mapping from reports and from meters, and their difference."""
    rep = (
        hourly_reports.where(F.col("dispatch_date").isNotNull())
        .groupBy(F.col("settlement_point").alias("BidMapping"), F.col("dispatch_date").alias(H))
        .agg(F.sum("actual").alias("report_actual"))
    )
    met = (
        readings.where(F.col("BidMapping").isNotNull())
        .groupBy("BidMapping", H)
        .agg(F.sum(nan_to_null("actual")).alias("meter_actual"))
    )
    return rep.join(met, ["BidMapping", H], "full").select(
        "BidMapping", H, "report_actual", "meter_actual",
        (F.col("report_actual") - F.col("meter_actual")).alias("diff"),
    )
