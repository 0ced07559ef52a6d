"""Grid jobs over a folder of tables.

Each job takes a ``SparkSession`` and ``source_dir``, a folder holding one
``<table>.parquet`` per feed (``meter_readings``, ``unit_metadata``,
``renew_forecasts``, ``voltage_readings``, ``nodal_prices``, ``zonal_demand``,
``zonal_prices``, ``daily_reports``, ``exclusion_periods``), plus the job's own
parameters, all with defaults. Jobs return a lazy DataFrame; jobs that write
tables take their output folders as arguments and default to fresh folders
under the session's shared checkpoint folder.

Jobs whose rows all lie between ``start`` and ``end`` pass that hour window to
the feed loaders, where it becomes a pushed-down Parquet filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.columns import FEATURES, H, S, TARGET
from gridcast.functions.time import ceil_hour, to_ntz_value
from gridcast.functions.values import nan_to_null
from gridcast.models import day_ahead, forest, gaps, group_forest, ranges, reconcile
from gridcast.operators import align, analytics, carry, cleaning, leads, merge, quality, reshape, rollup, scope, selection, settlement, shifts, similarity
from gridcast.plans.params import Span, default_validation_start, resolve_span
from gridcast.session import fresh_dir
from gridcast.sources import feeds as loaders
from gridcast.sources.tables import GridFeeds, load_grid_feeds, table_path


def _path(source_dir: str, table: str) -> list[str]:
    return [table_path(source_dir, table)]


def _readings(spark, source_dir, **kw) -> DataFrame:
    return loaders.load_meter_feed(spark, _path(source_dir, "meter_readings"), **kw)


def _metadata(spark, source_dir) -> DataFrame:
    return loaders.load_unit_metadata(spark, _path(source_dir, "unit_metadata"))


def _raw(spark, source_dir, table) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def _span(spark, source_dir, start=None, end=None, cutoff=None) -> Span:
    readings = None if (start is not None and end is not None) else _raw(spark, source_dir, "meter_readings").select("ts")
    return resolve_span(readings, start, end, cutoff)


def _totals(spark, source_dir, **kw) -> DataFrame:
    return rollup.substation_actual_totals(_readings(spark, source_dir, **kw), _metadata(spark, source_dir))


def _feature_table(spark, source_dir, span: Span, *, windowed: bool, names=None) -> DataFrame:
    feeds = load_grid_feeds(spark, source_dir, hours=span.hours if windowed else None)
    if names is not None:
        feeds = feeds.with_metadata(scope.select_substations(feeds.metadata, names))
    return align.substation_feature_table(feeds, span.start, span.end)


# ---------------------------------------------------------------- feeds


def load_meter_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The actuals feed with its hour key, every row kept."""
    return _readings(spark, source_dir)


def load_unit_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """The asset dimension, typed, rows as given."""
    return _metadata(spark, source_dir)


def load_renew_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renewable forecasts per unit with their hour key, every row kept."""
    return loaders.load_renew_feed(spark, _path(source_dir, "renew_forecasts"))


def load_voltage_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voltage snapshots per substation with their hour key, every row kept."""
    return loaders.load_voltage_feed(spark, _path(source_dir, "voltage_readings"))


def load_nodal_price_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nodal prices per resource node with their hour key, every row kept."""
    return loaders.load_nodal_price_feed(spark, _path(source_dir, "nodal_prices"))


def load_zonal_demand_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zonal demand per load zone with its hour key, every row kept."""
    return loaders.load_zonal_demand_feed(spark, _path(source_dir, "zonal_demand"))


def load_zonal_price_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zonal prices per load zone with their hour key, every row kept."""
    return loaders.load_zonal_price_feed(spark, _path(source_dir, "zonal_prices"))


# ---------------------------------------------------------------- reports


def _reports(spark, source_dir) -> DataFrame:
    return loaders.load_daily_reports(spark, _path(source_dir, "daily_reports"))


def unpivot_daily_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide daily reports as one row per settlement point and hour, empty hours kept."""
    return reshape.unpivot_hourly(_reports(spark, source_dir))


def preprocess_daily_reports(
    spark: SparkSession,
    source_dir: str,
    first_output: str | None = None,
    second_output: str | None = None,
) -> DataFrame:
    """Unpivot, sort by time (missing last) and write the same CSV to two folders.

    The returned DataFrame is the first folder read back, in the same order.
    """
    return _written_twice(spark, reshape.unpivot_hourly(_reports(spark, source_dir)), first_output, second_output)


def preprocess_csv_reports(
    spark: SparkSession,
    paths: str | Iterable[str],
    date_format: str = reshape.REPORT_DATE_FORMAT,
    hour_column: str = "{}",
    first_output: str | None = None,
    second_output: str | None = None,
) -> DataFrame:
    """The daily report job on CSV files as delivered, with hour columns headed 0 to 23.

    Columns are found by header. A missing header fails the job, as does a date that does not
    follow ``date_format`` or text where a number belongs.
    """
    reports = loaders.load_daily_reports(spark, paths, hour_column=hour_column, fmt="csv")
    return _written_twice(spark, reshape.unpivot_hourly(reports, date_format), first_output, second_output)


def _written_twice(spark, hourly: DataFrame, first_output: str | None, second_output: str | None) -> DataFrame:
    """Hourly rows written in order to both folders; persisted meanwhile, so the sort runs once."""
    first_output = first_output or fresh_dir(spark, "actuals_csv")
    second_output = second_output or fresh_dir(spark, "actuals_csv")
    hourly = reshape.sort_by_time(hourly).persist()
    try:
        reshape.write_actuals_csv(hourly, first_output)
        reshape.write_actuals_csv(hourly, second_output)
    finally:
        hourly.unpersist()
    return reshape.sort_by_time(
        spark.read.schema("dispatch_date timestamp_ntz, settlement_point string, actual double")
        .option("header", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "\x00")  # a cell left out is missing, "" is an empty name
        .csv(first_output)
    )


def daily_reports_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly actuals of the latest publication of each daily report, so revisions replace earlier values."""
    return reshape.unpivot_hourly(reshape.latest_reports(spark.read.parquet(table_path(source_dir, "report_publications"))))


def settled_generation_hourly(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """One settled figure per station and hour: the latest report's, or the latest meter readings' where it has none."""
    readings = merge.latest_per_key(_raw(spark, source_dir, "meter_readings"), ("meter_id", "ts"), "received_at")
    settled = rollup.settled_generation(daily_reports_latest(spark, source_dir), readings, _metadata(spark, source_dir))
    output = output or fresh_dir(spark, "settled_generation")
    settled.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def settlement_convergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each substation's daily generation as known 1, 3, 7 and 30 days later, beside the final figure."""
    publications = _raw(spark, source_dir, "report_publications")
    return settlement.settlement_convergence(publications, _raw(spark, source_dir, "meter_readings"), _metadata(spark, source_dir))


def report_substation_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly generation per substation from the daily reports."""
    return rollup.report_substation_totals(unpivot_daily_reports(spark, source_dir), _metadata(spark, source_dir))


def reports_vs_meters_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report energy against metered energy per bid mapping and hour."""
    return quality.reports_vs_meters(unpivot_daily_reports(spark, source_dir), _readings(spark, source_dir))


# ---------------------------------------------------------------- roll-ups


def substation_actual_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly metered generation per substation, summed through the bid mappings."""
    return _totals(spark, source_dir)


def substation_renew_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly renewable forecast per substation over every metadata listing of each unit."""
    return rollup.substation_renew_totals(load_renew_feed(spark, source_dir), _metadata(spark, source_dir))


def distinct_bid_mappings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (resource node, substation, bid mapping) combinations of the metadata."""
    return rollup.distinct_bid_mappings(_metadata(spark, source_dir))


def actuals_with_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meter readings with their resource node and substation, once per matching mapping."""
    return rollup.actuals_with_mapping(_readings(spark, source_dir), _metadata(spark, source_dir))


def renew_with_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renewable forecasts with every metadata listing of their unit."""
    return rollup.renew_with_metadata(load_renew_feed(spark, source_dir), _metadata(spark, source_dir))


def substation_prices(spark: SparkSession, source_dir: str, names: Iterable[str] | None = None) -> DataFrame:
    """Hourly mean nodal price per substation (optionally for named substations only)."""
    return align.substation_prices(load_nodal_price_feed(spark, source_dir), _metadata(spark, source_dir), names)


# ---------------------------------------------------------------- scoping


def normalize_substation_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every substation spelling of the metadata with its upper-case comparison key."""
    return scope.normalize_substation_names(_metadata(spark, source_dir))


def substation_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per substation: distinct units, total capacity and fuel types."""
    return analytics.substation_profile(_metadata(spark, source_dir))


DEFAULT_NAMES = None


def select_substations(spark: SparkSession, source_dir: str, names: Iterable[str] | None = DEFAULT_NAMES) -> DataFrame:
    """Metadata rows of the named substations, matched case-insensitively (all named rows by default)."""
    return scope.select_substations(_metadata(spark, source_dir), names)


def scoped_actuals(spark: SparkSession, source_dir: str, names: Iterable[str] | None = DEFAULT_NAMES) -> DataFrame:
    """Meter readings of the bid mappings at the selected substations."""
    return scope.scoped_actuals(_readings(spark, source_dir), _metadata(spark, source_dir), names)


def scoped_renew_forecasts(spark: SparkSession, source_dir: str, names: Iterable[str] | None = DEFAULT_NAMES) -> DataFrame:
    """Renewable forecasts of the units at the selected substations."""
    return scope.scoped_renew_forecasts(load_renew_feed(spark, source_dir), _metadata(spark, source_dir), names)


def scoped_voltages(spark: SparkSession, source_dir: str, names: Iterable[str] | None = DEFAULT_NAMES) -> DataFrame:
    """Voltage readings of the selected substations, names matched as stored."""
    return scope.scoped_voltages(load_voltage_feed(spark, source_dir), _metadata(spark, source_dir), names)


# ---------------------------------------------------------------- alignment


def hourly_spine(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """One row per hour from start to end (defaults: first and last metered hour)."""
    span = _span(spark, source_dir, start, end)
    return align.hourly_spine(spark, span.start, span.end)


def substation_hour_grid(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Every spine hour for every substation named in the metadata."""
    span = _span(spark, source_dir, start, end)
    return align.substation_hour_grid(_metadata(spark, source_dir), span.start, span.end)


def spine_voltages(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Voltage readings on spine hours, with a null row for each hour without one."""
    span = _span(spark, source_dir, start, end)
    volts = loaders.load_voltage_feed(spark, _path(source_dir, "voltage_readings"), hours=span.hours)
    return align.spine_voltages(spark, volts, span.start, span.end)


def actuals_with_voltages(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Substation-hour totals with the voltage snapshots of the same substation-hour."""
    span = _span(spark, source_dir, start, end)
    volts = loaders.load_voltage_feed(spark, _path(source_dir, "voltage_readings"), hours=span.hours)
    return align.actuals_with_voltages(_totals(spark, source_dir), volts, span.start, span.end)


def features_with_prices(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Totals with voltages, full-outer-joined with substation prices so price-only hours appear."""
    span = _span(spark, source_dir, start, end)
    feeds = load_grid_feeds(spark, source_dir)
    rows = align.actuals_with_voltages(
        rollup.substation_actual_totals(feeds.readings, feeds.metadata), feeds.voltages, span.start, span.end
    )
    return align.features_with_prices(rows, align.substation_prices(feeds.nodal_prices, feeds.metadata))


def features_with_renew(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """The priced feature rows with the hourly renewable forecast total attached."""
    feeds = load_grid_feeds(spark, source_dir)
    rows = features_with_prices(spark, source_dir, start, end)
    return align.features_with_renew(rows, rollup.substation_renew_totals(feeds.renew, feeds.metadata))


def zonal_demand_attached(spark: SparkSession, source_dir: str) -> DataFrame:
    """Substation-hour totals with their load zone's demand in that hour."""
    return align.zonal_demand_attached(_totals(spark, source_dir), _metadata(spark, source_dir), load_zonal_demand_feed(spark, source_dir))


def zonal_prices_attached(spark: SparkSession, source_dir: str) -> DataFrame:
    """Substation-hour totals with their load zone's price in that hour."""
    return align.zonal_prices_attached(_totals(spark, source_dir), _metadata(spark, source_dir), load_zonal_price_feed(spark, source_dir))


def substation_feature_table(spark: SparkSession, source_dir: str, start=None, end=None, output: str | None = None) -> DataFrame:
    """Build the fleet-wide feature table in one job and store it, partitioned by month, at ``output``.

    Returns the stored rows; ``gridcast.operators.merge.replace_hours`` can later
    refresh a window of it.
    """
    span = _span(spark, source_dir, start, end)
    output = output or fresh_dir(spark, "feature_table")
    merge.write_feature_table(_feature_table(spark, source_dir, span, windowed=False), output)
    return merge.read_feature_table(spark, output)


def feature_table_all_measures(spark: SparkSession, source_dir: str, start=None, end=None, output: str | None = None) -> DataFrame:
    """The feature table with every measure of the station snapshots as a candidate feature, stored at ``output``."""
    span = _span(spark, source_dir, start, end)
    output = output or fresh_dir(spark, "feature_table")
    table = align.feature_table_all_measures(load_grid_feeds(spark, source_dir, all_measures=True), span.start, span.end)
    table.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def single_substation_table(
    spark: SparkSession, source_dir: str, name: str | None = None, start=None, end=None,
    target: str = TARGET, output: str | None = None, best_feature_output: str | None = None,
) -> DataFrame:
    """One substation's hourly totals, voltages and prices, by default of the one with the most energy.

    The column most correlated with ``target`` is written to ``best_feature_output``.
    """
    span = _span(spark, source_dir, start, end)
    if name is None:
        top = top_substations_by_energy(spark, source_dir, 1).first()
        name = top and top[S]
    output = output or fresh_dir(spark, "single_substation")
    align.single_substation_table(load_grid_feeds(spark, source_dir), name, span.start, span.end).write.mode("overwrite").parquet(output)
    table = spark.read.parquet(output)
    best = selection.find_max_corr(table, target)
    best.write.mode("overwrite").parquet(best_feature_output or fresh_dir(spark, "best_feature"))
    return table


def actuals_asof_voltages(spark: SparkSession, source_dir: str, max_age: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Substation-hour totals with the latest usable voltage of the last hours, however old up to ``max_age``."""
    volts = loaders.load_voltage_feed(spark, _path(source_dir, "voltage_readings"), keep_ts=True)
    return carry.with_latest_voltage(_totals(spark, source_dir), volts, max_age)


# ---------------------------------------------------------------- cleaning and selection


def complete_feature_rows(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Feature table rows with no missing value in any column."""
    span = _span(spark, source_dir, start, end)
    # A complete row has a voltage, and voltages exist only on spine hours.
    return cleaning.complete_rows(_feature_table(spark, source_dir, span, windowed=True))


def nonzero_actual_rows(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Feature table rows whose substation total is not zero (missing totals kept)."""
    span = _span(spark, source_dir, start, end)
    return cleaning.nonzero_actual_rows(_feature_table(spark, source_dir, span, windowed=False))


def exclude_periods(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Feature table rows outside every exclusion period of their substation or of the fleet."""
    span = _span(spark, source_dir, start, end)
    periods = loaders.load_exclusion_periods(spark, _path(source_dir, "exclusion_periods"))
    return cleaning.exclude_periods(_feature_table(spark, source_dir, span, windowed=False), periods)


def apply_zero_band(spark: SparkSession, source_dir: str, band: float = 1.0) -> DataFrame:
    """Substation-hour totals with near-zero values (|total| <= band) set to exactly 0."""
    return cleaning.apply_zero_band(_totals(spark, source_dir), band)


def train_test_split(spark: SparkSession, source_dir: str, start=None, cutoff=None, end=None) -> DataFrame:
    """Feature table rows labelled 'train' before the cutoff and 'test' from it to the end."""
    span = _span(spark, source_dir, start, end, cutoff)
    table = _feature_table(spark, source_dir, span, windowed=True)
    return cleaning.train_test_split(table, span.start, span.cutoff, span.end)


def standardize_features(spark: SparkSession, source_dir: str, start=None, cutoff=None, end=None) -> DataFrame:
    """The split feature rows with each feature z-scored per substation by training statistics."""
    return cleaning.standardize_features(train_test_split(spark, source_dir, start, cutoff, end))


def target_correlations(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per substation, |Pearson correlation| of each feature with the hourly total."""
    span = _span(spark, source_dir, start, end)
    return selection.target_correlations(_feature_table(spark, source_dir, span, windowed=True))


def best_feature_per_substation(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Each substation's feature most correlated with its hourly total."""
    span = _span(spark, source_dir, start, end)
    return selection.best_feature_per_substation(_feature_table(spark, source_dir, span, windowed=True))


def fleet_best_feature(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """The feature most correlated with the hourly total over the pooled fleet."""
    span = _span(spark, source_dir, start, end)
    return selection.fleet_best_feature(_feature_table(spark, source_dir, span, windowed=True))


def correlation_matrix_by_substation(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per substation, the signed correlation matrix of the total and the five features."""
    span = _span(spark, source_dir, start, end)
    return selection.correlation_matrix_by_substation(_feature_table(spark, source_dir, span, windowed=True))


def feature_information(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per substation, every feature ranked by how much it tells about the hourly total, straight relation or not."""
    span = _span(spark, source_dir, start, end)
    table = align.feature_table_all_measures(load_grid_feeds(spark, source_dir, hours=span.hours, all_measures=True), span.start, span.end)
    return leads.feature_information(cleaning.model_rows(table))


def best_lead_per_feature(spark: SparkSession, source_dir: str, start=None, end=None, max_lead: int = 168) -> DataFrame:
    """Per substation and feature, how many hours ahead the feature correlates most with the hourly total."""
    span = _span(spark, source_dir, start, end)
    return leads.best_leads(_feature_table(spark, source_dir, span, windowed=False), max_lead)


# ---------------------------------------------------------------- market and operations reports


def _prices(spark, source_dir) -> DataFrame:
    return align.substation_prices(load_nodal_price_feed(spark, source_dir), _metadata(spark, source_dir))


def generation_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per substation and day: energy, priced hours and market value at the hourly price."""
    return analytics.generation_revenue_daily(_totals(spark, source_dir), _prices(spark, source_dir))


def negative_price_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per substation: hours, energy and cost of generation at negative prices."""
    return analytics.negative_price_generation(_totals(spark, source_dir), _prices(spark, source_dir))


def capacity_factor_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per substation and day: energy over 24 hours of installed capacity."""
    profile = analytics.substation_profile(_metadata(spark, source_dir))
    return analytics.capacity_factor_daily(_totals(spark, source_dir), profile)


def daily_energy_by_zone_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily energy by load zone and fuel, with zone subtotals and a daily total."""
    return analytics.daily_energy_by_zone_fuel(_readings(spark, source_dir), _metadata(spark, source_dir))


def peak_hour_per_substation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per substation and day, the hour of the largest total."""
    return analytics.peak_hour_per_substation(_totals(spark, source_dir))


def top_substations_by_energy(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k substations with the most metered energy, ranked."""
    return analytics.top_substations_by_energy(_totals(spark, source_dir), k)


def renew_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per substation: MAE, bias and RMSE of the renewable forecast against metered totals."""
    renew = rollup.substation_renew_totals(load_renew_feed(spark, source_dir), _metadata(spark, source_dir))
    return analytics.renew_forecast_error(renew, _totals(spark, source_dir))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per resource node."""
    return analytics.approx_price_quantiles(load_nodal_price_feed(spark, source_dir))


def approx_hourly_profile_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median total per substation and hour of day."""
    return analytics.approx_hourly_profile_median(_totals(spark, source_dir))


def approx_meters_per_mapping_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings and approximate distinct meters per bid mapping and day."""
    return analytics.approx_meters_per_mapping_daily(_readings(spark, source_dir))


def similar_substations(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """For each substation the ``k`` others whose days run most alike, shifts of a few hours allowed."""
    return similarity.similar_substations(_totals(spark, source_dir), k)


# ---------------------------------------------------------------- feed quality


FEED_MEASURES = {
    "meter_readings": "actual",
    "renew_forecasts": "renew_forecast",
    "voltage_readings": "voltage",
    "nodal_prices": "lmp",
    "zonal_demand": "zonal_demand",
    "zonal_prices": "zonal_lmp",
}


def feed_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw feed: rows, repeated rows, missing measures and stored time range."""
    raw = {name: (_raw(spark, source_dir, name), m) for name, m in FEED_MEASURES.items()}
    return quality.feed_quality_summary(raw)


def unmapped_readings(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Summary of readings with unknown bid mappings; the rows themselves go to ``quarantine``."""
    quarantine = quarantine or fresh_dir(spark, "unmapped_readings")
    rows = quality.unmapped_reading_rows(_raw(spark, source_dir, "meter_readings"), _metadata(spark, source_dir))
    rows.write.mode("overwrite").parquet(quarantine)
    return quality.summarize_unmapped(spark.read.parquet(quarantine))


def late_readings_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bid mapping and day: readings, readings over a day late and the worst delay."""
    return quality.late_readings_by_day(_raw(spark, source_dir, "meter_readings"))


def restated_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meter intervals delivered more than once, with the first and the latest value."""
    return quality.restated_readings(_raw(spark, source_dir, "meter_readings"))


def double_counted_mappings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bid mappings listed under more than one (resource node, substation) pair."""
    return quality.double_counted_mappings(_metadata(spark, source_dir))


def actuals_coverage_gaps(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Runs of consecutive hours in which a substation has no metered total."""
    span = _span(spark, source_dir, start, end)
    return quality.actuals_coverage_gaps(
        _totals(spark, source_dir, hours=span.hours), _metadata(spark, source_dir), span.start, span.end
    )


def generation_level_shifts(spark: SparkSession, source_dir: str, outages_output: str | None = None) -> DataFrame:
    """Runs of days of one output level per substation; outages are written as exclusion periods."""
    found = shifts.level_shifts(_totals(spark, source_dir)).persist()
    try:
        output = fresh_dir(spark, "level_shifts")
        found.write.parquet(output)
        shifts.outage_periods(found).write.mode("overwrite").parquet(outages_output or fresh_dir(spark, "outages"))
    finally:
        found.unpersist()
    return spark.read.parquet(output)


def fill_missing_readings(spark: SparkSession, source_dir: str, totals_output: str | None = None) -> DataFrame:
    """Estimates for hours that meters did not report, next to those of known values held out on every twentieth day.

    Hourly substation totals in which estimates stand for missing values are written to ``totals_output``.
    """
    current = merge.latest_per_key(_raw(spark, source_dir, "meter_readings").withColumn("actual", nan_to_null("actual")), ("meter_id", "ts"), "received_at")
    hours = gaps.meter_hours(current)
    held_out = (F.col("meter_id") + F.dayofyear(H)) % 20 == 0
    output = fresh_dir(spark, "estimated_readings")
    gaps.estimated_hours(hours, held_out).write.parquet(output)
    found = spark.read.parquet(output)
    missing = found.where("actual is null").select(H, "BidMapping", F.col("estimate").alias("actual"))
    complete = hours.where("actual is not null").select(H, "BidMapping", "actual").unionByName(missing)
    totals = rollup.substation_actual_totals(complete, _metadata(spark, source_dir))
    totals.write.mode("overwrite").parquet(totals_output or fresh_dir(spark, "completed_totals"))
    return found.drop("BidMapping")


# ---------------------------------------------------------------- forecasting


def _model_split(spark, source_dir, span: Span, names=None) -> DataFrame:
    """Complete rows of the chronological split: the rows a forest is fitted and tested on."""
    table = _feature_table(spark, source_dir, span, windowed=True, names=names)
    return cleaning.complete_rows(cleaning.train_test_split(table, span.start, span.cutoff, span.end))


def _save(model, path: str) -> None:
    model.write().overwrite().save(path)


def train_forest(
    spark: SparkSession,
    source_dir: str,
    start=None,
    cutoff=None,
    end=None,
    num_trees: int = forest.DEFAULT_TREES,
    seed: int = forest.DEFAULT_SEED,
    model_output: str | None = None,
    predictions_output: str | None = None,
) -> DataFrame:
    """Fit the pooled forest on training hours, save it, and score and store the test hours.

    The split rows are cached for the fit and the scoring and released once the
    predictions are written; the returned rows are read from ``predictions_output``.
    """
    span = _span(spark, source_dir, start, end, cutoff)
    rows = _model_split(spark, source_dir, span).persist()
    predictions_output = predictions_output or fresh_dir(spark, "forest_predictions")
    try:
        model = forest.fit_forest(rows.where(F.col("split") == "train"), forest.ForestSpec(num_trees=num_trees, seed=seed))
        _save(model, model_output or fresh_dir(spark, "forest_model"))
        scored = forest.forecast(model, rows.where(F.col("split") == "test"))
        scored.select(H, S, TARGET, "prediction").write.mode("overwrite").parquet(predictions_output)
    finally:
        rows.unpersist()
    return spark.read.parquet(predictions_output)


def forecast_generation(
    spark: SparkSession, source_dir: str, start=None, cutoff=None, end=None, model: PipelineModel | None = None
) -> DataFrame:
    """Predicted total per substation and test hour from ``model``, or from a forest fitted on the training hours."""
    if model is not None:
        rows = _model_split(spark, source_dir, _span(spark, source_dir, start, end, cutoff))
        return forest.forecast(model, rows.where(F.col("split") == "test")).select(H, S, "prediction")
    return train_forest(spark, source_dir, start, cutoff, end).select(H, S, "prediction")


def grid_search_forest(
    spark: SparkSession,
    source_dir: str,
    start=None,
    cutoff=None,
    end=None,
    validation_start=None,
    model_output: str | None = None,
) -> DataFrame:
    """Chronological grid search over forest size and depth; the chosen point is refitted and saved."""
    span = _span(spark, source_dir, start, end, cutoff)
    vs = default_validation_start(span.start, span.cutoff) if validation_start is None else validation_start
    train = _model_split(spark, source_dir, span).where(F.col("split") == "train")
    table, model = forest.grid_search(train, vs)
    _save(model, model_output or fresh_dir(spark, "forest_model"))
    return table


def training_run(
    spark: SparkSession,
    source_dir: str,
    names: Iterable[str] | None = None,
    start=None,
    cutoff=None,
    end=None,
    band: float = 1.0,
    model_output: str | None = None,
    report_output: str | None = None,
) -> DataFrame:
    """The training job: scope, build features, clean, split, fit, save, report test error.

    Rows are the named substations' feature rows minus exclusion periods, with
    the zero band applied and incomplete or zero-total rows dropped. The report
    gives per substation the test rows, the model's RMSE and the RMSE of
    predicting the pooled mean training total; it is written to
    ``report_output`` and returned from there.
    """
    span = _span(spark, source_dir, start, end, cutoff)
    table = _feature_table(spark, source_dir, span, windowed=True, names=names)
    periods = loaders.load_exclusion_periods(spark, _path(source_dir, "exclusion_periods"))
    rows = cleaning.apply_zero_band(cleaning.exclude_periods(table, periods), band)
    rows = cleaning.train_test_split(cleaning.model_rows(rows), span.start, span.cutoff, span.end).persist()
    try:
        train = rows.where(F.col("split") == "train")
        model = forest.fit_forest(train)
        _save(model, model_output or fresh_dir(spark, "forest_model"))
        mean_train = train.agg(F.avg(TARGET)).first()[0]
        scored = forest.forecast(model, rows.where(F.col("split") == "test"))
        report = scored.groupBy(S).agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.sqrt(F.avg((F.col("prediction") - F.col(TARGET)) ** 2)).alias("rmse"),
            F.sqrt(F.avg((F.lit(mean_train) - F.col(TARGET)) ** 2)).alias("baseline_rmse"),
        )
        report_output = report_output or fresh_dir(spark, "training_report")
        report.write.mode("overwrite").parquet(report_output)
    finally:
        rows.unpersist()
    return spark.read.parquet(report_output)


def forecast_run(
    spark: SparkSession,
    source_dir: str,
    model_path: str,
    window_from=None,
    window_to=None,
    output: str | None = None,
) -> DataFrame:
    """The forecast job: load a saved forest, build features for ``[window_from, window_to]``, write predictions.

    The window defaults to the test hours (cutoff to end). Rows missing any
    model input are not scored.
    """
    span = _span(spark, source_dir)
    lo = span.cutoff if window_from is None else window_from
    hi = span.end if window_to is None else window_to
    window = resolve_span(None, ceil_hour(to_ntz_value(lo)), hi)
    table = _feature_table(spark, source_dir, window, windowed=True)
    rows = table.where(_complete_inputs())
    predictions = forest.forecast(PipelineModel.load(model_path), rows).select(H, S, "prediction")
    output = output or fresh_dir(spark, "forecasts")
    predictions.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def _day_ahead_split(spark, source_dir, span: Span) -> DataFrame:
    """Day-ahead rows of all substations, labelled by the cutoff."""
    feeds = load_grid_feeds(spark, source_dir, hours=(span.start - dt.timedelta(hours=day_ahead.WEEK), span.end))
    rows = day_ahead.day_ahead_rows(
        rollup.substation_actual_totals(feeds.readings, feeds.metadata), rollup.substation_renew_totals(feeds.renew, feeds.metadata),
    )
    return cleaning.train_test_split(rows, span.start, span.cutoff, span.end)


def day_ahead_forecast(
    spark: SparkSession,
    source_dir: str,
    start=None,
    cutoff=None,
    end=None,
    num_trees: int = forest.DEFAULT_TREES,
    seed: int = forest.DEFAULT_SEED,
    model_output: str | None = None,
    predictions_output: str | None = None,
) -> DataFrame:
    """Forecast every substation's total for the hours from ``cutoff`` on, each from what is known a day before it.

    The forest is fitted on hours before ``cutoff`` and saved; the returned rows are read from
    ``predictions_output``.
    """
    rows = _day_ahead_split(spark, source_dir, _span(spark, source_dir, start, end, cutoff)).persist()
    predictions_output = predictions_output or fresh_dir(spark, "day_ahead_predictions")
    try:
        spec = forest.ForestSpec(num_trees=num_trees, seed=seed, features=day_ahead.INPUTS)
        model = forest.fit_forest(rows.where(F.col("split") == "train"), spec)
        _save(model, model_output or fresh_dir(spark, "forest_model"))
        scored = forest.forecast(model, rows.where(F.col("split") == "test"))
        scored.select(H, S, "previous_day_total", TARGET, "prediction").write.mode("overwrite").parquet(predictions_output)
    finally:
        rows.unpersist()
    return spark.read.parquet(predictions_output)


def day_ahead_ranges(
    spark: SparkSession,
    source_dir: str,
    start=None,
    cutoff=None,
    end=None,
    num_trees: int = forest.DEFAULT_TREES,
    seed: int = forest.DEFAULT_SEED,
    model_output: str | None = None,
    ranges_output: str | None = None,
) -> DataFrame:
    """The range in which each substation's total will lie with 80% probability, forecast a day ahead.

    The forest and, under ``leaf_values``, the values in its leaves are saved at ``model_output``;
    the returned rows are read from ``ranges_output``.
    """
    rows = _day_ahead_split(spark, source_dir, _span(spark, source_dir, start, end, cutoff)).persist()
    model_output, ranges_output = model_output or fresh_dir(spark, "forest_model"), ranges_output or fresh_dir(spark, "day_ahead_ranges")
    try:
        train = rows.where(F.col("split") == "train")
        model = forest.fit_forest(train, forest.ForestSpec(num_trees=num_trees, seed=seed, features=day_ahead.INPUTS))
        _save(model, model_output)
        ranges.leaf_values(model, train).write.mode("overwrite").parquet(f"{model_output}/leaf_values")
        values = spark.read.parquet(f"{model_output}/leaf_values")
        tail = ranges.calibrated_tail(model, values, train)
        ranges.forecast_ranges(model, values, rows.where(F.col("split") == "test"), tail).write.mode("overwrite").parquet(ranges_output)
    finally:
        rows.unpersist()
    return spark.read.parquet(ranges_output)


def reconciled_forecasts(
    spark: SparkSession,
    source_dir: str,
    start=None,
    cutoff=None,
    end=None,
    num_trees: int = forest.DEFAULT_TREES,
    seed: int = forest.DEFAULT_SEED,
    models_output: str | None = None,
    forecasts_output: str | None = None,
) -> DataFrame:
    """Day-ahead forecasts for every substation, zone and the fleet, adjusted so that the levels add up.

    Each level's forest is fitted on its own totals before ``cutoff`` and saved in a folder of
    ``models_output``; the returned rows are read from ``forecasts_output``.
    """
    zones = reconcile.one_zone_each(_metadata(spark, source_dir))
    split = _day_ahead_split(spark, source_dir, _span(spark, source_dir, start, end, cutoff))
    rows = split.join(zones, S).withColumn("fleet", F.lit("FLEET")).persist()
    models_output, forecasts_output = models_output or fresh_dir(spark, "forest_models"), forecasts_output or fresh_dir(spark, "reconciled_forecasts")
    spec = forest.ForestSpec(num_trees=num_trees, seed=seed, features=day_ahead.INPUTS)
    levels = {"substation": rows, "zone": reconcile.rolled_up(rows, "zone").persist(), "fleet": reconcile.rolled_up(rows, "fleet").persist()}
    try:
        scored = []
        for level, own in levels.items():
            model = forest.fit_forest(own.where(F.col("split") == "train"), spec)
            _save(model, f"{models_output}/{level}")
            scored.append(forest.forecast(model, own.where(F.col("split") == "test")))
        reconcile.reconciled(*scored).write.mode("overwrite").parquet(forecasts_output)
    finally:
        for own in levels.values():
            own.unpersist()
    return spark.read.parquet(forecasts_output)


def walk_forward_backtest(
    spark: SparkSession,
    source_dir: str,
    start=None,
    end=None,
    folds: int = 4,
    num_trees: int = forest.DEFAULT_TREES,
    seed: int = forest.DEFAULT_SEED,
) -> DataFrame:
    """Refit the generation forest before each of several cutoffs and score the hours that follow."""
    span = _span(spark, source_dir, start, end)
    rows = cleaning.complete_rows(_feature_table(spark, source_dir, span, windowed=True))
    return forest.walk_forward(rows, span.start, span.end, folds, forest.ForestSpec(num_trees=num_trees, seed=seed))


def _complete_inputs():
    cond = F.col(S).isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(f)
    return cond


def per_substation_models(
    spark: SparkSession,
    source_dir: str,
    start=None,
    cutoff=None,
    end=None,
    model_output: str | None = None,
) -> DataFrame:
    """One forest per substation in one job; models are stored keyed by substation."""
    span = _span(spark, source_dir, start, end, cutoff)
    results = group_forest.per_substation_forests(_model_split(spark, source_dir, span))
    model_output = model_output or fresh_dir(spark, "substation_models")
    results.write.mode("overwrite").parquet(model_output)
    return spark.read.parquet(model_output).drop("model")


# ---------------------------------------------------------------- stored tables


def refresh_feature_window(
    spark: SparkSession,
    source_dir: str,
    stored_path: str,
    window_from,
    window_to,
    start=None,
    end=None,
) -> DataFrame:
    """Recompute the stored feature table's hours in ``[window_from, window_to]`` from the current feeds.

    Hours outside the window are left untouched and a rerun leaves the same
    table. Only the feeds' rows inside the window are read (pushed-down
    filters), and only the window's rows are written.
    """
    span = _span(spark, source_dir, start, end)
    window = resolve_span(None, window_from, window_to)
    feeds = load_grid_feeds(spark, source_dir, hours=window.hours)
    fresh = align.substation_feature_table(feeds, span.start, span.end)
    merge.replace_hours(spark, stored_path, fresh, window.start, window.end)
    return merge.read_feature_table(spark, stored_path)


def merge_meter_batch(spark: SparkSession, table_path: str, batch_paths: Iterable[str]) -> DataFrame:
    """Merge meter reading files into the current-readings table (latest arrival per meter and interval)."""
    batch = spark.read.parquet(*list(batch_paths))
    merge.upsert_latest_readings(spark, table_path, batch)
    return merge.current_readings(spark, table_path)


# ---------------------------------------------------------------- further reports


def voltage_hourly_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """One mean voltage per substation-hour, sensor dropouts excluded."""
    return analytics.voltage_hourly_mean(load_voltage_feed(spark, source_dir))


def zone_net_load_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly demand per zone less the wind and solar output forecast for its units."""
    return analytics.zone_net_load(load_zonal_demand_feed(spark, source_dir), load_renew_feed(spark, source_dir), _metadata(spark, source_dir))


def zone_share_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each substation's daily energy as a share of its zone's daily demand."""
    return analytics.zone_share_daily(_totals(spark, source_dir), _metadata(spark, source_dir),
                                      load_zonal_demand_feed(spark, source_dir))


def per_substation_forecast(
    spark: SparkSession,
    source_dir: str,
    start=None,
    cutoff=None,
    end=None,
    model_output: str | None = None,
) -> DataFrame:
    """Fit one forest per substation on its training hours, store them, and score its test hours."""
    span = _span(spark, source_dir, start, end, cutoff)
    rows = _model_split(spark, source_dir, span).persist()
    try:
        model_output = model_output or fresh_dir(spark, "substation_models")
        group_forest.per_substation_forests(rows).write.mode("overwrite").parquet(model_output)
        models = spark.read.parquet(model_output)
        test = rows.where(F.col("split") == "test").select(H, S, *FEATURES)
        scored = group_forest.score_with_models(test, models)
        out = fresh_dir(spark, "substation_forecasts")
        scored.select(H, S, "prediction").write.parquet(out)
    finally:
        rows.unpersist()
    return spark.read.parquet(out)
