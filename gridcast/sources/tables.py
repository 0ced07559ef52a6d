"""The seven grid feeds as one bundle, read from a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from gridcast.sources import feeds as _feeds


def table_path(source_dir: str, table: str) -> str:
    """Location of ``table`` inside a folder holding one ``<table>.parquet`` per feed."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


@dataclass(frozen=True)
class GridFeeds:
    """Loaded feeds with the hour key applied; see ``gridcast.sources.feeds``."""

    readings: DataFrame
    metadata: DataFrame
    renew: DataFrame
    voltages: DataFrame
    nodal_prices: DataFrame
    zonal_demand: DataFrame
    zonal_prices: DataFrame

    def with_metadata(self, metadata: DataFrame) -> "GridFeeds":
        return replace(self, metadata=metadata)


def load_grid_feeds(
    spark: SparkSession, source_dir: str, *, hours: tuple | None = None, all_measures: bool = False,
) -> GridFeeds:
    """Load the seven feeds from ``source_dir``; ``hours`` narrows the time-series feeds.

    With ``all_measures`` the station snapshots, with every measure they have, take the
    place of the voltage readings.
    """
    if all_measures:
        voltages = _feeds.load_station_feed(spark, [table_path(source_dir, "station_snapshots")], hours=hours)
    else:
        voltages = _feeds.load_voltage_feed(spark, [table_path(source_dir, "voltage_readings")], hours=hours)
    return GridFeeds(
        readings=_feeds.load_meter_feed(spark, [table_path(source_dir, "meter_readings")], hours=hours),
        metadata=_feeds.load_unit_metadata(spark, [table_path(source_dir, "unit_metadata")]),
        renew=_feeds.load_renew_feed(spark, [table_path(source_dir, "renew_forecasts")], hours=hours),
        voltages=voltages,
        nodal_prices=_feeds.load_nodal_price_feed(spark, [table_path(source_dir, "nodal_prices")], hours=hours),
        zonal_demand=_feeds.load_zonal_demand_feed(spark, [table_path(source_dir, "zonal_demand")], hours=hours),
        zonal_prices=_feeds.load_zonal_price_feed(spark, [table_path(source_dir, "zonal_prices")], hours=hours),
    )
