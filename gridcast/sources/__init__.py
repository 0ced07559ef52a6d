"""Readers and writers for the grid feeds."""

from gridcast.sources.feeds import (
    FEEDS,
    FeedSpec,
    load_daily_reports,
    load_exclusion_periods,
    load_feed,
    load_meter_feed,
    load_nodal_price_feed,
    load_renew_feed,
    load_unit_metadata,
    load_voltage_feed,
    load_zonal_demand_feed,
    load_zonal_price_feed,
)
from gridcast.sources.tables import GridFeeds, load_grid_feeds, table_path

__all__ = [
    "FEEDS",
    "FeedSpec",
    "GridFeeds",
    "load_daily_reports",
    "load_exclusion_periods",
    "load_feed",
    "load_grid_feeds",
    "load_meter_feed",
    "load_nodal_price_feed",
    "load_renew_feed",
    "load_unit_metadata",
    "load_voltage_feed",
    "load_zonal_demand_feed",
    "load_zonal_price_feed",
    "table_path",
]
