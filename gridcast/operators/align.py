"""Align hourly feeds into the substation feature table.

The spine is the list of hours from ``start`` to ``end`` (both included,
stepping from an unfloored start). Voltage readings are kept only on spine
hours; substation totals keep every hour and take the voltage of their own
substation-hour; prices are full-outer-joined so that price-only hours appear;
renewable forecasts and zonal demand and prices are attached without dropping
rows. All joins are on the hour plus an entity key, so restricting every feed
to an hour range gives exactly the feature rows of that range.

Shuffles: the totals, voltages, prices and forecasts are each hash-partitioned
on ``(ts_hour_floor, Substation)``; the dimensions (zone map, zonal series) are
broadcast once their size is checked. The spine and grid are generated per
task from ``spark.range``/``sequence`` and never pass through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.columns import FEATURE_TABLE_COLUMNS, H, RENEW_TOTAL, S, TARGET
from gridcast.functions.time import add_hours, floor_hour_value, ntz, to_ntz_value
from gridcast.functions.values import nan_to_null
from gridcast.operators.joins import broadcast_if_bounded
from gridcast.operators.rollup import substation_actual_totals, substation_renew_totals
from gridcast.operators.scope import select_substations


def spine_length(start, end) -> int:
    """Number of spine hours: ``floor((end - start) / 1 hour) + 1``, or 0 if start > end."""
    start, end = to_ntz_value(start), to_ntz_value(end)
    if start > end:
        return 0
    return (end - start) // dt.timedelta(hours=1) + 1


def hourly_spine(spark: SparkSession, start, end) -> DataFrame:
    """One ``ts_hour_floor`` row per hour from ``start`` to ``end``, both included."""
    n = spine_length(start, end)
    return spark.range(0, n).select(add_hours(ntz(start), F.col("id")).alias(H))


def substation_hour_grid(metadata: DataFrame, start, end) -> DataFrame:
    """Every spine hour for every distinct non-null substation spelling."""
    n = spine_length(start, end)
    subs = metadata.where(F.col(S).isNotNull()).select(S).distinct()
    if n == 0:
        return subs.select(F.lit(None).cast("timestamp_ntz").alias(H), S).where(F.lit(False))
    hours = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k")
    return subs.select(S, hours).select(add_hours(ntz(start), F.col("k")).alias(H), S)


def _voltages_on_spine(voltages: DataFrame, start, end) -> DataFrame:
    return _on_spine(voltages.select(H, S, nan_to_null("voltage").alias("voltage")), start, end)


def _on_spine(rows: DataFrame, start, end) -> DataFrame:
    start, end = to_ntz_value(start), to_ntz_value(end)
    if start > end or floor_hour_value(start) != start:
        # Spine hours then keep the start's minutes, which no floored hour has.
        return rows.where(F.lit(False))
    return rows.where((F.col(H) >= ntz(start)) & (F.col(H) <= ntz(end)))


def spine_voltages(spark: SparkSession, voltages: DataFrame, start, end) -> DataFrame:
    """Voltage readings on spine hours, plus one null row for each spine hour without any.

    Readings are filtered in place rather than joined to the spine, so the
    voltage feed is never shuffled; only the small set of covered hours meets
    the spine in an anti-join.
    """
    on_spine = _voltages_on_spine(voltages, start, end)
    covered = on_spine.select(H).distinct()
    gaps = hourly_spine(spark, start, end).join(covered, H, "left_anti").select(
        H, F.lit(None).cast("string").alias(S), F.lit(None).cast("double").alias("voltage")
    )
    return on_spine.unionByName(gaps)


def actuals_with_voltages(totals: DataFrame, voltages: DataFrame, start, end) -> DataFrame:
    """Each substation-hour total with every voltage snapshot of that substation-hour on the spine."""
    v = _voltages_on_spine(voltages, start, end)
    return totals.join(v, [H, S], "left").select(H, S, TARGET, "voltage")


def substation_prices(nodal_prices: DataFrame, metadata: DataFrame, names=None) -> DataFrame:
    """Mean nodal price per substation-hour over its distinct resource nodes."""
    node_map = (
        select_substations(metadata, names)
        .where(F.col(S).isNotNull())
        .select("ResourceNode", S)
        .distinct()
    )
    rows = nodal_prices.where(F.col(H).isNotNull()).select(H, "ResourceNode", nan_to_null("lmp").alias("lmp"))
    pairs = rows.join(broadcast_if_bounded(node_map, source=metadata), "ResourceNode")
    return pairs.groupBy(H, S).agg(F.avg("lmp").alias("lmp"))


def prices_of_one_substation(nodal_prices: DataFrame, metadata: DataFrame, name: str) -> DataFrame:
    """Mean nodal price per hour over the named substation's distinct resource nodes, whatever its spellings."""
    nodes = select_substations(metadata, [name]).select("ResourceNode").distinct()
    rows = nodal_prices.where(F.col(H).isNotNull()).select(H, "ResourceNode", nan_to_null("lmp").alias("lmp"))
    return rows.join(broadcast_if_bounded(nodes, source=metadata), "ResourceNode").groupBy(H).agg(F.avg("lmp").alias("lmp"))


def single_substation_table(feeds, name: str, start, end) -> DataFrame:
    """One substation's hourly totals with voltages and prices, joined on the hour alone.

    Spellings of the name that differ in case keep rows of their own and share the price. Hours
    with only a price have no substation.
    """
    totals = substation_actual_totals(feeds.readings, select_substations(feeds.metadata, [name]))
    rows = actuals_with_voltages(totals, feeds.voltages, start, end)
    return features_with_prices(rows, prices_of_one_substation(feeds.nodal_prices, feeds.metadata, name), on=[H])


def features_with_prices(with_voltages: DataFrame, prices: DataFrame, on: Sequence[str] = (H, S)) -> DataFrame:
    """Full outer join of feature rows and prices; keys come from whichever side has them.

    ``on`` is the hour and substation for fleet-wide prices. A price series of
    a single substation (no ``Substation`` column) joins on the hour alone;
    joining per-substation prices on the hour alone would pair every
    substation with every other one's price. Neither side has null keys
    (totals and prices drop unmapped rows), so the plain equi-join is the
    null-safe one here.
    """
    on = list(on)
    rest = [c for c in prices.columns if c not in on]
    return with_voltages.join(prices, on, "full").select(*on, *[c for c in with_voltages.columns if c not in on], *rest)


def features_with_renew(rows: DataFrame, renew_totals: DataFrame) -> DataFrame:
    """Attach the (unique per key) renewable forecast total, keeping every row."""
    return rows.join(renew_totals, [H, S], "left").select(*rows.columns, RENEW_TOTAL)


def zone_map(metadata: DataFrame) -> DataFrame:
    """Distinct ``(Substation, zone)`` with both present."""
    return metadata.where(F.col(S).isNotNull() & F.col("zone").isNotNull()).select(S, "zone").distinct()


def attach_zone(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    """Pair rows with every zone of their substation; null zone when it has none."""
    return rows.join(broadcast_if_bounded(zone_map(metadata), source=metadata), S, "left").select(*rows.columns, "zone")


def attach_zonal(rows: DataFrame, zonal: DataFrame, value: str) -> DataFrame:
    """Pair rows with every zonal row of equal ``(zone, ts_hour_floor)``."""
    z = zonal.where(F.col("zone").isNotNull()).select("zone", H, nan_to_null(value).alias(value))
    return rows.join(broadcast_if_bounded(z, source=zonal), ["zone", H], "left").select(*rows.columns, value)


def zonal_demand_attached(totals: DataFrame, metadata: DataFrame, zonal_demand: DataFrame) -> DataFrame:
    """Substation-hour totals with their zone's demand in that hour."""
    return attach_zonal(attach_zone(totals, metadata), zonal_demand, "zonal_demand")


def zonal_prices_attached(totals: DataFrame, metadata: DataFrame, zonal_prices: DataFrame) -> DataFrame:
    """Substation-hour totals with their zone's price in that hour."""
    return attach_zonal(attach_zone(totals, metadata), zonal_prices, "zonal_lmp")


def substation_feature_table(feeds, start, end) -> DataFrame:
    """The fleet-wide hourly feature table from a ``GridFeeds`` bundle.

    Restrict ``feeds.metadata`` first to build it for some substations only:
    every row's substation comes from the metadata.
    """
    totals = substation_actual_totals(feeds.readings, feeds.metadata)
    rows = _with_market_feeds(actuals_with_voltages(totals, feeds.voltages, start, end), feeds)
    return rows.select(*FEATURE_TABLE_COLUMNS)


def feature_table_all_measures(feeds, start, end) -> DataFrame:
    """The feature table with every measure of ``feeds.voltages``, a station feed, in place of ``voltage``.

    The measures travel through the joins as one struct, so no name can clash on the way. A
    measure named like a column of another feed gets the suffix ``_x``, the other ``_y``; the
    total, which is joined before the measures, gets ``_x`` itself.
    """
    measures = [c for c in feeds.voltages.columns if c not in (H, S)]
    snapshots = _on_spine(feeds.voltages.select(H, S, F.struct(*[F.col(f"`{c}`") for c in measures]).alias("_measures")), start, end)
    totals = substation_actual_totals(feeds.readings, feeds.metadata)
    rows = _with_market_feeds(totals.join(snapshots, [H, S], "left"), feeds)
    later = [c for c in FEATURE_TABLE_COLUMNS if c not in (H, S, TARGET, "voltage")]
    return rows.select(
        H, S, F.col(TARGET).alias(TARGET + "_x" * (TARGET in measures)),
        *[F.col("_measures")[c].alias(c + ("_y" if c == TARGET else "_x" * (c in later))) for c in measures],
        *[F.col(c).alias(c + "_y" * (c in measures)) for c in later],
    )


def _with_market_feeds(rows: DataFrame, feeds) -> DataFrame:
    """``rows`` per substation-hour with prices, renewable forecasts and the zone's series."""
    rows = features_with_prices(rows, substation_prices(feeds.nodal_prices, feeds.metadata))
    rows = features_with_renew(rows, substation_renew_totals(feeds.renew, feeds.metadata))
    rows = attach_zone(rows, feeds.metadata)
    rows = attach_zonal(rows, feeds.zonal_demand, "zonal_demand")
    return attach_zonal(rows, feeds.zonal_prices, "zonal_lmp")
