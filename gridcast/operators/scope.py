"""Name keys and substation scoping.

Substations are matched without regard to letter case through
``upper`` (Unicode full case mapping, so ``ß`` becomes ``SS``), with no
trimming: a trailing space is part of the name. Scoping a feed is a semi-join
against the selected metadata, which is small and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.columns import H, S
from gridcast.functions.values import case_key, nan_to_null
from gridcast.operators.joins import broadcast_if_bounded, join_on


def normalize_substation_names(metadata: DataFrame) -> DataFrame:
    """One row per distinct substation spelling with its upper-case key."""
    return metadata.select(S).distinct().select(S, case_key(S).alias("substation_key"))


def select_substations(metadata: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Metadata rows of the named substations (case-insensitive); ``None`` keeps every named row."""
    if names is None:
        return metadata.where(F.col(S).isNotNull())
    keys = [case_key(F.lit(n)) for n in dict.fromkeys(names) if n is not None]
    if not keys:
        return metadata.where(F.lit(False))
    return metadata.where(case_key(S).isin(keys))


def _meter_columns(readings: DataFrame) -> DataFrame:
    return readings.select("meter_id", H, "BidMapping", nan_to_null("actual").alias("actual"), "received_at")


def scoped_actuals(readings: DataFrame, metadata: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Readings whose bid mapping belongs to a selected substation (null equals null)."""
    keys = broadcast_if_bounded(select_substations(metadata, names).select("BidMapping").distinct(), source=metadata)
    return join_on(_meter_columns(readings), keys, ["BidMapping"], "left_semi")


def scoped_renew_forecasts(renew: DataFrame, metadata: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Forecasts of the units at selected substations."""
    keys = broadcast_if_bounded(select_substations(metadata, names).select("unit_id").distinct(), source=metadata)
    rows = renew.select(H, "unit_id", nan_to_null("renew_forecast").alias("renew_forecast"))
    return join_on(rows, keys, ["unit_id"], "left_semi")


def scoped_voltages(voltages: DataFrame, metadata: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Voltage readings whose station name equals, as stored, a selected substation's."""
    keys = broadcast_if_bounded(select_substations(metadata, names).select(S).distinct(), source=metadata)
    rows = voltages.select(H, S, nan_to_null("voltage").alias("voltage"))
    return join_on(rows, keys, [S], "left_semi")
