"""Feed loaders.

Each feed is read from a non-empty list of CSV or Parquet files as one
DataFrame. Columns are bound by name, never by position: every file's header or
footer is checked for the feed's required columns before anything is read, and
files with different layouts are read separately and combined with
``unionByName``. Measures have NaN turned into null, and time-series feeds get
an hour key ``ts_hour_floor``. Every input row is kept: repeats, restatements
and late arrivals are the business of later operators.

An optional hour window ``hours=(lo, hi)`` keeps only rows whose hour key lies
in ``[lo, hi]``. It is expressed on the raw ``ts`` column, so it reaches the
Parquet scan as a pushed filter and prunes row groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.columns import H
from gridcast.functions.time import add_hours, ceil_hour, floor_hour_value, hour_floor, ntz, to_ntz_value
from gridcast.functions.values import nan_to_null
from gridcast.sources.delivery import file_layouts

HOUR_COLUMNS = tuple(f"hour_{i}" for i in range(24))


@dataclass(frozen=True)
class FeedSpec:
    """Layout of one feed: required and optional columns and their types."""

    name: str
    types: dict[str, str]
    required: tuple[str, ...]
    output: tuple[str, ...]
    measures: tuple[str, ...] = ()
    time_column: str | None = "ts"
    renames: dict[str, str] = field(default_factory=dict)

    @property
    def optional(self) -> tuple[str, ...]:
        return tuple(c for c in self.types if c not in self.required)


FEEDS: dict[str, FeedSpec] = {
    "meter_readings": FeedSpec(
        name="meter_readings",
        types={"meter_id": "bigint", "BidMapping": "string", "ts": "timestamp_ntz",
               "actual": "double", "received_at": "timestamp_ntz"},
        required=("ts", "BidMapping", "actual"),
        output=("meter_id", H, "BidMapping", "actual", "received_at"),
        measures=("actual",),
    ),
    "unit_metadata": FeedSpec(
        name="unit_metadata",
        types={"unit_id": "bigint", "BidMapping": "string", "ResourceNode": "string",
               "Substation": "string", "capacity": "double", "fuel_type": "string",
               "zone": "string"},
        required=("unit_id", "BidMapping", "ResourceNode", "Substation"),
        output=("unit_id", "BidMapping", "ResourceNode", "Substation", "capacity",
                "fuel_type", "zone"),
        measures=("capacity",),
        time_column=None,
    ),
    "renew_forecasts": FeedSpec(
        name="renew_forecasts",
        types={"ts": "timestamp_ntz", "unit_id": "bigint", "renew_forecast": "double"},
        required=("ts", "unit_id", "renew_forecast"),
        output=(H, "unit_id", "renew_forecast"),
        measures=("renew_forecast",),
    ),
    "voltage_readings": FeedSpec(
        name="voltage_readings",
        types={"ts": "timestamp_ntz", "Substation": "string", "voltage": "double"},
        required=("ts", "Substation", "voltage"),
        output=(H, "Substation", "voltage"),
        measures=("voltage",),
    ),
    "nodal_prices": FeedSpec(
        name="nodal_prices",
        types={"ts": "timestamp_ntz", "ResourceNode": "string", "lmp": "double"},
        required=("ts", "ResourceNode", "lmp"),
        output=(H, "ResourceNode", "lmp"),
        measures=("lmp",),
    ),
    "zonal_demand": FeedSpec(
        name="zonal_demand",
        types={"ts": "timestamp_ntz", "zone": "string", "zonal_demand": "double"},
        required=("ts", "zone", "zonal_demand"),
        output=(H, "zone", "zonal_demand"),
        measures=("zonal_demand",),
    ),
    "zonal_prices": FeedSpec(
        name="zonal_prices",
        types={"ts": "timestamp_ntz", "zone": "string", "zonal_lmp": "double"},
        required=("ts", "zone", "zonal_lmp"),
        output=(H, "zone", "zonal_lmp"),
        measures=("zonal_lmp",),
    ),
    "exclusion_periods": FeedSpec(
        name="exclusion_periods",
        types={"Substation": "string", "period_start": "timestamp_ntz",
               "period_end": "timestamp_ntz", "reason": "string"},
        required=("period_start", "period_end"),
        output=("Substation", "period_start", "period_end", "reason"),
        time_column=None,
    ),
    "daily_reports": FeedSpec(
        name="daily_reports",
        types={"dispatch_date": "string", "settlement_point": "string",
               **{c: "double" for c in HOUR_COLUMNS}},
        required=("dispatch_date", "settlement_point", *HOUR_COLUMNS),
        output=("dispatch_date", "settlement_point", *HOUR_COLUMNS),
        measures=HOUR_COLUMNS,
        time_column=None,
    ),
}


def _as_list(paths: str | Iterable[str]) -> list[str]:
    out = [paths] if isinstance(paths, str) else list(paths)
    if not out:
        raise ValueError("a feed needs at least one input file")
    return out


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        return "csv"
    if lowered.endswith(".orc"):
        return "orc"
    if lowered.endswith(".json"):
        return "json"
    return "parquet"


def _reader(spark: SparkSession, fmt: str, multiline: bool = False):
    r = spark.read.format(fmt)
    if fmt == "csv":
        # All fields as text; types are applied by name afterwards.
        r = r.option("header", "true").option("inferSchema", "false").option("enforceSchema", "false")
        r = r.option("escape", '"')  # quotes inside a field are doubled
        r = r.option("multiLine", str(multiline).lower())
    return r


def _layouts_in(spark: SparkSession, path: str, fmt: str, folder: DataFrame) -> list[tuple[list[str], list[str]]]:
    """Columns and files of each layout in a folder; a single layout needs no files."""
    uris = folder.inputFiles() if fmt in ("csv", "parquet") else []
    if len(uris) < 2:
        return []
    groups: dict[tuple, list[str]] = {}
    for r in file_layouts(spark, uris, fmt).collect():
        groups.setdefault((tuple(r.columns), tuple(r.types)), []).append(unquote(r.uri))
    return [(list(columns), files) for (columns, _), files in groups.items()] if len(groups) > 1 else []


def _read_groups(spark: SparkSession, paths: Sequence[str], fmt: str | None, multiline: bool = False) -> list[tuple[list[str], DataFrame, list[str]]]:
    """Columns, rows and paths of each layout.

    Paths of one layout are read together. A folder whose files differ is read file by file
    of each layout, so that no column is taken for another or for empty.
    """
    groups: dict[tuple, tuple] = {}
    apart = []
    for p in paths:
        f = _format_of(p, fmt)
        folder = _reader(spark, f, multiline).load(p)
        layouts = _layouts_in(spark, p, f, folder)
        for columns, files in layouts:
            rows = _reader(spark, f, multiline).option("basePath", p).load(files)
            parts = [c for c in folder.columns if c in rows.columns and c not in columns]  # from folder names
            apart.append(([*columns, *parts], rows, files))
        if not layouts:
            groups.setdefault((f, folder.schema.simpleString()), (folder.schema, []))[1].append(p)
    together = [(schema.fieldNames(), _reader(spark, f, multiline).schema(schema).load(ps), ps) for (f, _), (schema, ps) in groups.items()]
    return together + apart


def _typed(c: Column, kind: str, name: str, text: bool) -> Column:
    """``c`` as its column's type; text that does not parse fails the job, whatever the session's settings."""
    if not text or kind == "string":
        return c.cast(kind)
    value = c.try_cast(kind)
    bad = F.concat(F.lit(f"{name} holds text that is no {kind}: "), c)
    return F.when(value.isNull() & c.isNotNull(), F.raise_error(bad).cast(kind)).otherwise(value)


def _hour_window(ts: Column, hours: tuple | None) -> Column | None:
    """Predicate on raw ``ts`` equivalent to ``lo <= hour_floor(ts) <= hi``."""
    if hours is None:
        return None
    lo, hi = (to_ntz_value(v) if v is not None else None for v in hours)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (ts >= ntz(ceil_hour(lo)))
    if hi is not None:
        cond = cond & (ts < ntz(floor_hour_value(hi) + dt.timedelta(hours=1)))
    return cond


def load_feed(
    spark: SparkSession,
    paths: str | Iterable[str],
    feed: str | FeedSpec,
    *,
    fmt: str | None = None,
    renames: dict[str, str] | None = None,
    hours: tuple | None = None,
    keep_ts: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read a list of files as one feed with typed, named columns.

    ``renames`` maps source column names to the feed's names before the
    required columns are checked, in every file of a folder. ``keep_ts`` keeps the
    raw time column next to the hour key. With ``multiline`` CSV fields may hold line
    breaks; a file is then read by one task.
    """
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    paths = _as_list(paths)
    renames = {**spec.renames, **(renames or {})}
    parts = []
    for cols, df, files in _read_groups(spark, paths, fmt, multiline):
        present = {renames.get(c, c): c for c in cols}
        missing = [c for c in spec.required if c not in present]
        if missing:
            raise ValueError(f"{spec.name}: input lacks required columns {missing}: {', '.join(files[:10])}{' ...' * (len(files) > 10)}")
        text = _format_of(files[0], fmt) == "csv"
        typed = []
        for name, typ in spec.types.items():
            if name in present:
                c = _typed(F.col(f"`{present[name]}`"), typ, name, text)
                if name in spec.measures:
                    c = nan_to_null(c)
            else:
                c = F.lit(None).cast(typ)
            typed.append(c.alias(name))
        part = df.select(*typed)
        if spec.time_column:
            window = _hour_window(F.col(spec.time_column), hours)
            if window is not None:
                part = part.where(window)
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if spec.time_column:
        out = out.withColumn(H, hour_floor(spec.time_column))
    cols = list(spec.output)
    if keep_ts and spec.time_column:
        cols.insert(cols.index(H) + 1, spec.time_column)
    return out.select(*cols)


def load_meter_feed(spark, paths, **kw) -> DataFrame:
    """Meter readings: ``meter_id, ts_hour_floor, BidMapping, actual, received_at``."""
    return load_feed(spark, paths, "meter_readings", **kw)


def load_unit_metadata(spark, paths, **kw) -> DataFrame:
    """Asset dimension: one row per unit listing, copied exactly."""
    return load_feed(spark, paths, "unit_metadata", **kw)


def load_renew_feed(spark, paths, **kw) -> DataFrame:
    """Renewable forecasts: ``ts_hour_floor, unit_id, renew_forecast``."""
    return load_feed(spark, paths, "renew_forecasts", **kw)


def load_voltage_feed(spark, paths, **kw) -> DataFrame:
    """Voltage snapshots: ``ts_hour_floor, Substation, voltage``."""
    return load_feed(spark, paths, "voltage_readings", **kw)


def load_station_feed(spark, paths, *, hours: tuple | None = None) -> DataFrame:
    """Station snapshots: ``ts_hour_floor, Substation`` and every other column as a measure of its own type."""
    paths = _as_list(paths)
    kinds = {f.name: f.dataType.simpleString() for f in _reader(spark, _format_of(paths[0], None)).load(paths[0]).schema}
    measures = [c for c in kinds if c not in ("ts", "Substation")]
    spec = FeedSpec(
        name="station_snapshots",
        types={**kinds, "ts": "timestamp_ntz", "Substation": "string"},
        required=("ts", "Substation", *measures),
        output=(H, "Substation", *measures),
        measures=tuple(c for c in measures if kinds[c] in ("float", "double")),
    )
    return load_feed(spark, paths, spec, hours=hours)


def load_nodal_price_feed(spark, paths, **kw) -> DataFrame:
    """Nodal prices: ``ts_hour_floor, ResourceNode, lmp``."""
    return load_feed(spark, paths, "nodal_prices", **kw)


def load_zonal_demand_feed(spark, paths, **kw) -> DataFrame:
    """Zonal demand: ``ts_hour_floor, zone, zonal_demand``."""
    return load_feed(spark, paths, "zonal_demand", **kw)


def load_zonal_price_feed(spark, paths, **kw) -> DataFrame:
    """Zonal prices: ``ts_hour_floor, zone, zonal_lmp``."""
    return load_feed(spark, paths, "zonal_prices", **kw)


def load_exclusion_periods(spark, paths, **kw) -> DataFrame:
    """Exclusion periods: ``Substation, period_start, period_end, reason``."""
    return load_feed(spark, paths, "exclusion_periods", **kw)


def load_daily_reports(spark, paths, *, hour_column: str = "hour_{}", **kw) -> DataFrame:
    """Wide daily reports: ``dispatch_date`` text, ``settlement_point``, 24 hour columns.

    ``hour_column`` is the header pattern of the hour columns, so files whose
    hour headers are plain ``0`` ... ``23`` load with ``hour_column="{}"``.
    """
    renames = {hour_column.format(i): f"hour_{i}" for i in range(24)}
    renames.update(kw.pop("renames", None) or {})
    return load_feed(spark, paths, "daily_reports", renames=renames, multiline=True, **kw)
