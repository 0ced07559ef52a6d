"""Stored tables that grow by appended changes; reading picks what is current.

No update removes or rewrites stored rows, so one that is interrupted loses nothing and can
be run again. Meter readings are appended as they come, and the latest arrival per meter and
interval is picked on reading. The hourly feature table is appended window by window: a
refresh first writes its rows under a name of its own and then publishes them with one small
file that says which hours they replace. Rows of an unpublished refresh are never read. Work
per update grows with the update, not with the table.

To shed superseded rows now and then, store what is current once more: readings with
``upsert_latest_readings`` at a new path, features with ``write_feature_table``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridcast.columns import FEATURE_TABLE_COLUMNS, H, S
from gridcast.functions.time import ceil_hour, floor_hour_value, ntz, to_ntz_value
from gridcast.functions.values import nan_to_null

DAY = "day"
MONTH = "month"
READING_COLUMNS = ("meter_id", "ts", "BidMapping", "actual", "received_at")
#: One row per published refresh: its rows' name, its place in the order and the hours it replaces (null: all).
REFRESHES = "refresh string, number long, first_hour timestamp_ntz, last_hour timestamp_ntz"
#: The feature table as stored: its columns and the two that folders are named for.
STORED_FEATURES = ", ".join(
    f"{c} {({H: 'timestamp_ntz', S: 'string', 'zone': 'string'}).get(c, 'double')}" for c in FEATURE_TABLE_COLUMNS
) + ", refresh string, month date"


def month_of(c) -> F.Column:
    """First day of the calendar month of a date or wall-clock timestamp."""
    return F.trunc(F.to_date(c), "MM")


def by_partition(rows: DataFrame, part: str) -> DataFrame:
    """``rows`` rebalanced for a write partitioned by ``part``.

    Rows are routed by ``part``, so a small partition value is written as one
    file instead of one small file per input task, while adaptive execution
    splits a partition value larger than the advisory partition size over
    several tasks: a heavy day is never written by one task.
    """
    return rows.hint("rebalance", part)


def write_partitioned(rows: DataFrame, path: str, part: str = DAY) -> None:
    """Overwrite the ``part`` partitions of ``path`` that ``rows`` holds; others stay."""
    (
        by_partition(rows, part).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .parquet(path)
    )


def latest_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order``, nulls least (ties are equal rows)."""
    others = [c for c in rows.columns if c not in (*key, order)]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(order))
    # Apart from the other columns, ``order`` is shuffled a second time only if it is read afterwards.
    latest = rows.groupBy(*key).agg(best.alias("_r"), F.max(order).alias(order))
    return latest.select(*[F.col(c) if c in (*key, order) else F.col(f"_r.{c}").alias(c) for c in (*key, *[c for c in rows.columns if c not in key])])


def upsert_latest_readings(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merge a batch of raw meter readings into the current-readings table.

    Key ``(meter_id, ts)``: a stored row gives way only to a row with a later
    ``received_at``, so replaying a batch, whole or after an interruption, or merging batches
    in any order gives the same table. NaN actuals are stored as null.
    """
    rows = batch.select("meter_id", "ts", "BidMapping", nan_to_null("actual").alias("actual"), "received_at", F.to_date("ts").alias(DAY))
    by_partition(rows, DAY).write.mode("append").partitionBy(DAY).parquet(table_path)


def current_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest arrival per meter and interval of all readings merged so far."""
    schema = "meter_id long, ts timestamp_ntz, BidMapping string, actual double, received_at timestamp_ntz, day date"
    rows = spark.read.schema(schema).parquet(table_path).select(*READING_COLUMNS)
    return latest_per_key(rows, ("meter_id", "ts"), "received_at").select(*READING_COLUMNS)


def _refreshes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REFRESHES).parquet(f"{path}/refreshes")


def _next_number(spark: SparkSession, path: str) -> int:
    try:
        last = _refreshes(spark, path).agg(F.max("number")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None  # nothing published yet
    return (last or 0) + 1


def _write_rows(table: DataFrame, path: str) -> str:
    """Write rows that no reader sees yet, partitioned by month; returns the name to publish them by."""
    refresh = uuid.uuid4().hex
    rows = table.select(*FEATURE_TABLE_COLUMNS, month_of(H).alias(MONTH))
    by_partition(rows, MONTH).write.partitionBy(MONTH).parquet(f"{path}/rows/refresh={refresh}")
    return refresh


def _publish(spark: SparkSession, path: str, refresh: str, lo=None, hi=None) -> None:
    """Let a refresh's rows replace all earlier ones from ``lo`` to ``hi``: one row in one new file."""
    hour = lambda x: F.lit(None).cast("timestamp_ntz") if x is None else ntz(x)
    entry = spark.range(0, 1, 1, 1).select(
        F.lit(refresh).alias("refresh"), F.lit(_next_number(spark, path)).cast("long").alias("number"),
        hour(lo).alias("first_hour"), hour(hi).alias("last_hour"),
    )
    entry.write.mode("append").parquet(f"{path}/refreshes")


def write_feature_table(table: DataFrame, path: str) -> None:
    """Store a feature table partitioned by month, in place of all rows published before."""
    _publish(table.sparkSession, path, _write_rows(table, path))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows: of each hour, those of the last published refresh that covers it."""
    published = _refreshes(spark, path)
    whole = published.where(F.col("first_hour").isNull()).orderBy(F.desc("number")).first()
    hours = F.explode(F.sequence("first_hour", "last_hour", F.expr("interval 1 hour")))
    latest = (
        published.where(F.col("number") > whole["number"]).select(hours.alias(H), "refresh", "number")
        .groupBy(H).agg(F.max_by("refresh", "number").alias("_latest"))
    )
    rows = spark.read.schema(STORED_FEATURES).parquet(f"{path}/rows")
    current = F.col("refresh") == F.coalesce("_latest", F.lit(whole["refresh"]))
    return rows.join(latest, H, "left").where(current).select(*FEATURE_TABLE_COLUMNS)


def replace_hours(spark: SparkSession, path: str, fresh: DataFrame, lo, hi) -> None:
    """Replace the stored rows with ``lo <= ts_hour_floor <= hi`` by ``fresh`` rows of that window.

    Other hours stay as they are, hours of the window without fresh rows end up empty, and
    rerunning with the same inputs leaves the same table. One refresh runs at a time.
    """
    lo, hi = ceil_hour(to_ntz_value(lo)), floor_hour_value(to_ntz_value(hi))
    if lo > hi:
        return
    refresh = _write_rows(fresh.where(F.col(H).between(ntz(lo), ntz(hi))), path)
    _publish(spark, path, refresh, lo, hi)
