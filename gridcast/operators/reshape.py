"""Daily report reshaping: 24 hour columns into hourly rows.

The unpivot is one ``Expand`` over the scan: every report row becomes 24 rows
in the same task, with no union of 24 copies and no shuffle. Empty hour cells
stay as rows with a null ``actual``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.time import add_hours
from gridcast.functions.values import nan_to_null
from gridcast.sources.feeds import HOUR_COLUMNS

REPORT_DATE_FORMAT = "yyyy-MM-dd"


def parse_dispatch_date(c: F.Column, fmt: str = REPORT_DATE_FORMAT) -> F.Column:
    """Parse report dates; missing stays missing and unparseable text fails the job."""
    d = F.to_date(c, fmt)
    return F.when(c.isNotNull() & d.isNull(), F.raise_error(F.concat(F.lit("unparseable dispatch_date: "), c))).otherwise(d)


def unpivot_hourly(reports: DataFrame, fmt: str = REPORT_DATE_FORMAT) -> DataFrame:
    """``dispatch_date, settlement_point, actual``: 24 rows per report row.

    ``dispatch_date`` becomes the report's date at 00:00 plus ``i`` hours for
    column ``hour_i``, as a zone-free timestamp. Other columns are dropped.
    """
    day = parse_dispatch_date(F.col("dispatch_date"), fmt).cast("timestamp_ntz").alias("_day")
    hours = [F.struct(F.lit(i).alias("h"), F.col(c).cast("double").alias("a")).alias(c) for i, c in enumerate(HOUR_COLUMNS)]
    wide = reports.select(day, "settlement_point", *[F.col(c) for c in HOUR_COLUMNS])
    long = wide.unpivot(["_day", "settlement_point"], hours, "_col", "_v")
    return long.select(
        add_hours(F.col("_day"), F.col("_v.h")).alias("dispatch_date"),
        "settlement_point",
        F.col("_v.a").alias("actual"),
    )


def latest_reports(publications: DataFrame) -> DataFrame:
    """Of each report, one settlement point and day, the publication with the greatest ``published_at``.

    It replaces earlier ones as a whole: an hour it leaves empty stays empty.
    """
    hours = F.struct(*[nan_to_null(c).alias(c) for c in HOUR_COLUMNS])
    latest = publications.groupBy("settlement_point", "dispatch_date").agg(F.max_by(hours, F.col("published_at")).alias("_r"))
    return latest.select("dispatch_date", "settlement_point", "_r.*")


def sort_by_time(hourly: DataFrame) -> DataFrame:
    """Ascending by ``dispatch_date``, missing last (ties broken by settlement point)."""
    return hourly.orderBy(F.asc_nulls_last("dispatch_date"), F.asc_nulls_last("settlement_point"))


def write_actuals_csv(hourly: DataFrame, path: str) -> None:
    """Write ``dispatch_date,settlement_point,actual`` as CSV with a header, replacing ``path``."""
    (
        hourly.select("dispatch_date", "settlement_point", "actual")
        .write.mode("overwrite")
        .option("header", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        # Settlement points are copied exactly; the CSV writer trims by default.
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(path)
    )
