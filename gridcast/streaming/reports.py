"""Daily report files unpivoted into an appended hourly actuals table as they arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridcast.operators.reshape import unpivot_hourly
from gridcast.streaming.common import read_feed_stream


def start_daily_report_stream(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append 24 hourly rows per report row to ``output_folder`` (Parquet, exactly once).

    The file sink commits each micro-batch atomically in its own log, so rows
    appear whole per batch and a restart with the same ``checkpoint`` neither
    loses nor repeats a report row.
    """
    reports = read_feed_stream(spark, input_folder, "daily_reports", fmt, max_files_per_trigger)
    writer = (
        unpivot_hourly(reports)
        .writeStream.format("parquet")
        .option("path", output_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
