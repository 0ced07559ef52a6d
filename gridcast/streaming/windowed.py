"""Hourly reading counts and sums per bid mapping over a stream, with a watermark.

Event time is the reading's ``ts`` (wall clock, read as UTC for the watermark). Rows older than the watermark (the latest
event time seen minus ``delay``) are dropped, which bounds the state: a window
is emitted once, in append mode, when the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.functions.time import instant_to_ntz, ntz_to_instant
from gridcast.functions.values import nan_to_null
from gridcast.streaming.common import read_feed_stream


def start_windowed_readings_stream(
    spark: SparkSession,
    readings_folder: str,
    output_folder: str,
    checkpoint: str,
    *,
    delay: str = "2 hours",
    window: str = "1 hour",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append ``window_start, window_end, BidMapping, readings, actual_sum`` rows to ``output_folder``."""
    readings = read_feed_stream(spark, readings_folder, "meter_readings", max_files_per_trigger=max_files_per_trigger)
    counts = (
        readings.withColumn("_event", ntz_to_instant("ts"))
        .withWatermark("_event", delay)
        .groupBy(F.window("_event", window).alias("w"), "BidMapping")
        .agg(F.count(F.lit(1)).alias("readings"), F.sum(nan_to_null("actual")).alias("actual_sum"))
        .select(
            instant_to_ntz(F.col("w.start")).alias("window_start"),
            instant_to_ntz(F.col("w.end")).alias("window_end"),
            "BidMapping",
            "readings",
            F.coalesce(F.col("actual_sum"), F.lit(0.0)).alias("actual_sum"),
        )
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", output_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
