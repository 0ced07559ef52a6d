"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridcast.sources.feeds import FEEDS


def feed_schema(feed: str) -> StructType:
    """The stored layout of a raw feed, for reading its files as a stream."""
    spec = FEEDS[feed]
    return StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in spec.types.items()))


def read_feed_stream(spark: SparkSession, folder: str, feed: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``feed`` under ``folder`` as a stream, in arrival order."""
    r = spark.readStream.format(fmt).schema(feed_schema(feed)).option("latestFirst", "false")
    if fmt == "csv":
        r = r.option("header", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
