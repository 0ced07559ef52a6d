"""The substation feature table kept current as the six time-series feeds arrive.

The feeds are read as one stream: each is mapped to a common layout (its key
columns plus one ``value`` measure, tagged with the feed name) and the six
streams are unioned. Every micro-batch is handled in two idempotent steps:

1. land the batch's rows in a landing table partitioned by day and batch id (a
   replayed batch overwrites its own partitions and nothing else);
2. recompute the feature rows of the days the batch touched from everything
   landed for those days, and replace those day partitions of the feature
   table. Only these days' folders are listed and read. If this is interrupted,
   the replayed batch recomputes the same days from the landing table.

Every join of the feature table is on the hour, so a day's rows depend only on
that day's feed rows and recomputing a day is exact; late rows simply touch an
older day again. After all rows are processed the table equals a one-shot
build over the same inputs, whatever the number of restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.columns import FEATURE_TABLE_COLUMNS, H
from gridcast.functions.time import hour_floor
from gridcast.functions.values import nan_to_null
from gridcast.operators.align import substation_feature_table
from gridcast.operators.merge import DAY, by_partition, write_partitioned
from gridcast.sources.feeds import FEEDS
from gridcast.sources.tables import GridFeeds
from gridcast.streaming.common import read_feed_stream

TIME_SERIES_FEEDS = ("meter_readings", "renew_forecasts", "voltage_readings", "nodal_prices", "zonal_demand", "zonal_prices")
KEY_COLUMNS = {
    "meter_id": "bigint", "BidMapping": "string", "received_at": "timestamp_ntz", "unit_id": "bigint",
    "Substation": "string", "ResourceNode": "string", "zone": "string",
}


def _common(df: DataFrame, feed: str) -> DataFrame:
    spec = FEEDS[feed]
    keys = [F.col(c).cast(t).alias(c) if c in spec.types else F.lit(None).cast(t).alias(c) for c, t in KEY_COLUMNS.items()]
    return df.select(F.lit(feed).alias("feed"), "ts", *keys, nan_to_null(spec.measures[0]).alias("value"))


def _feed(landed: DataFrame, feed: str, *cols: str) -> DataFrame:
    rows = landed.where(F.col("feed") == feed).withColumn(H, hour_floor("ts"))
    measure = FEEDS[feed].measures[0]
    return rows.select(*[F.col("value").alias(measure) if c == measure else F.col(c) for c in cols])


def feeds_from_landing(landed: DataFrame, metadata: DataFrame) -> GridFeeds:
    return GridFeeds(
        readings=_feed(landed, "meter_readings", "meter_id", H, "BidMapping", "actual", "received_at"),
        metadata=metadata,
        renew=_feed(landed, "renew_forecasts", H, "unit_id", "renew_forecast"),
        voltages=_feed(landed, "voltage_readings", H, "Substation", "voltage"),
        nodal_prices=_feed(landed, "nodal_prices", H, "ResourceNode", "lmp"),
        zonal_demand=_feed(landed, "zonal_demand", H, "zone", "zonal_demand"),
        zonal_prices=_feed(landed, "zonal_prices", H, "zone", "zonal_lmp"),
    )


def refresh_days(spark: SparkSession, landing: str, table_path: str, metadata: DataFrame, days, start, end) -> None:
    """Rebuild the feature rows of ``days`` from the landing table and replace those partitions."""
    if not days:
        return
    landed = spark.read.option("basePath", landing).parquet(*(f"{landing}/{DAY}={d}" for d in days))
    rows = substation_feature_table(feeds_from_landing(landed, metadata), start, end)
    write_partitioned(rows.select(*FEATURE_TABLE_COLUMNS, F.to_date(H).alias(DAY)), table_path, DAY)


def read_features(spark: SparkSession, table_path: str) -> DataFrame:
    """The feature table that the stream keeps current."""
    return spark.read.parquet(table_path).select(*FEATURE_TABLE_COLUMNS)


def start_feature_stream(
    spark: SparkSession,
    inboxes: dict[str, str],
    metadata: DataFrame,
    landing: str,
    table_path: str,
    checkpoint: str,
    start,
    end,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table_path`` equal to the feature table over every feed row that has arrived.

    ``inboxes`` maps each of the six time-series feed names to the folder its
    files arrive in; ``metadata`` is the fixed asset dimension.
    """
    streams = [_common(read_feed_stream(spark, inboxes[f], f, max_files_per_trigger=max_files_per_trigger), f)
               for f in TIME_SERIES_FEEDS]
    arrivals = streams[0]
    for s in streams[1:]:
        arrivals = arrivals.unionByName(s)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumn(DAY, F.to_date("ts")).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            (
                by_partition(landed, DAY).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(DAY, "batch_id")
                .parquet(landing)
            )
            days = [r[DAY] for r in landed.select(DAY).where(F.col(DAY).isNotNull()).distinct().collect()]
        finally:
            landed.unpersist()
        refresh_days(spark, landing, table_path, metadata, days, start, end)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
