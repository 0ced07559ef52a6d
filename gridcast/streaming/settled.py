"""Settled hourly generation kept current while readings and report publications arrive.

Both feeds are read as one stream. A micro-batch first lands its rows under the day they are
about and its own number, so a replay lands them again in the same place. Then the days that it
touched are settled anew from all that has landed for them, with the rules of
``rollup.settled_generation``, and appended as those days' newest version. Reading takes each
day's newest version: nothing stored is changed, and an interrupted batch leaves no half day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.columns import H, S
from gridcast.operators.merge import DAY, by_partition, latest_per_key
from gridcast.operators.reshape import latest_reports, parse_dispatch_date, unpivot_hourly
from gridcast.operators.rollup import settled_generation
from gridcast.sources.feeds import HOUR_COLUMNS
from gridcast.streaming.common import read_feed_stream

PUBLICATION = "published_at timestamp_ntz, dispatch_date string, settlement_point string, " + ", ".join(f"{c} double" for c in HOUR_COLUMNS)
READING = "meter_id long, ts timestamp_ntz, BidMapping string, actual double, received_at timestamp_ntz"
LANDED = f"reading struct<{READING.replace(' ', ': ').replace(',: ', ', ')}>, publication struct<{PUBLICATION.replace(' ', ': ').replace(',: ', ', ')}>, {DAY} date, batch_id long"
SETTLED = f"{H} timestamp_ntz, {S} string, generation double, from_reports long, from_meters long, {DAY} date, version long"


def _arrivals(spark: SparkSession, readings: str, publications: str, max_files: int | None) -> DataFrame:
    """Rows of both feeds with the day that they are about."""
    row = lambda schema: F.struct(*[c.split()[0] for c in schema.split(", ")])
    none = lambda schema: F.lit(None).cast(f"struct<{schema.replace(' ', ': ').replace(',: ', ', ')}>")
    metered = read_feed_stream(spark, readings, "meter_readings", max_files_per_trigger=max_files)
    reader = spark.readStream.schema(PUBLICATION)
    reports = (reader.option("maxFilesPerTrigger", str(max_files)) if max_files else reader).parquet(publications)
    return metered.select(row(READING).alias("reading"), none(PUBLICATION).alias("publication"), F.to_date("ts").alias(DAY)).unionByName(
        reports.select(none(READING).alias("reading"), row(PUBLICATION).alias("publication"), parse_dispatch_date(F.col("dispatch_date")).alias(DAY)),
    )


def _settle_days(spark: SparkSession, landing: str, table_path: str, metadata: DataFrame, days: list, version: int) -> None:
    """Append a new version of ``days``; a row without a station marks each, so one left without values is known as such."""
    landed = spark.read.schema(LANDED).option("basePath", landing).parquet(*(f"{landing}/{DAY}={d}" for d in days))
    readings = latest_per_key(landed.where("reading is not null").select("reading.*"), ("meter_id", "ts"), "received_at")
    reports = unpivot_hourly(latest_reports(landed.where("publication is not null").select("publication.*")))
    settled = settled_generation(reports, readings, metadata).withColumn(DAY, F.to_date(H))
    marks = spark.createDataFrame([(d,) for d in days], f"{DAY} date")
    rows = settled.unionByName(marks, allowMissingColumns=True).withColumn("version", F.lit(version).cast("long"))
    by_partition(rows, DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, "version").parquet(table_path)


def start_settled_stream(
    spark: SparkSession, readings_folder: str, publications_folder: str, metadata: DataFrame, landing: str, table_path: str, checkpoint: str,
    *, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table_path`` equal to the settled generation of all readings and publications that have arrived.

    They may come in any order, late, repeated or restated. ``read_settled`` reads the table.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch.where(F.col(DAY).isNotNull()).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            (
                by_partition(landed, DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(DAY, "batch_id").parquet(landing)
            )
            days = [r[DAY] for r in landed.select(DAY).distinct().collect()]
        finally:
            landed.unpersist()
        if days:
            _settle_days(spark, landing, table_path, metadata, days, batch_id)

    arrivals = _arrivals(spark, readings_folder, publications_folder, max_files_per_trigger)
    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_settled(spark: SparkSession, table_path: str) -> DataFrame:
    """The settled generation as of the last batch: ``ts_hour_floor, Substation, generation, from_reports, from_meters``."""
    stored = spark.read.schema(SETTLED).parquet(table_path)
    newest = stored.where(F.col(S).isNull()).groupBy(DAY).agg(F.max("version").alias("version"))
    return stored.where(F.col(S).isNotNull()).join(newest, [DAY, "version"]).select(H, S, "generation", "from_reports", "from_meters")
