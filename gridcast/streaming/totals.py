"""Hourly substation totals kept current while meter readings stream in.

Readings are mapped to substations with a stream-static join against the
(broadcast) mapping table, then summed per substation-hour by Spark's stateful
aggregation, whose state store is part of the checkpoint. In update mode each
micro-batch emits the full new total of every substation-hour it touched;
``foreachBatch`` appends those rows to the totals table under the batch's number,
and reading takes each substation-hour's total from the last batch that has it.
Nothing stored is removed, so an interrupted batch loses nothing, and its replay
brings the same totals again. No watermark: a reading however late still updates
its hour, and state holds one row per substation-hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.columns import H, S, TARGET
from gridcast.functions.time import hour_floor
from gridcast.functions.values import nan_to_null
from gridcast.operators.joins import broadcast_if_bounded, join_on
from gridcast.operators.rollup import distinct_bid_mappings
from gridcast.streaming.common import read_feed_stream

TOTAL_COLUMNS = (H, S, TARGET)


def append_totals(table_path: str, updates: DataFrame, batch_id: int) -> None:
    """Add a batch's totals (full values per key); they take the place of earlier batches' ones."""
    rows = updates.select(*TOTAL_COLUMNS, F.lit(batch_id).cast("long").alias("batch"))
    rows.hint("rebalance").write.mode("append").partitionBy("batch").parquet(table_path)


def start_totals_stream(
    spark: SparkSession,
    readings_folder: str,
    metadata: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table_path`` equal to the substation-hour totals of every reading seen so far."""
    readings = read_feed_stream(spark, readings_folder, "meter_readings", max_files_per_trigger=max_files_per_trigger)
    maps = broadcast_if_bounded(
        distinct_bid_mappings(metadata).where(F.col(S).isNotNull()).select("BidMapping", S), source=metadata
    )
    rows = readings.select(hour_floor("ts").alias(H), "BidMapping", nan_to_null("actual").alias("actual"))
    pairs = join_on(rows.where(F.col(H).isNotNull()), maps, ["BidMapping"], "inner")
    totals = pairs.groupBy(H, S).agg(F.sum("actual").alias("_sum"))
    out = totals.select(H, S, F.coalesce(F.col("_sum"), F.lit(0.0)).alias(TARGET))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_totals(table_path, batch, batch_id)

    writer = (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The current total of every substation-hour."""
    schema = f"{H} timestamp_ntz, {S} string, {TARGET} double, batch long"
    stored = spark.read.schema(schema).parquet(table_path)
    return stored.groupBy(H, S).agg(F.max_by(TARGET, "batch").alias(TARGET))
