"""The latest usable reading before the end of each hour.

Readings are cut down to one per substation and hour before they are shuffled. Time is cut
into buckets at least as long as a reading may be old, and a reading that may serve hours of the
next bucket is sent there too. So each bucket is carried forward by itself: no task needs a
substation's whole history, and no total is paired with every reading of its last hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.columns import H, S, TARGET
from gridcast.functions.time import add_hours, hour_floor
from gridcast.functions.values import nan_to_null

#: Hours of a bucket, unless readings may be older.
BUCKET_HOURS = 24 * 7


def _hour_number(ts: str) -> Column:
    """Whole wall-clock hours since 1970."""
    return (F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)).cast("long")


def with_latest_voltage(totals: DataFrame, voltages: DataFrame, max_age: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Each total with the time and value of the last voltage read in the ``max_age`` before its hour's end.

    ``voltages`` has ``ts``, ``Substation`` and ``voltage``; missing values and 0, which a failed
    sensor sends, are passed over. Of several readings at one time the greatest counts. Both
    columns are null where there is none.
    """
    if max_age <= dt.timedelta(0):
        none = F.lit(None)
        return totals.select(H, S, TARGET, none.cast("timestamp_ntz").alias("voltage_ts"), none.cast("double").alias("voltage"))
    hours = -(-max_age // dt.timedelta(hours=1))
    length = max(BUCKET_HOURS, hours)
    usable = voltages.select("ts", S, nan_to_null("voltage").alias("voltage")).where("voltage <> 0")
    latest = usable.groupBy(S, hour_floor("ts").alias(H)).agg(F.max(F.struct("ts", "voltage")).alias("reading"))
    number = _hour_number(H)
    bucket = F.floor(number / length)
    also_next = F.floor((number + hours) / length)
    sent = latest.select(S, H, F.explode(F.array_distinct(F.array(bucket, also_next))).alias("bucket"), F.lit(None).cast("double").alias(TARGET), F.lit(False).alias("asked"), "reading")
    asked = totals.select(S, H, bucket.alias("bucket"), TARGET, F.lit(True).alias("asked"), F.lit(None).cast(latest.schema["reading"].dataType).alias("reading"))
    before = Window.partitionBy(S, "bucket").orderBy(H).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = sent.unionByName(asked).withColumn("reading", F.last("reading", ignorenulls=True).over(before)).where("asked")
    seconds = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(max_age.total_seconds()))
    fresh = F.col("reading.ts") >= add_hours(H, 1) - seconds
    return carried.select(
        H, S, TARGET, F.when(fresh, F.col("reading.ts")).alias("voltage_ts"), F.when(fresh, F.col("reading.voltage")).alias("voltage"),
    )
