"""Feed loading: columns by name, required columns, NaN, file round trips."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridcast.operators import reshape
from gridcast.sources import feeds
from tests.support import data_dir


def _tmp():
    return tempfile.mkdtemp(prefix="gridcast-src-")


def test_empty_file_list_is_an_error(spark):
    with pytest.raises(ValueError):
        feeds.load_meter_feed(spark, [])


def test_missing_required_column_fails(spark):
    path = os.path.join(_tmp(), "readings")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "meter_readings.parquet")).drop("actual").write.parquet(path)
    with pytest.raises(ValueError, match="actual"):
        feeds.load_meter_feed(spark, [path])


def test_csv_and_parquet_with_other_column_orders_load_by_name(spark):
    src = os.path.join(data_dir("sf0.001"), "meter_readings.parquet")
    raw = spark.read.parquet(src)
    d = _tmp()
    raw.select("received_at", "actual", "ts", "BidMapping", "meter_id").write.option("header", "true").option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("ignoreTrailingWhiteSpace", "false").csv(f"{d}/a.csv")
    raw.select("BidMapping", "ts", "meter_id", "actual", "received_at").write.parquet(f"{d}/b.parquet")
    both = feeds.load_meter_feed(spark, [f"{d}/a.csv", f"{d}/b.parquet"])
    once = feeds.load_meter_feed(spark, [src])
    assert both.count() == 2 * once.count()
    assert both.exceptAll(once.unionByName(once)).count() == 0


def test_nan_becomes_null_and_hours_are_floored(spark):
    df = spark.sql(
        "SELECT 1L AS meter_id, 'B' AS BidMapping, TIMESTAMP_NTZ'2023-03-12 02:45:10.5' AS ts,"
        " CAST('NaN' AS DOUBLE) AS actual, TIMESTAMP_NTZ'2023-03-12 03:00:00' AS received_at"
    )
    path = os.path.join(_tmp(), "r")
    df.write.parquet(path)
    row = feeds.load_meter_feed(spark, [path]).first()
    assert row["actual"] is None
    assert str(row["ts_hour_floor"]) == "2023-03-12 02:00:00"


def test_hour_window_reaches_the_parquet_scan(spark):
    src = os.path.join(data_dir("sf0.001"), "meter_readings.parquet")
    df = feeds.load_meter_feed(spark, [src], hours=("2023-01-02 00:00", "2023-01-02 05:00"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan
    assert df.agg(F.min("ts_hour_floor"), F.max("ts_hour_floor")).first()[1].hour == 5


def test_daily_report_csv_round_trip(spark):
    reports = feeds.load_daily_reports(spark, [os.path.join(data_dir("sf0.001"), "daily_reports.parquet")])
    hourly = reshape.sort_by_time(reshape.unpivot_hourly(reports))
    out = os.path.join(_tmp(), "actuals")
    reshape.write_actuals_csv(hourly, out)
    header = None
    for name in sorted(os.listdir(out)):
        if name.endswith(".csv"):
            with open(os.path.join(out, name)) as fh:
                header = fh.readline().strip()
            break
    assert header == "dispatch_date,settlement_point,actual"
    back = (
        spark.read.schema("dispatch_date timestamp_ntz, settlement_point string, actual double")
        .option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(out)
    )
    assert back.exceptAll(hourly).count() == 0 and hourly.exceptAll(back).count() == 0


def test_plain_hour_headers_load_with_a_pattern(spark):
    reports = spark.read.parquet(os.path.join(data_dir("sf0.001"), "daily_reports.parquet"))
    renamed = reports.select("dispatch_date", "settlement_point", *[F.col(f"hour_{i}").alias(str(i)) for i in range(24)])
    path = os.path.join(_tmp(), "plain.csv")
    renamed.write.option("header", "true").csv(path)
    loaded = feeds.load_daily_reports(spark, [path], hour_column="{}")
    assert loaded.count() == reports.count()
    assert loaded.columns[2:] == [f"hour_{i}" for i in range(24)]


def test_files_with_int_and_bigint_keys_load_as_one_feed(spark, tmp_path):
    paths = [str(tmp_path / t) for t in ("int", "bigint")]
    for i, p in enumerate(paths):
        spark.sql(f"SELECT timestamp_ntz'2024-01-01 00:30:00' AS ts, {os.path.basename(p)}({i}) AS unit_id, 1.5D AS renew_forecast").write.parquet(p)
    rows = feeds.load_renew_feed(spark, paths)
    assert dict(rows.dtypes)["unit_id"] == "bigint"
    assert sorted(r["unit_id"] for r in rows.collect()) == [0, 1]


def test_a_folder_with_an_incomplete_file_fails_and_names_it(spark, tmp_path):
    folder = str(tmp_path / "forecasts")
    row = "SELECT timestamp_ntz'2024-01-01 00:30:00' AS ts, 1L AS unit_id, 1.5D AS renew_forecast"
    for _ in range(2):
        spark.sql(row).write.mode("append").parquet(folder)
    assert feeds.load_renew_feed(spark, folder).count() == 2
    before = set(os.listdir(folder))
    spark.sql(row).drop("renew_forecast").write.mode("append").parquet(folder)
    bad = next(f for f in set(os.listdir(folder)) - before if f.endswith(".parquet") and not f.startswith("."))
    with pytest.raises(ValueError, match=f"renew_forecast.*{bad}"):
        feeds.load_renew_feed(spark, folder)


def test_a_folder_may_hold_files_of_several_layouts_and_partitions(spark, tmp_path):
    folder = str(tmp_path / "forecasts")
    for i, kind in enumerate(("int", "bigint")):
        row = spark.sql(f"SELECT {kind}({i}) AS unit_id, timestamp_ntz'2024-01-01 00:30:00' AS ts, 1.5D AS renew_forecast, 'x y' AS part")
        row.select(*(row.columns if i else reversed(row.columns))).write.mode("append").partitionBy("part").parquet(folder)
    rows = feeds.load_renew_feed(spark, folder)
    assert sorted(r["unit_id"] for r in rows.collect()) == [0, 1]
    prices = str(tmp_path / "prices")
    for i, kind in enumerate(("int", "bigint")):
        spark.sql(f"SELECT timestamp_ntz'2024-01-01 00:30:00' AS ts, {i}D AS lmp, {kind}(1) AS other, 'N {i}' AS ResourceNode").write.mode("append").partitionBy("ResourceNode").parquet(prices)
    assert sorted((r["ResourceNode"], r["lmp"]) for r in feeds.load_nodal_price_feed(spark, prices).collect()) == [("N 0", 0.0), ("N 1", 1.0)]
