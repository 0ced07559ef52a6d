"""Laws the operators obey whatever the data: row counts, conservation, invariance."""

import datetime as dt

from pyspark.sql import functions as F

from gridcast.columns import H, S, TARGET
from gridcast.functions.time import hour_floor
from gridcast.operators import analytics, cleaning, reshape, rollup
from gridcast.plans import jobs
from gridcast.sources import feeds
from gridcast.sources.tables import table_path
from tests.support import assert_same_rows, data_dir, duck, spark_rows


def test_unpivot_gives_24_rows_per_report_and_conserves_sums(spark):
    d = data_dir("odd")
    reports = feeds.load_daily_reports(spark, [table_path(d, "daily_reports")])
    long = reshape.unpivot_hourly(reports)
    assert long.count() == 24 * reports.count()
    wide_sum = reports.select(sum(F.coalesce(F.col(f"hour_{i}"), F.lit(0.0)) for i in range(24)).alias("t")).agg(F.sum("t")).first()[0]
    long_sum = long.agg(F.sum("actual")).first()[0]
    assert abs(wide_sum - long_sum) < 1e-6 * max(1.0, abs(wide_sum))


def test_totals_conserve_readings_under_a_one_to_one_mapping(spark):
    d = data_dir("sf0.001")
    readings = feeds.load_meter_feed(spark, [table_path(d, "meter_readings")])
    meta = feeds.load_unit_metadata(spark, [table_path(d, "unit_metadata")])
    one = meta.where(F.col("BidMapping").isNotNull() & F.col(S).isNotNull()).groupBy("BidMapping").agg(
        F.min("ResourceNode").alias("ResourceNode"), F.min(S).alias(S))
    totals = rollup.substation_actual_totals(readings, one).agg(F.sum(TARGET)).first()[0]
    mapped = readings.join(one.select("BidMapping"), "BidMapping").agg(F.sum("actual")).first()[0]
    assert abs(totals - mapped) < 1e-6 * abs(mapped)


def test_split_is_disjoint_and_chronological(spark):
    df = jobs.train_test_split(spark, data_dir("sf0.001"))
    b = df.groupBy("split").agg(F.min(H).alias("lo"), F.max(H).alias("hi")).collect()
    r = {x["split"]: x for x in b}
    assert r["train"]["hi"] < r["test"]["lo"]


def test_results_do_not_depend_on_partitions_or_session_zone(spark):
    d = data_dir("odd")
    base = jobs.substation_feature_table(spark, d)
    cols = base.columns
    want = spark_rows(base, cols)
    old = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = spark_rows(jobs.substation_feature_table(spark, d), cols)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])
    assert_same_rows(got, want, "feature table")


def test_approximate_counts_and_quantiles_stay_within_their_bounds(spark):
    d = data_dir("odd")
    approx = jobs.approx_meters_per_mapping_daily(spark, d)
    con = duck(d)
    exact = dict(((bm, day), n) for bm, day, n in con.execute(
        "SELECT BidMapping, CAST(ts AS DATE), count(DISTINCT meter_id) FROM meter_readings "
        "WHERE BidMapping IS NOT NULL GROUP BY 1, 2").fetchall())
    rows = approx.collect()
    assert len(rows) == len(exact)
    for r in rows:
        n = exact[(r["BidMapping"], r["day"])]
        assert r["meters"] == n if n <= 10 else abs(r["meters"] - n) <= 0.05 * n
    q = jobs.approx_price_quantiles(spark, d)
    vals = {}
    for node, v in con.execute(
        "SELECT ResourceNode, lmp FROM nodal_prices WHERE lmp IS NOT NULL AND NOT isnan(lmp)"
    ).fetchall():
        vals.setdefault(node, []).append(v)
    for r in q.collect():
        xs = sorted(vals[r["ResourceNode"]])
        n = len(xs)
        assert r["n"] == n and r["p05"] <= r["p50"] <= r["p95"]
        for col, qq in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert any(abs(k / n - qq) <= 0.01 + 1 / n for k in ranks), (r["ResourceNode"], col)


def test_peak_hour_is_at_least_every_total_of_its_day(spark):
    d = data_dir("sf0.001")
    totals = jobs.substation_actual_totals(spark, d)
    peaks = analytics.peak_hour_per_substation(totals)
    worse = totals.withColumn("day", F.to_date(H)).join(peaks, [S, "day"]).where(F.col(TARGET) > F.col("peak_total"))
    assert worse.count() == 0


def test_coverage_gaps_count_every_missing_cell(spark):
    d = data_dir("odd")
    gaps = jobs.actuals_coverage_gaps(spark, d)
    grid = jobs.substation_hour_grid(spark, d)
    totals = jobs.substation_actual_totals(spark, d)
    missing = grid.join(totals, [H, S], "left_anti").count()
    assert (gaps.agg(F.sum("gap_hours")).first()[0] or 0) == missing
    assert cleaning.complete_rows(gaps).count() == gaps.count()
    assert gaps.where(F.col("gap_end") < F.col("gap_start")).count() == 0


def test_hours_are_floored_by_arithmetic_alone(spark):
    times = [None, dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2023, 3, 12, 2, 30), dt.datetime(1500, 2, 28, 5, 6, 7)]
    rows = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz").withColumn("hour", hour_floor("ts"))
    assert [r.hour for r in rows.collect()] == [t and t.replace(minute=0, second=0, microsecond=0) for t in times]
    plan = rows.where(F.col("hour") > dt.datetime(2020, 1, 1))._jdf.queryExecution().optimizedPlan().toString()
    assert "make_timestamp" not in plan
