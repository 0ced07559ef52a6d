"""Reports and forecasts on small made-up rows with the cases that once went wrong."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gridcast.columns import FEATURES
from gridcast.functions.time import ceil_hour
from gridcast.models import day_ahead
from gridcast.models.forest import ForestSpec, fit_forest, grid_search, walk_forward
from gridcast.operators import align, analytics, quality, reshape, rollup, settlement
from gridcast.plans import jobs
from gridcast.sources.tables import load_grid_feeds
from tests.support import data_dir

DAY = dt.datetime(2023, 1, 1)


def ntz(df, *columns):
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in columns})


def test_repeated_demand_rows_count_once(spark):
    at = "ts_hour_floor timestamp"
    totals = ntz(spark.createDataFrame([("S", DAY, 5.0)], f"Substation string, {at}, actuals_substation_total double"), "ts_hour_floor")
    demand = ntz(spark.createDataFrame([(DAY, "Z", 10.0)] * 2 + [(DAY + dt.timedelta(hours=1), "Z", 15.0)], f"{at}, zone string, zonal_demand double"), "ts_hour_floor")
    units = spark.createDataFrame([("S", "Z")], "Substation string, zone string")
    row = analytics.zone_share_daily(totals, units, demand).first()
    assert (row.zone_demand, row.share) == (25.0, 0.2)


def test_an_empty_feed_has_no_rows(spark):
    row = quality.feed_quality(spark.createDataFrame([], "ts timestamp, actual double"), "empty", "actual").first()
    assert (row.row_count, row.repeated_rows, row.missing_measure) == (0, 0, 0)


def test_the_latest_publication_replaces_a_report(spark):
    hours = [f"hour_{i}" for i in range(24)]
    rows = [(DAY, "2023-01-01", "P", *[1.0] * 24), (DAY + dt.timedelta(days=3), "2023-01-01", "P", None, *[2.0] * 23)]
    schema = "published_at timestamp, dispatch_date string, settlement_point string, " + ", ".join(f"{h} double" for h in hours)
    found = reshape.unpivot_hourly(reshape.latest_reports(spark.createDataFrame(rows + rows, schema)))
    assert [r.actual for r in reshape.sort_by_time(found).collect()] == [None, *[2.0] * 23]


def test_a_window_starts_at_its_first_full_hour():
    assert ceil_hour(DAY) == DAY
    assert ceil_hour(DAY + dt.timedelta(minutes=30)) == DAY + dt.timedelta(hours=1)


def test_the_same_rows_and_seed_give_the_same_forest(spark):
    rows = spark.range(2000).selectExpr("concat('S', id % 7) as Substation", "double(hash(id) % 100) as x", "double(hash(id) % 100 + id % 7) as y")
    spec = ForestSpec(num_trees=5, max_depth=4, features=("x",), label="y")
    found = []
    for partitions in (3, 8):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append(fit_forest(rows.repartition(partitions), spec).stages[-1].toDebugString.split("\n", 1)[1])
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert found[0] == found[1]


def test_settled_generation_prefers_reports_and_counts_once(spark):
    hour = dt.timedelta(hours=1)
    reports = ntz(spark.createDataFrame([(DAY, "P", 5.0), (DAY + hour, "P", None)], "dispatch_date timestamp, settlement_point string, actual double"), "dispatch_date")
    meters = [("P", DAY, 1.0), ("P", DAY + hour, 2.0), ("P", DAY + 1.5 * hour, float("nan")), ("Q", DAY, None), (None, DAY, 9.0)]
    meters = ntz(spark.createDataFrame(meters, "BidMapping string, ts timestamp, actual double"), "ts")
    units = spark.createDataFrame([("P", "a"), ("P", "A "), ("P", None), ("Q", "B"), (None, "B")], "BidMapping string, Substation string")
    found = rollup.settled_generation(reports, meters, units).orderBy("ts_hour_floor").collect()
    assert [tuple(r)[1:] for r in found] == [("A", 5.0, 1, 0), ("A", 2.0, 0, 1)]


def test_net_load_subtracts_only_known_forecasts(spark):
    at = "ts_hour_floor timestamp"
    demand = ntz(spark.createDataFrame([(DAY, "Z", 10.0)] * 2 + [(DAY, "Y", 4.0), (DAY, "X", None)], f"{at}, zone string, zonal_demand double"), "ts_hour_floor")
    renew = ntz(spark.createDataFrame([(DAY, 1, 3.0)] * 2 + [(DAY, 2, None), (DAY, 3, 8.0)], f"{at}, unit_id long, renew_forecast double"), "ts_hour_floor")
    units = spark.createDataFrame([(1, "Z", "WIND"), (1, "Z", "Wind"), (2, "Z", "SOLAR"), (3, "Z", "GAS")], "unit_id long, zone string, fuel_type string")
    found = {r.zone: tuple(r)[2:] for r in analytics.zone_net_load(demand, renew, units).collect()}
    assert found == {"Z": (10.0, 3.0, None, 7.0), "Y": (4.0, None, None, None)}


def test_a_forecast_sees_nothing_of_the_last_24_hours(spark):
    hours = spark.range(240).selectExpr(
        "timestamp_ntz'2023-01-01 00:00:00' + make_dt_interval(0, int(id)) as ts_hour_floor", "'S' as Substation", "double(id) as actuals_substation_total",
    )
    renew = hours.limit(0).withColumnRenamed("actuals_substation_total", "renew_forecast_substation_total")
    changed = hours.withColumn("actuals_substation_total", F.when(F.col("actuals_substation_total") >= 200, -1.0).otherwise(F.col("actuals_substation_total")))
    a, b = ([tuple(r[c] for c in day_ahead.INPUTS) for r in day_ahead.day_ahead_rows(t, renew).orderBy("ts_hour_floor").collect()] for t in (hours, changed))
    assert len(a) == len(b) == 240 - 24  # the first has hour 24
    assert a[:200] == b[:200] and a[200] != b[200]


def test_day_ahead_rows_look_back_without_copying_totals(spark, capsys):
    first = dt.datetime(2023, 1, 1)
    known = [h for h in range(200) if h != 30]
    totals = spark.createDataFrame([(first + dt.timedelta(hours=h), "A", float(h)) for h in known], "ts_hour_floor timestamp_ntz, Substation string, actuals_substation_total double")
    renew = spark.createDataFrame([(first + dt.timedelta(hours=h), "A", h / 2) for h in (30, 50)], "ts_hour_floor timestamp_ntz, Substation string, renew_forecast_substation_total double")
    rows = day_ahead.day_ahead_rows(totals, renew)
    found = {int(r["actuals_substation_total"]): tuple(r[c] for c in day_ahead.INPUTS[:4]) for r in rows.collect()}
    renewed = {30: 15.0, 50: 25.0}
    assert found == {
        h: (h - 24.0, h - 168.0 if h - 168 in known else h - 24.0, renewed.get(h, 0.0), renewed.get(h - 24, 0.0)) for h in known if h - 24 in known
    }
    rows.explain()
    assert "explode" not in capsys.readouterr().out


def test_csv_reports_keep_names_and_refuse_bad_cells(spark, tmp_path):
    header = "note," + ",".join(map(str, reversed(range(24)))) + ",settlement_point,dispatch_date\n"
    cells = ",".join(["1.5"] * 23 + [""])  # made-up delivery: hour 0 is empty
    (tmp_path / "a.csv").write_text(f'{header}x,{cells}," É ""b"", c ",1/5/2023\n', encoding="utf-8")
    rows = jobs.preprocess_csv_reports(spark, str(tmp_path / "a.csv"), date_format="M/d/yyyy").collect()
    assert {r.settlement_point for r in rows} == {' É "b", c '}
    assert [r.actual for r in rows] == [None, *[1.5] * 23] and rows[0].dispatch_date == dt.datetime(2023, 1, 5)
    for name, text in (("number", f"{header}x,{cells.replace('1.5', 'n/a', 1)},P,1/5/2023\n"), ("date", f"{header}x,{cells},P,2023-01-05\n"), ("header", header.replace("23,", "", 1))):
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
        with pytest.raises(Exception):
            jobs.preprocess_csv_reports(spark, str(tmp_path / f"{name}.csv"), date_format="M/d/yyyy")


def test_measures_named_like_other_columns_get_suffixes(spark):
    feeds = load_grid_feeds(spark, data_dir("sf0.001"), all_measures=True)
    renamed = replace(feeds, voltages=feeds.voltages.select("ts_hour_floor", "Substation", F.col("temperature").alias("lmp"), "voltage"))
    table = align.feature_table_all_measures(renamed, DAY, DAY + dt.timedelta(days=1))
    assert table.columns[2:6] == ["actuals_substation_total", "lmp_x", "voltage", "lmp_y"]


def test_a_backtest_tests_each_hour_once_and_allows_empty_folds(spark):
    rows = spark.range(96).selectExpr(
        "timestamp_ntz'2023-01-01 00:00:00' + make_dt_interval(0, int(id)) as ts_hour_floor", "'S' as Substation", "double(id % 24) as x", "double(id % 24) * 2 as y",
    )
    spec = ForestSpec(num_trees=3, max_depth=4, features=("x",), label="y")
    found = walk_forward(rows.where("day(ts_hour_floor) > 1"), DAY, DAY + dt.timedelta(hours=95), 4, spec).collect()
    assert [r.cutoff for r in found] == [DAY + dt.timedelta(hours=h) for h in (19, 38, 57, 76)]
    assert [(r.train_rows, r.test_rows) for r in found] == [(0, 14), (14, 19), (33, 19), (52, 20)]
    assert found[0].rmse is None and found[0].baseline_rmse is None and found[3].rmse < found[3].baseline_rmse


def test_training_rows_are_computed_once(spark):
    features = [f"double(id % {n}) as {c}" for n, c in enumerate(FEATURES, 3)]
    hours = spark.range(96).selectExpr(
        "timestamp_ntz'2023-01-01 00:00:00' + make_dt_interval(0, int(id)) as ts_hour_floor", "'S' as Substation", *features, "double(id % 24) as actuals_substation_total",
    )
    for fit in (lambda rows: grid_search(rows, DAY + dt.timedelta(hours=70), ((2, 2), (3, 2))), lambda rows: walk_forward(rows, DAY, DAY + dt.timedelta(hours=95), 2, ForestSpec(2, 2))):
        computed = spark.sparkContext.accumulator(0)

        def counted(batches, computed=computed):
            for b in batches:
                computed.add(b.num_rows)
                yield b

        fit(hours.mapInArrow(counted, hours.schema))
        assert computed.value == 96


def test_report_names_survive_the_csv_round_trip(spark, tmp_path):
    names = ["", "two\nlines", 'quo"ted, name', " spaced ", None, "\\"]
    rows = [("2023-01-05", n, *[float(i)] * 24) for i, n in enumerate(names)]
    schema = "dispatch_date string, settlement_point string, " + ", ".join(f"hour_{i} double" for i in range(24))
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "daily_reports.parquet"))
    found = jobs.preprocess_daily_reports(spark, str(tmp_path)).select("settlement_point", "actual").distinct().collect()
    assert {(r.settlement_point, r.actual) for r in found} == {(n, float(i)) for i, n in enumerate(names)}


def test_csv_numbers_that_do_not_parse_fail_without_ansi_mode_too(spark, tmp_path):
    header = ",".join(["dispatch_date", "settlement_point", *map(str, range(24))])
    # Made-up delivery with a line break inside a name.
    (tmp_path / "good.csv").write_text(f'{header}\n2023-01-05,"P\nQ",{",".join(["1.5"] * 24)}\n', encoding="utf-8")
    (tmp_path / "bad.csv").write_text(f'{header}\n2023-01-05,P,{",".join(["n/a"] * 24)}\n', encoding="utf-8")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert {r.settlement_point for r in jobs.preprocess_csv_reports(spark, str(tmp_path / "good.csv")).collect()} == {"P\nQ"}
        with pytest.raises(Exception, match="hour_0"):
            jobs.preprocess_csv_reports(spark, str(tmp_path / "bad.csv"))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_a_later_arrival_leaves_earlier_horizons_alone(spark):
    day, units = dt.timedelta(days=1), spark.createDataFrame([("P", "a")], "BidMapping string, Substation string")
    columns = "meter_id long, BidMapping string, ts timestamp_ntz, actual double, received_at timestamp_ntz"
    meters = [(1, "P", DAY, 1.0, DAY), (1, "P", DAY, 2.0, DAY + 2 * day), (2, "P", DAY, 4.0, DAY + 8 * day), (3, "P", DAY, 8.0, None)]
    meters = spark.createDataFrame(meters, columns)
    reports = [(DAY + 10 * day, DAY.date().isoformat(), "P", *[3.0] * 24)]
    schema = "published_at timestamp_ntz, dispatch_date string, settlement_point string, " + ", ".join(f"hour_{i} double" for i in range(24))
    reports = spark.createDataFrame(reports, schema)
    found = {r.horizon_days: tuple(r)[3:] for r in settlement.settlement_convergence(reports, meters, units).collect()}
    # An arrival at the very end of a horizon is not known yet.
    assert found == {1: (1, 1.0, 72.0), 3: (1, 2.0, 72.0), 7: (1, 2.0, 72.0), 30: (24, 72.0, 72.0)}
    found = settlement.settlement_convergence(reports.limit(0), meters.where("meter_id = 2"), units, [1, 7, 8]).orderBy("horizon_days")
    assert [tuple(r)[2:] for r in found.collect()] == [(1, 0, None, 4.0), (7, 0, None, 4.0), (8, 1, 4.0, 4.0)]

    # The readings and reports are shuffled once for all horizons.
    plan = settlement.settlement_convergence(reports, meters, units)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max_by(") == 2 * 5 and plan.count("Union") == 1


def test_a_restated_reading_moves_to_its_new_bid_mapping(spark):
    day, units = dt.timedelta(days=1), spark.createDataFrame([("P", "a"), ("Q", "b")], "BidMapping string, Substation string")
    columns = "meter_id long, BidMapping string, ts timestamp_ntz, actual double, received_at timestamp_ntz"
    meters = spark.createDataFrame([(1, "P", DAY, 1.0, DAY), (1, "Q", DAY, 2.0, DAY + 5 * day), (2, "P", DAY, 4.0, DAY)], columns)
    schema = "published_at timestamp_ntz, dispatch_date string, settlement_point string, " + ", ".join(f"hour_{i} double" for i in range(24))
    found = settlement.settlement_convergence(spark.createDataFrame([], schema), meters, units, [1, 7]).collect()
    assert {(r.Substation, r.horizon_days): tuple(r)[3:] for r in found} == {
        ("A", 1): (1, 5.0, 4.0), ("A", 7): (1, 4.0, 4.0), ("B", 1): (0, None, 2.0), ("B", 7): (1, 2.0, 2.0),
    }
