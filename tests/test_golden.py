"""Hand-worked cases for the rules where plain Spark defaults would give another answer."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.columns import H, S, TARGET
from gridcast.functions.time import ntz
from gridcast.operators import align, cleaning, reshape, rollup, scope, selection
from gridcast.sources.tables import GridFeeds

H0 = dt.datetime(2023, 3, 12, 0, 0)


def h(n):
    return H0 + dt.timedelta(hours=n)


META_SCHEMA = "unit_id bigint, BidMapping string, ResourceNode string, Substation string, capacity double, fuel_type string, zone string"


@pytest.fixture()
def metadata(spark):
    rows = [
        (1, "B1", "R1", "A", 10.0, "WIND", "Z1"),
        (2, "B1", "R1", "A", 5.0, "wind", "Z1"),
        (3, "B2", "R2", "A", None, "SOLAR", "Z1"),
        (4, "B2", "R3", "A", 2.0, None, "Z1"),
        (5, "B3", "R4", "B", 1.0, "GAS", "Z2"),
        (5, "B3", "R4", "B", 1.0, "GAS", "Z2"),
        (6, None, "R5", "C", 3.0, "HYDRO", None),
    ]
    return spark.createDataFrame(rows, META_SCHEMA)


def collect_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_unpivot_keeps_empty_hours_and_wall_clock(spark):
    # US clocks skip 02:00 on 2023-03-12; the hour rows must not.
    cells = {f"hour_{i}": (None if i == 5 else 10.0 * i) for i in range(24)}
    schema = "dispatch_date string, settlement_point string, " + ", ".join(f"hour_{i} double" for i in range(24))
    df = spark.createDataFrame([("2023-03-12", "SP1", *cells.values())], schema)
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        out = {r["dispatch_date"]: r["actual"] for r in reshape.unpivot_hourly(df).collect()}
        assert len(out) == 24
        assert out[h(0)] == 0.0 and out[h(2)] == 20.0 and out[h(5)] is None and out[h(23)] == 230.0
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_unparseable_report_date_fails(spark):
    schema = "dispatch_date string, settlement_point string, " + ", ".join(f"hour_{i} double" for i in range(24))
    df = spark.createDataFrame([("12/03/2023", "SP1", *([1.0] * 24))], schema)
    with pytest.raises(Exception):
        reshape.unpivot_hourly(df).collect()


def test_actual_totals_double_count_null_keys_and_zero_sums(spark, metadata):
    readings = spark.createDataFrame(
        [(h(0), "B1", 10.0), (h(0), "B2", 5.0), (h(0), "B3", None), (h(0), "B9", 7.0), (h(0), None, 3.0)],
        f"{H} timestamp_ntz, BidMapping string, actual double",
    )
    totals = collect_map(rollup.substation_actual_totals(readings, metadata), S, TARGET)
    # B2 sits on two resource nodes and counts twice; B3 is all-missing; null matches null.
    assert totals == {"A": 20.0, "B": 0.0, "C": 3.0}


def test_renew_totals_use_every_metadata_listing(spark, metadata):
    renew = spark.createDataFrame(
        [(h(0), 1, 4.0), (h(0), 2, 6.0), (h(0), 5, 2.5), (h(0), 9, 1.0)],
        f"{H} timestamp_ntz, unit_id bigint, renew_forecast double",
    )
    totals = collect_map(rollup.substation_renew_totals(renew, metadata), S, "renew_forecast_substation_total")
    assert totals == {"A": 10.0, "B": 5.0}


def test_spine_steps_from_an_unfloored_start(spark):
    assert align.hourly_spine(spark, h(0), h(2)).count() == 3
    got = [r[H] for r in align.hourly_spine(spark, "2023-03-12 00:30", "2023-03-12 03:00").orderBy(H).collect()]
    assert got == [dt.datetime(2023, 3, 12, m, 30) for m in (0, 1, 2)]
    assert align.hourly_spine(spark, h(3), h(1)).count() == 0


def test_join_chain_keeps_totals_off_the_spine_and_price_only_hours(spark):
    volts = spark.createDataFrame([(h(0), "A", 345.0), (h(0), "B", 138.0), (h(5), "A", 344.0)],
                                  f"{H} timestamp_ntz, {S} string, voltage double")
    totals = spark.createDataFrame([(h(0), "A", 20.0), (h(1), "A", 8.0), (h(5), "A", 9.0)],
                                   f"{H} timestamp_ntz, {S} string, {TARGET} double")
    prices = spark.createDataFrame([(h(0), "A", 30.0), (h(2), "A", -4.0)], f"{H} timestamp_ntz, {S} string, lmp double")
    rows = align.features_with_prices(align.actuals_with_voltages(totals, volts, h(0), h(2)), prices)
    got = {(r[H], r[S]): (r[TARGET], r["voltage"], r["lmp"]) for r in rows.collect()}
    assert got == {
        (h(0), "A"): (20.0, 345.0, 30.0),
        (h(1), "A"): (8.0, None, None),
        (h(2), "A"): (None, None, -4.0),
        (h(5), "A"): (9.0, None, None),
    }


def test_spine_voltages_keeps_empty_hours(spark):
    volts = spark.createDataFrame([(h(0), "A", 345.0), (h(0), "B", 138.0), (h(5), "A", 344.0)],
                                  f"{H} timestamp_ntz, {S} string, voltage double")
    rows = align.spine_voltages(spark, volts, h(0), h(2)).collect()
    assert sorted((r[H], r[S]) for r in rows if r[S]) == [(h(0), "A"), (h(0), "B")]
    assert sorted(r[H] for r in rows if r[S] is None) == [h(1), h(2)]


def test_best_feature_skips_constant_columns_and_breaks_ties_by_order(spark):
    rows = spark.createDataFrame(
        [(1.0, 7.0, -1.0, 2.0, 1.0), (2.0, 7.0, -2.0, 4.0, 3.0), (3.0, 7.0, -3.0, 6.0, 2.0),
         (0.0, 7.0, 50.0, 0.0, 0.0), (4.0, 7.0, 9.0, 8.0, None)],
        "actuals_substation_total double, flat double, neg double, pos double, noisy double",
    ).withColumn(S, F.lit("A"))
    feats = ("flat", "neg", "pos", "noisy")
    corr = collect_map(selection.correlations(cleaning.model_rows(rows), features=feats), "feature", "abs_corr")
    assert corr["flat"] is None
    assert corr["neg"] == pytest.approx(1.0) and corr["pos"] == pytest.approx(1.0)
    assert corr["noisy"] == pytest.approx(0.5)
    best = selection.max_corr_feature(cleaning.model_rows(rows), features=feats).collect()
    assert [(r[S], r["feature"]) for r in best] == [("A", "neg")]


def test_constant_columns_stay_null_across_partitions(spark):
    df = spark.range(0, 21000, 1, 7).select(
        (F.col("id") % 1000).alias("g"),
        ((F.col("id") % 1000) / 100).alias("x"),
        (F.col("id") * F.col("id") % 97).cast("double").alias("y"),
    )
    out = selection.correlations(df, target="y", features=("x",), by=("g",))
    assert out.count() == 1000
    assert out.where(F.col("abs_corr").isNotNull()).count() == 0


def test_names_match_case_insensitively_without_trimming(spark):
    # Invented station names for the test.
    meta = spark.createDataFrame(
        [(1, "B1", "R1", "Straße", None, None, None), (2, "B2", "R2", "STRASSE", None, None, None),
         (3, "B3", "R3", "north ", None, None, None), (4, "B4", "R4", None, None, None, None)],
        META_SCHEMA,
    )
    assert {r["unit_id"] for r in scope.select_substations(meta, ["strasse"]).collect()} == {1, 2}
    assert scope.select_substations(meta, ["NORTH"]).count() == 0
    assert {r["unit_id"] for r in scope.select_substations(meta, None).collect()} == {1, 2, 3}
    keys = collect_map(scope.normalize_substation_names(meta), S, "substation_key")
    assert keys["Straße"] == "STRASSE" and keys["north "] == "NORTH " and keys[None] is None


def test_exclusion_periods_apply_per_substation_and_fleet_wide(spark):
    rows = spark.createDataFrame(
        [(h(i), s, 1.0) for i in range(6) for s in ("A", "b")], f"{H} timestamp_ntz, {S} string, {TARGET} double"
    )
    periods = spark.createDataFrame(
        [("a", h(0), h(1), "x"), (None, h(4), h(4), "y"), ("B", h(3), h(2), "reversed"), ("A", h(0), h(1), "again")],
        "Substation string, period_start timestamp_ntz, period_end timestamp_ntz, reason string",
    )
    kept = sorted((r[H], r[S]) for r in cleaning.exclude_periods(rows, periods).collect())
    want = sorted((h(i), s) for i in range(6) for s in ("A", "b") if not (s == "A" and i <= 1) and i != 4)
    assert kept == want


def test_zero_band_and_nonzero_rows(spark):
    df = spark.createDataFrame([(0.5,), (-1.0,), (1.5,), (None,), (-0.0,)], f"{TARGET} double")
    banded = [r[TARGET] for r in cleaning.apply_zero_band(df, 1.0).collect()]
    assert banded == [0.0, 0.0, 1.5, None, 0.0]
    kept = [r[TARGET] for r in cleaning.nonzero_actual_rows(df).collect()]
    assert kept == [0.5, -1.0, 1.5, None]


def test_standardize_uses_training_rows_only(spark):
    rows = spark.createDataFrame(
        [(h(0), "A", 1.0, 1.0, 5.0, "train"), (h(1), "A", 1.0, 3.0, 5.0, "train"), (h(2), "A", 1.0, 100.0, 7.0, "test")],
        f"{H} timestamp_ntz, {S} string, {TARGET} double, voltage double, lmp double, split string",
    )
    out = {r[H]: (r["voltage"], r["lmp"]) for r in cleaning.standardize_features(rows, ("voltage", "lmp")).collect()}
    assert out[h(0)] == (-1.0, 0.0) and out[h(1)] == (1.0, 0.0) and out[h(2)] == (98.0, 2.0)


def test_feature_table_for_one_substation_equals_its_rows_of_the_fleet(spark, metadata):
    readings = spark.createDataFrame(
        [(1, h(i), b, float(i + 1), h(i)) for i in range(3) for b in ("B1", "B3")],
        f"meter_id bigint, {H} timestamp_ntz, BidMapping string, actual double, received_at timestamp_ntz",
    )
    def empty(ddl):
        return spark.createDataFrame([], ddl)

    feeds = GridFeeds(
        readings=readings,
        metadata=metadata,
        renew=empty(f"{H} timestamp_ntz, unit_id bigint, renew_forecast double"),
        voltages=spark.createDataFrame([(h(0), "A", 345.0)], f"{H} timestamp_ntz, {S} string, voltage double"),
        nodal_prices=spark.createDataFrame([(h(1), "R4", 12.0)], f"{H} timestamp_ntz, ResourceNode string, lmp double"),
        zonal_demand=spark.createDataFrame([(h(0), "Z1", 900.0)], f"{H} timestamp_ntz, zone string, zonal_demand double"),
        zonal_prices=empty(f"{H} timestamp_ntz, zone string, zonal_lmp double"),
    )
    fleet = align.substation_feature_table(feeds, h(0), h(2))
    only_b = align.substation_feature_table(feeds.with_metadata(scope.select_substations(metadata, ["b"])), h(0), h(2))
    assert sorted(only_b.collect()) == sorted(fleet.where(F.col(S) == "B").collect())
    assert fleet.where(F.col(S) == "A").where(F.col(H) == ntz(h(0))).first()["zonal_demand"] == 900.0


def test_generic_max_corr_matches_the_feature_table_query(spark):
    from gridcast.plans import jobs
    from tests.support import data_dir

    d = data_dir("sf0.001")
    table = jobs.substation_feature_table(spark, d)
    generic = sorted((r[S], r["feature"]) for r in selection.find_max_corr(table, by=[S]).collect())
    named = sorted((r[S], r["feature"]) for r in jobs.best_feature_per_substation(spark, d).collect())
    assert generic == named


def test_drop_time_key_keeps_index_when_the_hour_key_is_present(spark):
    df = spark.createDataFrame([(1, 2.0)], "index int, x double").withColumn(H, F.current_timestamp())
    assert cleaning.drop_time_key(df).columns == ["index", "x"]
    assert cleaning.drop_time_key(df.drop(H)).columns == ["x"]


def test_gaps_and_delays_count_wall_clock_hours_across_a_clock_change(spark):
    from gridcast.operators import quality

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    meta = spark.createDataFrame([(1, "B1", "R1", "A", None, None, None)], META_SCHEMA)
    # Totals exist at h0 and h5 only, so h1..h4 (02:00 is skipped by US clocks) form one run.
    totals = spark.createDataFrame([(h(0), "A", 1.0), (h(5), "A", 1.0)], f"{H} timestamp_ntz, {S} string, {TARGET} double")
    gaps = quality.actuals_coverage_gaps(totals, meta, h(0), h(5)).collect()
    assert [(r["gap_start"], r["gap_end"], r["gap_hours"]) for r in gaps] == [(h(1), h(4), 4)]
    readings = spark.createDataFrame(
        [("B1", h(1), h(3) + dt.timedelta(minutes=30)), ("B1", h(1), h(1) + dt.timedelta(days=2))],
        "BidMapping string, ts timestamp_ntz, received_at timestamp_ntz",
    )
    late = quality.late_readings_by_day(readings).first()
    assert late["max_delay_hours"] == 48.0 and late["late_readings"] == 1


def test_one_substation_shares_prices_between_spellings(spark, metadata):
    more = spark.createDataFrame([(7, "B7", "R2", "a", 1.0, "GAS", "Z1")], META_SCHEMA)
    readings = spark.createDataFrame([(1, h(0), "B1", 3.0, h(0)), (2, h(0), "B7", 4.0, h(0)), (3, h(1), "B3", 5.0, h(1))],
                                     f"meter_id long, {H} timestamp_ntz, BidMapping string, actual double, received_at timestamp_ntz")
    volts = spark.createDataFrame([(h(0), "A", 345.0)], f"{H} timestamp_ntz, {S} string, voltage double")
    prices = spark.createDataFrame([(h(0), "R1", 10.0), (h(0), "R2", 20.0), (h(1), "R4", 7.0), (h(2), "R3", None)],
                                   f"{H} timestamp_ntz, ResourceNode string, lmp double")
    feeds = GridFeeds(readings=readings, metadata=metadata.unionByName(more), voltages=volts, nodal_prices=prices, renew=None, zonal_demand=None, zonal_prices=None)
    for name in ("A", "a"):
        found = {tuple(r) for r in align.single_substation_table(feeds, name, h(0), h(2)).collect()}
        assert found == {(h(0), "A", 3.0, 345.0, 15.0), (h(0), "a", 4.0, None, 15.0), (h(2), None, None, None, None)}
