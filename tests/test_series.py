"""Jobs over whole hourly series against brute force, on made-up rows."""

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.models import gaps, reconcile
from gridcast.operators import carry, leads, shifts, similarity
from gridcast.plans import jobs
from tests.support import data_dir

DAY = dt.datetime(2023, 1, 1)
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("max_age", [HOUR, 6 * HOUR, dt.timedelta(hours=2, minutes=30), 400 * HOUR, dt.timedelta(0)])
def test_each_total_gets_the_latest_usable_voltage(spark, max_age):
    rng = random.Random(1)
    stations = ("A", "B", "none")
    totals = [(DAY + h * HOUR, s, 1.0) for h in range(600) for s in stations if rng.random() < 0.7]
    minute = dt.timedelta(minutes=1)
    readings = [(DAY + rng.randrange(-600, 600 * 60) * minute, rng.choice("AB"), rng.choice([None, float("nan"), 0.0, 1.0, 2.0, 3.0])) for _ in range(300)]
    schema = "Substation string, voltage double"
    volts = spark.createDataFrame(readings + readings[:50], f"ts timestamp_ntz, {schema}")
    hours = spark.createDataFrame(totals, "ts_hour_floor timestamp_ntz, Substation string, actuals_substation_total double")
    usable = [(t, v, s) for t, s, v in readings if v and v == v]
    found = {(r.ts_hour_floor, r.Substation): (r.voltage_ts, r.voltage) for r in carry.with_latest_voltage(hours, volts, max_age).collect()}
    assert len(found) == len(totals)
    for h, s, _ in totals:
        assert found[h, s] == max([(t, v) for t, v, of in usable if of == s and h + HOUR - max_age <= t < h + HOUR], default=(None, None))


def test_no_cutting_of_a_series_costs_less():
    rng = np.random.default_rng(3)
    for n in [*range(1, 10)] * 12:
        y = rng.integers(0, 4, n) + np.repeat(rng.integers(0, 9, n), rng.integers(1, 5, n))[:n] * 1.0
        penalty = shifts.change_penalty(y)
        cuttings = [(0, *c) for k in range(n) for c in itertools.combinations(range(1, n), k)]
        cost = lambda c: sum(((y[a:z] - y[a:z].mean()) ** 2).sum() + penalty for a, z in zip(c, (*c[1:], n)))
        found = tuple(shifts.level_runs(y, penalty).tolist())
        best = min(map(cost, cuttings))
        assert cost(found) == pytest.approx(best)
        assert len(found) == min(len(c) for c in cuttings if cost(c) <= best + 1e-9)


def test_an_outage_becomes_a_period_to_exclude(spark):
    energy = [10.0 + i % 2 for i in range(20)] + [0.0] * 5 + [10.0 + i % 2 for i in range(15)]
    rows = [(DAY + dt.timedelta(days=i, hours=h), "A", e / 2) for i, e in enumerate(energy) for h in (3, 17)]
    totals = spark.createDataFrame(rows, "ts_hour_floor timestamp_ntz, Substation string, actuals_substation_total double")
    found = shifts.level_shifts(totals).orderBy("period_start").collect()
    assert [(r.days, r.outage) for r in found] == [(20, False), (5, True), (15, False)]
    out = shifts.outage_periods(shifts.level_shifts(totals)).collect()
    assert [tuple(r)[:3] for r in out] == [("A", DAY + dt.timedelta(days=20), DAY + dt.timedelta(days=24, hours=23))]


def test_a_curved_relation_ranks_above_noise(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-1, 1, 3000)
    rows = pd.DataFrame({"Substation": "A", "noise": rng.normal(size=3000), "curved": x, "constant": 1.0, "actuals_substation_total": x * x + 0.01 * rng.normal(size=3000)})
    found = {r.feature: r for r in leads.feature_information(spark.createDataFrame(rows)).collect()}
    assert abs(np.corrcoef(x, x * x)[0, 1]) < 0.1
    assert found["curved"]["rank"] == 1 and found["curved"].information > 1 and found["constant"].information == 0


def test_the_lead_of_a_delayed_feature_is_found(spark):
    rng = np.random.default_rng(6)
    x, n = rng.normal(size=400), 400
    y = np.roll(x, 17) * -2 + 0.1 * rng.normal(size=n)
    hours = pd.date_range(DAY, periods=n, freq="h")
    table = pd.DataFrame({"ts_hour_floor": hours, "Substation": "A", "actuals_substation_total": y, "voltage": x, "lmp": 1.0,
                          "renew_forecast_substation_total": np.where(np.arange(n) < 40, x, np.nan), "zonal_demand": y, "zonal_lmp": rng.normal(size=n)})
    table.loc[[5, 50, 51], "voltage"] = np.nan
    kept = table.drop(index=[100, 101, 102])
    found = {r.feature: r for r in leads.best_leads(spark.createDataFrame(kept), 30).collect()}
    assert set(found) == {"voltage", "zonal_demand", "zonal_lmp"}  # one is constant, one has too few hours
    assert found["voltage"].lead_hours == 17 and found["voltage"].corr < -0.99
    assert found["zonal_demand"].lead_hours == 0
    series = kept.set_index("ts_hour_floor").reindex(hours)
    for f, r in found.items():
        moved = series[f].shift(r.lead_hours)
        assert r.corr == pytest.approx(moved.corr(series["actuals_substation_total"]))
        assert r.hours == (moved.notna() & series["actuals_substation_total"].notna()).sum()


def test_bridged_deviations_are_conditional_expectations():
    rng = np.random.default_rng(7)
    r = rng.normal(size=60)
    for i in range(1, 60):
        r[i] += 0.7 * r[i - 1]
    r[[0, 1, 7, 8, 9, 20, 40, 41, 42, 43, 59]] = np.nan
    known, lost = np.flatnonzero(~np.isnan(r)), np.flatnonzero(np.isnan(r))
    pairs = known[:-1][np.diff(known) == 1]
    fading = (r[pairs] * r[pairs + 1]).sum() / (r[pairs] ** 2).sum()
    covariance = fading ** np.abs(np.subtract.outer(np.arange(60), np.arange(60)))
    expected = covariance[np.ix_(lost, known)] @ np.linalg.solve(covariance[np.ix_(known, known)], r[known])
    assert np.allclose(gaps.bridged(r)[lost], expected)


def test_estimates_beat_straight_lines_and_complete_the_totals(spark, tmp_path):
    d = data_dir("sf0.01")
    found = jobs.fill_missing_readings(spark, d, str(tmp_path / "totals")).toPandas()
    assert found["estimate"].notna().all()
    current = gaps.meter_hours(spark.read.parquet(f"{d}/meter_readings.parquet").withColumn("actual", F.nanvl("actual", F.lit(None))).dropDuplicates(["meter_id", "ts"])).toPandas()
    held = found[found["actual"].notna()].set_index(["meter_id", "ts_hour_floor"])
    error = line = 0.0
    for meter, rows in current.groupby("meter_id"):
        series = rows.set_index("ts_hour_floor")["actual"].sort_index().asfreq("h")
        if meter not in held.index:
            continue
        own = held.loc[meter]
        series[own.index] = np.nan
        straight = series.interpolate("linear", limit_direction="both")[own.index]
        error, line = error + ((own["estimate"] - own["actual"]) ** 2).sum(), line + ((straight - own["actual"]) ** 2).sum()
    assert error < 0.9 * line
    before = jobs.substation_actual_totals(spark, d).count()
    assert spark.read.parquet(str(tmp_path / "totals")).count() >= before * 0.99


def test_nearest_day_curves_equal_those_of_a_full_search(spark):
    rng = np.random.default_rng(8)
    rows, curves = [], {}
    shape = np.sin(np.arange(24) / 4)
    for i in range(40):
        name, own = f"S{i:02}", {}
        for d in range(6):
            y = np.roll(shape, rng.integers(-3, 4)) * (1 + i % 5) + rng.normal(size=24) * 0.2 * (i % 3)
            hours = [h for h in range(24) if (i + d) % 11 or h != 5]
            rows += [(DAY + dt.timedelta(days=d, hours=h), name, float(y[h])) for h in hours]
            own[d] = y if len(hours) == 24 else None
        most = max(abs(r[2]) for r in rows if r[1] == name)
        curves[name] = {d: y / most for d, y in own.items() if y is not None}
    rows += [(DAY + h * HOUR, "zero", 0.0) for h in range(24)]

    def distance(a, b):
        cost = np.full((25, 25), np.inf)
        cost[0, 0] = 0
        for i in range(24):
            for j in range(max(0, i - 3), min(24, i + 4)):
                cost[i + 1, j + 1] = abs(a[i] - b[j]) + min(cost[i, j], cost[i, j + 1], cost[i + 1, j])
        return cost[24, 24]

    block, similarity.BLOCK = similarity.BLOCK, 15
    try:
        totals = spark.createDataFrame(rows, "ts_hour_floor timestamp_ntz, Substation string, actuals_substation_total double")
        found = {(r.Substation, r["rank"]): r for r in similarity.similar_substations(totals, 4).collect()}
    finally:
        similarity.BLOCK = block
    assert len(found) == 40 * 4
    for a in curves:
        near = []
        for b in curves:
            both = curves[a].keys() & curves[b].keys()
            if a != b and both:
                near.append((round(float(np.mean([distance(curves[a][d], curves[b][d]) for d in both])), 9), b, len(both)))
        for rank, (far, b, days) in enumerate(sorted(near)[:4], 1):
            r = found[a, rank]
            assert (r.neighbour, r.days) == (b, days) and r.distance == pytest.approx(far, abs=2e-9)


def test_day_curves_of_many_substations_are_compared_together(monkeypatch):
    calls, compare = [], similarity.warped_distance
    monkeypatch.setattr(similarity, "warped_distance", lambda a, b: calls.append(len(a)) or compare(a, b))
    curves, each = np.random.default_rng(4).random((50 * 7, 24)), np.arange(50)
    found = similarity.nearest_in([f"S{i:02}" for i in each], curves, np.arange(50 * 7).reshape(50, 7), each, each, 5)
    assert len(found) == 50 * 5
    assert len(calls) < 50 and sum(calls) <= 7 * 50 * 49 // 2  # no pair twice


def test_reconciled_levels_are_the_closest_that_add_up(spark):
    rng = np.random.default_rng(9)
    zones = ["A", "A", "A", "B", "C", "C"]
    schema = "ts_hour_floor timestamp_ntz, Substation string, actuals_substation_total double, prediction double"
    actual, guess = rng.normal(size=6), rng.normal(size=10)
    stations = spark.createDataFrame([(DAY, f"S{i}", float(actual[i]), float(guess[i]), z) for i, z in enumerate(zones)], f"{schema}, zone string")
    above = spark.createDataFrame([(DAY, z, 0.0, float(guess[6 + i])) for i, z in enumerate("ABC")], schema)
    fleet = spark.createDataFrame([(DAY, "FLEET", 0.0, float(guess[9]))], schema)
    found = {r.name: r.reconciled for r in reconcile.reconciled(stations, above, fleet).collect()}
    sums = np.vstack([np.eye(6), [[z == w for z in zones] for w in "ABC"], np.ones(6)])
    expected = sums @ np.linalg.lstsq(sums, guess, rcond=None)[0]
    assert np.allclose([found[n] for n in [*(f"S{i}" for i in range(6)), *"ABC", "FLEET"]], expected)


def test_ranges_hold_about_four_fifths_of_the_totals(spark):
    found = jobs.day_ahead_ranges(spark, data_dir("sf0.01"), num_trees=20).toPandas()
    assert (found["lower"] <= found["middle"]).all() and (found["middle"] <= found["upper"]).all()
    assert 0.7 < found["actuals_substation_total"].between(found["lower"], found["upper"]).mean() < 0.9
