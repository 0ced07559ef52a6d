"""Forecasting: fitted on training hours only, and better than predicting the mean."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.columns import TARGET
from gridcast.models import forest, ranges
from gridcast.plans import jobs
from tests.support import data_dir


def test_quantiles_of_many_rows_skip_gaps():
    values = np.random.default_rng(1).normal(size=(50, 40))
    values[::7, :5] = np.nan
    places = [0.1, 0.5, 0.9]
    assert np.array_equal(ranges.row_quantiles(values, places), np.nanquantile(values, places, axis=1).T)


@pytest.fixture(scope="module")
def sf(spark):
    return data_dir("sf0.01")


def test_pooled_forest_beats_the_training_mean(spark, sf):
    out = jobs.train_forest(spark, sf, seed=5).persist()
    split = jobs.train_test_split(spark, sf)
    from gridcast.operators.cleaning import complete_rows

    rows = complete_rows(split)
    assert out.count() == rows.where(F.col("split") == "test").count()
    mean = rows.where(F.col("split") == "train").agg(F.avg(TARGET)).first()[0]
    r = out.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col(TARGET)) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col(TARGET)) ** 2)).alias("base"),
    ).first()
    assert r["rmse"] < r["base"]


def test_grid_search_chooses_exactly_one_point(spark, sf):
    table = jobs.grid_search_forest(spark, sf).collect()
    assert len(table) == 4 and sum(r["chosen"] for r in table) == 1
    best = min(table, key=lambda r: (r["validation_rmse"], r["num_trees"], r["max_depth"]))
    assert best["chosen"]


def test_per_substation_forests_beat_their_baselines(spark, sf):
    res = jobs.per_substation_models(spark, sf).where(F.col("rmse").isNotNull()).collect()
    err = sum(r["rmse"] ** 2 * r["test_rows"] for r in res)
    base = sum(r["baseline_rmse"] ** 2 * r["test_rows"] for r in res)
    assert res and err < base


def test_each_substation_is_scored_with_its_own_model(spark, sf):
    pred = jobs.per_substation_forecast(spark, sf)
    from gridcast.operators.cleaning import complete_rows

    rows = complete_rows(jobs.train_test_split(spark, sf))
    test = rows.where(F.col("split") == "test")
    assert pred.count() == test.join(pred.select("Substation").distinct(), "Substation", "left_semi").count()
    means = rows.where(F.col("split") == "train").groupBy("Substation").agg(F.avg(TARGET).alias("m"))
    scored = test.select("ts_hour_floor", "Substation", TARGET).distinct().join(pred, ["ts_hour_floor", "Substation"]).join(means, "Substation")
    r = scored.agg(
        F.sum((F.col("prediction") - F.col(TARGET)) ** 2).alias("err"),
        F.sum((F.col("m") - F.col(TARGET)) ** 2).alias("base"),
    ).first()
    assert r["err"] < r["base"]


def test_train_model_discovers_numeric_features(spark, sf):
    from gridcast.models.forest import train_model

    split = jobs.train_test_split(spark, sf)
    model = train_model(split.where(F.col("split") == "train"), drop_cols=["zone", "split"])
    assert model.stages[-2].getInputCols()[:5] == ["voltage", "lmp", "renew_forecast_substation_total", "zonal_demand", "zonal_lmp"]


def test_the_forest_tells_many_substations_apart_with_a_fixed_number_of_bins(spark):
    # Substation i produces i % 7 at all hours; 150 of them need two categorical columns.
    rows = spark.range(0, 1500).selectExpr(
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, int(id div 150)) AS ts_hour_floor",
        "concat('S', id % 150) AS Substation", "double(id % 150 % 7) AS actuals_substation_total",
        "1D AS voltage", "1D AS lmp", "1D AS renew_forecast_substation_total", "1D AS zonal_demand", "1D AS zonal_lmp",
    )
    model = forest.fit_forest(rows, forest.ForestSpec(num_trees=10, max_depth=10))
    assert model.stages[-1].getMaxBins() == 65
    scored = forest.forecast(model, rows)
    assert scored.columns == [*rows.columns, "prediction"]
    assert forest.rmse(scored) < 1.5  # the mean's error is 2
