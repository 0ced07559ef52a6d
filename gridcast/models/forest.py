"""Pooled random-forest regression with MLlib.

One forest is fitted for the whole fleet: the five numeric features plus the
substation as a categorical input. Its index is split into digits of
``CATEGORIES`` values, one categorical column each, so the bins of a split and
their memory do not grow with the fleet. Fitting and scoring are distributed MLlib jobs; the
driver only holds the trees. Rows must be complete, since the assembler fails
on nulls, and only training hours are ever fitted, scaled or tuned on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.columns import FEATURES, H, S, TARGET
from gridcast.functions.time import ntz
from gridcast.session import ensure_checkpoint_dir

DEFAULT_TREES = 50
DEFAULT_DEPTH = 8
DEFAULT_SEED = 17
#: Partitions of the training rows: a few, and one more for so many rows. Their number depends on
#: nothing but the rows, so that a model can be fitted again.
LEAST_PARTITIONS, PARTITION_ROWS = 8, 100_000
#: Values per categorical column of the substation's index.
CATEGORIES = 64
GRID = ((20, 5), (20, 8), (50, 5), (50, 8))


@dataclass(frozen=True)
class ForestSpec:
    num_trees: int = DEFAULT_TREES
    max_depth: int = DEFAULT_DEPTH
    seed: int = DEFAULT_SEED
    features: tuple[str, ...] = FEATURES
    label: str = TARGET


def forest_pipeline(spec: ForestSpec, n_substations: int) -> Pipeline:
    indexer = StringIndexer(inputCol=S, outputCol="_sub_idx", handleInvalid="keep")
    # Substations not seen in fitting share the index after the last one.
    digits = [f"_sub_digit_{i}" for i in range(next(k for k in range(1, 12) if CATEGORIES**k > n_substations))]
    split = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"string(bigint(_sub_idx) div {CATEGORIES**i} % {CATEGORIES}) AS {d}" for i, d in enumerate(digits)
    ) + " FROM __THIS__")
    codes = [f"{d}_idx" for d in digits]
    categories = StringIndexer(inputCols=digits, outputCols=codes, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*spec.features, *codes], outputCol="_features")
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol=spec.label,
        predictionCol="prediction",
        numTrees=spec.num_trees,
        maxDepth=spec.max_depth,
        maxBins=CATEGORIES + 1,
        seed=spec.seed,
        # Larger per-pass node batches and cached node ids halve the number of
        # passes over the data for deep forests, without changing the model.
        maxMemoryInMB=1024,
        cacheNodeIds=True,
    )
    return Pipeline(stages=[indexer, split, categories, assembler, forest])


def in_fixed_order(rows: DataFrame) -> DataFrame:
    """``rows`` dealt and sorted by their keys, whatever the session's shuffle settings.

    The forest samples rows per partition and position, so the same seed and
    rows give the same model only if both are fixed.
    """
    keys = [c for c in (H, S) if c in rows.columns] or rows.columns
    partitions = LEAST_PARTITIONS + rows.count() // PARTITION_ROWS
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys, *[c for c in rows.columns if c not in keys])


def fit_forest(train: DataFrame, spec: ForestSpec = ForestSpec()) -> PipelineModel:
    """Fit the pooled forest on complete training rows."""
    ensure_checkpoint_dir(train.sparkSession)
    n_subs = train.select(S).distinct().count()
    rows = in_fixed_order(train).persist()  # every step of the pipeline passes over them
    try:
        return forest_pipeline(spec, n_subs).fit(rows)
    finally:
        rows.unpersist()


def train_model(
    df: DataFrame,
    drop_cols: Sequence[str] | None = None,
    actual_col: str = TARGET,
    spec: ForestSpec = ForestSpec(),
) -> PipelineModel:
    """Fit the forest of ``actual_col`` on every other numeric column minus ``drop_cols``.

    Rows with any missing column are dropped first; the substation, when
    present, is a categorical input.
    """
    from gridcast.operators.cleaning import complete_rows
    from gridcast.operators.selection import numeric_columns

    drop = set(drop_cols or ())
    feats = tuple(c for c in numeric_columns(df, exclude=[actual_col, *drop]) if c != "_sub_idx")
    rows = complete_rows(df.drop(*drop))
    if S not in rows.columns:
        rows = rows.withColumn(S, F.lit(""))
    return fit_forest(rows, ForestSpec(spec.num_trees, spec.max_depth, spec.seed, feats, actual_col))


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows with a fitted pipeline: their columns plus ``prediction``."""
    return model.transform(rows).select(*rows.columns, "prediction")


def rmse(scored: DataFrame, label: str = TARGET) -> float | None:
    return scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col(label)) ** 2))).first()[0]


def grid_search(
    train: DataFrame,
    validation_start,
    grid: Sequence[tuple[int, int]] = GRID,
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
) -> tuple[DataFrame, PipelineModel]:
    """Fit each ``(num_trees, max_depth)`` before ``validation_start``, score after it, refit the best.

    ``train`` holds training hours only; the fit and validation sets are cut
    from it by time, so no test hour is seen. Grid points are fitted as
    concurrent Spark jobs over the training rows, cached once. Returns the table
    ``num_trees, max_depth, validation_rmse, chosen`` and the refitted model.
    """
    spark = train.sparkSession
    vs = ntz(validation_start)
    given = train.select("*").persist()  # counted and then dealt, but computed once
    train = in_fixed_order(given).persist()
    train.count()
    given.unpersist()
    fit_rows, val_rows = train.where(F.col(H) < vs), train.where(F.col(H) >= vs)
    try:
        n_subs = train.select(S).distinct().count()

        def score(point):
            trees, depth = point
            m = forest_pipeline(ForestSpec(trees, depth, seed), n_subs).fit(fit_rows)
            return trees, depth, rmse(m.transform(val_rows))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(score, grid))
        ranked = sorted(results, key=lambda r: (float("inf") if r[2] is None else r[2], r[0], r[1]))
        best = ranked[0]
        model = forest_pipeline(ForestSpec(best[0], best[1], seed), n_subs).fit(train)
    finally:
        train.unpersist()
    table = spark.createDataFrame(
        [(t, d, v, (t, d) == best[:2]) for t, d, v in results],
        "num_trees int, max_depth int, validation_rmse double, chosen boolean",
    )
    return table, model


def walk_forward(rows: DataFrame, start: dt.datetime, end: dt.datetime, folds: int, spec: ForestSpec = ForestSpec()) -> DataFrame:
    """Refit before each of ``folds`` evenly spaced cutoffs and score the hours up to the next one.

    ``rows`` are complete. Returns per fold its cutoff, the training and test rows, and the RMSE
    of the forest and of the mean training total; both errors are null without rows of either kind.
    """
    hours = max(0, (end - start) // dt.timedelta(hours=1))
    cutoffs = [start + dt.timedelta(hours=i * hours // (folds + 1)) for i in range(1, folds + 1)]
    rows = rows.where((F.col(H) >= ntz(start)) & (F.col(H) <= ntz(end))).persist()

    def score(i: int):
        train, test = rows.where(F.col(H) < ntz(cutoffs[i])), rows.where(F.col(H) >= ntz(cutoffs[i]))
        if i + 1 < folds:
            test = test.where(F.col(H) < ntz(cutoffs[i + 1]))
        (n_train, mean), n_test = train.agg(F.count(F.lit(1)), F.avg(spec.label)).first(), test.count()
        errors = (None, None)
        if n_train and n_test:
            scored = fit_forest(train, spec).transform(test)
            errors = scored.agg(*[F.sqrt(F.avg((p - F.col(spec.label)) ** 2)) for p in (F.col("prediction"), F.lit(mean))]).first()
        return i + 1, cutoffs[i], n_train, n_test, *errors

    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            results = list(pool.map(score, range(folds)))
    finally:
        rows.unpersist()
    columns = "fold int, cutoff timestamp_ntz, train_rows long, test_rows long, rmse double, baseline_rmse double"
    return rows.sparkSession.createDataFrame(results, columns)
