"""Forecast ranges from the training values in a forest's leaves."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.columns import H, S, TARGET

#: Each leaf keeps so many evenly spaced quantiles of its values, whatever their number.
KEPT = 25


def _leaves(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``leaves``, the place that each tree puts them in."""
    forest = model.stages[-1].copy()
    forest.setLeafCol("_leaves")
    for stage in model.stages[:-1]:
        rows = stage.transform(rows)
    return forest.transform(rows).withColumn("leaves", F.transform(vector_to_array("_leaves"), lambda x: x.cast("int")))


def leaf_values(model: PipelineModel, train: DataFrame, label: str = TARGET) -> DataFrame:
    """Quantiles of the training values in every leaf: ``tree, leaf, values``. A table as large as the forest."""
    places = [(i + 0.5) / KEPT for i in range(KEPT)]
    long = _leaves(model, train).select(F.col(label).alias("value"), F.posexplode("leaves").alias("tree", "leaf"))
    return long.groupBy("tree", "leaf").agg(F.percentile_approx("value", places, 1000).alias("values"))


def row_quantiles(values: np.ndarray, quantiles: Sequence[float]) -> np.ndarray:
    """``quantiles`` of each row's numbers. Rows are taken together; only those with gaps go one by one."""
    out = np.empty((len(values), len(quantiles)))
    gaps = np.isnan(values).any(axis=1)
    out[~gaps] = np.quantile(np.sort(values[~gaps], axis=1), quantiles, axis=1).T
    if gaps.any():
        out[gaps] = np.nanquantile(values[gaps], quantiles, axis=1).T
    return out


def _pooled_quantiles(model: PipelineModel, values: DataFrame, rows: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """``rows`` with ``quantiles`` of the values in all leaves that each falls into. Like the trees, every task holds them."""
    known = values.toArrow()
    tree, leaf = known["tree"].to_numpy(), known["leaf"].to_numpy()
    table = np.full((tree.max() + 1, leaf.max() + 1, KEPT), np.nan)
    table[tree, leaf] = np.stack(known["values"].to_numpy())
    sent = rows.sparkSession.sparkContext.broadcast(table)

    def look_up(batches):
        for b in batches:
            leaves = b.column("leaves").flatten().to_numpy().reshape(b.num_rows, -1)
            pooled = sent.value[np.arange(leaves.shape[1]), leaves].reshape(b.num_rows, -1) if b.num_rows else np.zeros((0, 1))
            found = pa.array(row_quantiles(pooled, quantiles).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in (H, S, TARGET)), found], [H, S, TARGET, "quantiles"])

    scored = _leaves(model, rows).select(H, S, TARGET, "leaves")
    return scored.mapInArrow(look_up, f"{H} timestamp_ntz, {S} string, {TARGET} double, quantiles array<double>")


def calibrated_tail(model: PipelineModel, values: DataFrame, train: DataFrame, share: float = 0.85) -> float:
    """The share of pooled values to cut off at either end so that ranges hold ``share`` of the training totals.

    Leaves also hold values of other substations and hours, so ranges would be too wide
    without. The forest knows the training totals: ranges that hold 85% of them hold about 80%
    of later ones.
    """
    tails = [i / 100 for i in range(1, 50)]
    found = _pooled_quantiles(model, values, train, [*tails, *(1 - t for t in tails)])
    inside = [F.avg(F.col(TARGET).between(F.col("quantiles")[i], F.col("quantiles")[i + len(tails)]).cast("int")) for i in range(len(tails))]
    shares = found.agg(*inside).first()
    return max((t for t, held in zip(tails, shares) if (held or 0) >= share), default=tails[0])


def forecast_ranges(model: PipelineModel, values: DataFrame, rows: DataFrame, tail: float = 0.1) -> DataFrame:
    """``lower``, ``middle`` and ``upper`` total of each row, from ``values`` (see ``leaf_values``) and ``tail`` (see ``calibrated_tail``)."""
    found = _pooled_quantiles(model, values, rows, [tail, 0.5, 1 - tail])
    return found.select(H, S, TARGET, *[F.col("quantiles")[i].alias(c) for i, c in enumerate(("lower", "middle", "upper"))])
