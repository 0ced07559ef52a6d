"""Feature selection by absolute Pearson correlation with the target.

All correlations of a group are computed in one aggregation pass (partial
aggregates per task, one shuffle on the group key), and the best feature is
picked from the aggregated row itself, with no second shuffle or window.

A correlation is defined only when both columns vary within the group
(``min < max``). Constant columns are reported as null instead of dividing by a
zero deviation: across partitions the merged moments of a constant column can
round to a tiny non-zero variance and produce a spurious correlation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from gridcast.columns import FEATURES, S, TARGET
from gridcast.operators.cleaning import drop_time_key, model_rows

# Correlations equal after rounding to this many decimals are ties.
TIE_DECIMALS = 12


def _varies(c: str) -> Column:
    return F.min(c) < F.max(c)


def pearson(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation of ``x`` and ``y``, null unless both vary."""
    return F.when(
        _varies(x) & _varies(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def _abs_corr_wide(rows: DataFrame, target: str, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    aggs = [F.abs(pearson(f, target)).alias(f) for f in features]
    g = rows.groupBy(*by) if by else rows
    return g.agg(*aggs)


def correlations(
    rows: DataFrame,
    target: str = TARGET,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (S,),
) -> DataFrame:
    """Long table ``(*by, feature, abs_corr)`` over the given rows, one row per group and feature."""
    by = list(by)
    wide = _abs_corr_wide(rows, target, features, by)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").alias("abs_corr")) for f in features])
    ).alias("p")
    return wide.select(*by, pairs).select(*by, "p.feature", "p.abs_corr")


def target_correlations(feature_table: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = (S,)) -> DataFrame:
    """Per substation, |corr| of each feature with the total over complete, non-zero rows."""
    return correlations(model_rows(feature_table), TARGET, features, by)


def _best_of(wide: DataFrame, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    cands = F.array(*[
        F.struct(
            F.round(F.col(f"`{f}`"), TIE_DECIMALS).alias("r"),
            F.lit(-i).alias("order"),
            F.lit(f).alias("feature"),
            F.col(f"`{f}`").alias("abs_corr"),
        )
        for i, f in enumerate(features)
    ])
    best = F.array_max(F.filter(cands, lambda c: c["abs_corr"].isNotNull()))
    return (
        wide.select(*by, best.alias("b"))
        .where(F.col("b").isNotNull())
        .select(*by, "b.feature", "b.abs_corr")
    )


def max_corr_feature(
    rows: DataFrame,
    target: str = TARGET,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (S,),
) -> DataFrame:
    """The feature with the largest defined |corr| per group (ties to the earlier feature).

    ``rows`` are used as given; groups with no defined correlation give no row.
    """
    by = list(by)
    return _best_of(_abs_corr_wide(rows, target, features, by), features, by)


def best_feature_per_substation(feature_table: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``Substation, feature, abs_corr`` of each substation's strongest feature."""
    return max_corr_feature(model_rows(feature_table), TARGET, features, [S])


def fleet_best_feature(feature_table: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``feature, abs_corr`` of the strongest feature over the pooled fleet."""
    return max_corr_feature(model_rows(feature_table), TARGET, features, [])


def correlation_matrix(
    rows: DataFrame,
    columns: Sequence[str] = (TARGET, *FEATURES),
    by: Sequence[str] = (S,),
) -> DataFrame:
    """Signed correlations of every ordered column pair per group: ``(*by, column_a, column_b, corr)``.

    Each unordered pair is aggregated once, so the matrix is exactly symmetric;
    the diagonal is 1 for a varying column and null for a constant one.
    """
    by = list(by)
    columns = list(columns)
    aggs = []
    for i, a in enumerate(columns):
        aggs.append(_varies(a).alias(f"_v{i}"))
        for j in range(i + 1, len(columns)):
            aggs.append(pearson(a, columns[j]).alias(f"_c{i}_{j}"))
    g = rows.groupBy(*by) if by else rows
    wide = g.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i == j:
                v = F.when(F.col(f"_v{i}"), F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                v = F.col(f"_c{lo}_{hi}")
            cells.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), v.cast("double").alias("corr")))
    return wide.select(*by, F.explode(F.array(*cells)).alias("c")).select(*by, "c.column_a", "c.column_b", "c.corr")


def correlation_matrix_by_substation(feature_table: DataFrame) -> DataFrame:
    """The 6 x 6 correlation matrix of target and features per substation over model rows."""
    return correlation_matrix(model_rows(feature_table))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric and boolean columns in schema order; text and time columns are not features."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (NumericType, BooleanType)) and f.name not in exclude
    ]


def find_max_corr(df: DataFrame, target: str = TARGET, by: Sequence[str] = ()) -> DataFrame:
    """The column most correlated with ``target`` over any feature frame.

    Complete rows with a non-zero substation total are kept, the time key is
    dropped, every other numeric or boolean column is a candidate (booleans as
    0/1), and ties go to the earlier column. Returns ``(*by, feature, abs_corr)``.
    """
    by = list(by)
    rows = drop_time_key(model_rows(df))
    feats = numeric_columns(rows, exclude=[target, *by])
    rows = rows.select(*by, F.col(target).cast("double").alias(target),
                       *[F.col(f"`{c}`").cast("double").alias(c) for c in feats])
    return max_corr_feature(rows, target, feats, by)
