"""Join helpers.

``join_on`` is an equi-join on same-named keys in which missing keys match each
other, the way the asset tables are keyed: a reading with no bid mapping still
pairs with metadata rows that have none. Spark plans ``<=>`` as an ordinary
hash-join key, so these joins still broadcast or shuffle like any equi-join.

``broadcast_if_bounded`` broadcasts a dimension only after proving that it has
at most ``max_rows`` rows; beyond that the join falls back to a shuffle join.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions at or below this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 500_000


_checked: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them.

    The answer is remembered for the DataFrame object, so dimensions derived
    from one loaded table share a single check.
    """
    seen = _checked.setdefault(df, {})
    if max_rows not in seen:
        seen[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return seen[max_rows]


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, *, source: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``source`` is a table that ``df`` is derived from by filters, projections
    or de-duplication, so that ``df`` has no more rows than it; the bound is
    then proven once on the source, without computing ``df``.
    """
    bounded = has_at_most(source if source is not None else df, max_rows)
    return F.broadcast(df) if bounded else df


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join on ``keys`` with each key emitted once.

    With ``null_safe`` a null key equals a null key. Key columns come from the
    left side, from the right side for right joins and from whichever side has
    them for full joins. Other columns present on both sides get ``suffixes``.
    """
    keys = list(keys)
    how = how.lower().replace("_outer", "").replace("outer", "full")
    if not null_safe:
        return left.join(right, keys, how)
    lcols = [c for c in left.columns]
    rcols = [c for c in right.columns]
    la, ra = left.alias("_l"), right.alias("_r")
    cond = reduce(
        lambda a, b: a & b,
        [F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`")) for k in keys],
    )
    joined = la.join(ra, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    if how in ("full",):
        key_cols = [F.coalesce(F.col(f"_l.`{k}`"), F.col(f"_r.`{k}`")).alias(k) for k in keys]
    elif how in ("right",):
        key_cols = [F.col(f"_r.`{k}`").alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.`{k}`").alias(k) for k in keys]
    lrest = [c for c in lcols if c not in keys]
    rrest = [c for c in rcols if c not in keys]
    clash = set(lrest) & set(rrest)
    out = key_cols
    out += [F.col(f"_l.`{c}`").alias(c + suffixes[0] if c in clash else c) for c in lrest]
    out += [F.col(f"_r.`{c}`").alias(c + suffixes[1] if c in clash else c) for c in rrest]
    return joined.select(*out)
