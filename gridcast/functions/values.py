"""Value helpers: missing measures and case-insensitive name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that sums and means skip it, as missing data."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | F.isnan(c)


def case_key(c: Column | str) -> Column:
    """Upper-case comparison key (Unicode full case mapping, no trimming)."""
    return F.upper(_col(c))
