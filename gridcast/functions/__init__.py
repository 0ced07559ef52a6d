"""Column expressions: time flooring, NaN handling and name keys."""

from gridcast.functions.time import (
    add_hours,
    ceil_hour,
    floor_hour_value,
    hour_floor,
    hours_between,
    ntz,
    to_ntz_value,
)
from gridcast.functions.values import case_key, is_missing, nan_to_null

__all__ = [
    "add_hours",
    "case_key",
    "ceil_hour",
    "floor_hour_value",
    "hour_floor",
    "hours_between",
    "is_missing",
    "nan_to_null",
    "ntz",
    "to_ntz_value",
]
