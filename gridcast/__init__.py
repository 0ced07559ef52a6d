"""gridcast: hourly power-grid analytics on Spark.

Daily generation reports and interval meter readings are reshaped into hourly
series, rolled up per substation through the unit metadata, aligned with
voltages, nodal and zonal prices, zonal demand and renewable forecasts, and fed
to feature selection and random-forest forecasting. Every operator is a plain
``DataFrame -> DataFrame`` function, so one job covers a whole fleet of
substations; substation is a column, never a driver-side loop.
"""

from gridcast.columns import (
    FEATURES,
    FEATURE_TABLE_COLUMNS,
    H,
    S,
    TARGET,
)

__all__ = ["FEATURES", "FEATURE_TABLE_COLUMNS", "H", "S", "TARGET"]
