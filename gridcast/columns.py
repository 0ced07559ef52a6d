"""Column names shared by the operators.

The names follow the grid vocabulary used throughout: ``ts_hour_floor`` is the
hour key of every hourly table and ``Substation`` the entity key.
"""

H = "ts_hour_floor"
S = "Substation"
TARGET = "actuals_substation_total"
RENEW_TOTAL = "renew_forecast_substation_total"

# Numeric features of the hourly feature table, in tie-break order.
FEATURES = ("voltage", "lmp", RENEW_TOTAL, "zonal_demand", "zonal_lmp")

FEATURE_TABLE_COLUMNS = (
    H,
    S,
    TARGET,
    "voltage",
    "lmp",
    RENEW_TOTAL,
    "zone",
    "zonal_demand",
    "zonal_lmp",
)
