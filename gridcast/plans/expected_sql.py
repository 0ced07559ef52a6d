"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes, over views named after the tables, what the job of the
same name in ``gridcast.plans.jobs`` returns with its default parameters. The
tests compare the two. ``ß`` is spelled out before ``upper`` because DuckDB
maps it to ``ẞ`` where Spark applies the full mapping to ``SS``.
"""

from __future__ import annotations


def _nn(c: str) -> str:
    """NaN as null."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _key(c: str) -> str:
    """Upper-case key, Unicode full mapping for the sharp s."""
    return f"upper(replace({c}, 'ß', 'SS'))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_HF = "date_trunc('hour', ts)"

SPAN = "span AS (SELECT min(date_trunc('hour', ts)) AS s, max(date_trunc('hour', ts)) AS e FROM meter_readings)"
CUT = (
    "cut AS (SELECT s, e, s + to_hours(CAST(floor(0.8 * (epoch(e) - epoch(s)) / 3600) AS BIGINT)) AS c FROM span)"
)
MAPS = "maps AS (SELECT DISTINCT ResourceNode, Substation, BidMapping FROM unit_metadata)"
TOTALS = f"""totals AS (
  SELECT date_trunc('hour', r.ts) AS ts_hour_floor, m.Substation,
         coalesce(sum({_nn('r.actual')}), 0.0) AS actuals_substation_total
  FROM meter_readings r JOIN maps m ON r.BidMapping IS NOT DISTINCT FROM m.BidMapping
  WHERE m.Substation IS NOT NULL AND r.ts IS NOT NULL
  GROUP BY 1, 2)"""
RENEW_TOTALS = f"""renew_totals AS (
  SELECT date_trunc('hour', f.ts) AS ts_hour_floor, m.Substation,
         coalesce(sum({_nn('f.renew_forecast')}), 0.0) AS renew_forecast_substation_total
  FROM renew_forecasts f JOIN unit_metadata m ON f.unit_id IS NOT DISTINCT FROM m.unit_id
  WHERE m.Substation IS NOT NULL AND f.ts IS NOT NULL
  GROUP BY 1, 2)"""
SPINE = "spine AS (SELECT unnest(generate_series(s, e, INTERVAL 1 HOUR)) AS ts_hour_floor FROM span)"
VOLTS = f"""volts AS (
  SELECT date_trunc('hour', v.ts) AS ts_hour_floor, v.Substation, {_nn('v.voltage')} AS voltage
  FROM voltage_readings v, span WHERE date_trunc('hour', v.ts) BETWEEN span.s AND span.e)"""
NODE_MAP = "node_map AS (SELECT DISTINCT ResourceNode, Substation FROM unit_metadata WHERE Substation IS NOT NULL)"
PRICES = f"""prices AS (
  SELECT date_trunc('hour', p.ts) AS ts_hour_floor, n.Substation, avg({_nn('p.lmp')}) AS lmp
  FROM nodal_prices p JOIN node_map n ON p.ResourceNode = n.ResourceNode
  GROUP BY 1, 2)"""
AWV = """awv AS (
  SELECT t.ts_hour_floor, t.Substation, t.actuals_substation_total, v.voltage
  FROM totals t LEFT JOIN volts v
    ON t.ts_hour_floor = v.ts_hour_floor AND t.Substation = v.Substation)"""
FWP = """fwp AS (
  SELECT coalesce(a.ts_hour_floor, p.ts_hour_floor) AS ts_hour_floor,
         coalesce(a.Substation, p.Substation) AS Substation,
         a.actuals_substation_total, a.voltage, p.lmp
  FROM awv a FULL JOIN prices p
    ON a.ts_hour_floor IS NOT DISTINCT FROM p.ts_hour_floor
   AND a.Substation IS NOT DISTINCT FROM p.Substation)"""
FWR = """fwr AS (
  SELECT f.*, r.renew_forecast_substation_total
  FROM fwp f LEFT JOIN renew_totals r
    ON f.ts_hour_floor = r.ts_hour_floor AND f.Substation = r.Substation)"""
ZMAP = "zmap AS (SELECT DISTINCT Substation, zone FROM unit_metadata WHERE Substation IS NOT NULL AND zone IS NOT NULL)"
ZD = f"zd AS (SELECT {_HF} AS ts_hour_floor, zone, {_nn('zonal_demand')} AS zonal_demand FROM zonal_demand)"
ZP = f"zp AS (SELECT {_HF} AS ts_hour_floor, zone, {_nn('zonal_lmp')} AS zonal_lmp FROM zonal_prices)"
FEATURES = """features AS (
  SELECT f.ts_hour_floor, f.Substation, f.actuals_substation_total, f.voltage, f.lmp,
         f.renew_forecast_substation_total, z.zone, d.zonal_demand, p.zonal_lmp
  FROM fwr f
  LEFT JOIN zmap z ON f.Substation = z.Substation
  LEFT JOIN zd d ON z.zone = d.zone AND f.ts_hour_floor = d.ts_hour_floor
  LEFT JOIN zp p ON z.zone = p.zone AND f.ts_hour_floor = p.ts_hour_floor)"""
FEATURE_CTES = (SPAN, MAPS, TOTALS, RENEW_TOTALS, VOLTS, NODE_MAP, PRICES, AWV, FWP, FWR, ZMAP, ZD, ZP, FEATURES)

_NUM = ("actuals_substation_total", "voltage", "lmp", "renew_forecast_substation_total", "zonal_demand", "zonal_lmp")
_COMPLETE = " AND ".join(
    ["ts_hour_floor IS NOT NULL", "Substation IS NOT NULL", "zone IS NOT NULL"]
    + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in _NUM]
)
COMPLETE = f"complete AS (SELECT * FROM features WHERE {_COMPLETE})"
MODEL = "model AS (SELECT * FROM complete WHERE actuals_substation_total <> 0)"
FEATURE_NAMES = ("voltage", "lmp", "renew_forecast_substation_total", "zonal_demand", "zonal_lmp")


def _corr(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) "
        f"THEN covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END"
    )


def _corr_long(by: str) -> str:
    sel = ", ".join(f"abs({_corr(f, 'actuals_substation_total')}) AS c{i}" for i, f in enumerate(FEATURE_NAMES))
    group = f"GROUP BY {by}" if by else ""
    by_sel = f"{by}, " if by else ""
    wide = f"wide AS (SELECT {by_sel}{sel} FROM model {group})"
    parts = " UNION ALL ".join(
        f"SELECT {by_sel}'{f}' AS feature, {i} AS idx, c{i} AS abs_corr FROM wide" for i, f in enumerate(FEATURE_NAMES)
    )
    return f"{wide},\ncorrs AS ({parts})"


# ---------------------------------------------------------------- feeds

LOAD_METER_FEED = f"""SELECT meter_id, {_HF} AS ts_hour_floor, BidMapping, {_nn('actual')} AS actual, received_at
FROM meter_readings"""

LOAD_UNIT_METADATA = f"""SELECT unit_id, BidMapping, ResourceNode, Substation, {_nn('capacity')} AS capacity,
       fuel_type, zone FROM unit_metadata"""

LOAD_RENEW_FEED = f"SELECT {_HF} AS ts_hour_floor, unit_id, {_nn('renew_forecast')} AS renew_forecast FROM renew_forecasts"
LOAD_VOLTAGE_FEED = f"SELECT {_HF} AS ts_hour_floor, Substation, {_nn('voltage')} AS voltage FROM voltage_readings"
LOAD_NODAL_PRICE_FEED = f"SELECT {_HF} AS ts_hour_floor, ResourceNode, {_nn('lmp')} AS lmp FROM nodal_prices"
LOAD_ZONAL_DEMAND_FEED = f"SELECT {_HF} AS ts_hour_floor, zone, {_nn('zonal_demand')} AS zonal_demand FROM zonal_demand"
LOAD_ZONAL_PRICE_FEED = f"SELECT {_HF} AS ts_hour_floor, zone, {_nn('zonal_lmp')} AS zonal_lmp FROM zonal_prices"

# ---------------------------------------------------------------- reports

UNPIVOT_DAILY_REPORTS = (
    "SELECT CAST(CAST(dispatch_date AS DATE) AS TIMESTAMP) + to_hours(h) AS dispatch_date, settlement_point, "
    + "CASE h "
    + " ".join(f"WHEN {i} THEN {_nn(f'hour_{i}')}" for i in range(24))
    + " END AS actual\nFROM daily_reports, range(24) t(h)"
)

PREPROCESS_DAILY_REPORTS = UNPIVOT_DAILY_REPORTS

DAILY_REPORTS_LATEST = UNPIVOT_DAILY_REPORTS.replace("FROM daily_reports", """FROM (
    SELECT * FROM report_publications
    QUALIFY row_number() OVER (PARTITION BY settlement_point, dispatch_date ORDER BY published_at DESC) = 1)""")

SETTLED_GENERATION_HOURLY = _with(
    f"rep AS ({DAILY_REPORTS_LATEST})",
    """r AS (SELECT settlement_point AS b, dispatch_date AS h, actual FROM rep)""",
    f"""m AS (SELECT BidMapping AS b, {_HF} AS h, sum({_nn('actual')}) AS actual
          FROM (SELECT * FROM meter_readings QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC) = 1)
          WHERE BidMapping IS NOT NULL GROUP BY 1, 2)""",
    """v AS (SELECT coalesce(r.b, m.b) AS b, coalesce(r.h, m.h) AS h, r.actual AS report, m.actual AS metered
          FROM r FULL JOIN m ON r.b = m.b AND r.h = m.h)""",
    f"stations AS (SELECT DISTINCT BidMapping AS b, trim({_key('Substation')}) AS Substation FROM unit_metadata WHERE Substation IS NOT NULL)",
) + """
SELECT h AS ts_hour_floor, Substation, sum(coalesce(report, metered)) AS generation,
       count(report) AS from_reports, count(*) - count(report) AS from_meters
FROM v JOIN stations USING (b) WHERE coalesce(report, metered) IS NOT NULL GROUP BY 1, 2"""


def _settled_daily(days: int | None) -> str:
    """Daily settled generation from what had arrived ``days`` days after the end of each day."""
    sql = SETTLED_GENERATION_HOURLY
    if days is not None:
        for table, arrived, day in (("meter_readings", "received_at", "ts"), ("report_publications", "published_at", "dispatch_date")):
            sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {arrived} < CAST({day} AS DATE) + {days + 1})")
    return f"SELECT Substation, CAST(ts_hour_floor AS DATE) AS day, count(*) AS hours, sum(generation) AS generation FROM ({sql}) GROUP BY 1, 2"


SETTLEMENT_CONVERGENCE = f"WITH final AS ({_settled_daily(None)})\n" + " UNION ALL ".join(
    f"""SELECT f.Substation, f.day, {d} AS horizon_days, coalesce(k.hours, 0) AS hours, k.generation, f.generation AS final_generation
FROM final f LEFT JOIN ({_settled_daily(d)}) k ON f.Substation = k.Substation AND f.day = k.day""" for d in (1, 3, 7, 30)
)

REPORT_SUBSTATION_TOTALS = _with(MAPS, f"rep AS ({UNPIVOT_DAILY_REPORTS})") + """
SELECT r.dispatch_date AS ts_hour_floor, m.Substation,
       coalesce(sum(r.actual), 0.0) AS actuals_substation_total
FROM rep r JOIN maps m ON r.settlement_point = m.BidMapping
WHERE r.dispatch_date IS NOT NULL AND m.Substation IS NOT NULL
GROUP BY 1, 2"""

REPORTS_VS_METERS_RECONCILIATION = _with(
    f"rep AS ({UNPIVOT_DAILY_REPORTS})",
    """r AS (SELECT settlement_point AS BidMapping, dispatch_date AS ts_hour_floor, sum(actual) AS report_actual
          FROM rep WHERE dispatch_date IS NOT NULL GROUP BY 1, 2)""",
    f"""m AS (SELECT BidMapping, {_HF} AS ts_hour_floor, sum({_nn('actual')}) AS meter_actual
          FROM meter_readings WHERE BidMapping IS NOT NULL GROUP BY 1, 2)""",
) + """
SELECT coalesce(r.BidMapping, m.BidMapping) AS BidMapping,
       coalesce(r.ts_hour_floor, m.ts_hour_floor) AS ts_hour_floor,
       r.report_actual, m.meter_actual, r.report_actual - m.meter_actual AS diff
FROM r FULL JOIN m ON r.BidMapping = m.BidMapping AND r.ts_hour_floor = m.ts_hour_floor"""

# ---------------------------------------------------------------- roll-ups

SUBSTATION_ACTUAL_TOTALS = _with(MAPS, TOTALS) + "SELECT * FROM totals"
SUBSTATION_RENEW_TOTALS = _with(RENEW_TOTALS) + "SELECT * FROM renew_totals"
DISTINCT_BID_MAPPINGS = "SELECT DISTINCT ResourceNode, Substation, BidMapping FROM unit_metadata"

ACTUALS_WITH_MAPPING = _with(MAPS) + f"""
SELECT r.meter_id, date_trunc('hour', r.ts) AS ts_hour_floor, r.BidMapping, {_nn('r.actual')} AS actual,
       m.ResourceNode, m.Substation
FROM meter_readings r LEFT JOIN maps m ON r.BidMapping IS NOT DISTINCT FROM m.BidMapping"""

RENEW_WITH_METADATA = f"""
SELECT date_trunc('hour', f.ts) AS ts_hour_floor, f.unit_id, {_nn('f.renew_forecast')} AS renew_forecast,
       m.BidMapping, m.ResourceNode, m.Substation, m.capacity, m.fuel_type, m.zone
FROM renew_forecasts f LEFT JOIN unit_metadata m ON f.unit_id IS NOT DISTINCT FROM m.unit_id"""

SUBSTATION_PRICES = _with(NODE_MAP, PRICES) + "SELECT * FROM prices"

# ---------------------------------------------------------------- scoping

NORMALIZE_SUBSTATION_NAMES = f"SELECT DISTINCT Substation, {_key('Substation')} AS substation_key FROM unit_metadata"

SUBSTATION_PROFILE = f"""
WITH units AS (
  SELECT Substation, unit_id, max({_nn('capacity')}) AS cap,
         list(DISTINCT upper(fuel_type)) FILTER (WHERE fuel_type IS NOT NULL) AS fuels
  FROM unit_metadata WHERE Substation IS NOT NULL GROUP BY 1, 2)
SELECT Substation, count(*) AS unit_count, sum(cap) AS total_capacity,
       list_sort(list_distinct(flatten(list(fuels)))) AS fuel_types
FROM units GROUP BY 1"""

SELECT_SUBSTATIONS = "SELECT * FROM unit_metadata WHERE Substation IS NOT NULL"

SCOPED_ACTUALS = f"""
SELECT meter_id, {_HF} AS ts_hour_floor, BidMapping, {_nn('actual')} AS actual, received_at
FROM meter_readings r
WHERE EXISTS (SELECT 1 FROM unit_metadata m WHERE m.Substation IS NOT NULL
              AND m.BidMapping IS NOT DISTINCT FROM r.BidMapping)"""

SCOPED_RENEW_FORECASTS = f"""
SELECT {_HF} AS ts_hour_floor, unit_id, {_nn('renew_forecast')} AS renew_forecast
FROM renew_forecasts f
WHERE EXISTS (SELECT 1 FROM unit_metadata m WHERE m.Substation IS NOT NULL AND m.unit_id = f.unit_id)"""

SCOPED_VOLTAGES = f"""
SELECT {_HF} AS ts_hour_floor, Substation, {_nn('voltage')} AS voltage
FROM voltage_readings v
WHERE EXISTS (SELECT 1 FROM unit_metadata m WHERE m.Substation = v.Substation)"""

# ---------------------------------------------------------------- alignment

HOURLY_SPINE = _with(SPAN, SPINE) + "SELECT ts_hour_floor FROM spine"

SUBSTATION_HOUR_GRID = _with(SPAN, SPINE) + """
SELECT s.ts_hour_floor, m.Substation
FROM spine s, (SELECT DISTINCT Substation FROM unit_metadata WHERE Substation IS NOT NULL) m"""

SPINE_VOLTAGES = _with(SPAN, SPINE, VOLTS) + """
SELECT s.ts_hour_floor, v.Substation, v.voltage
FROM spine s LEFT JOIN volts v ON s.ts_hour_floor = v.ts_hour_floor"""

ACTUALS_WITH_VOLTAGES = _with(SPAN, MAPS, TOTALS, VOLTS, AWV) + "SELECT * FROM awv"
FEATURES_WITH_PRICES = _with(SPAN, MAPS, TOTALS, VOLTS, NODE_MAP, PRICES, AWV, FWP) + "SELECT * FROM fwp"
SINGLE_SUBSTATION_TABLE = _with(
    SPAN, MAPS, TOTALS, VOLTS, AWV,
    f"""own AS (SELECT {_key('Substation')} AS name FROM totals GROUP BY Substation
          ORDER BY sum(actuals_substation_total) DESC, Substation LIMIT 1)""",
    f"nodes AS (SELECT DISTINCT ResourceNode FROM unit_metadata, own WHERE {_key('Substation')} = name)",
    f"prices AS (SELECT {_HF} AS ts_hour_floor, avg({_nn('lmp')}) AS lmp FROM nodal_prices JOIN nodes USING (ResourceNode) WHERE ts IS NOT NULL GROUP BY 1)",
    f"mine AS (SELECT awv.* FROM awv, own WHERE {_key('Substation')} = name)",
) + """
SELECT coalesce(a.ts_hour_floor, p.ts_hour_floor) AS ts_hour_floor, a.Substation, a.actuals_substation_total, a.voltage, p.lmp
FROM mine a FULL JOIN prices p ON a.ts_hour_floor = p.ts_hour_floor"""
FEATURES_WITH_RENEW = _with(SPAN, MAPS, TOTALS, RENEW_TOTALS, VOLTS, NODE_MAP, PRICES, AWV, FWP, FWR) + "SELECT * FROM fwr"

ZONAL_DEMAND_ATTACHED = _with(MAPS, TOTALS, ZMAP, ZD) + """
SELECT t.ts_hour_floor, t.Substation, t.actuals_substation_total, z.zone, d.zonal_demand
FROM totals t LEFT JOIN zmap z ON t.Substation = z.Substation
LEFT JOIN zd d ON z.zone = d.zone AND t.ts_hour_floor = d.ts_hour_floor"""

ZONAL_PRICES_ATTACHED = _with(MAPS, TOTALS, ZMAP, ZP) + """
SELECT t.ts_hour_floor, t.Substation, t.actuals_substation_total, z.zone, p.zonal_lmp
FROM totals t LEFT JOIN zmap z ON t.Substation = z.Substation
LEFT JOIN zp p ON z.zone = p.zone AND t.ts_hour_floor = p.ts_hour_floor"""

SUBSTATION_FEATURE_TABLE = _with(*FEATURE_CTES) + "SELECT * FROM features"

# The measures travel as one struct where the plain table has the voltage.
_MEASURES = ", ".join(f"'{c}': {_nn('v.' + c)}" for c in ("voltage", "reactive_power", "frequency", "temperature"))
FEATURE_TABLE_ALL_MEASURES = (
    _with(*FEATURE_CTES).replace(_nn("v.voltage"), f"{{{_MEASURES}}}").replace("FROM voltage_readings", "FROM station_snapshots")
    + "SELECT * EXCLUDE (voltage), unnest(voltage) FROM features"
)

# ---------------------------------------------------------------- cleaning and selection

COMPLETE_FEATURE_ROWS = _with(*FEATURE_CTES, COMPLETE) + "SELECT * FROM complete"
NONZERO_ACTUAL_ROWS = _with(*FEATURE_CTES) + (
    "SELECT * FROM features WHERE actuals_substation_total IS NULL OR actuals_substation_total <> 0"
)

EXCLUDE_PERIODS = _with(*FEATURE_CTES) + f"""
SELECT * FROM features f
WHERE NOT EXISTS (
  SELECT 1 FROM exclusion_periods p
  WHERE p.period_start <= f.ts_hour_floor AND f.ts_hour_floor <= p.period_end
    AND (p.Substation IS NULL OR {_key('p.Substation')} = {_key('f.Substation')}))"""

APPLY_ZERO_BAND = _with(MAPS, TOTALS) + """
SELECT ts_hour_floor, Substation,
       CASE WHEN abs(actuals_substation_total) <= 1.0 THEN 0.0 ELSE actuals_substation_total END
         AS actuals_substation_total
FROM totals"""

SPLIT = """split AS (
  SELECT f.*, CASE WHEN f.ts_hour_floor >= cut.s AND f.ts_hour_floor < cut.c THEN 'train'
                   WHEN f.ts_hour_floor >= cut.c AND f.ts_hour_floor <= cut.e THEN 'test' END AS split
  FROM features f, cut
  WHERE f.ts_hour_floor >= cut.s AND f.ts_hour_floor <= cut.e)"""

TRAIN_TEST_SPLIT = _with(*FEATURE_CTES, CUT, SPLIT) + "SELECT * FROM split"


def _standardize() -> str:
    stats = ", ".join(
        f"avg({f}) AS m_{i}, stddev_pop({f}) AS s_{i}, min({f}) AS lo_{i}, max({f}) AS hi_{i}"
        for i, f in enumerate(FEATURE_NAMES)
    )
    cols = []
    for c in ("ts_hour_floor", "Substation", "actuals_substation_total", "voltage", "lmp",
              "renew_forecast_substation_total", "zone", "zonal_demand", "zonal_lmp", "split"):
        if c in FEATURE_NAMES:
            i = FEATURE_NAMES.index(c)
            cols.append(
                f"CASE WHEN st.lo_{i} < st.hi_{i} THEN (x.{c} - st.m_{i}) / st.s_{i} ELSE x.{c} - st.m_{i} END AS {c}"
            )
        else:
            cols.append(f"x.{c}")
    return (
        _with(*FEATURE_CTES, CUT, SPLIT,
              f"st AS (SELECT Substation, {stats} FROM split WHERE split = 'train' GROUP BY 1)")
        + f"SELECT {', '.join(cols)} FROM split x LEFT JOIN st ON x.Substation = st.Substation"
    )


STANDARDIZE_FEATURES = _standardize()

TARGET_CORRELATIONS = _with(*FEATURE_CTES, COMPLETE, MODEL, _corr_long("Substation")) + (
    "SELECT Substation, feature, abs_corr FROM corrs"
)

BEST_FEATURE_PER_SUBSTATION = _with(*FEATURE_CTES, COMPLETE, MODEL, _corr_long("Substation")) + """
SELECT Substation, feature, abs_corr FROM (
  SELECT *, row_number() OVER (PARTITION BY Substation ORDER BY round(abs_corr, 12) DESC, idx) AS rn
  FROM corrs WHERE abs_corr IS NOT NULL) WHERE rn = 1"""

FLEET_BEST_FEATURE = _with(*FEATURE_CTES, COMPLETE, MODEL, _corr_long("")) + """
SELECT feature, abs_corr FROM corrs WHERE abs_corr IS NOT NULL
ORDER BY round(abs_corr, 12) DESC, idx LIMIT 1"""


def _corr_matrix() -> str:
    cols = _NUM
    parts = []
    for a in cols:
        for b in cols:
            expr = f"CASE WHEN min({a}) < max({a}) THEN 1.0 END" if a == b else _corr(a, b)
            parts.append(f"SELECT Substation, '{a}' AS column_a, '{b}' AS column_b, {expr} AS corr FROM model GROUP BY 1")
    return _with(*FEATURE_CTES, COMPLETE, MODEL) + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_BY_SUBSTATION = _corr_matrix()

# ---------------------------------------------------------------- market and operations reports

_PRICED = _with(MAPS, TOTALS, NODE_MAP, PRICES)

GENERATION_REVENUE_DAILY = _PRICED + """
SELECT t.Substation, CAST(t.ts_hour_floor AS DATE) AS day, sum(t.actuals_substation_total) AS energy,
       count(p.lmp) AS priced_hours, coalesce(sum(t.actuals_substation_total * p.lmp), 0.0) AS revenue
FROM totals t LEFT JOIN prices p ON t.ts_hour_floor = p.ts_hour_floor AND t.Substation = p.Substation
GROUP BY 1, 2"""

NEGATIVE_PRICE_GENERATION = _PRICED + """
SELECT t.Substation, count(*) AS hours, sum(t.actuals_substation_total) AS energy,
       sum(t.actuals_substation_total * p.lmp) AS cost
FROM totals t JOIN prices p ON t.ts_hour_floor = p.ts_hour_floor AND t.Substation = p.Substation
WHERE p.lmp < 0 AND t.actuals_substation_total > 0
GROUP BY 1"""

CAPACITY_FACTOR_DAILY = _with(MAPS, TOTALS, f"prof AS ({SUBSTATION_PROFILE})") + """
SELECT d.Substation, d.day, d.energy, p.total_capacity AS capacity,
       CASE WHEN p.total_capacity <> 0 THEN d.energy / (p.total_capacity * 24) END AS capacity_factor
FROM (SELECT Substation, CAST(ts_hour_floor AS DATE) AS day, sum(actuals_substation_total) AS energy
      FROM totals GROUP BY 1, 2) d
LEFT JOIN prof p ON d.Substation = p.Substation"""

DAILY_ENERGY_BY_ZONE_FUEL = f"""
WITH mp AS (SELECT DISTINCT BidMapping, zone, upper(fuel_type) AS fuel_type FROM unit_metadata
            WHERE BidMapping IS NOT NULL AND zone IS NOT NULL AND fuel_type IS NOT NULL),
     fine AS (SELECT CAST(r.ts AS DATE) AS day, mp.zone, mp.fuel_type,
                     coalesce(sum({_nn('r.actual')}), 0.0) AS energy
              FROM meter_readings r JOIN mp ON r.BidMapping = mp.BidMapping GROUP BY 1, 2, 3)
SELECT day, zone, fuel_type, sum(energy) AS energy FROM fine
GROUP BY GROUPING SETS ((day, zone, fuel_type), (day, zone), (day))"""

PEAK_HOUR_PER_SUBSTATION = _with(MAPS, TOTALS) + """
SELECT Substation, day, ts_hour_floor AS peak_hour, actuals_substation_total AS peak_total FROM (
  SELECT *, CAST(ts_hour_floor AS DATE) AS day,
         row_number() OVER (PARTITION BY Substation, CAST(ts_hour_floor AS DATE)
                            ORDER BY actuals_substation_total DESC, ts_hour_floor) AS rn
  FROM totals) WHERE rn = 1"""

TOP_SUBSTATIONS_BY_ENERGY = _with(MAPS, TOTALS) + """
SELECT CAST(row_number() OVER (ORDER BY energy DESC, Substation) AS INTEGER) AS rank, Substation, energy
FROM (SELECT Substation, sum(actuals_substation_total) AS energy FROM totals GROUP BY 1)
ORDER BY energy DESC, Substation LIMIT 10"""

RENEW_FORECAST_ERROR = _with(MAPS, TOTALS, RENEW_TOTALS) + """
SELECT r.Substation, count(*) AS hours,
       avg(abs(r.renew_forecast_substation_total - t.actuals_substation_total)) AS mae,
       avg(r.renew_forecast_substation_total - t.actuals_substation_total) AS bias,
       sqrt(avg(pow(r.renew_forecast_substation_total - t.actuals_substation_total, 2))) AS rmse
FROM renew_totals r JOIN totals t ON r.ts_hour_floor = t.ts_hour_floor AND r.Substation = t.Substation
GROUP BY 1"""

# ---------------------------------------------------------------- feed quality


def _quality(feed: str, measure: str) -> str:
    return f"""SELECT '{feed}' AS feed, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS repeated_rows,
       count(*) FILTER (WHERE {measure} IS NULL OR isnan({measure})) AS missing_measure,
       min(ts) AS min_ts, max(ts) AS max_ts FROM {feed}"""


FEED_QUALITY_SUMMARY = "\nUNION ALL\n".join(
    _quality(f, m)
    for f, m in (
        ("meter_readings", "actual"), ("renew_forecasts", "renew_forecast"), ("voltage_readings", "voltage"),
        ("nodal_prices", "lmp"), ("zonal_demand", "zonal_demand"), ("zonal_prices", "zonal_lmp"),
    )
)

UNMAPPED_READINGS = f"""
SELECT BidMapping, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(sum({_nn('actual')}), 0.0) AS actual_sum
FROM meter_readings r
WHERE NOT EXISTS (SELECT 1 FROM unit_metadata m WHERE m.BidMapping IS NOT DISTINCT FROM r.BidMapping)
GROUP BY 1"""

LATE_READINGS_BY_DAY = """
SELECT BidMapping, CAST(ts AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 24 * 3600000000) AS late_readings,
       max((epoch_us(received_at) - epoch_us(ts)) / 3600000000.0) AS max_delay_hours
FROM meter_readings WHERE BidMapping IS NOT NULL GROUP BY 1, 2"""

RESTATED_READINGS = f"""
SELECT meter_id, ts, count(DISTINCT received_at) AS versions,
       arg_min_null({_nn("actual")}, received_at) AS first_actual,
       arg_max_null({_nn("actual")}, received_at) AS last_actual
FROM meter_readings GROUP BY 1, 2 HAVING count(DISTINCT received_at) >= 2"""

DOUBLE_COUNTED_MAPPINGS = """
SELECT BidMapping, count(*) AS mapping_count,
       list_sort(list(DISTINCT ResourceNode) FILTER (WHERE ResourceNode IS NOT NULL)) AS resource_nodes,
       list_sort(list(DISTINCT Substation) FILTER (WHERE Substation IS NOT NULL)) AS substations
FROM (SELECT DISTINCT BidMapping, ResourceNode, Substation FROM unit_metadata WHERE BidMapping IS NOT NULL)
GROUP BY 1 HAVING count(*) > 1"""

ACTUALS_COVERAGE_GAPS = _with(SPAN, SPINE, MAPS, TOTALS) + """,
grid AS (SELECT s.ts_hour_floor, m.Substation FROM spine s,
         (SELECT DISTINCT Substation FROM unit_metadata WHERE Substation IS NOT NULL) m),
miss AS (SELECT g.* FROM grid g WHERE NOT EXISTS (
           SELECT 1 FROM totals t WHERE t.ts_hour_floor = g.ts_hour_floor AND t.Substation = g.Substation)),
runs AS (SELECT m.Substation, m.ts_hour_floor,
                (epoch(m.ts_hour_floor) - epoch(span.s)) / 3600
                - row_number() OVER (PARTITION BY m.Substation ORDER BY m.ts_hour_floor) AS run
         FROM miss m, span)
SELECT Substation, min(ts_hour_floor) AS gap_start, max(ts_hour_floor) AS gap_end, count(*) AS gap_hours
FROM runs GROUP BY Substation, run"""

UPSERT_METER_READINGS = f"""
SELECT meter_id, ts, BidMapping, {_nn('actual')} AS actual, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC) AS rn FROM meter_readings)
WHERE rn = 1"""

STREAM_DAILY_REPORTS = UNPIVOT_DAILY_REPORTS
STREAM_SUBSTATION_TOTALS = SUBSTATION_ACTUAL_TOTALS
STREAM_FEATURE_REFRESH = SUBSTATION_FEATURE_TABLE

VOLTAGE_HOURLY_MEAN = f"""
SELECT {_HF} AS ts_hour_floor, Substation, count(*) AS snapshots,
       avg(CASE WHEN {_nn('voltage')} <> 0 THEN voltage END) AS voltage
FROM voltage_readings GROUP BY 1, 2"""

ZONE_SHARE_DAILY = _with(MAPS, TOTALS, ZMAP) + f"""
SELECT d.Substation, z.zone, d.day, d.energy, dm.zone_demand,
       CASE WHEN dm.zone_demand <> 0 THEN d.energy / dm.zone_demand END AS share
FROM (SELECT Substation, CAST(ts_hour_floor AS DATE) AS day, sum(actuals_substation_total) AS energy
      FROM totals GROUP BY 1, 2) d
JOIN zmap z ON d.Substation = z.Substation
LEFT JOIN (SELECT zone, CAST(ts AS DATE) AS day, sum(hour_demand) AS zone_demand
           FROM (SELECT zone, ts, max({_nn('zonal_demand')}) AS hour_demand
                 FROM zonal_demand WHERE zone IS NOT NULL GROUP BY 1, 2) GROUP BY 1, 2) dm
  ON z.zone = dm.zone AND d.day = dm.day"""

ZONE_NET_LOAD_HOURLY = f"""
WITH d AS (SELECT zone, {_HF} AS ts_hour_floor, avg({_nn('zonal_demand')}) AS zonal_demand FROM zonal_demand GROUP BY 1, 2),
u AS (SELECT DISTINCT unit_id, zone, upper(fuel_type) AS fuel FROM unit_metadata),
f AS (SELECT unit_id, {_HF} AS ts_hour_floor, avg({_nn('renew_forecast')}) AS forecast FROM renew_forecasts GROUP BY 1, 2),
o AS (SELECT zone, ts_hour_floor, sum(forecast) FILTER (fuel = 'WIND') AS wind_forecast, sum(forecast) FILTER (fuel = 'SOLAR') AS solar_forecast
      FROM f JOIN u USING (unit_id) GROUP BY 1, 2)
SELECT zone, ts_hour_floor, zonal_demand, wind_forecast, solar_forecast,
       CASE WHEN coalesce(wind_forecast, solar_forecast) IS NOT NULL
            THEN zonal_demand - coalesce(wind_forecast, 0) - coalesce(solar_forecast, 0) END AS net_load
FROM d LEFT JOIN o USING (zone, ts_hour_floor) WHERE zonal_demand IS NOT NULL"""


ACTUALS_ASOF_VOLTAGES = _with(MAPS, TOTALS, """usable AS (
  SELECT ts, Substation, max(voltage) AS voltage FROM voltage_readings
  WHERE voltage IS NOT NULL AND NOT isnan(voltage) AND voltage <> 0 GROUP BY ALL)""") + """
SELECT t.*, v.ts AS voltage_ts, v.voltage
FROM totals t LEFT JOIN usable v
  ON v.Substation = t.Substation AND v.ts >= t.ts_hour_floor - INTERVAL 5 HOUR AND v.ts < t.ts_hour_floor + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY t.ts_hour_floor, t.Substation ORDER BY v.ts DESC NULLS LAST) = 1"""


def _information() -> str:
    """Mutual information over bins of equally many rows, one feature after another."""
    names = ("voltage", "reactive_power", "frequency", "temperature", "lmp", "renew_forecast_substation_total", "zonal_demand", "zonal_lmp")
    columns = ("actuals_substation_total", *names)
    complete = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in columns)
    smaller = ", ".join(
        f"(10 * (rank() OVER (PARTITION BY Substation ORDER BY round({c}, 6)) - 1)) // count(*) OVER (PARTITION BY Substation) AS bin_{i}" for i, c in enumerate(columns)
    )
    pairs = "\nUNION ALL\n".join(
        f"SELECT Substation, '{c}' AS feature, {i} AS place, bin_{i} AS a, bin_0 AS b, count(*) AS n FROM bins GROUP BY ALL" for i, c in enumerate(names, 1)
    )
    return f"""WITH table_rows AS ({FEATURE_TABLE_ALL_MEASURES}),
bins AS (SELECT Substation, {smaller} FROM table_rows WHERE {complete} AND zone IS NOT NULL AND actuals_substation_total <> 0),
pairs AS ({pairs}),
shares AS (
  SELECT *, sum(n) OVER (PARTITION BY Substation, place) AS every, sum(n) OVER (PARTITION BY Substation, place, a) AS of_a,
         sum(n) OVER (PARTITION BY Substation, place, b) AS of_b FROM pairs),
found AS (SELECT Substation, feature, place, round(sum(n / every * ln(n * every / (of_a * of_b))), 9) AS information FROM shares GROUP BY ALL)
SELECT Substation, feature, information, row_number() OVER (PARTITION BY Substation ORDER BY information DESC, place) AS rank FROM found"""


FEATURE_INFORMATION = _information()
STREAM_SETTLED_GENERATION = SETTLED_GENERATION_HOURLY
