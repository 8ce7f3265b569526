"""Shared expressions and CTEs for the DuckDB reference SQL that the named queries are tested against.

The SQL favors clarity, using plain joins and brute force, and shares no code with the Spark implementation.
"""


def parse_date(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast(left({column}, 10) AS DATE) END"


def parse_hour(column: str) -> str:
    pattern = r"\d{8}([01]\d|2[0-3])"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_strptime({column}, '%Y%m%d%H') END"


def parse_number(column: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    number = f"try_cast({column} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({number}) THEN {number} END"


def fahrenheit(tenths_c: str) -> str:
    return f"({tenths_c})::DOUBLE * 0.1::DOUBLE * 9 / 5 + 32"


def plausible(temperature: str) -> str:
    return f"CASE WHEN {temperature} BETWEEN -50 AND 130 THEN {temperature} END"


MONTH_START = "date_trunc('month', obs_date)::DATE"
IN_WINDOW = "obs_date BETWEEN DATE '2024-07-12' AND DATE '2024-10-10'"
IS_VALID_RESPONSE = "coalesce(http_status < 400 AND json_valid(payload), false)"

TEMP_RANGE = """CASE WHEN tmax <= 50 THEN '<50' WHEN tmax <= 60 THEN '50-60' WHEN tmax <= 70 THEN '60-70'
    WHEN tmax <= 80 THEN '70-80' WHEN tmax <= 90 THEN '80-90' WHEN tmax > 90 THEN '>90' END"""

# Parquet statistics exclude NaN, so DuckDB may optimize away a comparison with it. Only isnan is reliable.
STORED = """
weather AS (
    SELECT city, obs_date, if(isnan(tmax), NULL, tmax) AS tmax, if(isnan(tmin), NULL, tmin) AS tmin
    FROM weather_days),
energy AS (SELECT * REPLACE (if(isnan(demand), NULL, demand) AS demand) FROM energy_days)"""

PAIRS = f"""{STORED},
pairs AS (SELECT * FROM energy JOIN weather USING (city, obs_date)),
points AS (SELECT * FROM pairs WHERE tmax IS NOT NULL AND demand IS NOT NULL)"""

DAILY_DEMAND = f"""{STORED},
daily AS (
    SELECT city, obs_date, avg(demand) AS demand
    FROM energy WHERE type_code = 'D' AND demand > 0 AND obs_date IS NOT NULL GROUP BY ALL)"""

USABLE_DAYS = f"""{DAILY_DEMAND},
degree_days AS (
    SELECT city, obs_date, (tmax + tmin) / 2 AS t, greatest(65 - t, 0) AS hdd, greatest(t - 65, 0) AS cdd,
        (isodow(obs_date) >= 6)::DOUBLE AS weekend
    FROM weather WHERE tmax BETWEEN -50 AND 130 AND tmin BETWEEN -50 AND 130),
usable AS (SELECT * FROM degree_days JOIN daily USING (city, obs_date))"""

MEAN_TEMPERATURES = f"""
    {fahrenheit("avg(reading) FILTER (datatype = 'TMAX')")} AS tmax,
    {fahrenheit("avg(reading) FILTER (datatype = 'TMIN')")} AS tmin"""

READINGS = f"""
readings AS (SELECT DISTINCT *, {parse_date("date_text")} AS obs_date FROM station_readings),
fresh_weather AS (
    SELECT city, obs_date, {MEAN_TEMPERATURES}, count(*) AS reading_count
    FROM readings JOIN sites USING (station_id)
    WHERE datatype IN ('TMAX', 'TMIN') AND obs_date IS NOT NULL AND reading IS NOT NULL
    GROUP BY ALL)"""

GRID = f"""
grid AS (
    SELECT DISTINCT *, {parse_date("period_text")} AS obs_date, {parse_number("value_text")} AS amount
    FROM grid_records),
figures AS (
    SELECT * FROM grid WHERE respondent IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY respondent, subregion, obs_date, type_code, report_zone
        ORDER BY received_at DESC, record_id DESC)),
region_demand AS (
    SELECT respondent AS region_code, obs_date, avg(amount) AS demand
    FROM figures WHERE type_code = 'D' AND amount IS NOT NULL GROUP BY ALL)"""

HOURLY = f"""
timed AS (SELECT DISTINCT *, {parse_hour("hour_text")} AS hour_start FROM hourly_points),
series_points AS (
    SELECT *, hour_start::DATE AS obs_date FROM timed WHERE series_id IS NOT NULL AND hour_start IS NOT NULL),
load_points AS (SELECT * FROM series_points WHERE demand IS NOT NULL),
loads AS (SELECT series_id, hour_start, obs_date, avg(demand) AS load FROM load_points GROUP BY ALL)"""


def unnest_records(responses_table: str) -> str:
    """Return a subquery that unnests each response's JSON array into ``record`` and ``record_no`` columns."""
    return f"""(
    SELECT * EXCLUDE (items, payload), unnest(items) AS record, generate_subscripts(items, 1) - 1 AS record_no
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN CASE feed
            WHEN 'weather' THEN json_extract(payload, '$.results[*]')
            WHEN 'daily' THEN json_extract(payload, '$.response.data[*]')
            WHEN 'hourly' THEN json_extract(payload, '$.series[0].data[*]') END END AS items
        FROM {responses_table}))"""


LINE_STATISTICS = """
    count(*) AS pair_count,
    CASE WHEN min(tmax) < max(tmax) AND min(demand) < max(demand) THEN corr(demand, tmax) END AS r,
    CASE WHEN min(tmax) < max(tmax) THEN if(min(demand) = max(demand), 1, regr_r2(demand, tmax)) END AS r2,
    CASE WHEN min(tmax) < max(tmax) THEN regr_slope(demand, tmax) END AS slope,
    CASE WHEN min(tmax) < max(tmax) THEN regr_intercept(demand, tmax) END AS intercept"""
