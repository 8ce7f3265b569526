"""DuckDB reference queries for the final output tables of the streaming jobs."""

from wattvane.plans.common_sql import (
    GRID,
    HOURLY,
    IS_VALID_RESPONSE,
    READINGS,
    fahrenheit,
)

LANDING_COUNTS = f"""
SELECT feed, feed_key, count(*) FILTER (good) AS good_responses, count(*) FILTER (NOT good) AS bad_responses,
    coalesce(sum(CASE WHEN good THEN json_array_length(payload, path) END), 0)::BIGINT AS record_count,
    max(fetched_at) AS last_fetched_at
FROM (
    SELECT *, {IS_VALID_RESPONSE} AS good,
        CASE feed WHEN 'weather' THEN '$.results' WHEN 'daily' THEN '$.response.data'
            WHEN 'hourly' THEN '$.series[0].data' END AS path
    FROM feed_responses)
GROUP BY ALL"""

DAILY_WEATHER = f"WITH {READINGS} SELECT * FROM fresh_weather"

REGION_DAYS = f"""
WITH {HOURLY}
SELECT region_code, obs_date, avg(demand) AS demand, max(demand) AS peak_demand,
    count(DISTINCT hour_start)::INT AS hour_count, count(DISTINCT hour_start) = 24 AS is_complete
FROM load_points JOIN series_map USING (series_id) GROUP BY ALL"""

LATEST_FIGURES = f"""
WITH {GRID}
SELECT record_id, respondent, subregion, obs_date, type_code, report_zone, amount, received_at FROM figures"""

OUTLIER_ALERTS = f"""
WITH {READINGS}, {GRID}
SELECT if(datatype = 'TMAX', 'too_hot', 'too_cold') AS alert_kind, reading_id AS source_id,
    station_id AS entity, obs_date, {fahrenheit("reading")} AS amount, received_at
FROM readings WHERE (datatype = 'TMAX' AND amount > 130) OR (datatype = 'TMIN' AND amount < -50)
UNION ALL
SELECT 'negative_energy', record_id, respondent, obs_date, amount, received_at FROM grid WHERE amount < 0"""

WEATHER_DEMAND_PAIRS = f"""
WITH {READINGS}, {GRID}
SELECT city, obs_date, tmax, demand
FROM fresh_weather JOIN sites USING (city) JOIN region_demand USING (region_code, obs_date)
WHERE tmax IS NOT NULL"""

FEED_STATUS = f"""
WITH {READINGS}, {GRID}
SELECT *, coalesce(DATE '2024-10-10' - latest_date > 1, true) AS stale
FROM (
    SELECT 'weather' AS feed, station_id AS feed_key,
        max(obs_date) FILTER (datatype IN ('TMAX', 'TMIN') AND reading IS NOT NULL) AS latest_date,
        max(received_at) AS last_received_at
    FROM sites LEFT JOIN readings USING (station_id) GROUP BY station_id
    UNION ALL
    SELECT 'daily', region_code, max(obs_date) FILTER (type_code = 'D' AND amount IS NOT NULL), max(received_at)
    FROM sites LEFT JOIN grid ON respondent = region_code GROUP BY region_code)
WHERE feed_key IS NOT NULL"""

REPORTING_SESSIONS = f"""
WITH {HOURLY},
steps AS (
    SELECT *, date_diff('hour', lag(hour_start) OVER (PARTITION BY series_id ORDER BY hour_start), hour_start) AS step
    FROM loads),
numbered AS (
    SELECT *, count(*) FILTER (step > 3) OVER (PARTITION BY series_id ORDER BY hour_start) AS session_no FROM steps)
SELECT series_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count,
    max(step - 1) FILTER (step > 3) AS outage_hours
FROM numbered GROUP BY series_id, session_no"""

SLIDING_LOAD = f"""
WITH {HOURLY}
SELECT series_id, span_start, count(*) AS point_count, avg(demand) AS mean_demand,
    min(demand) AS min_demand, max(demand) AS max_demand
FROM (
    SELECT *, hour_start - to_hours(hour(hour_start) % 6 + unnest([0, 6, 12, 18])) AS span_start FROM load_points)
GROUP BY ALL"""
