"""DuckDB reference SQL for the feed monitoring queries."""

from wattvane.plans.common_sql import (
    GRID,
    HOURLY,
    IS_VALID_RESPONSE,
    MEAN_TEMPERATURES,
    READINGS,
    STORED,
    plausible,
    unnest_records,
    parse_date,
)

FEED_HEALTH = f"""
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
    count(*) FILTER (attempt_no > 1) AS retries,
    count(*) FILTER (http_status IS NULL) AS no_reply,
    count(*) FILTER (http_status >= 400) AS http_errors,
    count(*) FILTER (http_status < 400 AND NOT {IS_VALID_RESPONSE}) AS bad_bodies,
    count(*) FILTER ({IS_VALID_RESPONSE}) AS successes,
    quantile_cont(elapsed_ms::DOUBLE, 0.5) AS median_ms, quantile_cont(elapsed_ms::DOUBLE, 0.95) AS p95_ms
FROM feed_responses GROUP BY ALL"""

FIELD_DRIFT = f"""
WITH answers AS MATERIALIZED (SELECT * FROM feed_responses WHERE feed IN ('weather', 'daily') AND {IS_VALID_RESPONSE}),
objects AS (
    SELECT feed, feed_key, record, count(*) OVER (PARTITION BY feed) AS records
    FROM {unnest_records("answers")} WHERE json_type(record) = 'OBJECT')
SELECT feed, field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type) END AS json_type,
    count(*) AS record_count, count(DISTINCT feed_key) AS key_count, count(*) / max(records) AS record_share
FROM objects, json_each(record) field GROUP BY ALL"""

ARRIVAL_LAG = f"""
WITH {READINGS}, {GRID}, {HOURLY},
lags AS (
    SELECT dataset, (received_at::DATE - obs_date)::INT AS lag_days, count(*) AS record_count
    FROM (
        SELECT 'station_readings' AS dataset, received_at, obs_date FROM readings
        UNION ALL SELECT 'grid_records', received_at, obs_date FROM grid
        UNION ALL SELECT 'hourly_points', received_at, hour_start::DATE FROM timed)
    WHERE obs_date IS NOT NULL GROUP BY ALL)
SELECT *, sum(record_count) OVER (PARTITION BY dataset ORDER BY lag_days)
    / sum(record_count) OVER (PARTITION BY dataset) AS share_arrived
FROM lags"""

BACKFILL_RANGES = f"""
WITH {STORED},
wanted AS (
    SELECT *, unnest(generate_series(DATE '2024-07-12', DATE '2024-10-10', INTERVAL 1 DAY))::DATE AS obs_date
    FROM (
        SELECT city, 'weather' AS dataset, station_id AS feed_key FROM sites
        UNION ALL
        SELECT city, 'energy', region_code FROM sites)),
covered AS (
    SELECT city, 'weather' AS dataset, obs_date FROM weather WHERE tmax IS NOT NULL AND tmin IS NOT NULL
    UNION
    SELECT city, 'energy', obs_date FROM energy WHERE demand IS NOT NULL),
lacking AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY city, dataset ORDER BY obs_date))::INT AS run
    FROM wanted ANTI JOIN covered USING (city, dataset, obs_date))
SELECT city, dataset, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*)::INT AS gap_days, feed_key
FROM lacking GROUP BY city, dataset, feed_key, run"""

FORECAST_SKILL = f"""
WITH {READINGS},
observed AS (SELECT station_id, obs_date, {MEAN_TEMPERATURES} FROM readings GROUP BY ALL),
errors AS (
    SELECT f.station_id, lead_days,
        ({plausible("f.tmax")} + {plausible("f.tmin")} - {plausible("o.tmax")} - {plausible("o.tmin")}) / 2 AS error
    FROM weather_forecasts f JOIN observed o ON o.station_id = f.station_id AND obs_date = {parse_date("date_text")}
    WHERE NOT isnan(error) AND lead_days IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY f.station_id, obs_date, lead_days ORDER BY received_at DESC, forecast_id DESC))
SELECT station_id, lead_days, count(*) AS day_count, avg(error) AS bias, avg(abs(error)) AS mean_error,
    sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL"""
