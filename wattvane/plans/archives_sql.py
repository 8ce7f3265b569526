"""DuckDB reference SQL for the archive queries."""

from wattvane.plans.common_sql import GRID, MONTH_START, READINGS, STORED

WEATHER_ARCHIVE = f"""
WITH {STORED}, {READINGS}
SELECT city, obs_date, coalesce(f.tmax, w.tmax) AS tmax, coalesce(f.tmin, w.tmin) AS tmin,
    CASE WHEN w.city IS NULL THEN 'inserted' WHEN f.city IS NULL THEN 'kept' ELSE 'updated' END AS merge_action
FROM weather w FULL JOIN fresh_weather f USING (city, obs_date)"""

ENERGY_ARCHIVE = f"""
WITH {STORED}, {GRID},
fresh AS (
    SELECT city, obs_date, subregion, type_code, report_zone, amount AS demand, 'primary' AS feed_source
    FROM figures JOIN sites ON respondent = region_code),
last_rows AS (
    SELECT city, obs_date, subregion, type_code, report_zone, demand, feed_source
    FROM energy WHERE obs_date IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY city, obs_date, subregion, type_code, report_zone)),
candidates AS (
    SELECT *, true AS is_fresh FROM fresh
    UNION ALL
    SELECT *, false FROM last_rows s
    WHERE feed_source <> 'fallback'
        OR NOT EXISTS (SELECT 1 FROM fresh f WHERE f.city = s.city AND f.obs_date = s.obs_date))
SELECT * EXCLUDE is_fresh,
    CASE WHEN NOT is_fresh THEN 'kept' WHEN count(*) OVER slot = 2 THEN 'updated' ELSE 'inserted' END AS merge_action
FROM candidates
WINDOW slot AS (PARTITION BY city, obs_date, subregion, type_code, report_zone)
QUALIFY is_fresh = max(is_fresh) OVER slot"""

MONTHLY_MANIFEST = f"""
SELECT dataset, {MONTH_START} AS month_start, count(*) AS row_count, count(DISTINCT city) AS city_count,
    min(obs_date) AS first_date, max(obs_date) AS last_date
FROM (
    SELECT 'weather' AS dataset, city, obs_date FROM weather_days
    UNION ALL
    SELECT 'energy', city, obs_date FROM energy_days)
GROUP BY ALL"""

REVISION_HISTORY = f"""
WITH {GRID},
opening AS (
    SELECT * FROM grid WHERE respondent IS NOT NULL AND obs_date IS NOT NULL
    WINDOW received AS (
        PARTITION BY respondent, subregion, obs_date, type_code, report_zone ORDER BY received_at, record_id)
    QUALIFY row_number() OVER received = 1 OR amount IS DISTINCT FROM lag(amount) OVER received)
SELECT record_id, respondent, subregion, obs_date, type_code, report_zone, amount,
    (row_number() OVER versions)::INT AS version_no, received_at AS valid_from,
    lead(received_at) OVER versions AS valid_to
FROM opening
WINDOW versions AS (
    PARTITION BY respondent, subregion, obs_date, type_code, report_zone ORDER BY received_at, record_id)"""

EXACT_COVERAGE_COUNTS = f"""
SELECT ['state_month', 'state', NULL, 'all'][grouping(state_name, month_start) + 1] AS grain,
    state_name, month_start, count(*) AS row_count, count(DISTINCT (city, obs_date)) AS city_days,
    count(DISTINCT (city, subregion, type_code, report_zone)) AS series_count
FROM (SELECT *, {MONTH_START} AS month_start FROM energy_days WHERE obs_date IS NOT NULL)
LEFT JOIN sites USING (city)
GROUP BY ROLLUP (state_name, month_start) HAVING count(*) > 0"""
