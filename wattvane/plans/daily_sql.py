"""DuckDB reference SQL for the daily trend queries."""

from wattvane.plans.common_sql import (
    DAILY_DEMAND,
    MONTH_START,
    STORED,
    TEMP_RANGE,
    USABLE_DAYS,
    plausible,
)

CITY_DAY_PANEL = f"""
WITH {STORED},
days AS (
    SELECT city, obs_date, tmax, tmin,
        avg(demand) FILTER (type_code = 'D') AS demand,
        avg(demand) FILTER (type_code = 'DF') AS forecast,
        avg(demand) FILTER (type_code = 'NG') AS generation,
        avg(demand) FILTER (type_code = 'TI') AS net_export,
        avg(demand) FILTER (feed_source = 'fallback') AS fallback_demand,
        count(seq) AS energy_rows
    FROM weather FULL JOIN energy USING (city, obs_date) WHERE obs_date IS NOT NULL GROUP BY ALL)
SELECT city, obs_date, state_name, days.* EXCLUDE (city, obs_date) FROM days LEFT JOIN sites USING (city)"""

MONTHLY_DEGREE_DAYS = f"""
WITH {USABLE_DAYS}
SELECT city, {MONTH_START} AS month_start, count(*) AS day_count, sum(hdd) AS heating_degree_days,
    sum(cdd) AS cooling_degree_days, avg(demand) AS mean_demand
FROM degree_days LEFT JOIN daily USING (city, obs_date) GROUP BY ALL"""

DEMAND_ROLLUP = f"""
WITH {DAILY_DEMAND}
SELECT CASE grouping(month_start, state_name, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
    month_start, state_name, city, count(*) AS city_days, avg(demand) AS mean_demand,
    max(demand) AS peak_demand, avg({plausible("tmax")}) AS mean_tmax
FROM (SELECT *, {MONTH_START} AS month_start FROM daily)
LEFT JOIN weather USING (city, obs_date) LEFT JOIN sites USING (city)
GROUP BY ROLLUP (month_start, state_name, city) HAVING count(*) > 0"""

ROLLING_TRENDS = f"""
WITH {DAILY_DEMAND},
days AS (
    SELECT city, obs_date, demand, {plausible("tmax")} AS tmax FROM daily FULL JOIN weather USING (city, obs_date))
SELECT d.city, d.obs_date, d.demand,
    avg(p.demand) FILTER (p.obs_date > d.obs_date - 7) AS demand_7d,
    avg(p.demand) AS demand_30d, count(p.demand) AS days_30d,
    avg(p.tmax) FILTER (p.obs_date > d.obs_date - 7) AS tmax_7d, avg(p.tmax) AS tmax_30d
FROM daily d JOIN days p ON p.city = d.city AND p.obs_date BETWEEN d.obs_date - 29 AND d.obs_date
GROUP BY ALL"""

PEAK_DEMAND_DAYS = f"""
WITH {DAILY_DEMAND}
SELECT city, year(obs_date)::INT AS year_no,
    (row_number() OVER (PARTITION BY city, year_no ORDER BY demand DESC, obs_date))::INT AS rank_no,
    obs_date, demand, demand / avg(demand) OVER (PARTITION BY city, year_no) AS peak_ratio, tmax, tmin
FROM daily LEFT JOIN weather USING (city, obs_date) QUALIFY rank_no <= 5"""

HEAT_WAVES = f"""
WITH {DAILY_DEMAND},
days AS (SELECT * FROM weather LEFT JOIN daily USING (city, obs_date)),
hot AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY city ORDER BY obs_date))::INT AS run
    FROM days WHERE tmax > 90 AND tmax <= 130),
mild AS (SELECT city, avg(demand) AS usual FROM days WHERE tmax BETWEEN -50 AND 90 GROUP BY city)
SELECT city, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS day_count,
    max(tmax) AS peak_tmax, avg(demand) AS mean_demand, avg(demand) / usual AS uplift
FROM hot LEFT JOIN mild USING (city) GROUP BY city, run, usual HAVING count(*) >= 3"""

LAGGED_CORRELATIONS = f"""
WITH {DAILY_DEMAND}
SELECT d.city, (d.obs_date - w.obs_date)::INT AS lag_days, count(*) AS pair_count,
    CASE WHEN min(tmax) < max(tmax) AND min(demand) < max(demand) THEN corr(demand, tmax) END AS r
FROM daily d JOIN weather w ON w.city = d.city AND w.obs_date BETWEEN d.obs_date - 7 AND d.obs_date
WHERE tmax BETWEEN -50 AND 130 GROUP BY ALL"""

YEAR_OVER_YEAR = f"""
WITH {DAILY_DEMAND},
days AS (
    SELECT *, {MONTH_START} AS month_start FROM daily JOIN weather USING (city, obs_date)
    WHERE tmax BETWEEN -50 AND 130)
SELECT d.city, d.month_start, count(*) AS matched_days, avg(d.demand) AS mean_demand,
    avg(p.demand) AS prior_demand, avg(d.demand) / avg(p.demand) AS demand_ratio,
    avg(d.tmax) AS mean_tmax, avg(p.tmax) AS prior_tmax
FROM days d JOIN days p ON p.city = d.city AND p.obs_date = d.obs_date - 364 GROUP BY ALL"""

DEMAND_WITH_LATEST_WEATHER = f"""
WITH {STORED}
SELECT seq, e.city, e.obs_date, demand, w.obs_date AS weather_date, tmax,
    (e.obs_date - w.obs_date)::INT AS age_days, age_days > 2 AS outdated
FROM energy e
ASOF LEFT JOIN (SELECT * FROM weather WHERE tmax IS NOT NULL) w ON e.city = w.city AND e.obs_date >= w.obs_date"""

FORECAST_ACCURACY = f"""
WITH {STORED},
days AS (
    SELECT city, obs_date, avg(demand) FILTER (type_code = 'D') AS a, avg(demand) FILTER (type_code = 'DF') AS f
    FROM energy WHERE demand > 0 GROUP BY ALL)
SELECT city, {TEMP_RANGE} AS temp_range, count(*) AS day_count, avg(abs(f - a) / a) AS mape,
    sqrt(avg((f - a) * (f - a))) AS rmse, sum(f) / sum(a) AS bias_ratio
FROM days JOIN weather USING (city, obs_date)
WHERE a IS NOT NULL AND f IS NOT NULL AND tmax BETWEEN -50 AND 130 GROUP BY ALL"""
