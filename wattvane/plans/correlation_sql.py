"""DuckDB reference SQL for the correlation queries."""

from wattvane.plans.common_sql import LINE_STATISTICS, PAIRS

POOLED_LINE = f"WITH {PAIRS} SELECT {LINE_STATISTICS} FROM points"

CITY_LINES = f"WITH {PAIRS} SELECT city, {LINE_STATISTICS} FROM points GROUP BY city"

FITTED_POINTS = f"""
WITH {PAIRS}
SELECT seq, city, obs_date, tmax, demand, intercept + slope * tmax AS fitted
FROM points JOIN ({CITY_LINES}) USING (city)"""

RANK_CORRELATIONS = f"""
WITH {PAIRS},
placed AS (
    SELECT city, type_code, tmax, demand,
        row_number() OVER (PARTITION BY city, type_code ORDER BY tmax) AS x_place,
        row_number() OVER (PARTITION BY city, type_code ORDER BY demand) AS y_place
    FROM points),
ranked AS (
    SELECT city, type_code,
        avg(x_place) OVER (PARTITION BY city, type_code, tmax) AS x,
        avg(y_place) OVER (PARTITION BY city, type_code, demand) AS y
    FROM placed)
SELECT city, type_code, count(*) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rho
FROM ranked GROUP BY city, type_code"""
