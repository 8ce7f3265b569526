"""DuckDB reference SQL for the dashboard queries."""

from wattvane.plans.common_sql import PAIRS, TEMP_RANGE

_BINNED = f"""{PAIRS},
binned AS (
    SELECT *, ({TEMP_RANGE}) || '°F' AS temp_bin, dayname(obs_date) AS day_name
    FROM points WHERE tmax > -50 AND tmax <= 200)"""

_SELECTIONS = """
selections AS (
    SELECT filter_id, focus_city,
        unnest(list_distinct(coalesce(cities, (SELECT list(DISTINCT city) FROM weather)))) AS city,
        coalesce(start_date, (SELECT min(obs_date) FROM weather)) AS first_day,
        coalesce(end_date, (SELECT max(obs_date) FROM weather)) AS last_day
    FROM view_filters)"""

PAIRED_ROWS = (
    f"WITH {PAIRS} SELECT city, obs_date, * EXCLUDE (city, obs_date) FROM pairs"
)

LATEST_PER_CITY = f"""
WITH {PAIRS}
SELECT city, max(obs_date) AS obs_date,
    last(tmax ORDER BY obs_date, seq) FILTER (tmax IS NOT NULL) AS tmax,
    last(tmin ORDER BY obs_date, seq) FILTER (tmin IS NOT NULL) AS tmin,
    last(demand ORDER BY obs_date, seq) FILTER (demand IS NOT NULL) AS demand
FROM pairs GROUP BY city"""

GEO_OVERVIEW = f"""
SELECT city, obs_date, tmax, tmin, demand, lat, lon,
    CASE WHEN demand <= median(demand) OVER () THEN 'Low' WHEN demand IS NOT NULL THEN 'High' END AS demand_level,
    (v - min(v) OVER ()) / (max(v) OVER () - min(v) OVER () + 0.000001) * 50 + 10 AS marker_size
FROM (SELECT *, if(demand < 0.1, 0.1, demand) AS v FROM ({LATEST_PER_CITY})) LEFT JOIN sites USING (city)"""

ALL_CITY_SERIES = f"""
WITH {PAIRS}
SELECT *
FROM (SELECT obs_date, avg(tmax) AS tmax, avg(tmin) AS tmin FROM weather GROUP BY ALL)
FULL JOIN (
    SELECT obs_date, avg(demand) AS demand FROM energy
    WHERE city IN (SELECT city FROM weather)
        AND obs_date BETWEEN (SELECT min(obs_date) FROM weather) AND (SELECT max(obs_date) FROM weather)
    GROUP BY ALL) USING (obs_date)"""

FOCUS_CITY_SERIES = f"""
WITH {PAIRS}, {_SELECTIONS}
SELECT filter_id, obs_date, seq, city, tmax, tmin, demand
FROM (SELECT * FROM weather FULL JOIN energy USING (city, obs_date)) JOIN selections USING (city)
WHERE city = focus_city AND obs_date BETWEEN first_day AND last_day"""

USAGE_MATRIX = f"""
WITH {_BINNED}
SELECT temp_bin,
    list_position(['<50°F', '50-60°F', '60-70°F', '70-80°F', '80-90°F', '>90°F'], temp_bin)::INT AS bin_no,
    avg(demand) FILTER (day_name = 'Sunday') AS sunday,
    avg(demand) FILTER (day_name = 'Monday') AS monday,
    avg(demand) FILTER (day_name = 'Tuesday') AS tuesday,
    avg(demand) FILTER (day_name = 'Wednesday') AS wednesday,
    avg(demand) FILTER (day_name = 'Thursday') AS thursday,
    avg(demand) FILTER (day_name = 'Friday') AS friday,
    avg(demand) FILTER (day_name = 'Saturday') AS saturday
FROM binned GROUP BY temp_bin"""

DEMAND_HEATMAP = f"""
WITH {PAIRS},
ranged AS (SELECT city, {TEMP_RANGE} AS temp_range, (isodow(obs_date) - 1)::INT AS weekday_no, demand FROM pairs),
city_ranges AS (
    SELECT city, unnest(['<50', '50-60', '60-70', '70-80', '80-90', '>90']) AS temp_range
    FROM (SELECT DISTINCT city FROM ranged)),
cells AS (SELECT *, unnest((SELECT list(DISTINCT weekday_no) FROM ranged)) AS weekday_no FROM city_ranges)
SELECT city, temp_range, weekday_no, avg(demand) AS avg_energy
FROM cells LEFT JOIN ranged USING (city, temp_range, weekday_no) GROUP BY ALL"""

SAVED_FILTER_HEATMAPS = f"""
WITH {_BINNED}, {_SELECTIONS}
SELECT filter_id, temp_bin, day_name, count(*) AS pair_count, avg(demand) AS avg_energy
FROM binned JOIN selections USING (city) WHERE obs_date BETWEEN first_day AND last_day GROUP BY ALL"""

FILTER_OPTIONS = """
SELECT city, row_number() OVER (ORDER BY city) AS list_no,
    min(min(obs_date)) OVER () AS default_start, max(max(obs_date)) OVER () AS default_end
FROM weather_days GROUP BY city"""

PANEL_ROW_COUNTS = f"""
WITH {_BINNED}
SELECT 'freshness' AS panel, 2::BIGINT AS row_count
UNION ALL SELECT 'map', count(DISTINCT city) FROM pairs
UNION ALL SELECT 'series', count(*) FROM ({ALL_CITY_SERIES})
UNION ALL SELECT 'scatter', count(*) FROM points
UNION ALL SELECT 'heatmap', count(DISTINCT temp_bin) FROM binned"""
