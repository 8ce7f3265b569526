"""DuckDB reference SQL for the data quality queries."""

from wattvane.plans.common_sql import MONTH_START, STORED, plausible

_ENTITY_DATES = f"""{STORED},
entities AS (
    SELECT 'weather' AS dataset, city AS entity, max(obs_date) AS latest_date FROM weather GROUP BY city
    UNION ALL
    SELECT 'energy', region_code, max(obs_date) FROM energy WHERE region_code IS NOT NULL GROUP BY region_code),
freshness AS (SELECT *, DATE '2024-10-01' - latest_date > 1 AS stale FROM entities)"""

FRESHNESS_BY_ENTITY = f"WITH {_ENTITY_DATES} SELECT * FROM freshness"

_WEATHER_MISSING_COUNT = "4 * count(*) - count(obs_date) - count(nullif(city, '')) - count(tmax) - count(tmin)"
_ENERGY_MISSING_COUNT = """7 * count(*) - count(obs_date) - count(nullif(city, '')) - count(nullif(region_code, ''))
    - count(nullif(type_code, '')) - count(nullif(report_zone, '')) - count(demand) - count(nullif(value_units, ''))"""

QUALITY_BY_DATE = f"""
WITH {STORED},
counts AS (
    SELECT obs_date, count(*) AS weather_rows, 0 AS energy_rows, {_WEATHER_MISSING_COUNT} AS total_missing,
        count(*) FILTER (tmax > 130 OR tmin < -50) AS temp_outliers, 0 AS energy_outliers
    FROM weather GROUP BY obs_date
    UNION ALL
    SELECT obs_date, 0, count(*), {_ENERGY_MISSING_COUNT}, 0, count(*) FILTER (demand < 0) FROM energy GROUP BY obs_date)
SELECT obs_date, sum(COLUMNS(* EXCLUDE obs_date))::BIGINT FROM counts GROUP BY obs_date"""

QUALITY_TOTALS = f"""
WITH {_ENTITY_DATES}
SELECT
    (SELECT {_WEATHER_MISSING_COUNT} FROM weather) + (SELECT {_ENERGY_MISSING_COUNT} FROM energy) AS total_missing,
    (SELECT count(*) FROM weather WHERE tmax > 130 OR tmin < -50) AS temp_outliers,
    (SELECT count(*) FROM energy WHERE demand < 0) AS energy_outliers,
    (SELECT count(*) FROM freshness WHERE stale AND dataset = 'weather') AS stale_cities,
    (SELECT count(*) FROM freshness WHERE stale AND dataset = 'energy') AS stale_regions"""

MERGED_AND_FLAGGED = f"""
WITH {STORED}
SELECT city, obs_date, seq, tmax, tmin, region_code, type_code, report_zone, demand, value_units,
    (city IS NULL)::INT + (obs_date IS NULL)::INT + (tmax IS NULL)::INT + (tmin IS NULL)::INT
        + (region_code IS NULL)::INT + (type_code IS NULL)::INT + (report_zone IS NULL)::INT
        + (demand IS NULL)::INT + (value_units IS NULL)::INT AS missing,
    coalesce(tmax > 130 OR tmin < -50, false) AS temp_outlier,
    coalesce(demand < 0, false) AS energy_outlier
FROM energy FULL JOIN weather USING (city, obs_date)"""

DATASET_FRESHNESS = """
SELECT *, (DATE '2024-10-03' - latest_date)::INT AS age_days, age_days > 1 AS stale, age_days > 2 AS outdated
FROM (
    SELECT 'weather' AS dataset, min(obs_date) AS first_date, max(obs_date) AS latest_date FROM weather_days
    UNION ALL
    SELECT 'energy', min(obs_date), max(obs_date) FROM energy_days)"""

CITY_QUALITY_PROFILE = f"""
WITH {STORED},
w AS (
    SELECT city, count(*) AS weather_rows, max(obs_date) - min(obs_date) + 1 - count(*) AS absent_days,
        2 * count(*) - count(tmax) - count(tmin) AS null_temps,
        count(*) FILTER (tmax > 130 OR tmin < -50) AS temp_outliers,
        count(*) FILTER (tmin > tmax) AS inverted_days
    FROM weather GROUP BY city),
e AS (
    SELECT city, count(*) AS energy_rows, count(*) - count(obs_date) AS undated_rows,
        count(*) - count(demand) AS null_demands, count(*) FILTER (demand < 0) AS energy_outliers,
        count(*) - count(DISTINCT (obs_date, subregion, type_code, report_zone)) AS repeated_rows
    FROM energy GROUP BY city),
joined AS (SELECT * FROM (SELECT city FROM sites) FULL JOIN w USING (city) FULL JOIN e USING (city))
SELECT city, city IN (SELECT city FROM sites) AS listed, coalesce(COLUMNS(* EXCLUDE city), 0) FROM joined"""

BALANCE_VIOLATIONS = f"""
WITH {STORED},
reports AS (
    SELECT city, obs_date, subregion, report_zone, avg(demand) FILTER (type_code = 'D') AS demand,
        avg(demand) FILTER (type_code = 'NG') AS generation, avg(demand) FILTER (type_code = 'TI') AS net_export
    FROM energy WHERE obs_date IS NOT NULL GROUP BY ALL)
SELECT *, demand - (generation - net_export) AS imbalance
FROM reports WHERE abs(imbalance) > 0.01 * greatest(abs(demand), abs(generation), abs(net_export))"""

DEMAND_ANOMALIES = f"""
WITH {STORED},
centred AS (
    SELECT *, {MONTH_START} AS month_start, count(*) OVER peers AS n, median(demand) OVER peers AS group_median
    FROM energy WHERE obs_date IS NOT NULL AND type_code IS NOT NULL AND demand IS NOT NULL
    WINDOW peers AS (PARTITION BY city, type_code, {MONTH_START}))
SELECT seq, city, obs_date, type_code, demand, group_median,
    median(abs(demand - group_median)) OVER (PARTITION BY city, type_code, month_start) AS group_mad
FROM centred WHERE n >= 10 QUALIFY abs(demand - group_median) > 5 * group_mad"""


def _interpolation_sql(column: str) -> str:
    return f"""(
    WITH good AS (SELECT city, obs_date, {column} AS v FROM weather WHERE {plausible(column)} IS NOT NULL)
    SELECT c.city, c.obs_date,
        if(a.obs_date = c.obs_date, a.v,
            a.v + (b.v - a.v) * (c.obs_date - a.obs_date) / (b.obs_date - a.obs_date)) AS {column},
        coalesce(a.obs_date < b.obs_date, false) AS {column}_filled
    FROM calendar c
    ASOF LEFT JOIN good a ON a.city = c.city AND c.obs_date >= a.obs_date
    ASOF LEFT JOIN good b ON b.city = c.city AND c.obs_date <= b.obs_date)"""


INTERPOLATED_WEATHER = f"""
WITH {STORED},
calendar AS (
    SELECT city, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM weather GROUP BY city)
SELECT city, obs_date, tmax, tmin, tmax_filled, tmin_filled
FROM {_interpolation_sql("tmax")} JOIN {_interpolation_sql("tmin")} USING (city, obs_date)"""
