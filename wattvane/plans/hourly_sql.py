"""DuckDB reference SQL for the hourly load queries."""

from wattvane.plans.common_sql import GRID, HOURLY, MONTH_START

LOAD_PROFILE = f"""
WITH {HOURLY}
SELECT series_id, isodow(obs_date) >= 6 AS is_weekend, hour(hour_start)::INT AS hour_no, count(*) AS hour_count,
    avg(load) AS mean_load, median(load) AS median_load, avg(load) / nullif(max(overall), 0) AS load_index
FROM (SELECT *, avg(load) OVER (PARTITION BY series_id) AS overall FROM loads) GROUP BY ALL"""

PEAKS_AND_RAMPS = f"""
WITH {HOURLY}
SELECT h.series_id, h.obs_date, count(*)::INT AS hour_count, max(h.load) AS peak_load,
    first(hour(h.hour_start) ORDER BY h.load DESC, h.hour_start)::INT AS peak_hour,
    CASE WHEN max(h.load) > 0 THEN avg(h.load) / max(h.load) END AS load_factor,
    max(h.load - p.load) AS max_ramp
FROM loads h LEFT JOIN loads p ON p.series_id = h.series_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
GROUP BY ALL"""

DURATION_CURVES = f"""
WITH {HOURLY},
ranked AS (
    SELECT series_id, list(load ORDER BY load DESC) AS sorted,
        unnest([1, 5, 10, 25, 50, 75, 90, 95, 99, 100]) AS pct_hours
    FROM loads GROUP BY series_id),
levels AS (SELECT series_id, pct_hours, sorted[(pct_hours * len(sorted) + 99) // 100] AS load_level FROM ranked)
SELECT series_id, pct_hours, load_level, count(*) AS hours_reached
FROM levels JOIN loads USING (series_id) WHERE load >= load_level GROUP BY ALL"""

COINCIDENT_PEAKS = f"""
WITH {HOURLY},
converted AS (
    SELECT {MONTH_START} AS month_start, series_id, hour_start,
        avg(if(value_units = 'kilowatthours', demand / 1000, demand)) AS load
    FROM load_points GROUP BY ALL),
peaks AS (
    SELECT month_start, hour_start AS peak_time, sum(load) AS system_load
    FROM converted GROUP BY month_start, hour_start
    QUALIFY 1 = row_number() OVER (PARTITION BY month_start ORDER BY sum(load) DESC, hour_start))
SELECT month_start, series_id, peak_time, system_load, max(load) FILTER (hour_start = peak_time) AS load_at_peak,
    max(load) AS own_peak, load_at_peak / nullif(system_load, 0) AS peak_share
FROM converted JOIN peaks USING (month_start) GROUP BY month_start, series_id, peak_time, system_load"""

FLATLINE_PERIODS = f"""
WITH {HOURLY},
marked AS (
    SELECT *, (lag(load) OVER hours = load AND lag(hour_start) OVER hours = hour_start - INTERVAL 1 HOUR)
        IS NOT TRUE AS opens
    FROM loads WINDOW hours AS (PARTITION BY series_id ORDER BY hour_start)),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY series_id ORDER BY hour_start) AS run FROM marked)
SELECT series_id, min(hour_start) AS start_hour, max(hour_start) AS end_hour, count(*)::INT AS hour_count,
    max(load) AS stuck_load
FROM runs GROUP BY series_id, run HAVING count(*) >= 6"""

RECONCILED_TOTALS = f"""
WITH {GRID}, {HOURLY},
reported AS (
    SELECT region_code, obs_date, demand AS daily_total FROM region_demand JOIN series_map USING (region_code)),
metered AS (
    SELECT region_code, obs_date, 24 * avg(demand) AS hourly_total
    FROM load_points JOIN series_map USING (series_id) GROUP BY ALL)
SELECT *, hourly_total / nullif(daily_total, 0) AS ratio, coalesce(daily_total, hourly_total) AS best_total
FROM reported FULL JOIN metered USING (region_code, obs_date)"""

REPAIRED_LOAD = f"""
WITH {HOURLY},
raw AS (
    SELECT series_id, hour_start,
        avg(demand::DOUBLE * if(value_units = 'kilowatthours', 1, 1000)) / 1000 AS raw_load
    FROM load_points GROUP BY ALL),
hours AS (
    SELECT series_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM raw GROUP BY series_id),
compared AS (
    SELECT *, count(raw_load) OVER six = 6 AND min(raw_load) OVER six = max(raw_load) OVER six AS ends_stuck,
        median(if(raw_load > 0, raw_load, NULL)) OVER (PARTITION BY series_id, hour_start::DATE) AS day_median
    FROM hours LEFT JOIN raw USING (series_id, hour_start)
    WINDOW six AS (PARTITION BY series_id ORDER BY hour_start ROWS 5 PRECEDING)),
judged AS (
    SELECT *, CASE WHEN raw_load IS NULL THEN 'missing' WHEN raw_load <= 0 THEN 'not_positive'
        WHEN bool_or(ends_stuck) OVER ahead THEN 'stuck' WHEN raw_load > 3 * day_median THEN 'spike'
        ELSE 'ok' END AS verdict
    FROM compared
    WINDOW ahead AS (PARTITION BY series_id ORDER BY hour_start ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)),
profiled AS (
    SELECT *, avg(if(verdict = 'ok', raw_load, NULL)) OVER (PARTITION BY series_id, hour(hour_start)) AS profile
    FROM judged),
sound AS (SELECT series_id, hour_start, raw_load / profile AS ratio FROM profiled WHERE verdict = 'ok')
SELECT p.series_id, p.hour_start, raw_load, verdict,
    if(verdict = 'ok', raw_load, profile * coalesce(
        b.ratio + (a.ratio - b.ratio) * epoch(p.hour_start - b.hour_start) / epoch(a.hour_start - b.hour_start),
        b.ratio, a.ratio)) AS clean_load
FROM profiled p
ASOF LEFT JOIN sound b ON b.series_id = p.series_id AND b.hour_start < p.hour_start
ASOF LEFT JOIN sound a ON a.series_id = p.series_id AND a.hour_start > p.hour_start"""
