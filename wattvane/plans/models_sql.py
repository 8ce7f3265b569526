"""DuckDB reference SQL for the closed-form models. Regressions are solved with Cramer's rule."""

from wattvane.plans.common_sql import DAILY_DEMAND, MONTH_START, USABLE_DAYS

# Set the variance of a constant predictor to 1. Its covariances are 0, so its coefficient is 0.
_FITS = f"""{USABLE_DAYS},
moments AS (
    SELECT city, count(*) AS day_count, avg(demand) AS my, avg(hdd) AS mh, avg(cdd) AS mc, avg(weekend) AS mw,
        if(min(hdd) = max(hdd), 1, var_pop(hdd)) AS hh, if(min(cdd) = max(cdd), 1, var_pop(cdd)) AS cc,
        if(min(weekend) = max(weekend), 1, var_pop(weekend)) AS ww,
        covar_pop(hdd, cdd) AS hc, covar_pop(hdd, weekend) AS hw, covar_pop(cdd, weekend) AS cw,
        covar_pop(hdd, demand) AS hy, covar_pop(cdd, demand) AS cy, covar_pop(weekend, demand) AS wy,
        var_pop(demand) AS yy
    FROM usable GROUP BY city HAVING count(*) >= 60 AND min(demand) < max(demand)),
fits AS (
    SELECT *, hh * (cc * ww - cw * cw) - hc * (hc * ww - cw * hw) + hw * (hc * cw - cc * hw) AS det,
        (hy * (cc * ww - cw * cw) - hc * (cy * ww - cw * wy) + hw * (cy * cw - cc * wy)) / det AS heating_slope,
        (hh * (cy * ww - cw * wy) - hy * (hc * ww - cw * hw) + hw * (hc * wy - cy * hw)) / det AS cooling_slope,
        (hh * (cc * wy - cy * cw) - hc * (hc * wy - cy * hw) + hy * (hc * cw - cc * hw)) / det AS weekend_effect,
        my - heating_slope * mh - cooling_slope * mc - weekend_effect * mw AS base_load
    FROM moments WHERE det > 1e-10 * hh * cc * ww)"""

DEGREE_DAY_COEFFICIENTS = f"""
WITH {_FITS}
SELECT city, day_count, base_load, heating_slope, cooling_slope, weekend_effect,
    (heating_slope * hy + cooling_slope * cy + weekend_effect * wy) / yy AS r2
FROM fits"""

NORMALIZED_DEMAND = f"""
WITH {_FITS}
SELECT city, {MONTH_START} AS month_start, count(*) AS day_count, avg(demand) AS mean_demand,
    avg(hdd) * max(heating_slope) AS heating_part, avg(cdd) * max(cooling_slope) AS cooling_part,
    mean_demand - heating_part - cooling_part AS normalized_demand
FROM usable JOIN fits USING (city) GROUP BY city, month_start"""

WARMING_SCENARIOS = f"""
WITH {_FITS},
scenarios AS (
    SELECT city, warming, demand, weekend_effect * weekend AS rest,
        heating_slope * hdd AS heating, heating_slope * greatest(65 - t - warming, 0) AS new_heating,
        cooling_slope * cdd AS cooling, cooling_slope * greatest(t + warming - 65, 0) AS new_cooling
    FROM (SELECT *, unnest([2, 4, 6]) AS warming FROM usable) JOIN fits USING (city))
SELECT city, warming, avg(new_heating) - avg(heating) AS heating_change,
    avg(new_cooling) - avg(cooling) AS cooling_change, (heating_change + cooling_change) / avg(demand) AS change_share,
    max(rest + new_heating + new_cooling) - max(rest + heating + cooling) AS peak_change
FROM scenarios GROUP BY city, warming"""

LEVEL_SHIFTS = f"""
WITH {_FITS},
residuals AS (
    SELECT city, obs_date, my,
        demand - base_load - heating_slope * hdd - cooling_slope * cdd - weekend_effect * weekend AS e
    FROM usable JOIN fits USING (city)),
splits AS (
    SELECT *, count(*) OVER earlier AS n1, count(*) OVER later AS n2,
        avg(e) OVER later - avg(e) OVER earlier AS step
    FROM residuals
    WINDOW earlier AS (PARTITION BY city ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY city ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT city, obs_date AS shift_date, step AS shift_size, step / my AS shift_share
FROM splits WHERE n1 >= 30 AND n2 >= 30
QUALIFY 1 = row_number() OVER (PARTITION BY city ORDER BY n1 * n2 * step * step DESC, obs_date)"""

BALANCE_POINTS = f"""
WITH {USABLE_DAYS},
trials AS (
    SELECT *, greatest(b - t, 0) AS h, greatest(t - b, 0) AS c
    FROM (SELECT city, t, demand, unnest(range(50, 76))::INT AS b FROM usable)),
moments AS (
    SELECT city, b, avg(demand) AS my, avg(h) AS mh, avg(c) AS mc, var_pop(h) AS hh, var_pop(c) AS cc,
        covar_pop(h, c) AS hc, covar_pop(h, demand) AS hy, covar_pop(c, demand) AS cy
    FROM trials GROUP BY city, b
    HAVING count(*) FILTER (t < b) >= 20 AND count(*) FILTER (t > b) >= 20 AND min(demand) < max(demand)),
fits AS (
    SELECT city, b, hh * cc - hc * hc AS det, (hy * cc - hc * cy) / det AS heating_slope,
        (hh * cy - hc * hy) / det AS cooling_slope, my - heating_slope * mh - cooling_slope * mc AS base_load
    FROM moments WHERE det > 1e-10 * hh * cc),
scored AS (
    SELECT city, count(*) AS day_count, b AS balance_point, base_load, heating_slope, cooling_slope,
        sqrt(avg(pow(demand - base_load - heating_slope * h - cooling_slope * c, 2))) AS rmse
    FROM trials JOIN fits USING (city, b) GROUP BY ALL)
SELECT * FROM scored QUALIFY 1 = row_number() OVER (PARTITION BY city ORDER BY rmse, balance_point)"""

SMOOTHED_DEMAND = f"""
WITH RECURSIVE {DAILY_DEMAND},
numbered AS MATERIALIZED (
    SELECT *, isodow(obs_date) AS dow, row_number() OVER (PARTITION BY city ORDER BY obs_date) AS n FROM daily),
walk AS (
    SELECT city, n, obs_date, demand, NULL::DOUBLE AS expected, demand AS smoothed_level,
        [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS offsets
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT city, n, obs_date, demand, expected, level + 0.3 * (demand - expected),
        offsets[:dow - 1] || [offsets[dow] + 0.1 * (demand - expected)] || offsets[dow + 1:]
    FROM (
        SELECT d.*, w.offsets, w.smoothed_level AS level, w.smoothed_level + w.offsets[d.dow] AS expected
        FROM walk w JOIN numbered d ON d.city = w.city AND d.n = w.n + 1))
SELECT city, obs_date, demand, expected, smoothed_level FROM walk"""
