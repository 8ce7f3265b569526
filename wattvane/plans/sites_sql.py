"""DuckDB reference SQL for the site queries. Uses brute-force search, so it only suits small tables."""

from wattvane.plans.common_sql import STORED

SITE_CHECKS = """
SELECT city, series_id,
    count(station_id) OVER (PARTITION BY station_id) AS station_sites,
    count(region_code) OVER (PARTITION BY region_code) AS region_sites,
    count(*) OVER (PARTITION BY lower(trim(city, ' '))) - 1 AS name_twins,
    coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS coordinates_ok,
    coordinates_ok AND station_id IS NOT NULL AND region_code IS NOT NULL AS site_ok
FROM sites LEFT JOIN series_map USING (region_code)"""

SHARED_FEED_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.city, b.city AS other FROM sites a JOIN sites b USING (station_id)
    UNION
    SELECT a.city, b.city FROM sites a JOIN sites b USING (region_code)),
reachable AS (
    SELECT city, city AS other FROM sites
    UNION
    SELECT r.city, l.other FROM reachable r JOIN links l ON l.city = r.other)
SELECT city, group_city, count(*) OVER members AS site_count,
    count(DISTINCT station_id) OVER members AS station_count,
    count(DISTINCT region_code) OVER members AS region_count
FROM (SELECT city, min(other) AS group_city FROM reachable GROUP BY city) JOIN sites USING (city)
WINDOW members AS (PARTITION BY group_city)"""

_DISTANCES = """
placed AS (SELECT * FROM sites WHERE abs(lat) <= 90 AND abs(lon) <= 180),
distances AS (
    SELECT a.city, a.station_id, b.city AS other, b.station_id AS other_station,
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
    FROM placed a JOIN placed b ON a.city <> b.city)"""

BACKUP_STATIONS = f"""
WITH {_DISTANCES}
SELECT city, other AS backup_city, other_station AS backup_station, km AS distance_km
FROM placed LEFT JOIN (
    SELECT * FROM distances WHERE other_station IS NOT NULL AND other_station IS DISTINCT FROM station_id
    QUALIFY 1 = row_number() OVER (PARTITION BY city ORDER BY km, other)) USING (city)"""

NEIGHBOUR_DISAGREEMENTS = f"""
WITH {STORED}, {_DISTANCES},
neighbours AS (
    SELECT city, other FROM distances WHERE km <= 200
    QUALIFY 5 >= row_number() OVER (PARTITION BY city ORDER BY km, other)),
good AS (SELECT * FROM weather WHERE tmax BETWEEN -50 AND 130)
SELECT own.city, own.obs_date, own.tmax, median(near.tmax) AS neighbour_tmax, count(*)::INT AS neighbour_count
FROM good own JOIN neighbours n USING (city) JOIN good near ON near.city = n.other AND near.obs_date = own.obs_date
GROUP BY ALL HAVING neighbour_count >= 2 AND round(abs(own.tmax - neighbour_tmax), 6) > 15"""
