"""DuckDB reference SQL for the ingestion queries."""

from wattvane.plans.common_sql import (
    HOURLY,
    IN_WINDOW,
    IS_VALID_RESPONSE,
    LINE_STATISTICS,
    MEAN_TEMPERATURES,
    READINGS,
    STORED,
    parse_number,
    unnest_records,
    parse_date,
    parse_hour,
)

_SUCCESSFUL_PAGES = f"""
answers AS MATERIALIZED (
    SELECT * FROM feed_responses WHERE attempt_no BETWEEN 1 AND 3 AND {IS_VALID_RESPONSE}
    QUALIFY 1 = row_number() OVER (PARTITION BY feed, feed_key, page_offset ORDER BY attempt_no))"""

_PARSED_PAGES = f"""{_SUCCESSFUL_PAGES},
with_units AS (SELECT *, coalesce(payload ->> '$.series[0].units', '') AS units FROM answers),
records AS MATERIALIZED {unnest_records("with_units")},
observations AS (
    SELECT feed_key AS station_id, {parse_date("(record ->> 'date')")} AS obs_date,
        record ->> 'datatype' AS datatype, {parse_number("(record ->> 'value')")} AS reading
    FROM records WHERE feed = 'weather'),
daily_records AS (
    SELECT feed_key AS region_code, {parse_date("(record ->> 'period')")} AS obs_date,
        page_offset + record_no AS seq, record ->> 'subregion' AS subregion, record ->> 'type' AS type_code,
        record ->> 'timezone' AS report_zone, {parse_number("(record ->> 'value')")} AS demand,
        record ->> 'value_units' AS value_units
    FROM records WHERE feed = 'daily'),
hourly_records AS (
    SELECT feed_key AS series_id, units AS value_units, {parse_hour("(record ->> 0)")} AS hour_start,
        {parse_number("(record ->> 1)")} AS demand
    FROM records WHERE feed = 'hourly')"""

OBSERVATIONS = f"WITH {_PARSED_PAGES} SELECT * FROM observations"

DAILY_RECORDS = f"""
WITH {_PARSED_PAGES}
SELECT region_code, obs_date, seq, demand, subregion, type_code, report_zone, value_units FROM daily_records"""

HOURLY_RECORDS = f"WITH {_PARSED_PAGES} SELECT * FROM hourly_records"

_INGESTED = f"""{_PARSED_PAGES},
new_weather AS (
    SELECT city, obs_date, {MEAN_TEMPERATURES}
    FROM observations JOIN sites USING (station_id)
    WHERE datatype IN ('TMAX', 'TMIN') AND reading IS NOT NULL AND {IN_WINDOW}
    GROUP BY ALL),
primary_rows AS (
    SELECT city, obs_date, seq, region_code, type_code, report_zone, demand, value_units,
        'primary' AS feed_source
    FROM daily_records JOIN sites USING (region_code) WHERE {IN_WINDOW}),
hourly_means AS (
    SELECT series_id, value_units, hour_start::DATE AS obs_date, avg(demand) AS demand
    FROM hourly_records WHERE hour_start IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT series_id, value_units,
        unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM hourly_means GROUP BY series_id, value_units),
new_energy AS (
    SELECT * FROM primary_rows
    UNION ALL
    SELECT city, obs_date, 0, region_code, NULL, NULL, demand, value_units, 'fallback'
    FROM sites JOIN series_map USING (region_code) JOIN calendar USING (series_id)
    LEFT JOIN hourly_means USING (series_id, value_units, obs_date)
    WHERE city NOT IN (SELECT city FROM primary_rows))"""

INGEST_WEATHER = f"WITH {_INGESTED} SELECT * FROM new_weather"

INGEST_ENERGY = f"WITH {_INGESTED} SELECT * FROM new_energy"

INGEST_AUDIT = f"""
WITH {_INGESTED}
SELECT city, coalesce(w.n, 0) AS weather_rows, coalesce(e.n, 0) AS energy_rows,
    coalesce(e.feed_source, 'none') AS energy_source
FROM sites
LEFT JOIN (SELECT city, count(*) AS n FROM new_weather GROUP BY ALL) w USING (city)
LEFT JOIN (SELECT city, feed_source, count(*) AS n FROM new_energy GROUP BY ALL) e USING (city)"""

NIGHTLY_SUMMARY = f"""
WITH {_INGESTED},
w AS (SELECT city, count(*) AS n, count(*) FILTER (tmax > 130 OR tmin < -50) AS odd FROM new_weather GROUP BY ALL),
e AS (SELECT city, count(*) AS n, count(*) FILTER (demand < 0) AS odd FROM new_energy GROUP BY ALL),
lines AS (
    SELECT city, {LINE_STATISTICS} FROM new_energy JOIN new_weather USING (city, obs_date)
    WHERE tmax IS NOT NULL AND demand IS NOT NULL GROUP BY city)
SELECT city, coalesce(w.n, 0) AS weather_rows, coalesce(e.n, 0) AS energy_rows,
    coalesce(w.odd, 0) AS temp_outliers, coalesce(e.odd, 0) AS energy_outliers,
    coalesce(pair_count, 0) AS pair_count, slope, intercept
FROM w FULL JOIN e USING (city) LEFT JOIN lines USING (city)"""

PUBLISHED_TABLES = f"""
WITH {_INGESTED}
SELECT dataset, city, region_code, count(*) AS row_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
    avg(value) AS mean_value
FROM (
    SELECT 'weather' AS dataset, city, NULL AS region_code, obs_date, tmax AS value FROM new_weather
    UNION ALL
    SELECT 'energy', city, region_code, obs_date, demand FROM new_energy)
GROUP BY ALL"""

BACKFILL_SUMMARY = f"""
WITH {_INGESTED}, {STORED},
replaced AS (
    SELECT city, obs_date FROM new_energy WHERE demand IS NOT NULL AND {IN_WINDOW}
    EXCEPT
    SELECT city, obs_date FROM energy WHERE demand IS NOT NULL),
history AS (
    SELECT 'weather' AS dataset, city, obs_date, coalesce(w.tmax, n.tmax) AS value,
        w.tmax IS NOT NULL AND w.tmin IS NOT NULL AS was_covered,
        value IS NOT NULL AND coalesce(w.tmin, n.tmin) IS NOT NULL AS is_covered
    FROM weather w FULL JOIN new_weather n USING (city, obs_date)
    UNION ALL
    SELECT 'energy', city, obs_date, demand, demand IS NOT NULL, demand IS NOT NULL
    FROM energy ANTI JOIN replaced USING (city, obs_date)
    UNION ALL
    SELECT 'energy', city, obs_date, demand, false, true FROM new_energy SEMI JOIN replaced USING (city, obs_date))
SELECT city, dataset,
    (91 - count(DISTINCT obs_date) FILTER (was_covered AND {IN_WINDOW}))::INT AS gap_days,
    (91 - count(DISTINCT obs_date) FILTER (is_covered AND {IN_WINDOW}))::INT AS open_days,
    count(is_covered) AS row_count, avg(value) AS mean_value
FROM (SELECT city, unnest(['weather', 'energy']) AS dataset FROM sites) LEFT JOIN history USING (city, dataset)
GROUP BY ALL"""

LOGGED_ATTEMPTS = f"""
WITH {_INGESTED},
requested AS (
    SELECT 'weather' AS feed, station_id AS feed_key FROM sites
    UNION SELECT 'daily', region_code FROM sites
    UNION SELECT 'hourly', series_id
    FROM sites JOIN series_map USING (region_code) ANTI JOIN primary_rows USING (city)),
wanted_pages AS (
    SELECT feed, feed_key, 0 AS page_offset FROM requested WHERE feed_key IS NOT NULL
    UNION SELECT feed, feed_key, page_offset FROM feed_responses JOIN requested USING (feed, feed_key)),
tried AS (
    SELECT feed, feed_key, page_offset, attempt_no,
        CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status >= 400 THEN 'http_error'
            WHEN {IS_VALID_RESPONSE} THEN 'ok' ELSE 'bad_body' END AS outcome,
        http_status, elapsed_ms
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt_no FROM wanted_pages)
    LEFT JOIN feed_responses USING (feed, feed_key, page_offset, attempt_no))
SELECT *, attempt_no - 1 AS wait_s, attempt_no = 3 AND outcome <> 'ok' AS gave_up FROM tried
QUALIFY attempt_no <= min(if(outcome = 'ok', attempt_no, 3)) OVER (PARTITION BY feed, feed_key, page_offset)"""

PLANNED_REQUESTS = """
SELECT * FROM (
    SELECT city, 'weather' AS feed, station_id AS feed_key,
        'datasetid=GHCND&stationid=' || station_id
            || '&startdate=2024-07-12&enddate=2024-10-10&datatypeid=TMAX,TMIN&limit=1000' AS query_text,
        false AS only_as_fallback
    FROM sites
    UNION ALL
    SELECT city, 'daily', region_code,
        'frequency=daily&data[0]=value&facets[respondent][]=' || region_code || '&start=2024-07-12'
            || '&end=2024-10-10&sort[0][column]=period&sort[0][direction]=asc&offset=0&length=5000',
        false
    FROM sites
    UNION ALL
    SELECT city, 'hourly', series_id, 'series_id=' || series_id, true
    FROM sites JOIN series_map USING (region_code))
WHERE feed_key IS NOT NULL"""

PAGE_OUTCOMES = f"""
WITH {_SUCCESSFUL_PAGES}
SELECT feed, feed_key, page_offset, coalesce(attempt_no, 3) AS attempts, attempt_no IS NOT NULL AS succeeded,
    [0, 1, 3][attempts] AS backoff_s, response_id, length(payload) AS payload_chars
FROM (SELECT DISTINCT feed, feed_key, page_offset FROM feed_responses)
LEFT JOIN answers USING (feed, feed_key, page_offset)"""

FLAT_RECORDS = f"""
WITH answers AS MATERIALIZED (SELECT * FROM feed_responses WHERE {IS_VALID_RESPONSE}),
raw AS (
    SELECT response_id, record_no::INT AS record_no, feed, feed_key,
        CASE feed WHEN 'weather' THEN record ->> 'date' WHEN 'daily' THEN record ->> 'period'
            ELSE record ->> 0 END AS time_text,
        CASE feed WHEN 'weather' THEN record ->> 'datatype' WHEN 'daily' THEN record ->> 'type' END AS code,
        CASE feed WHEN 'hourly' THEN record ->> 1 ELSE record ->> 'value' END AS value_text
    FROM {unnest_records("answers")})
SELECT response_id, record_no, feed, feed_key,
    if(feed = 'hourly', {parse_hour("time_text")}, ({parse_date("time_text")})::TIMESTAMP) AS event_time,
    code AS measure_code, {parse_number("value_text")} AS amount,
    CASE WHEN event_time IS NULL THEN 'bad_time' WHEN value_text IS NULL THEN 'no_value'
        WHEN amount IS NULL THEN 'bad_value' ELSE 'ok' END AS verdict
FROM raw"""


def _export_lines_cte(dataset: str) -> str:
    return rf"""
texts AS (
    SELECT file_id, regexp_split_to_array(file_text, '\r?\n') AS lines FROM csv_files WHERE dataset = '{dataset}'),
lines AS (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts),
split AS (
    SELECT file_id, line_no, [
        nullif(if(regexp_full_match(f, '".*"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines WHERE line <> ''),
headed AS (
    SELECT file_id, body.fields, [lower(name) FOR name IN head.fields] AS header
    FROM split body JOIN split head USING (file_id)
    WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.fields) = len(head.fields))"""


def _csv_field_sql(*header_names: str) -> str:
    positions = ", ".join(f"list_position(header, '{name}')" for name in header_names)
    return f"fields[coalesce({positions})]"


WEATHER_EXPORTS = f"""
WITH {_export_lines_cte("weather")}
SELECT file_id, {parse_date(_csv_field_sql("date"))} AS obs_date, {_csv_field_sql("city")} AS city,
    {parse_number(_csv_field_sql("tmax"))} AS tmax, {parse_number(_csv_field_sql("tmin"))} AS tmin
FROM headed WHERE obs_date IS NOT NULL AND city IS NOT NULL"""

ENERGY_EXPORTS = f"""
WITH {_export_lines_cte("energy")}
SELECT file_id, {parse_date(_csv_field_sql("date"))} AS obs_date, {_csv_field_sql("city")} AS city,
    {_csv_field_sql("region", "respondent")} AS region_code, {_csv_field_sql("type")} AS type_code,
    {_csv_field_sql("timezone")} AS report_zone, {parse_number(_csv_field_sql("demand", "value"))} AS demand,
    {_csv_field_sql("value_units")} AS value_units
FROM headed WHERE obs_date IS NOT NULL AND city IS NOT NULL"""

STORED_WEATHER = f"WITH {STORED} SELECT obs_date, city, tmax, tmin FROM weather"

STORED_ENERGY = f"WITH {STORED} SELECT * FROM energy"

STATION_DAYS = f"""
WITH {READINGS}
SELECT station_id, obs_date, {MEAN_TEMPERATURES} FROM readings
WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND reading IS NOT NULL AND datatype IN ('TMAX', 'TMIN')
GROUP BY ALL"""

LANDED_READINGS_IN_WINDOW = f"""
WITH {READINGS}
SELECT reading_id, station_id, obs_date, datatype, reading FROM readings
WHERE station_id IN (SELECT station_id FROM sites) AND datatype IN ('TMAX', 'TMIN') AND {IN_WINDOW}"""

DAILY_MEANS_FROM_HOURLY = f"""
WITH {HOURLY},
calendar AS (
    SELECT series_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM series_points GROUP BY series_id)
SELECT series_id, obs_date, avg(demand) AS demand, count(demand) AS point_count
FROM calendar LEFT JOIN series_points USING (series_id, obs_date) GROUP BY ALL"""

FIRST_PAGES = f"""
WITH {STORED}
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY obs_date, seq))::INT AS row_no,
    seq, obs_date, type_code, demand
FROM energy WHERE obs_date IS NOT NULL QUALIFY row_no <= 5000"""
