"""Test named queries against small, hand-computed examples covering boundary values, ties and nulls."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests.building import day, make_records, to_sorted_tuples, write_parquet_tables
from wattvane import schemas
from wattvane.operators import panels
from wattvane.plans.registry import get_named_queries

NAN = float("nan")
JANUARY_START = day(1)
COLUMNS = {
    "sites": "city state_name station_id region_code lat lon",
    "series_map": "region_code series_id",
    "weather_days": "city obs_date tmax tmin",
    "energy_days": "seq city obs_date demand type_code region_code feed_source",
    "view_filters": "filter_id cities start_date end_date focus_city",
    "station_readings": "reading_id station_id date_text datatype reading received_at",
    "grid_records": "record_id respondent period_text value_text received_at type_code subregion",
    "hourly_points": "point_id series_id hour_text demand value_units received_at",
    "feed_responses": "response_id feed feed_key page_offset attempt_no http_status payload elapsed_ms fetched_at",
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on tables given as tuples of their leading ``COLUMNS``. All other tables are empty."""

    def run_query(name, columns=None, options=None, **tables):
        def make_padded_records(table):
            width = len(COLUMNS[table].split())
            return make_records(
                COLUMNS[table],
                [row + (None,) * (width - len(row)) for row in tables[table]],
            )

        write_parquet_tables(
            tmp_path,
            **{
                table: make_padded_records(table) if table in tables else []
                for table in schemas.TABLES
            },
        )
        rows = to_sorted_tuples(
            get_named_queries()[name](spark, str(tmp_path), **options or {}), columns
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def numbered(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def make_energy_rows(demand_by_day, city="A"):
    return [
        (day_number, city, day(day_number), float(demand), "D")
        for day_number, demand in demand_by_day.items()
    ]


def make_weather_rows(tmax_by_day, city="A"):
    return [
        (city, day(day_number), float(tmax), 40.0)
        for day_number, tmax in tmax_by_day.items()
    ]


def hour(offset):
    return datetime(2025, 1, 1) + timedelta(hours=offset)


def make_hourly_point_rows(*loads, units=None):
    """Build ``hourly_points`` rows from ``(series, hour offset, demand)`` tuples."""
    return numbered(
        *[
            (series, f"{hour(offset):%Y%m%d%H}", demand, units)
            for series, offset, demand in loads
        ]
    )


def test_merge_and_flag(run):
    weather = [
        ("A", day(1), 130.0, -50.0),
        ("A", day(2), 130.5, NAN),
        ("a", day(1), None, -50.5),
    ]
    energy = numbered(
        ("A", day(1), 0.0, "D", "R"), ("A", day(1), -1.0, "", "R"), ("A", None, NAN)
    )
    columns = "city seq tmax demand missing temp_outlier energy_outlier"
    assert run("merge_and_flag", columns, weather_days=weather, energy_days=energy) == [
        ("A", None, 130.5, None, 6, True, False),
        ("A", 1, 130.0, 0.0, 2, False, False),
        ("A", 2, 130.0, -1.0, 2, False, True),
        ("A", 3, None, None, 8, False, False),
        ("a", None, None, None, 6, True, False),
    ]


def test_freshness_by_entity(run):
    energy = numbered(
        ("A", day(5), None, "D", "ahead"),
        ("A", None, 1.0, "D", "undated"),
        ("A", day(3), 1.0),
    )
    weather = [("A", day(1), 1.0), ("A", day(2)), ("B", day(1), 1.0)]
    assert run(
        "freshness_by_entity",
        options={"as_of": day(3)},
        weather_days=weather,
        energy_days=energy,
    ) == [
        ("energy", "ahead", day(5), False),
        ("energy", "undated", None, None),
        ("weather", "A", day(2), False),
        ("weather", "B", day(1), True),
    ]


@pytest.mark.parametrize("max_listed", [1_000, 1])
def test_time_series_one_city(run, monkeypatch, max_listed):
    monkeypatch.setattr(panels, "MAX_LISTED_VIEWS", max_listed)
    city_a_rows = (
        ("A", day(1), 5.0),
        ("A", day(1), NAN),
        ("A", day(2), 6.0),
        ("A", day(9), 7.0),
    )
    energy = numbered(*city_a_rows, ("E", day(1), 8.0))
    filters = numbered(
        (None, None, None, "A"),
        (None, day(9), day(9), "A"),
        (["E", "E", None], None, None, "E"),
        (None, None, None, "E"),
        ([], None, None, "A"),
        (None, day(2), day(1), "A"),
        (None, None, None, None),
    )
    tables = {
        "weather_days": make_weather_rows({1: 60, 3: 62}),
        "energy_days": energy,
        "view_filters": filters,
    }
    assert run(
        "time_series_one_city", "filter_id obs_date seq tmax demand", **tables
    ) == [
        (1, day(1), 1, 60.0, 5.0),
        (1, day(1), 2, 60.0, None),
        (1, day(2), 3, None, 6.0),
        (1, day(3), None, 62.0, None),
        (2, day(9), 4, None, 7.0),
        (3, day(1), 5, None, 8.0),
    ]


def test_saved_filter_heatmaps(run):
    filters = numbered((None,), (["A", "A"], day(8)), ([],), (None, day(8), day(1)))
    weather = make_weather_rows({1: 50, 8: 49, 15: -50, 16: 200})
    energy = make_energy_rows({1: 10, 8: 30, 15: 1, 16: 7})
    assert run(
        "saved_filter_heatmaps",
        weather_days=weather,
        energy_days=energy,
        view_filters=filters,
    ) == [
        (1, "<50°F", "Wednesday", 2, 20.0),
        (1, ">90°F", "Thursday", 1, 7.0),
        (2, "<50°F", "Wednesday", 1, 30.0),
        (2, ">90°F", "Thursday", 1, 7.0),
    ]


def test_plan_requests(run):
    tables = {
        "sites": [("A", None, "S&1", "R"), ("B", None, None, "r")],
        "series_map": [("R", "H")],
    }
    result = run("plan_requests", options={"as_of": day(3), "days": 2}, **tables)
    assert [row[:3] for row in result] == [
        ("A", "daily", "R"),
        ("A", "hourly", "H"),
        ("A", "weather", "S&1"),
        ("B", "daily", "r"),
    ]
    assert result[1][3:] == ("series_id=H", True)
    date_params = "startdate=2025-01-01&enddate=2025-01-03"
    assert result[2][3:] == (
        f"datasetid=GHCND&stationid=S&1&{date_params}&datatypeid=TMAX,TMIN&limit=1000",
        False,
    )


def test_interpolate_weather_gaps(run):
    weather = [
        ("A", day(1), 100.0, NAN),
        ("A", day(2), 131.0, -50.0),
        ("A", day(4), 130.0, -51.0),
    ]
    assert run(
        "interpolate_weather_gaps",
        "obs_date tmax tmin tmax_filled tmin_filled",
        weather_days=weather,
    ) == [
        (day(1), 100.0, None, False, False),
        (day(2), 110.0, -50.0, True, False),
        (day(3), 120.0, None, True, False),
        (day(4), 130.0, None, False, False),
    ]


def test_demand_anomalies(run):
    values = {
        "A": [9, 9, 9, 10, 10, 11, 11, 11, 15, 4],
        "flat": [5] * 9 + [6],
        "few": [5] * 8 + [99],
    }
    energy = numbered(
        *[
            (city, day(1), float(value), "D")
            for city in values
            for value in values[city]
        ]
    )
    result = run(
        "demand_anomalies", "city demand group_median group_mad", energy_days=energy
    )
    assert result == [("A", 4.0, 10.0, 1.0), ("flat", 6.0, 5.0, 0.0)]


def test_grid_revision_history(run):
    revisions = [("5", 1), ("5.0", 2), ("n/a", 3), ("--", 3), ("5", 3)]
    grid = numbered(
        *[("R", "2025-01-01", value, hour(offset)) for value, offset in revisions],
        ("R", "soon", "1", hour(1)),
    )
    assert run(
        "grid_revision_history",
        "record_id amount version_no valid_from valid_to",
        grid_records=grid * 2,
    ) == [
        (1, 5.0, 1, hour(1), hour(3)),
        (3, None, 2, hour(3), hour(3)),
        (5, 5.0, 3, hour(3), None),
    ]


def test_balance_point_fit(run):
    max_temps = {"A": 80, "short": 78}
    weather = [
        (city, day(t), t + 5.0, t - 5.0)
        for city in max_temps
        for t in range(40, max_temps[city] + 1)
    ]
    load = {t: 100 + 3 * max(60 - t, 0) + 7 * max(t - 60, 0) for t in range(40, 81)}
    (fit,) = run(
        "balance_point_fit",
        weather_days=weather,
        energy_days=make_energy_rows(load) + make_energy_rows(load, "short"),
    )
    assert fit == ("A", 41, 60, 100.0, 3.0, 7.0, pytest.approx(0, abs=1e-4))


def test_smoothed_demand(run):
    energy = make_energy_rows({1: 100, 2: 110, 3: -5, 9: 114}) + make_energy_rows(
        {4: 50}, "B"
    )
    assert run("smoothed_demand", energy_days=energy) == [
        ("A", day(1), 100.0, None, 100.0),
        ("A", day(2), 110.0, 100.0, 103.0),
        ("A", day(9), 114.0, 104.0, 106.0),
        ("B", day(4), 50.0, None, 50.0),
    ]


def test_city_day_panel(run):
    city_a_rows = [
        ("A", day(1), value, code)
        for value, code in [(10.0, "D"), (-4.0, "D"), (NAN, "DF"), (9.0, "d")]
    ]
    energy = numbered(
        *city_a_rows, ("B", day(1), 2.0, None, None, "fallback"), ("B", None, 1.0, "D")
    )
    columns = (
        "city obs_date state_name tmax demand forecast fallback_demand energy_rows"
    )
    assert run(
        "city_day_panel",
        columns,
        sites=[("A", "S")],
        weather_days=make_weather_rows({2: 200}),
        energy_days=energy,
    ) == [
        ("A", day(1), "S", None, 3.0, None, None, 4),
        ("A", day(2), "S", 200.0, None, None, None, 0),
        ("B", day(1), None, None, None, None, 2.0, 1),
    ]


def test_monthly_degree_days(run):
    weather = make_weather_rows({1: 60, 2: 130, 3: 131, 32: 90})
    energy = make_energy_rows({1: 10, 2: 0, 3: 99})
    assert run("monthly_degree_days", weather_days=weather, energy_days=energy) == [
        ("A", JANUARY_START, 2, 15.0, 20.0, 10.0),
        ("A", day(32), 1, 0.0, 0.0, None),
    ]


def test_demand_rollup(run):
    energy = make_energy_rows({1: 10, 2: 20}) + make_energy_rows({1: 60}, "unlisted")
    assert run(
        "demand_rollup",
        sites=[("A",)],
        weather_days=make_weather_rows({1: 70, 2: 131}),
        energy_days=energy,
    ) == [
        ("all", None, None, None, 3, 30.0, 60.0, 70.0),
        ("city", JANUARY_START, None, "A", 2, 15.0, 20.0, 70.0),
        ("city", JANUARY_START, None, "unlisted", 1, 60.0, 60.0, None),
        ("month", JANUARY_START, None, None, 3, 30.0, 60.0, 70.0),
        ("state", JANUARY_START, None, None, 3, 30.0, 60.0, 70.0),
    ]


def test_rolling_city_trends(run):
    weather = make_weather_rows({2: 60, 8: 70, 9: 131})
    energy = make_energy_rows({1: 10, 7: 20, 8: 60, 31: 40})
    assert run("rolling_city_trends", weather_days=weather, energy_days=energy) == [
        ("A", day(1), 10.0, 10.0, 10.0, 1, None, None),
        ("A", day(7), 20.0, 15.0, 15.0, 2, 60.0, 60.0),
        ("A", day(8), 60.0, 40.0, 30.0, 3, 65.0, 65.0),
        ("A", day(31), 40.0, 40.0, 40.0, 3, None, 65.0),
    ]


def test_peak_demand_days(run):
    energy = make_energy_rows({0: 7, 1: 5, 2: 5, 3: 20, 4: 20, 5: 5, 6: 5})
    columns = "year_no rank_no obs_date peak_ratio tmax"
    assert run(
        "peak_demand_days",
        columns,
        weather_days=make_weather_rows({3: 999}),
        energy_days=energy,
    ) == [
        (2024, 1, day(0), 1.0, None),
        (2025, 1, day(3), 2.0, 999.0),
        (2025, 2, day(4), 2.0, None),
        *[
            (2025, rank, day(day_number), 0.5, None)
            for rank, day_number in ((3, 1), (4, 2), (5, 5))
        ],
    ]


def test_heat_wave_episodes(run):
    weather = make_weather_rows(
        {1: 90, 2: 91, 3: 130, 4: 92, 5: 131, 6: 95, 7: 95, 9: 95}
    )
    result = run(
        "heat_wave_episodes",
        weather_days=weather,
        energy_days=make_energy_rows({1: 10, 2: 20, 4: 40, 5: 99}),
    )
    assert result == [("A", day(2), day(4), 3, 130.0, 30.0, 3.0)]


def test_lagged_correlation(run):
    result = run(
        "lagged_correlation",
        weather_days=make_weather_rows({1: 60, 2: 70, 3: 131}),
        energy_days=make_energy_rows({8: 20, 9: 10}),
    )
    assert result == [("A", 6, 1, None), ("A", 7, 2, -1.0)]


def test_year_over_year(run):
    weather = make_weather_rows({-363: 40, -362: 131, 1: 50, 2: 99})
    energy = make_energy_rows({-363: 8, -362: 9, 1: 10, 2: 99})
    assert run("year_over_year", weather_days=weather, energy_days=energy) == [
        ("A", JANUARY_START, 1, 10, 8, 1.25, 50, 40)
    ]


def test_demand_with_latest_weather(run):
    tables = {
        "weather_days": make_weather_rows({2: 200, 4: NAN}),
        "energy_days": [*make_energy_rows({1: 1, 2: 1, 4: 1, 5: 1}), (6, "A")],
    }
    assert run(
        "demand_with_latest_weather", "seq tmax age_days outdated", **tables
    ) == [
        (1, None, None, None),
        (2, 200.0, 0, False),
        (4, 200.0, 2, False),
        (5, 200.0, 3, True),
        (6, None, None, None),
    ]


def test_forecast_accuracy(run):
    forecasts = [
        (10 + day_number, "A", day(day_number), value, "DF")
        for day_number, value in {1: 17.0, 2: 9.0, 3: 0.0}.items()
    ]
    tables = {
        "weather_days": make_weather_rows({1: 50, 2: -50, 3: 55}),
        "energy_days": make_energy_rows({1: 10, 2: 10, 3: 10}) + forecasts,
    }
    assert run("forecast_accuracy", **tables) == [("A", "<50", 2, 0.4, 5.0, 1.3)]


def test_city_quality_profile(run):
    weather = [
        ("A", day(1), 131.0, NAN),
        ("A", day(4), 50.0, 51.0),
        ("A", day(5), 50.0, 50.0),
    ]
    energy = numbered(("A", None, NAN), ("A", None, -1.0), ("A", day(1), 0.0))
    assert run(
        "city_quality_profile", sites=[("B",)], weather_days=weather, energy_days=energy
    ) == [
        ("A", False, 3, 2, 1, 1, 1, 3, 2, 1, 1, 1),
        ("B", True, *[0] * 10),
    ]


def test_site_config_check(run):
    sites = [
        ("É", None, "S", "R", 90.0, -180.0),
        (" é", None, "S", "r", NAN, 0.0),
        ("C", None, None, "R", 0.0, 0.0),
    ]
    assert run("site_config_check", sites=sites, series_map=[("R", "H")]) == [
        (" é", None, 2, 1, 1, False, False),
        ("C", "H", 0, 2, 0, True, False),
        ("É", "H", 2, 2, 1, True, True),
    ]


def test_rank_correlation_by_city(run):
    energy = [*make_energy_rows({1: 1, 2: 50, 3: 50}), (4, "A", day(1), 5.0)]
    result = run(
        "rank_correlation_by_city",
        weather_days=make_weather_rows({1: 60, 2: 60, 3: 999}),
        energy_days=energy,
    )
    assert result == [("A", None, 1, None), ("A", "D", 3, 0.5)]


def test_hourly_load_profile(run):
    loads = make_hourly_point_rows(
        ("H", 0, 10),
        ("H", 0, 30),
        ("H", 24, 40),
        ("H", 72, 120),
        ("zero", 1, 0),
        (None, 1, 5),
    )
    assert run("hourly_load_profile", hourly_points=loads + loads[:1]) == [
        ("H", False, 0, 2, 30.0, 30.0, 0.5),
        ("H", True, 0, 1, 120.0, 120.0, 2.0),
        ("zero", False, 1, 1, 0.0, 0.0, None),
    ]


def test_daily_peak_and_ramp(run):
    loads = make_hourly_point_rows(
        ("H", 5, 40), ("H", 7, 10), ("H", 23, 40), ("H", 24, -5), ("H", 25, None)
    )
    assert run("daily_peak_and_ramp", hourly_points=loads) == [
        ("H", day(1), 3, 40.0, 5, 0.75, None),
        ("H", day(2), 1, -5.0, 0, None, -45.0),
    ]


def test_load_duration_curve(run):
    loads = make_hourly_point_rows(
        *[("H", offset, load) for offset, load in enumerate([20, 30, -1, 20])]
    )
    levels = {
        (30.0, 1): (1, 5, 10, 25),
        (20.0, 3): (50, 75),
        (-1.0, 4): (90, 95, 99, 100),
    }
    expected = [
        ("H", percent, *level)
        for level, percents in levels.items()
        for percent in percents
    ]
    assert run("load_duration_curve", hourly_points=loads) == expected


def test_coincident_peaks(run):
    loads = [
        *make_hourly_point_rows(("H", 1, 30), ("H", 2, 35), ("late", 2, 5)),
        (9, "K", "2025010101", 10_000, "kilowatthours"),
    ]
    assert run("coincident_peaks", hourly_points=loads) == [
        (JANUARY_START, "H", hour(1), 40.0, 30.0, 35.0, 0.75),
        (JANUARY_START, "K", hour(1), 40.0, 10.0, 10.0, 0.25),
        (JANUARY_START, "late", hour(1), 40.0, None, 5.0, None),
    ]


def test_stuck_series(run):
    loads = make_hourly_point_rows(
        *[("H", offset, 0) for offset in (*range(21, 27), *range(28, 33))]
    )
    assert run("stuck_series", hourly_points=loads) == [
        ("H", hour(21), hour(26), 6, 0.0)
    ]


def test_resample_hourly_daily(run):
    loads = make_hourly_point_rows(("H", 0, 10), ("H", 1, 30), ("H", 48, None))
    assert run("resample_hourly_daily", hourly_points=loads + loads[:1]) == [
        ("H", day(1), 20.0, 2),
        ("H", day(2), None, 0),
        ("H", day(3), None, 0),
    ]


def test_reconcile_hourly_daily(run):
    daily_values = [
        ("01", "999", None),
        ("01", "100", None),
        ("01", "140", "north"),
        ("02", "0", None),
        ("03", "n/a", None),
    ]
    grid = numbered(
        *[
            ("R", f"2025-01-{dd}", value, hour(0), "D", subregion)
            for dd, value, subregion in daily_values
        ]
    )
    loads = make_hourly_point_rows(("H", 0, 10), ("H", 24, 1), ("H", 48, 2))
    assert run(
        "reconcile_hourly_daily",
        grid_records=grid,
        hourly_points=loads,
        series_map=[("R", "H")],
    ) == [
        ("R", day(1), 120.0, 240.0, 2.0, 120.0),
        ("R", day(2), 0.0, 24.0, None, 0.0),
        ("R", day(3), None, 48.0, None, 48.0),
    ]


def test_repair_hourly_load(run):
    reported = {
        0: 10,
        1: 20,
        2: 30,
        3: 40,
        4: 50,
        24: 30,
        25: -1,
        26: 121,
        28: 10,
        29: 40,
        30: 120,
    }
    stuck_loads = [
        ("S", offset, 7_000 if offset < 6 else 8_000) for offset in range(11)
    ]
    loads = make_hourly_point_rows(
        *[("H", offset, 1_000 * load) for offset, load in reported.items()],
        *stuck_loads,
        units="kilowatthours",
    )
    result = {
        row[:2]: row[2:]
        for row in run(
            "repair_hourly_load", hourly_points=[*loads, (99, "H", "soon", 1)]
        )
    }
    assert len(result) == 31 + 11
    # The load-to-profile ratio is 3/2 at hour 24 and 1/3 at hour 28, so the interpolated ratio drops by 7/24 per hour.
    assert [result["H", hour(offset)] for offset in (25, 26, 27, 30, 12)] == [
        (-1.0, "not_positive", round(20 * 29 / 24, 6)),
        (121.0, "spike", 30 * 22 / 24),
        (None, "missing", 40 * 15 / 24),
        (120.0, "ok", 120.0),
        (None, "missing", None),
    ]
    assert [result["S", hour(offset)] for offset in (5, 6)] == [
        (7.0, "stuck", None),
        (8.0, "ok", 8.0),
    ]


def test_feed_health(run):
    # Synthetic responses.
    attempts = [
        (1, None, None, None),
        (2, 400, "{}", 10),
        (3, 399, "", 20),
        (4, 200, "{}", 120),
    ]
    responses = numbered(
        *[
            ("daily", "R", 0, *attempt, hour(5) + timedelta(minutes=59))
            for attempt in attempts
        ]
    )
    assert run("feed_health", feed_responses=responses) == [
        ("daily", hour(5), 4, 3, 1, 1, 1, 1, 20.0, 110.0)
    ]


def test_feed_field_drift(run):
    # Synthetic response body.
    results_json = r'[{"a": 1e999, "a": 2, "b\"1": "7"}, {"a": null, "A": [{"x": -1}]}, {}, "{\"a\":1}", {"a": true}]'
    body = f'{{"results": {results_json}}}'
    assert run(
        "feed_field_drift", feed_responses=[(1, "weather", "S", 0, 4, 200, body)]
    ) == [
        ("weather", name, json_type, 1, 1, 0.25)
        for name, json_type in [
            ("A", "array"),
            ("a", "boolean"),
            ("a", "null"),
            ("a", "number"),
            ('b"1', "string"),
        ]
    ]


def test_fetch_with_retry_retries_on_json_with_trailing_content(run):
    # Synthetic response bodies.
    malformed_bodies = [
        '{"results":[]},"metadata":{}',
        '1,"a":2',
        '{},"closed":true} <html>',
    ]
    attempts = [
        (page, attempt, 200, body)
        for page, malformed in enumerate(malformed_bodies)
        for attempt, body in ((1, malformed), (2, '"é"'))
    ]
    responses = numbered(
        *[("daily", "R", *attempt) for attempt in [*attempts, (3, 4, 200, "{}")]]
    )
    columns = "page_offset attempts succeeded backoff_s response_id payload_chars"
    assert run("fetch_with_retry", columns, feed_responses=responses) == [
        *[(page, 2, True, 1, 2 * page + 2, 3) for page in range(3)],
        (3, 3, False, 3, None, None),
    ]


def test_fetch_attempt_log(run):
    # Synthetic responses.
    in_window_body, stale_body = (
        json.dumps({"response": {"data": [{"period": d}]}})
        for d in ("2024-07-12", "2024-07-11")
    )
    responses = numbered(
        ("daily", "R1", 0, 1, 503, "{}"),
        ("daily", "R1", 0, 2, 200, None),
        ("daily", "R1", 0, 4, 200, "{}"),
        ("daily", "R1", 50, 1, 200, in_window_body),
        ("daily", "R1", 50, 2, 200, "{}"),
        ("daily", "R2", 0, 1, 200, stale_body),
        ("hourly", "H1", 0, 1, 200, "{}"),
        ("hourly", "H2", 0, 2, 200, "{}"),
    )
    sites = [("A", None, None, "R1"), ("B", None, None, "R2"), ("C", None, None, "R2")]
    tables = {
        "sites": sites,
        "series_map": [("R1", "H1"), ("R2", "H2")],
        "feed_responses": responses,
    }
    assert run(
        "fetch_attempt_log",
        "feed_key page_offset attempt_no outcome http_status wait_s gave_up",
        **tables,
    ) == [
        ("H2", 0, 1, "no_reply", None, 0, False),
        ("H2", 0, 2, "ok", 200, 1, False),
        ("R1", 0, 1, "http_error", 503, 0, False),
        ("R1", 0, 2, "bad_body", 200, 1, False),
        ("R1", 0, 3, "no_reply", None, 2, True),
        ("R1", 50, 1, "ok", 200, 0, False),
        ("R2", 0, 1, "ok", 200, 0, False),
    ]


def test_arrival_lag(run):
    readings = numbered(
        *[
            (None, text, None, None, hour(47))
            for text in ("2025-01-01", "2025-01-03", "soon")
        ]
    )
    assert run("arrival_lag", station_readings=readings + readings[:1]) == [
        ("station_readings", -1, 1, 0.5),
        ("station_readings", 1, 1, 1.0),
    ]


def test_backfill_plan(run):
    weather = [
        ("A", day(2), 60.0, 40.0),
        ("A", day(3), 60.0, NAN),
        ("A", date(2030, 1, 1), 1.0, 1.0),
    ]
    tables = {
        "sites": [("A", None, "S")],
        "weather_days": weather,
        "energy_days": make_energy_rows({1: -1, 2: NAN, 4: 0}),
    }
    assert run("backfill_plan", options={"as_of": day(4), "days": 3}, **tables) == [
        ("A", "energy", day(2), day(3), 2, None),
        ("A", "weather", day(1), day(1), 1, "S"),
        ("A", "weather", day(3), day(4), 2, "S"),
    ]
