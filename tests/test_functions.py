"""Edge case tests for column expressions."""

from datetime import date, datetime

import pyarrow as pa
import pytest

from wattvane.errors import ConfigurationError
from wattvane.functions import columns, dates, flags, geo, parsing, temperature

NAN = float("nan")


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, **column_values):
        df = spark.createDataFrame(
            pa.table({name: list(values) for name, values in column_values.items()})
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_temperature_conversion_is_bit_exact_with_stored_history(evaluate):
    converted = evaluate(
        temperature.tenths_c_to_f("x"), x=[100, 111, 167, 289, 344, None]
    )
    assert converted == [
        50.0,
        51.980000000000004,
        62.059999999999995,
        84.02000000000001,
        93.91999999999999,
        None,
    ]


def test_temp_ranges_are_right_closed_with_unbounded_ends(evaluate):
    labels = evaluate(
        temperature.temp_range("x"), x=[-60.0, 50.0, 50.01, 90.0, 201.0, None, NAN]
    )
    assert labels == ["<50", "<50", "50-60", "80-90", ">90", None, None]


def test_heatmap_bins_are_null_outside_plotted_range(evaluate):
    labels = evaluate(temperature.temp_bin("x"), x=[-50.0, 50.0, 200.0, 201.0, NAN])
    assert labels == [None, "<50°F", ">90°F", None, None]


def test_outlier_thresholds_are_strict_and_flags_are_never_null(evaluate):
    tmax = [130.0, 130.1, None, None, NAN]
    tmin = [-50.0, 0.0, -51.0, None, NAN]
    assert evaluate(flags.is_temp_outlier(), tmax=tmax, tmin=tmin) == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert evaluate(flags.is_energy_outlier(), demand=[0.0, -1.0, None, NAN]) == [
        False,
        True,
        False,
        False,
    ]


def test_count_row_nulls_ignores_empty_strings(evaluate):
    assert evaluate(
        flags.count_row_nulls(["a", "b"]), a=[None, "", None], b=[1, 2, None]
    ) == [1, 0, 2]


def test_clip_lower_preserves_nulls(evaluate):
    assert evaluate(columns.clip_lower("x"), x=[0.0, -1.0, 5.0, None]) == [
        0.1,
        0.1,
        5.0,
        None,
    ]


def test_iso_to_date_rejects_malformed_and_invalid_dates(evaluate):
    valid = ["2024-02-29", "2024-02-29T23:59:59"]
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T24:00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate(parsing.iso_to_date("x"), x=valid + invalid) == [
        date(2024, 2, 29)
    ] * 2 + [None] * len(invalid)


def test_parse_hour_accepts_hours_in_session_timezone_dst_gap(evaluate):
    invalid = [
        "2024031024",
        "2024133100",
        "2023022900",
        "20250101T13Z",
        "202403101",
        None,
    ]
    parsed = parsing.parse_hour("x")
    assert evaluate(parsed, x=["2024031002", *invalid]) == [
        datetime(2024, 3, 10, 2)
    ] + [None] * len(invalid)
    round_trip = evaluate(
        dates.hour_index_to_timestamp(dates.hour_index(parsed)),
        x=["2024031002", "1969123123"],
    )
    assert round_trip == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_parse_number_accepts_only_finite_decimals(evaluate):
    invalid = ["NaN", "Infinity", "1e999", "n/a", "--", "1,204", " 1", "1d", "", None]
    parsed = evaluate(parsing.parse_number("x"), x=["12", "-1.5e2", "+.5", *invalid])
    assert parsed == [12.0, -150.0, 0.5] + [None] * len(invalid)


def test_is_json_requires_single_complete_value(evaluate):
    # The malformed payloads are synthetic.
    valid = ["{}", " [1] ", "null", '{"a":1,"a":2}']
    invalid = ['{"a":[1', "{}{}", "{} <html>", "{'a':1}", '{"a":NaN}', "{}}", "", None]
    invalid += [
        '{"results":[]},"metadata":{}',
        '1,"a":2',
        '{},"closed":true} <html>',
        "1,2",
        '1],"closed":true}',
    ]
    assert evaluate(parsing.is_json("x"), x=valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_weekday_index_starts_on_monday(evaluate):
    sunday_and_monday = [date(2025, 1, 5), date(2025, 1, 6)]
    assert evaluate(dates.weekday_index("x"), x=sunday_and_monday) == [6, 0]
    assert evaluate(dates.day_name("x"), x=sunday_and_monday) == ["Sunday", "Monday"]


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [(1, [False, True, True, None]), (2, [False, False, True, None])],
)
def test_is_stale_only_when_age_exceeds_threshold(evaluate, threshold, expected):
    latest_dates = [date(2025, 1, 9), date(2025, 1, 8), date(2025, 1, 7), None]
    assert (
        evaluate(dates.is_stale("x", date(2025, 1, 10), threshold), x=latest_dates)
        == expected
    )


def test_trailing_window_bounds_are_inclusive():
    assert dates.trailing_window(date(2025, 7, 19)) == dates.DateWindow(
        date(2025, 4, 20), date(2025, 7, 19)
    )
    with pytest.raises(ConfigurationError):
        dates.trailing_window(days=-1)


def test_great_circle_distance_handles_antimeridian_and_antipodes(evaluate):
    distance = geo.great_circle_km("a", "b", "c", "d")
    km = evaluate(
        distance,
        a=[0.0, 12.0, 7.0],
        b=[179.5, 0.0, 7.0],
        c=[0.0, -12.0, 7.0],
        d=[-179.5, 180.0, 7.0],
    )
    assert km == [
        pytest.approx(111.195, abs=1e-3),
        pytest.approx(20015.087, abs=1e-3),
        0.0,
    ]
