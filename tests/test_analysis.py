"""Tests for joins, data quality, correlation and dashboard panels on small, hand-checkable inputs."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import day, table, to_sorted_tuples
from tests.comparing import get_executed_plan, collect_shuffle_stats
from wattvane.operators import correlation, pairing, panels, quality
from wattvane.operators.energy import primary_or_fallback
from wattvane.operators.selection import Selection
from wattvane.operators.sites import tag_site
from wattvane.operators.weather import union_weather
from wattvane.sources.catalog import Catalog


def make_city_inputs(spark, tmax, demand, city="A"):
    """Build weather and energy DataFrames for consecutive days starting Wednesday, 2025-01-01."""
    weather = table(
        spark,
        "weather_days",
        "obs_date tmax",
        *[(day(n), t) for n, t in enumerate(tmax, 1)],
    )
    energy = table(
        spark,
        "energy_days",
        "seq obs_date demand",
        *[(n, day(n), d) for n, d in enumerate(demand, 1)],
    )
    return tag_site(weather, city=city), tag_site(energy, city=city)


@pytest.fixture(scope="module")
def three_days(spark):
    return make_city_inputs(spark, [60.0, 65.0, 70.0], [100.0, 110.0, 105.0])


def test_pooled_regression_and_fitted_values(three_days):
    paired_df = pairing.paired_days(*three_days)
    assert list(correlation.demand_correlation(paired_df).first()) == pytest.approx(
        [3, 0.5, 0.25, 0.5, 72.5]
    )
    points_df = correlation.correlation_points(
        *three_days, correlation.ols_by_city(paired_df)
    )
    assert to_sorted_tuples(points_df, "fitted") == [(102.5,), (105.0,), (107.5,)]


@pytest.mark.parametrize(
    ("tmax", "demand", "expected"),
    [
        ([60.0], [5.0], (1, None, None, None, None)),
        ([0.1, 0.1, 0.1], [1.0, 2.0, 3.0], (3, None, None, None, None)),
        ([60.0, 61.0, 63.0], [0.1, 0.1, 0.1], (3, None, 1.0, 0.0, 0.1)),
    ],
)
def test_ols_handles_degenerate_inputs(spark, tmax, demand, expected):
    paired_df = pairing.paired_days(*make_city_inputs(spark, tmax, demand))
    assert to_sorted_tuples(correlation.ols_by_city(paired_df)) == [("A", *expected)]


def test_regression_is_numerically_stable_for_large_low_variance_demand(spark):
    paired_df = pairing.paired_days(
        *make_city_inputs(spark, [60.0, 65.0, 70.0], [1e12, 1e12 + 10, 1e12 + 5])
    )
    fit = correlation.demand_correlation(paired_df).first()
    assert (fit.r, fit.slope) == pytest.approx((0.5, 0.5))


def test_city_heatmap_is_dense_and_usage_matrix_is_sparse(three_days):
    paired_df = pairing.paired_days(*three_days)
    cells = to_sorted_tuples(
        panels.demand_heatmap(paired_df), "avg_energy temp_range weekday_no"
    )
    assert len(cells) == 18
    assert cells[15:] == [(100.0, "50-60", 2), (105.0, "60-70", 4), (110.0, "60-70", 3)]
    assert [tuple(row) for row in panels.usage_matrix(paired_df).collect()] == [
        ("50-60°F", 2, None, None, None, 100.0, None, None, None),
        ("60-70°F", 3, None, None, None, None, 110.0, 105.0, None),
    ]


def test_latest_per_city_uses_last_valid_value_of_each_measure(spark):
    latest_df = panels.latest_per_city(
        pairing.paired_days(
            *make_city_inputs(spark, [60.0, 70.0, 80.0], [5.0, float("nan")])
        )
    )
    assert to_sorted_tuples(latest_df) == [("A", day(2), 70.0, None, 5.0)]


@pytest.mark.parametrize(
    ("demands", "highs"),
    [([1.0, 2.0, 3.0, 10.0], 2), ([1.0, 2.0, 2.0, 2.0, 9.0], 1), ([4.0], 0)],
)
def test_median_is_labeled_low_and_min_marker_size_is_ten(spark, demands, highs):
    energy = table(
        spark, "energy_days", "demand", (None,), *[(demand,) for demand in demands]
    )
    markers = to_sorted_tuples(
        energy.select(
            panels.minmax_scale(energy, F.col("demand")),
            panels.median_split(energy, "demand"),
        )
    )
    assert [level for _, level in markers] == [None] + ["Low"] * (
        len(demands) - highs
    ) + ["High"] * highs
    assert markers[1][0] == 10 and markers[-1][0] < 60


def test_null_dates_do_not_join_and_overlapping_columns_get_suffixes(spark):
    weather = tag_site(
        table(spark, "weather_days", "city obs_date", ("A", None)), note="w"
    )
    energy = tag_site(
        table(spark, "energy_days", "city obs_date", ("A", None)), note="e"
    )
    assert pairing.merge_inner(weather, energy).isEmpty()
    assert to_sorted_tuples(pairing.merge_outer(weather, energy), "note_x note_y") == [
        (None, "e"),
        ("w", None),
    ]


def test_quality_totals_include_duplicate_rows(spark):
    weather, energy = make_city_inputs(spark, [131.0, float("nan")], [-1.0])
    duplicated_weather = union_weather(weather, weather)
    assert to_sorted_tuples(quality.total_missing(duplicated_weather, energy)) == [
        (2 * 3 + 4,)
    ]
    assert to_sorted_tuples(quality.outlier_counts(duplicated_weather, energy)) == [
        (2, 1)
    ]


def test_table_staleness(three_days):
    assert [quality.staleness(three_days[0], day(n)).first().stale for n in (4, 5)] == [
        False,
        True,
    ]


def test_any_primary_row_excludes_entire_fallback_series(spark):
    primary = table(spark, "energy_days", "region_code obs_date", ("R", day(1)))
    fallback = table(
        spark, "energy_days", "region_code obs_date", ("R", day(2)), ("Q", day(2))
    ).drop("type_code")
    result_df = primary_or_fallback(primary, fallback)
    assert to_sorted_tuples(result_df, "region_code feed_source") == [
        ("Q", "fallback"),
        ("R", "primary"),
    ]


def test_selection_filters_by_city_and_date(three_days):
    assert panels.time_series(*three_days, Selection(cities=[])).isEmpty()
    assert to_sorted_tuples(
        panels.time_series(*three_days, Selection(start=day(3))), "tmax demand"
    ) == [(70.0, 105.0)]
    assert to_sorted_tuples(
        panels.time_series(*three_days, Selection(["A"], end=day(1)), city="A"),
        "seq demand",
    ) == [(1, 100.0)]


def test_selection_filters_are_pushed_down_to_scans(spark, awkward_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    catalog = Catalog(session, awkward_folder)
    selection = Selection(["Hub", "Pole"], start=day(1))
    paired_df = pairing.paired_days(
        selection.narrow(catalog.weather), selection.narrow(catalog.energy)
    )
    plan = get_executed_plan(panels.usage_matrix(paired_df))
    assert (
        plan.count("In(city, [Hub,Pole])")
        == plan.count("GreaterThanOrEqual(obs_date,2025-01-01)")
        == 2
    )
    assert "ReadSchema: struct<obs_date:date,city:string,demand:double>" in plan


def test_focus_city_and_date_filters_are_pushed_down_to_scans(spark, awkward_folder):
    catalog = Catalog(spark, awkward_folder)
    filter_rows = (1, "Hub", day(-130)), (2, "B", day(-125))
    filters = table(
        spark, "view_filters", "filter_id focus_city start_date", *filter_rows
    )
    plan = get_executed_plan(
        panels.focus_city_series(catalog.weather, catalog.energy, filters)
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("In(city, [" in scan for scan in scans)
    assert all(
        f"GreaterThanOrEqual(obs_date,{day(-130)})" in scan
        for scan in scans
        if "energy_days" in scan
    )


def test_counts_duplicate_keys_exactly_without_shuffling_every_key(spark):
    dates = [None, *(date(1970, 1, 1) + timedelta(n) for n in range(-320, 320))]
    keys = [
        ("A", obs_date, type_code) for obs_date in dates for type_code in ("D", None)
    ]
    energy = table(spark, "energy_days", "city obs_date type_code", *keys, *keys[::3])
    profile = quality.city_quality_profile(
        table(spark, "sites"), table(spark, "weather_days"), energy
    )
    assert to_sorted_tuples(profile, "energy_rows undated_rows repeated_rows") == [
        (1710, 3, 428)
    ]
    assert (
        0
        < sum(shuffle.rows for shuffle in collect_shuffle_stats(profile))
        < len(keys) / 20
    )
