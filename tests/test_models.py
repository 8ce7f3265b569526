"""Tests that check models against brute-force references and forecasts against held-out data."""

from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import day, table, to_sorted_tuples
from tests.comparing import collect_shuffle_stats
from wattvane.errors import ConvergenceError
from wattvane.jobs import training
from wattvane.models import (
    degree_days,
    high_demand,
    imputation,
    load_shapes,
    panel_effect,
    slopes,
    week_ahead,
)
from wattvane.models.next_day import NextDayModel
from wattvane.operators.daily import demand_days, usable_days, with_degree_days
from wattvane.operators.hourly import hourly_loads
from wattvane.operators.outlook import (
    forecast_skill,
    observed_temperatures,
    region_outlook,
)
from wattvane.sources.catalog import Catalog
from wattvane.sources.tables import scan_table
from wattvane.workspace import TASK_ROWS_SETTING


@pytest.fixture(scope="module")
def tables(spark, sample_data):
    return Catalog(spark, sample_data / "sf0.01")


@pytest.fixture(scope="module")
def awkward(spark, awkward_folder):
    return Catalog(spark, awkward_folder)


def to_sorted_pandas(df, keys=("city", "obs_date")):
    return df.toArrow().to_pandas().sort_values(list(keys), ignore_index=True)


def median_relative_error(predicted, actual):
    return (abs(predicted - actual) / actual).median()


def triple_demand_where(energy, condition):
    return energy.withColumn(
        "demand", F.when(condition, F.col("demand") * 3).otherwise(F.col("demand"))
    )


def points_by_city(daily_df):
    points = to_sorted_pandas(
        daily_df.where("demand IS NOT NULL AND tmax BETWEEN -50 AND 130")
    )
    return {
        city: (group["tmax"].to_numpy(), group["demand"].to_numpy())
        for city, group in points.groupby("city")
        if len(group) >= 60
        and min(group["tmax"].nunique(), group["demand"].nunique()) >= 10
    }


def make_model_input(spark, rows):
    daily_pdf = pd.DataFrame(rows, columns=["city", "obs_date", "mean_temp", "demand"])
    return with_degree_days(spark.createDataFrame(pa.Table.from_pandas(daily_pdf)))


def test_constant_predictors_get_zero_coefficients_and_collinearity_excludes_city(
    spark,
):
    always_warm = [
        ("warm", day(n), 70.0 + n % 9, 500.0 + 20 * (5 + n % 9)) for n in range(70)
    ]
    two_temperatures = [
        ("two", day(n), [50.0, 80.0][n % 2], 100.0 + n) for n in range(70)
    ]
    (fit,) = degree_days.fit_degree_day_model(
        make_model_input(spark, always_warm + two_temperatures)
    ).collect()
    assert (fit.city, fit.heating_slope) == ("warm", 0.0)
    assert (
        fit.base_load,
        fit.cooling_slope,
        fit.weekend_effect,
        fit.r2,
    ) == pytest.approx((500, 20, 0, 1), abs=1e-9)


def test_huber_regression_converges_to_zero_gradient(tables, awkward):
    for catalog in (tables, awkward):
        daily_df = demand_days(catalog.weather, catalog.energy)
        points, fits = (
            points_by_city(daily_df),
            slopes.fit_robust_trend(daily_df).collect(),
        )
        assert {fit.city for fit in fits} == set(points)
        for fit in fits:
            x, y = points[fit.city]
            residual = y - fit.intercept - fit.slope * x
            clipped_residual = np.clip(residual, -fit.cutoff, fit.cutoff)
            assert fit.cutoff == pytest.approx(
                2 * np.median(abs(y - np.polyval(np.polyfit(x, y, 1), x)))
            )
            assert [
                clipped_residual.mean(),
                (clipped_residual * x).mean(),
            ] == pytest.approx([0, 0], abs=1e-6 * fit.cutoff)
            assert fit.huber_loss == pytest.approx(
                (clipped_residual * (residual - clipped_residual / 2)).sum()
            )


def test_bootstrap_intervals_match_robust_standard_errors_and_are_deterministic(tables):
    daily_df = demand_days(tables.weather, tables.energy)
    points = points_by_city(daily_df)
    intervals = to_sorted_tuples(slopes.bootstrap_slope_interval(daily_df))
    within_tolerance = []
    for city, _, slope, low, high in intervals:
        x, y = (values - values.mean() for values in points[city])
        std_err = np.sqrt((x**2 * (y - slope * x) ** 2).sum()) / (x @ x)
        assert slope == pytest.approx(np.polyfit(x, y, 1)[0]) and low <= high
        within_tolerance.append(
            max(abs(low - slope + 1.96 * std_err), abs(high - slope - 1.96 * std_err))
            <= std_err
        )
    assert len(within_tolerance) == len(points) and np.mean(within_tolerance) >= 0.95
    assert (
        to_sorted_tuples(slopes.bootstrap_slope_interval(daily_df.repartition(3)))
        == intervals
    )


def fit_dummy_regression(daily_df):
    pdf = to_sorted_pandas(daily_df)
    design = pd.concat(
        [
            pdf[["hdd", "cdd"]],
            pd.get_dummies(pdf["city"]),
            pd.get_dummies(pdf["obs_date"]),
        ],
        axis=1,
    )
    effects = np.linalg.lstsq(
        design.to_numpy(float), np.log(pdf["demand"]), rcond=None
    )[0][:2]
    return [len(pdf), pdf["city"].nunique(), pdf["obs_date"].nunique(), *effects]


def test_panel_effects_match_dummy_variable_regression(spark, awkward):
    rng = np.random.default_rng(5)
    spans = [(0, 6), (0, 6), (5, 12), (5, 12), (50, 55), (51, 55), (90, 91)]
    sparse_panel = [
        (f"city{n}", day(d), rng.uniform(40, 90), rng.uniform(1, 9))
        for n, span in enumerate(spans)
        for d in range(*span)
    ]
    for daily_df in (
        usable_days(awkward.weather, awkward.energy),
        make_model_input(spark, sparse_panel),
    ):
        assert list(
            panel_effect.panel_temperature_effect(daily_df).first()
        ) == pytest.approx(fit_dummy_regression(daily_df), 1e-8)


def test_panel_effects_are_null_when_all_cities_have_identical_weather(spark):
    rows = [
        (city, day(n), 50.1 + 3 * n, 100.0 + n * len(city))
        for city in ("a", "bb")
        for n in range(len(city), 12)
    ]
    assert tuple(
        panel_effect.panel_temperature_effect(make_model_input(spark, rows)).first()
    ) == (21, 2, 11, None, None)


def test_next_day_forecast_beats_naive_baseline_without_target_leakage(
    spark, tables, tmp_path
):
    train_end = date(2024, 6, 30)
    perturbation_start = date(2024, 8, 15)
    scored = to_sorted_pandas(
        training.train_next_day_forecast(
            tables.weather, tables.energy, tmp_path, train_end
        )
    )
    usable = to_sorted_pandas(usable_days(tables.weather, tables.energy))
    has_enough_history = (usable["obs_date"] <= train_end).groupby(
        usable["city"]
    ).transform("sum") >= 60
    assert (
        len(scored) == (has_enough_history & (usable["obs_date"] > train_end)).sum()
        and np.isfinite(scored["predicted"]).all()
    )
    daily = to_sorted_pandas(demand_days(tables.weather, tables.energy)).dropna(
        subset="demand"
    )
    lagged = scored.merge(
        daily.assign(previous=daily.groupby("city")["demand"].shift()),
        on=["city", "obs_date"],
    )
    np.testing.assert_allclose(lagged["naive"], lagged["previous"])
    assert median_relative_error(
        scored["predicted"], scored["demand"]
    ) < 0.6 * median_relative_error(scored["naive"], scored["demand"])
    errors = to_sorted_tuples(
        scan_table(spark, tmp_path / "errors"), "median_error method"
    )
    assert [method for _, method in errors] == ["model", "naive"]

    energy = triple_demand_where(tables.energy, F.col("obs_date") >= perturbation_start)
    perturbed = with_degree_days(demand_days(tables.weather, energy))
    rerun = NextDayModel.train(perturbed, train_end).predict(perturbed)
    joined = scored.merge(to_sorted_pandas(rerun), on=["city", "obs_date"])
    joined = joined[joined["obs_date"] <= perturbation_start]
    np.testing.assert_allclose(joined["predicted_x"], joined["predicted_y"], rtol=1e-9)


def test_classifier_beats_constant_baseline_without_target_leakage(
    spark, tables, tmp_path
):
    train_end = date(2024, 3, 31)
    scored = to_sorted_pandas(
        training.train_high_demand_classifier(
            tables.weather, tables.energy, tmp_path / "a", train_end
        )
    )
    usable = to_sorted_pandas(usable_days(tables.weather, tables.energy))
    train_stats = (
        usable[usable["obs_date"] <= train_end]
        .groupby("city")["demand"]
        .agg(["size", "median"])
        .query("size >= 180")
    )
    holdout = usable[usable["obs_date"] > train_end].join(
        train_stats, on="city", how="inner"
    )
    is_high = scored["demand_level"] == "High"
    assert is_high.tolist() == (holdout["demand"] > holdout["median"]).tolist()
    brier = ((scored["p_high"] - is_high) ** 2).mean()
    assert scored["p_high"].between(0, 1).all() and brier < 0.6 * is_high.var()
    assert scan_table(spark, tmp_path / "a/score").first().brier_score == pytest.approx(
        brier
    )

    perturbed = triple_demand_where(
        tables.energy, F.col("obs_date") > train_end
    ).repartition(3)
    rerun = to_sorted_pandas(
        training.train_high_demand_classifier(
            tables.weather, perturbed, tmp_path / "b", train_end
        )
    )
    np.testing.assert_allclose(rerun["p_high"], scored["p_high"], atol=1e-9)


def test_imputation_beats_city_median_without_holdout_leakage(tables):
    holdout_days = (5, 15, 25)
    daily_df = with_degree_days(demand_days(tables.weather, tables.energy))
    imputed = to_sorted_pandas(imputation.impute_demand(daily_df, holdout_days))
    holdout = imputed.dropna()
    baseline = holdout["city"].map(
        to_sorted_pandas(daily_df).groupby("city")["demand"].median()
    )
    assert (imputed["estimate"] > 0).all() and 0 < len(holdout) < len(imputed)
    assert median_relative_error(
        holdout["estimate"], holdout["actual"]
    ) < 0.4 * median_relative_error(baseline, holdout["actual"])

    perturbed = triple_demand_where(
        tables.energy, F.dayofmonth("obs_date").isin(*holdout_days)
    )
    rerun = to_sorted_pandas(
        imputation.impute_demand(
            with_degree_days(demand_days(tables.weather, perturbed)), holdout_days
        )
    )
    np.testing.assert_allclose(rerun["estimate"], imputed["estimate"], rtol=1e-9)


def test_imputation_ignores_infinite_demand_on_adjacent_day(spark):
    demands = {30: float("inf"), 31: None}
    daily_df = make_model_input(
        spark, [("A", day(n), 60.0 + n % 11, demands.get(n, 100.0)) for n in range(70)]
    )
    assert imputation.impute_demand(daily_df).first().estimate == pytest.approx(
        100, rel=0.1
    )


def test_load_shapes_are_assigned_to_nearest_centroid_regardless_of_partitioning(
    spark, tables, tmp_path
):
    keys = ("series_id", "obs_date")
    clustered = to_sorted_pandas(
        training.find_load_shapes(tables.hourly_points, tmp_path / "a"), keys
    )
    shapes = np.stack(
        to_sorted_pandas(
            load_shapes.daily_shapes(hourly_loads(tables.hourly_points)), keys
        )["shape"]
    )
    labels = clustered["cluster_no"].to_numpy()
    distances = np.stack(
        [
            np.linalg.norm(shapes - shapes[labels == n].mean(axis=0), axis=1)
            for n in range(4)
        ]
    )
    np.testing.assert_allclose(shapes.mean(axis=1), 1)
    np.testing.assert_allclose(
        clustered["distance"], distances[labels, np.arange(len(labels))]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.99
    assert (clustered["distance"] ** 2).sum() < 0.4 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()
    assert to_sorted_tuples(
        scan_table(spark, tmp_path / "a/clusters"), "cluster_no day_count"
    ) == list(enumerate(np.bincount(labels)))
    rerun = to_sorted_pandas(
        training.find_load_shapes(tables.hourly_points.repartition(5), tmp_path / "b"),
        keys,
    )
    assert rerun["cluster_no"].tolist() == labels.tolist()


def test_clustering_excludes_incomplete_or_spiky_days_and_groups_identical_shapes(
    spark, tmp_path
):
    loads = {
        "flat": [5] * 24,
        "double": [10] * 24,
        "short": [5] * 23,
        "zero": [0] + [5] * 23,
        "spike": [99] + [5] * 23,
    }
    rows = [
        (name, f"20250101{hour:02d}", load)
        for name, values in loads.items()
        for hour, load in enumerate(values)
    ]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    points = table(
        spark, "hourly_points", "point_id series_id hour_text demand", *rows_with_ids
    )
    assert to_sorted_tuples(training.find_load_shapes(points, tmp_path)) == [
        ("double", day(1), 0, 0.0),
        ("flat", day(1), 0, 0.0),
    ]


def make_skewed_load_shapes(spark):
    """Build a DataFrame of four distinct load shapes, one of which repeats on 200 days."""
    shapes = [
        [1.5 if hour == max(n - 199, 0) else 1.0 for hour in range(24)]
        for n in range(203)
    ]
    rows = [("H", day(n), shape) for n, shape in enumerate(shapes)]
    return spark.createDataFrame(
        rows, "series_id string, obs_date date, shape array<double>"
    )


def test_four_distinct_shapes_produce_four_clusters_despite_skew(spark):
    clustered = load_shapes.cluster_shapes(make_skewed_load_shapes(spark))
    assert to_sorted_tuples(clustered.groupBy("cluster_no").count(), "count") == [
        (1,),
        (1,),
        (1,),
        (200,),
    ]
    rerun = load_shapes.cluster_shapes(make_skewed_load_shapes(spark).repartition(3))
    assert to_sorted_tuples(rerun, "obs_date cluster_no") == to_sorted_tuples(
        clustered, "obs_date cluster_no"
    )


def test_fit_raises_convergence_error_at_max_iterations(spark, monkeypatch):
    rng = np.random.default_rng(0)
    rows = [
        (city, day(n), rng.uniform(40, 90), rng.uniform(1, 9))
        for city in "ab"
        for n in range(180)
    ]
    daily_df = make_model_input(spark, rows)
    cases = [
        (
            slopes,
            "MAX_HUBER_STEPS",
            1,
            lambda: slopes._fit_huber_regression(
                rng.normal(size=99), rng.standard_cauchy(99)
            ),
        ),
        (
            panel_effect,
            "MAX_STEPS_PER_DATE",
            0,
            lambda: panel_effect.panel_temperature_effect(daily_df),
        ),
        (
            high_demand,
            "MAX_STEPS",
            1,
            lambda: high_demand.HighDemandModel.train(daily_df, day(180)),
        ),
        (
            load_shapes,
            "MAX_STEPS",
            1,
            lambda: load_shapes.cluster_shapes(
                make_skewed_load_shapes(spark), restarts=1
            ),
        ),
    ]
    for module, limit_name, max_iterations, fit in cases:
        monkeypatch.setattr(module, limit_name, max_iterations)
        with pytest.raises(ConvergenceError):
            fit()


def test_forecast_covers_all_regions_with_load_and_sparse_history_widens_intervals(
    spark,
):
    coverage_by_region = {
        "full": (100, 24),
        "partial": (42, 19),
        "new": (3, 24),
        "one hour": (1, 1),
    }
    end = datetime(2025, 1, 1)

    def run_forecast(oldest_load):
        rows = [
            (
                region,
                end - timedelta(days_ago, hours=-hour),
                (oldest_load if days_ago == 99 else 100.0) + hour + days_ago % 3,
            )
            for region, (days, hours) in coverage_by_region.items()
            for days_ago in range(days)
            for hour in range(hours)
        ]
        loads = spark.createDataFrame(
            rows, "region_code string, hour_start timestamp_ntz, load double"
        )
        temperatures = spark.createDataFrame(
            [("full", day(1), 60.0)],
            "region_code string, obs_date date, mean_temp double",
        )
        return to_sorted_pandas(
            week_ahead.forecast_week(loads, temperatures, day(1)).forecast,
            ["region_code", "hour_start"],
        )

    forecast = run_forecast(oldest_load=100.0)
    regions = forecast.assign(width=forecast["upper"] / forecast["lower"]).groupby(
        "region_code"
    )
    assert regions.size().to_dict() == dict.fromkeys(coverage_by_region, 168)
    np.testing.assert_allclose(
        forecast["predicted"], 101 + forecast["hour_start"].dt.hour, rtol=0.03
    )
    assert regions["width"].mean().sort_values().index.tolist() == list(
        coverage_by_region
    )
    assert regions["temp_source"].first().tolist() == [
        "own",
        "pooled",
        "pooled",
        "pooled",
    ]
    assert not np.allclose(
        run_forecast(oldest_load=200.0)["predicted"], forecast["predicted"], rtol=1e-6
    )


def test_week_ahead_forecast_beats_seasonal_naive_with_calibrated_intervals(tables):
    origin = date(2024, 10, 2)
    keys = ["region_code", "hour_start"]
    loads = week_ahead.region_loads(tables.hourly_points, tables.series_map)
    temperatures = week_ahead.region_temperatures(tables.station_readings, tables.sites)
    result = week_ahead.forecast_week(loads, temperatures, origin)
    forecast = to_sorted_pandas(result.forecast, keys)
    actual = to_sorted_pandas(loads, keys)
    assert set(forecast.groupby("region_code").size()) == {168}
    assert forecast["hour_start"].min() == pd.Timestamp("2024-10-03")
    assert to_sorted_tuples(result.backtest, "lead_days") == [
        (lead,) for lead in range(1, 8)
    ]
    assert (
        (0 < forecast["lower"])
        & forecast["predicted"].between(forecast["lower"], forecast["upper"])
    ).all()
    seasonal_naive = actual.assign(
        hour_start=actual["hour_start"] + timedelta(7)
    ).rename(columns={"load": "naive"})
    scored = forecast.merge(actual, on=keys).merge(seasonal_naive, on=keys)
    assert median_relative_error(
        scored["predicted"], scored["load"]
    ) < 0.9 * median_relative_error(scored["naive"], scored["load"])
    assert 0.8 < scored["load"].between(scored["lower"], scored["upper"]).mean() < 0.98

    history = loads.where(F.to_date("hour_start") <= origin), temperatures.where(
        F.col("obs_date") <= origin
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(week_ahead.forecast_week(*history, origin).forecast, keys),
        forecast,
    )

    outlook = partial(
        region_outlook,
        tables.weather_forecasts,
        observed_temperatures(tables.station_readings),
        tables.sites,
    )
    with_outlook = to_sorted_pandas(
        week_ahead.forecast_week(loads, temperatures, origin, outlook).forecast, keys
    ).merge(actual)
    assert median_relative_error(
        with_outlook["predicted"], with_outlook["load"]
    ) < median_relative_error(scored["predicted"], scored["load"])


def test_outlook_uses_latest_available_forecast_with_bias_correction(spark):
    issued_forecasts = [
        (1, 1, 99.0, 0),
        (1, 1, 62.0, 0),
        (3, 2, 70.0, 1),
        (3, 5, 10.0, 2),
        (3, 1, 999.9, 2),
        (3, 1, 80.0, 3),
    ]
    rows = [
        (
            forecast_id,
            "S",
            str(day(target)),
            lead,
            value,
            value,
            datetime(2024, 12, 31, 9) + timedelta(received),
        )
        for forecast_id, (target, lead, value, received) in enumerate(issued_forecasts)
    ]
    columns = "forecast_id station_id date_text lead_days tmax tmin received_at"
    forecasts = table(spark, "weather_forecasts", columns, *rows, *rows)
    observed_rows = [("S", day(1), 50.0), ("S", day(3), 75.0)]
    observed = spark.createDataFrame(
        observed_rows, "station_id string, obs_date date, mean_temp double"
    )
    sites = table(spark, "sites", "city station_id region_code", ("A", "S", "R"))
    outlook = region_outlook(forecasts, observed, sites, [day(2)])
    assert to_sorted_tuples(outlook, "obs_date outlook_temp") == [
        (day(1), 60.0),
        (day(3), 68.0),
    ]
    skill = to_sorted_tuples(
        forecast_skill(forecasts, observed), "lead_days day_count bias mean_error"
    )
    assert skill == [(1, 2, 8.5, 8.5), (2, 1, -5.0, 5.0), (5, 1, -65.0, 65.0)]


def test_forecasts_are_repartitioned_before_per_origin_sort(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "20")
    rows = [
        (
            7 * station + lead,
            f"S{station}",
            str(day(8)),
            lead,
            60.0 + lead,
            60.0 + lead,
            datetime(2025, 1, 8 - lead),
        )
        for station in range(20)
        for lead in range(1, 8)
    ]
    columns = "forecast_id station_id date_text lead_days tmax tmin received_at"
    forecasts = table(session, "weather_forecasts", columns, *rows)
    observed = observed_temperatures(table(session, "station_readings"))
    sites = table(
        session,
        "sites",
        "city station_id region_code",
        *[(f"C{n}", f"S{n}", "R") for n in range(20)],
    )
    outlook = region_outlook(forecasts, observed, sites, [day(1), day(4), day(7)])
    assert to_sorted_tuples(outlook, "origin outlook_temp") == [
        (day(1), 67.0),
        (day(4), 64.0),
        (day(7), 61.0),
    ]
    first_shuffles = [
        shuffle
        for shuffle in collect_shuffle_stats(outlook)
        if "Exchange" not in shuffle.source
    ]
    (forecast_shuffle,) = [
        shuffle for shuffle in first_shuffles if "forecast_id" in shuffle.source
    ]
    assert forecast_shuffle.rows == len(rows) and "Sort" not in forecast_shuffle.source


def test_readings_are_distributed_across_small_partitions(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "40")
    rows = [
        (n, f"S{n // 2}", "2025-01-01", ("TMAX", "TMIN")[n % 2], 100)
        for n in range(480)
    ]
    readings = table(
        session,
        "station_readings",
        "reading_id station_id date_text datatype reading",
        *rows,
        *rows,
    )
    observed = (
        observed_temperatures(readings)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert observed.mean_temp.tolist() == [50.0] * 240
    assert observed.task.value_counts().max() < len(observed) / 10
