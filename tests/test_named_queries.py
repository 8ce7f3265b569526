"""Compare named queries with their DuckDB reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from tests.building import write_parquet_tables
from tests.comparing import assert_same_table, connect_duckdb, recording_plans
from wattvane import schemas
from wattvane.operators.ordering import MAX_GROUP_ROWS_SETTING
from wattvane.plans import (
    archives_sql,
    correlation_sql,
    daily_sql,
    dashboard_sql,
    feeds_sql,
    hourly_sql,
    ingestion_sql,
    models_sql,
    quality_sql,
    sites_sql,
    streams_sql,
)
from wattvane.plans.registry import get_named_queries

SQL_BY_QUERY = {
    "ingest_run": ingestion_sql.INGEST_AUDIT,
    "ingest_weather": ingestion_sql.INGEST_WEATHER,
    "ingest_energy": ingestion_sql.INGEST_ENERGY,
    "nightly_refresh": ingestion_sql.NIGHTLY_SUMMARY,
    "csv_handoff": ingestion_sql.PUBLISHED_TABLES,
    "backfill_run": ingestion_sql.BACKFILL_SUMMARY,
    "fetch_attempt_log": ingestion_sql.LOGGED_ATTEMPTS,
    "plan_requests": ingestion_sql.PLANNED_REQUESTS,
    "fetch_with_retry": ingestion_sql.PAGE_OUTCOMES,
    "flatten_feed_records": ingestion_sql.FLAT_RECORDS,
    "load_weather_csv": ingestion_sql.WEATHER_EXPORTS,
    "load_energy_csv": ingestion_sql.ENERGY_EXPORTS,
    "filter_landed_readings": ingestion_sql.LANDED_READINGS_IN_WINDOW,
    "resample_hourly_daily": ingestion_sql.DAILY_MEANS_FROM_HOURLY,
    "first_page_per_site": ingestion_sql.FIRST_PAGES,
    "read_observations": ingestion_sql.OBSERVATIONS,
    "read_daily_energy": ingestion_sql.DAILY_RECORDS,
    "read_hourly_series": ingestion_sql.HOURLY_RECORDS,
    "pivot_observations": ingestion_sql.STATION_DAYS,
    "export_weather_csv": ingestion_sql.STORED_WEATHER,
    "export_energy_csv": ingestion_sql.STORED_ENERGY,
    "quality_report": quality_sql.QUALITY_TOTALS,
    "merge_and_flag": quality_sql.MERGED_AND_FLAGGED,
    "dataset_freshness": quality_sql.DATASET_FRESHNESS,
    "freshness_by_entity": quality_sql.FRESHNESS_BY_ENTITY,
    "city_quality_profile": quality_sql.CITY_QUALITY_PROFILE,
    "daily_quality_trend": quality_sql.QUALITY_BY_DATE,
    "energy_balance_check": quality_sql.BALANCE_VIOLATIONS,
    "demand_anomalies": quality_sql.DEMAND_ANOMALIES,
    "interpolate_weather_gaps": quality_sql.INTERPOLATED_WEATHER,
    "dashboard_refresh": dashboard_sql.PANEL_ROW_COUNTS,
    "merge_inner": dashboard_sql.PAIRED_ROWS,
    "latest_per_city": dashboard_sql.LATEST_PER_CITY,
    "geo_overview": dashboard_sql.GEO_OVERVIEW,
    "time_series_all_cities": dashboard_sql.ALL_CITY_SERIES,
    "time_series_one_city": dashboard_sql.FOCUS_CITY_SERIES,
    "usage_matrix": dashboard_sql.USAGE_MATRIX,
    "demand_heatmap": dashboard_sql.DEMAND_HEATMAP,
    "saved_filter_heatmaps": dashboard_sql.SAVED_FILTER_HEATMAPS,
    "filter_options": dashboard_sql.FILTER_OPTIONS,
    "demand_correlation": correlation_sql.POOLED_LINE,
    "city_trend_lines": correlation_sql.CITY_LINES,
    "correlation_points": correlation_sql.FITTED_POINTS,
    "rank_correlation_by_city": correlation_sql.RANK_CORRELATIONS,
    "site_config_check": sites_sql.SITE_CHECKS,
    "shared_feed_groups": sites_sql.SHARED_FEED_GROUPS,
    "nearest_backup_station": sites_sql.BACKUP_STATIONS,
    "neighbour_temperature_check": sites_sql.NEIGHBOUR_DISAGREEMENTS,
    "upsert_weather_archive": archives_sql.WEATHER_ARCHIVE,
    "upsert_energy_archive": archives_sql.ENERGY_ARCHIVE,
    "publish_monthly_archive": archives_sql.MONTHLY_MANIFEST,
    "grid_revision_history": archives_sql.REVISION_HISTORY,
    "feed_health": feeds_sql.FEED_HEALTH,
    "feed_field_drift": feeds_sql.FIELD_DRIFT,
    "arrival_lag": feeds_sql.ARRIVAL_LAG,
    "backfill_plan": feeds_sql.BACKFILL_RANGES,
    "weather_forecast_skill": feeds_sql.FORECAST_SKILL,
    "city_day_panel": daily_sql.CITY_DAY_PANEL,
    "monthly_degree_days": daily_sql.MONTHLY_DEGREE_DAYS,
    "demand_rollup": daily_sql.DEMAND_ROLLUP,
    "rolling_city_trends": daily_sql.ROLLING_TRENDS,
    "peak_demand_days": daily_sql.PEAK_DEMAND_DAYS,
    "heat_wave_episodes": daily_sql.HEAT_WAVES,
    "lagged_correlation": daily_sql.LAGGED_CORRELATIONS,
    "year_over_year": daily_sql.YEAR_OVER_YEAR,
    "demand_with_latest_weather": daily_sql.DEMAND_WITH_LATEST_WEATHER,
    "forecast_accuracy": daily_sql.FORECAST_ACCURACY,
    "hourly_load_profile": hourly_sql.LOAD_PROFILE,
    "daily_peak_and_ramp": hourly_sql.PEAKS_AND_RAMPS,
    "load_duration_curve": hourly_sql.DURATION_CURVES,
    "coincident_peaks": hourly_sql.COINCIDENT_PEAKS,
    "stuck_series": hourly_sql.FLATLINE_PERIODS,
    "reconcile_hourly_daily": hourly_sql.RECONCILED_TOTALS,
    "repair_hourly_load": hourly_sql.REPAIRED_LOAD,
    "stream_payload_landing": streams_sql.LANDING_COUNTS,
    "stream_daily_weather": streams_sql.DAILY_WEATHER,
    "stream_hourly_to_daily": streams_sql.REGION_DAYS,
    "stream_latest_grid_values": streams_sql.LATEST_FIGURES,
    "stream_outlier_alerts": streams_sql.OUTLIER_ALERTS,
    "stream_weather_demand_join": streams_sql.WEATHER_DEMAND_PAIRS,
    "stream_freshness_monitor": streams_sql.FEED_STATUS,
    "stream_reporting_sessions": streams_sql.REPORTING_SESSIONS,
    "stream_sliding_load": streams_sql.SLIDING_LOAD,
    "degree_day_model": models_sql.DEGREE_DAY_COEFFICIENTS,
    "balance_point_fit": models_sql.BALANCE_POINTS,
    "weather_normalized_demand": models_sql.NORMALIZED_DEMAND,
    "warming_scenario_demand": models_sql.WARMING_SCENARIOS,
    "demand_level_shifts": models_sql.LEVEL_SHIFTS,
    "smoothed_demand": models_sql.SMOOTHED_DEMAND,
}
CASES = [
    (dataset, query_name)
    for dataset in ("sample", "awkward", "empty")
    for query_name in get_named_queries()
]


@dataclass(frozen=True)
class QueryRun:
    """A query's result and execution plans, including those of intermediate writes and materializations."""

    rows: pa.Table
    plan: str


@pytest.fixture(scope="module")
def folders(sample_data, awkward_folder, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    write_parquet_tables(empty_dir, **dict.fromkeys(schemas.TABLES, ()))
    return {
        "sample": sample_data / "sf0.001",
        "awkward": awkward_folder,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""

    def run_query(dataset: str, query_name: str) -> QueryRun:
        session = spark.newSession()
        if dataset == "awkward":
            session.conf.set(MAX_GROUP_ROWS_SETTING, "100")
        result_df = get_named_queries()[query_name](session, str(folders[dataset]))
        return QueryRun(result_df.toArrow(), "".join(plans[session]))

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with recording_plans() as plans:
        pool = ThreadPoolExecutor(6)
        yield {case: pool.submit(run_query, *case) for case in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_has_scalable_plan_and_matches_duckdb(case, outcomes, folders):
    dataset, query_name = case
    query_run = outcomes[case].result()
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in query_run.plan
    if query_name in SQL_BY_QUERY:
        with connect_duckdb(folders[dataset]) as connection:
            assert_same_table(
                query_run.rows,
                connection.sql(SQL_BY_QUERY[query_name]).to_arrow_table(),
            )
        assert query_run.rows.num_rows or dataset != "awkward"
