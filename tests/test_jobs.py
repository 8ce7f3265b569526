"""Tests for batch job outputs, failure recovery and idempotency."""

import json
import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import day, table, to_sorted_tuples
from tests.comparing import recording_plans
from wattvane.jobs import archive, backfill, ingest, nightly, reports
from wattvane.operators.selection import Selection
from wattvane.sources import handoff
from wattvane.sources.catalog import Catalog
from wattvane.sources.fetch import RecordedResponseSource
from wattvane.sources.files import StoragePath
from wattvane.sources.tables import scan_table
from wattvane.workspace import TASK_ROWS_SETTING, get_shared_folder

# Synthetic API responses, keyed by (feed, feed_key).
RESPONSE_BODIES = {
    ("weather", "S"): {
        "results": [
            {"date": "2025-01-01T00:00:00", "datatype": "TMAX", "value": 90},
            {"date": "2025-01-01T00:00:00", "datatype": "TMAX", "value": "110"},
            {"date": "2025-01-01T00:00:00", "datatype": "TMIN", "value": 0},
            {"date": "soon", "datatype": "TMIN", "value": "n/a"},
        ]
    },
    ("daily", "R1"): {
        "response": {
            "data": [{"period": "2025-01-01", "value": -5, "remark": 'a "b", c'}]
        }
    },
    ("hourly", "H1"): {"series": [{"data": [["2025010100", 999]]}]},
    ("hourly", "H2"): {
        "series": [
            {"data": [["2025010300", 30], ["2025010113", 20], ["2025010100", 10]]}
        ]
    },
}


def responses(spark, bodies):
    rows = [
        (n, *page_key, 0, 1, 200, json.dumps(body))
        for n, (page_key, body) in enumerate(bodies.items())
    ]
    if ("daily", "R2") not in bodies:
        rows.append((99, "daily", "R2", 0, 1, 200, "<html>"))
    return table(
        spark,
        "feed_responses",
        "response_id feed feed_key page_offset attempt_no http_status payload",
        *rows,
    )


@pytest.fixture
def feeds(spark):
    sites = table(
        spark,
        "sites",
        "city station_id region_code",
        ("A", "S", "R1"),
        ("B", "S", "R2"),
        ("C", "X", None),
    )
    series_map = table(
        spark, "series_map", "region_code series_id", ("R1", "H1"), ("R2", "H2")
    )
    return lambda bodies: (
        sites,
        series_map,
        RecordedResponseSource(responses(spark, bodies)),
    )


def test_ingest_falls_back_only_where_needed_and_preserves_data_during_outage(
    spark, feeds, tmp_path
):
    expected_audit = [
        ("A", 1, 1, "primary"),
        ("B", 1, 3, "fallback"),
        ("C", 0, 0, "none"),
    ]
    result = ingest.ingest(*feeds(RESPONSE_BODIES), tmp_path, days=2, as_of=day(3))
    assert to_sorted_tuples(result.audit) == expected_audit
    assert to_sorted_tuples(result.weather) == [
        ("A", day(1), 50.0, 32.0),
        ("B", day(1), 50.0, 32.0),
    ]
    assert to_sorted_tuples(
        result.energy, "city obs_date demand value_units other_fields"
    ) == [
        ("A", day(1), -5.0, None, json.dumps({"remark": 'a "b", c'}, separators=",:")),
        ("B", day(1), 15.0, "", None),
        ("B", day(2), None, "", None),
        ("B", day(3), 30.0, "", None),
    ]
    assert to_sorted_tuples(
        scan_table(spark, tmp_path / "feed_responses").filter("feed = 'hourly'"),
        "feed_key",
    ) == [("H2",)]
    assert to_sorted_tuples(
        spark.read.csv(f"{tmp_path}/energy.csv", header=True),
        "city date respondent region",
    )[:2] == [
        ("A", "2025-01-01", "R1", None),
        ("B", "2025-01-01 00:00:00", None, "R2"),
    ]

    outage_result = ingest.ingest(*feeds({}), tmp_path, days=2, as_of=day(4))
    assert {
        source for (source,) in to_sorted_tuples(outage_result.audit, "energy_source")
    } == {"none"}
    assert (
        Catalog(spark, tmp_path).weather.count(),
        Catalog(spark, tmp_path).energy.count(),
    ) == (2, 4)


def test_restarted_ingest_reuses_persisted_pages(feeds, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(handoff, "write_csv_table", None)
        ingest.ingest(*feeds(RESPONSE_BODIES), tmp_path, days=2, as_of=day(3))
    empty_bodies = dict.fromkeys(RESPONSE_BODIES, {})
    resumed = ingest.ingest(*feeds(empty_bodies), tmp_path, days=2, as_of=day(3))
    assert to_sorted_tuples(resumed.audit, "weather_rows energy_rows") == [
        (0, 0),
        (1, 1),
        (1, 3),
    ]


def test_nightly_refresh_resumes_from_failed_stage(feeds, tmp_path, monkeypatch):
    page_keys = [*RESPONSE_BODIES, ("weather", "X"), ("daily", "R2")]
    weather_only = dict.fromkeys(page_keys, {}) | {
        ("weather", "S"): RESPONSE_BODIES["weather", "S"]
    }
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(nightly, "ols_by_city", None)
        nightly.nightly_refresh(*feeds(weather_only), tmp_path, days=2, as_of=day(3))
    for completed_stage in ("ingest", "city_counts"):
        monkeypatch.setattr(nightly, completed_stage, None)
    summary = nightly.nightly_refresh(
        *feeds(weather_only), tmp_path, days=2, as_of=day(3)
    )
    assert to_sorted_tuples(summary) == [
        (city, 1, 0, 0, 0, 0, None, None) for city in "AB"
    ]


def test_nightly_refresh_recovers_after_outage_and_date_window_change(feeds, tmp_path):
    def run_nightly(bodies, as_of):
        return to_sorted_tuples(
            nightly.nightly_refresh(*feeds(bodies), tmp_path, 2, as_of),
            "city weather_rows energy_outliers",
        )

    all_bodies = RESPONSE_BODIES | {("weather", "X"): {}, ("daily", "R2"): {}}
    expected = [("A", 1, 1), ("B", 1, 0)]
    assert run_nightly({}, day(3)) == []
    assert run_nightly(all_bodies, day(3)) == expected
    assert run_nightly(all_bodies, day(9)) == [("A", 1, 0), ("B", 1, 0)]
    assert run_nightly(all_bodies, day(3)) == expected


def test_backfill_fetches_and_updates_only_gaps(spark, feeds, tmp_path):
    complete_rows = [("C", day(n), 1.0, 1.0) for n in (1, 2)]
    weather = table(
        spark,
        "weather_days",
        "city obs_date tmax tmin",
        ("A", day(1), 70.0, float("nan")),
        *complete_rows,
    )
    existing_rows = [
        (1, "A", day(1), 1.0),
        (2, "A", day(2), 3.0),
        (3, "B", day(1), None),
        (4, "B", day(2), None),
    ]
    energy = table(
        spark,
        "energy_days",
        "seq city obs_date demand",
        *existing_rows,
        (5, "B", None, 5.0),
    )

    def run_backfill():
        summary = backfill.backfill(
            *feeds(RESPONSE_BODIES), weather, energy, tmp_path, days=1, as_of=day(2)
        )
        history = Catalog(spark, tmp_path)
        return (
            to_sorted_tuples(summary),
            to_sorted_tuples(history.weather, "city tmax tmin"),
            to_sorted_tuples(history.energy, "seq demand"),
        )

    summary, *history = run_backfill()
    assert summary == [
        ("A", "energy", 0, 0, 2, 2.0),
        ("A", "weather", 2, 1, 1, 70.0),
        ("B", "energy", 2, 1, 3, 10.0),
        ("B", "weather", 2, 1, 1, 50.0),
        ("C", "energy", 2, 2, 0, None),
        ("C", "weather", 0, 0, 2, 1.0),
    ]
    assert history[0][:2] == [("A", 70.0, 32.0), ("B", 50.0, 32.0)]
    assert history[1] == [(1, 1.0), (2, 3.0), (4, None), (5, 5.0), (6, 15.0)]
    assert to_sorted_tuples(
        scan_table(spark, tmp_path / "feed_responses").select("feed_key").distinct()
    ) == [("H2",), ("R2",), ("S",)]
    assert scan_table(spark, tmp_path / "open_gaps").count() == 4
    assert list(run_backfill()[1:]) == history


def test_failed_dashboard_refresh_preserves_previous_panels(
    spark, awkward_folder, tmp_path, monkeypatch
):
    catalog = Catalog(spark, awkward_folder)
    inputs = (
        catalog.path("weather_days"),
        catalog.path("energy_days"),
        catalog.sites,
        tmp_path,
    )
    counts = dict(
        to_sorted_tuples(
            reports.refresh_dashboard(*inputs, Selection(["Hub"], day(-130), day(-121)))
        )
    )
    assert (counts["freshness"], counts["map"], counts["series"]) == (2, 1, 10)
    assert min(
        to_sorted_tuples(scan_table(spark, tmp_path / "freshness"), "latest_date")
    ) > (day(-121),)

    failing_df = spark.range(1).select(
        F.raise_error("made to fail").cast("string").alias("temp_bin")
    )
    monkeypatch.setattr(reports.panels, "usage_matrix", lambda *_: failing_df)
    with pytest.raises(PySparkException, match="made to fail"):
        reports.refresh_dashboard(*inputs)
    assert {
        panel: scan_table(spark, tmp_path / panel).count() for panel in counts
    } == counts


def test_dashboard_scans_energy_twice_and_cleans_up_scratch_files(
    spark, awkward_folder, tmp_path
):
    catalog = Catalog(spark, awkward_folder)
    scratch_dir = StoragePath(spark, get_shared_folder(spark))
    files_before = set(scratch_dir.names())
    with recording_plans() as plans:
        reports.refresh_dashboard(
            catalog.path("weather_days"),
            catalog.path("energy_days"),
            catalog.sites,
            tmp_path,
        )
    assert "".join(plans[spark]).count("energy_days.parquet") == 2
    assert set(scratch_dir.names()) == files_before


def test_weather_upsert_averages_readings_across_batches(spark, tmp_path):
    def merge(*readings):
        rows = [(value, "S", "2025-01-01", "TMAX", value) for value in readings]
        batch = table(
            spark,
            "station_readings",
            "reading_id station_id date_text datatype reading",
            *rows,
        )
        sites = table(spark, "sites", "city station_id", ("A", "S"))
        return to_sorted_tuples(
            archive.upsert_weather_archive(
                table(spark, "weather_days"), batch, sites, tmp_path
            ),
            "tmax",
        )

    assert [merge(100), merge(200), merge(200, 200)] == [
        [(50.0,)],
        [(59.0,)],
        [(59.0,)],
    ]


def test_weather_upsert_is_idempotent(spark, awkward_folder, tmp_path):
    catalog = Catalog(spark, awkward_folder)
    inputs = catalog.weather, catalog.station_readings, catalog.sites, tmp_path
    first_result = to_sorted_tuples(archive.upsert_weather_archive(*inputs))
    assert {row[-1] for row in first_result} == {"kept", "updated", "inserted"}
    assert to_sorted_tuples(archive.upsert_weather_archive(*inputs)) == first_result


def test_energy_upsert_ignores_duplicate_and_stale_records(spark, tmp_path):
    sites = table(spark, "sites", "city region_code", ("A", "R"))
    existing_rows = [
        (1, "A", day(1), 1.0, "fallback"),
        (2, "A", day(2), 2.0, "fallback"),
        (3, "A", None, 3.0, "primary"),
    ]
    energy = table(
        spark, "energy_days", "seq city obs_date demand feed_source", *existing_rows
    )

    def merge(value, hour):
        rows = [
            (hour, "R", period, value, datetime(2025, 1, 2, hour))
            for period in ("2025-01-01", "soon")
        ]
        grid_records = table(
            spark,
            "grid_records",
            "record_id respondent period_text value_text received_at",
            *rows,
        )
        return to_sorted_tuples(
            archive.upsert_energy_archive(energy, grid_records, sites, tmp_path),
            "demand feed_source merge_action",
        )

    expected = [(2.0, "fallback", "kept"), (50.0, "primary", "inserted")]
    assert [merge("50", hour=5), merge("50", hour=5), merge("40", hour=4)] == [
        expected
    ] * 3
    assert [
        scan_table(spark, tmp_path / name).count()
        for name in ("undated_history", "undated_records")
    ] == [1, 2]
    archive.upsert_energy_archive(
        energy.limit(0), table(spark, "grid_records"), sites, tmp_path
    )
    assert [
        scan_table(spark, tmp_path / name).count()
        for name in ("undated_history", "undated_records")
    ] == [1, 2]


def test_energy_upsert_shuffles_by_merge_key_once_per_write(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "60")
    existing_rows = [(n, "A", day(n % 90 + 1), float(n), "primary") for n in range(180)]
    energy = table(
        session, "energy_days", "seq city obs_date demand feed_source", *existing_rows
    )
    incoming_rows = [
        (n, "R", str(day(n)), value, datetime(2025, 5, 1))
        for n, value in ((89, "n/a"), (90, "5"), (91, "6"))
    ]
    grid_records = table(
        session,
        "grid_records",
        "record_id respondent period_text value_text received_at",
        *incoming_rows,
    )
    sites = table(session, "sites", "city region_code", ("A", "R"))
    original_max_partition_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    with recording_plans() as plans:
        merged = archive.upsert_energy_archive(energy, grid_records, sites, tmp_path)

    unchanged_rows = [(day(n), n + 89.0, "kept") for n in range(1, 89)]
    upserted_rows = [
        (day(89), None, "updated"),
        (day(90), 5.0, "updated"),
        (day(91), 6.0, "inserted"),
    ]
    assert (
        to_sorted_tuples(merged, "obs_date demand merge_action")
        == unchanged_rows + upserted_rows
    )
    write_plans = [plan for plan in plans[session] if "merge_action" in plan]
    assert [
        len(re.findall(r"Exchange .*(?:type_code#|part#|SinglePartition)", plan))
        for plan in write_plans
    ] == [1, 1]
    assert len(merged.inputFiles()) <= 6
    assert (
        session.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )


def test_monthly_rerun_overwrites_only_whole_trailing_partitions(spark, tmp_path):
    def write_partitions(city, since=None):
        weather = table(
            spark, "weather_days", "city obs_date", (city, day(1)), (city, day(32))
        )
        archive.overwrite_month_partitions({"weather": weather}, tmp_path, since)

    write_partitions("old")
    write_partitions("new", since=day(50))
    assert to_sorted_tuples(
        scan_table(spark, tmp_path / "weather"), "obs_date city"
    ) == [(day(1), "old"), (day(32), "new")]
