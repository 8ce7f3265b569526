"""Test how streaming jobs handle restarts, crashes, duplicates and late-arriving data."""

import uuid
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import make_arrow_table, day, make_records, table, to_sorted_tuples
from wattvane import schemas
from wattvane.sources.tables import scan_table
from wattvane.sources.versioned import VersionedTable
from wattvane.streaming import grid, hourly, landing, monitoring, weather
from wattvane.streaming.inputs import read_file_stream, replay
from wattvane.streaming.runner import StreamSettings, run_streams

SETTINGS = StreamSettings(state_partitions=2)
COLUMNS = {
    "station_readings": "reading_id station_id date_text datatype reading",
    "grid_records": "record_id respondent period_text type_code value_text received_at",
    "hourly_points": "point_id series_id hour_text demand",
    "feed_responses": "response_id feed feed_key http_status payload",
}


class FileStreamSource:
    """An input directory for one feed table and the streaming DataFrame that reads it."""

    def __init__(self, spark, root, name):
        self.name, self.folder = name, root / name
        self.folder.mkdir()
        self.stream = read_file_stream(spark, self.folder, schemas.TABLES[name])

    def deliver(self, *rows):
        """Write rows to a hidden Parquet file, then rename it so a running stream never reads a partial file."""
        staging_path = self.folder / ".draft"
        pq.write_table(
            make_arrow_table(self.name, make_records(COLUMNS[self.name], rows)),
            staging_path,
        )
        staging_path.rename(self.folder / f"{uuid.uuid4()}.parquet")


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda name: FileStreamSource(spark, tmp_path, name)


@pytest.fixture
def sites(spark):
    return table(
        spark,
        "sites",
        "city station_id region_code",
        ("A", "S", "R"),
        ("B", "Silent", "R"),
    )


def timestamp_at_hour(hour):
    return datetime(2025, 1, 1, hour)


def test_daily_weather_deduplicates_and_accepts_late_readings_after_restart(
    spark, inbox, sites, tmp_path
):
    readings = inbox("station_readings")
    readings.deliver(
        (1, "S", "2025-01-01", "TMAX", 90),
        (2, "S", "2025-12-01", "TMIN", 0),
        (3, "S", "soon", "TMAX", 1),
    )
    weather.keep_daily_weather(readings.stream, sites, tmp_path, SETTINGS)
    readings.deliver(
        (1, "S", "2025-01-01", "TMAX", 90), (4, "S", "2025-01-01", "TMAX", 110)
    )
    daily_df = weather.keep_daily_weather(readings.stream, sites, tmp_path, SETTINGS)
    assert to_sorted_tuples(daily_df) == [
        ("A", day(1), 50.0, None, 2),
        ("A", day(335), None, 32.0, 1),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "reading_id"
    ) == [(3,)]


def test_far_future_event_time_does_not_drop_subsequent_points(spark, inbox, tmp_path):
    points = inbox("hourly_points")
    series_map_df = table(spark, "series_map", "region_code series_id", ("R", "H"))
    points.deliver((1, "H", "2025010100", 10), (2, "H", "2052010100", 10))
    hourly.keep_daily_means(points.stream, series_map_df, tmp_path, SETTINGS)
    points.deliver((3, "H", "2025010101", 30))
    daily_df = hourly.keep_daily_means(points.stream, series_map_df, tmp_path, SETTINGS)
    assert to_sorted_tuples(daily_df, "demand hour_count") == [(10.0, 1), (20.0, 2)]


def test_single_key_batch_reads_and_writes_only_affected_buckets(
    spark, inbox, tmp_path, monkeypatch
):
    readings = inbox("station_readings")
    revisions = inbox("grid_records")
    points = inbox("hourly_points")
    sites_df = table(
        spark,
        "sites",
        "city station_id region_code",
        *[(f"C{n}", f"S{n}", f"R{n}") for n in range(30)],
    )
    settings = StreamSettings(state_partitions=4)
    original_scan = VersionedTable._scan
    scanned_buckets = {}

    def run_jobs():
        with monkeypatch.context() as patch:
            for module in (grid, hourly):
                patch.setattr(module, "run_streams", run_with_scan_spy)
            grid.keep_weather_demand_pairs(
                readings.stream, revisions.stream, sites_df, tmp_path, settings
            )
            grid.keep_latest_figures(revisions.stream, tmp_path, settings)
            hourly.keep_sessions(points.stream, tmp_path, settings)
        return set(tmp_path.glob("*/data/*/*/*.parquet"))

    def scan_spy(versioned_table, contents, parts=None):
        scanned_buckets.setdefault(Path(versioned_table.root).name, set()).update(
            contents.folders if parts is None else parts
        )
        return original_scan(versioned_table, contents, parts)

    def run_with_scan_spy(*args):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "_scan", scan_spy)
            run_streams(*args)

    readings.deliver(*[(n, f"S{n}", "2025-01-01", "TMAX", 100) for n in range(30)])
    revisions.deliver(
        *[
            (n, f"R{n}", "2025-01-01", "D", "70", timestamp_at_hour(1))
            for n in range(30)
        ]
    )
    points.deliver(*[(n, f"H{n}", "2025010100", 1) for n in range(30)])
    files_before = run_jobs()
    assert {len(buckets) for buckets in scanned_buckets.values()} == {4}

    scanned_buckets.clear()
    revisions.deliver(
        *[
            (record_id, "R7", "2025-01-01", "D", "80", timestamp_at_hour(2))
            for record_id in (98, 99, 99)
        ]
    )
    points.deliver((99, "H7", "2025010101", 1))
    written_row_counts = [
        (file.parts[-5], pq.read_metadata(file).num_rows)
        for file in run_jobs() - files_before
    ]
    assert sorted(written_row_counts) == [
        ("figures", 1),
        ("measures", 1),
        ("pairs", 1),
        ("sessions", 1),
    ]
    assert len(scanned_buckets.pop("measures")) <= 2 and {
        len(buckets) for buckets in scanned_buckets.values()
    } == {1}


def test_job_with_trigger_interval_runs_until_one_query_fails_then_stops_all(
    spark, inbox, tmp_path
):
    points = inbox("hourly_points")
    points.deliver((1, "H", "2025010100", 10))

    def trigger_and_fail_second_batch(_, batch_id):
        if batch_id:
            raise RuntimeError("made to die")
        points.deliver((2, "H", "2025010101", 10))

    writers = {
        "healthy": points.stream.writeStream.format("noop"),
        "dying": points.stream.writeStream.foreachBatch(trigger_and_fail_second_batch),
    }
    with pytest.raises(StreamingQueryException, match="made to die"):
        run_streams(spark, writers, tmp_path, StreamSettings(interval="1 second"))
    assert not spark.streams.active


def test_late_point_merges_sessions_exactly_once_despite_crash_after_write(
    inbox, tmp_path, monkeypatch
):
    points = inbox("hourly_points")
    points.deliver(*[(hour, "H", f"20250101{hour:02d}", 1) for hour in (0, 6, 20)])
    assert to_sorted_tuples(
        hourly.keep_sessions(points.stream, tmp_path, SETTINGS), "outage_hours"
    ) == [(None,), (5,), (13,)]

    original_upsert = VersionedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("made to die")

    points.deliver(
        *[(100 + hour, "H", f"20250101{hour:02d}", 1) for hour in (3, 6, 18)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to die"
    ):
        patch.setattr(VersionedTable, "upsert", upsert_then_fail)
        hourly.keep_sessions(points.stream, tmp_path, SETTINGS)
    points.deliver((103, "H", "2025010103", 1))
    sessions_df = hourly.keep_sessions(points.stream, tmp_path, SETTINGS)
    assert to_sorted_tuples(sessions_df) == [
        ("H", timestamp_at_hour(0), timestamp_at_hour(6), 3, None),
        ("H", timestamp_at_hour(18), timestamp_at_hour(20), 2, 11),
    ]


def test_out_of_order_revision_does_not_overwrite_latest(spark, inbox, tmp_path):
    revisions = inbox("grid_records")
    revisions.deliver(
        (1, "R", "2025-01-01", "D", "n/a", timestamp_at_hour(9)),
        (2, None, "2025-01-01", "D", "1", timestamp_at_hour(9)),
    )
    grid.keep_latest_figures(revisions.stream, tmp_path, SETTINGS)
    revisions.deliver((3, "R", "2025-01-01", "D", "7", timestamp_at_hour(8)))
    assert to_sorted_tuples(
        grid.keep_latest_figures(revisions.stream, tmp_path, SETTINGS),
        "record_id amount",
    ) == [(1, None)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "record_id"
    ) == [(2,)]


def test_join_emits_row_when_both_sides_arrive_and_deletes_it_when_demand_is_retracted(
    inbox, sites, tmp_path
):
    readings = inbox("station_readings")
    revisions = inbox("grid_records")

    def run_join():
        return to_sorted_tuples(
            grid.keep_weather_demand_pairs(
                readings.stream, revisions.stream, sites, tmp_path, SETTINGS
            )
        )

    revisions.deliver((1, "R", "2025-01-01", "D", "70", timestamp_at_hour(1)))
    assert run_join() == []
    readings.deliver((1, "S", "2025-01-01", "TMAX", 100))
    assert run_join() == [("A", day(1), 50.0, 70.0)]
    revisions.deliver((2, "R", "2025-01-01", "D", "--", timestamp_at_hour(2)))
    assert run_join() == []


def test_alerts_are_deduplicated_across_restarts(inbox, tmp_path):
    readings = inbox("station_readings")
    revisions = inbox("grid_records")
    for _ in range(2):
        readings.deliver(
            (1, "S", "soon", "TMAX", 9999), (2, "S", "2025-01-01", "TMIN", 9999)
        )
        revisions.deliver((1, None, "2025-01-01", "TI", "-1", timestamp_at_hour(1)))
        alerts_df = monitoring.raise_alerts(
            readings.stream, revisions.stream, tmp_path, SETTINGS
        )
    assert to_sorted_tuples(alerts_df, "alert_kind source_id obs_date") == [
        ("negative_energy", 1, day(1)),
        ("too_hot", 1, None),
    ]


def test_feeds_are_stale_until_they_report(spark, inbox, sites, tmp_path):
    readings = inbox("station_readings")
    revisions = inbox("grid_records")

    def compute_stale_flags():
        monitoring.monitor_freshness(
            readings.stream, revisions.stream, sites, tmp_path, SETTINGS, day(2)
        )
        return dict(
            to_sorted_tuples(scan_table(spark, tmp_path / "status"), "feed_key stale")
        )

    assert compute_stale_flags() == {"R": True, "S": True, "Silent": True}
    readings.deliver((1, "S", "2025-01-01", "TMAX", 1))
    revisions.deliver((1, "R", "2025-01-01", "DF", "1", timestamp_at_hour(1)))
    assert compute_stale_flags() == {"R": True, "S": False, "Silent": True}


def test_running_monitor_marks_feed_stale_without_new_data(
    spark, inbox, sites, tmp_path, monkeypatch
):
    readings = inbox("station_readings")
    revisions = inbox("grid_records")
    stale_history = []
    readings.deliver((1, "S", "2025-01-01", "TMAX", 1))

    def fake_today():
        """Return day 2 until the station is fresh, then day 3 until it is stale again."""
        stale_history.append(
            dict(
                to_sorted_tuples(
                    scan_table(spark, tmp_path / "status"), "feed_key stale"
                )
            ).get("S")
        )
        if False in stale_history and stale_history[-1] or len(stale_history) > 100:
            raise InterruptedError
        return day(3) if False in stale_history else day(2)

    monkeypatch.setattr(monitoring, "today", fake_today)
    with pytest.raises(InterruptedError):
        monitoring.monitor_freshness(
            readings.stream,
            revisions.stream,
            sites,
            tmp_path,
            StreamSettings("1 second", 2),
        )
    assert stale_history[-2:] == [False, True]


def test_responses_are_ingested_exactly_once_across_restarts(spark, inbox, tmp_path):
    responses = inbox("feed_responses")
    # The payloads are synthetic test data.
    for row in [
        (1, "weather", "S", 200, '{"results": [{}, {}]}'),
        (2, "weather", "S", 200, '{"results": ['),
    ]:
        responses.deliver(row)
        counts_df = landing.land_responses(responses.stream, tmp_path, SETTINGS)
    assert to_sorted_tuples(counts_df, "good_responses bad_responses record_count") == [
        (1, 1, 2)
    ]
    assert to_sorted_tuples(
        scan_table(spark, tmp_path / "quarantine"), "response_id"
    ) == [(2,)]


def test_each_payload_is_read_once_for_all_three_tables(spark, inbox, tmp_path):
    responses = inbox("feed_responses")
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(payload):
        read_count.add(1)
        return payload

    responses.deliver((1, "weather", "S", 200, "{}"), (2, "weather", "S", 500, "{}"))
    stream = responses.stream.withColumn(
        "payload", count_reads.asNondeterministic()("payload")
    )
    assert to_sorted_tuples(
        landing.land_responses(stream, tmp_path, SETTINGS),
        "good_responses bad_responses",
    ) == [(1, 1)]
    assert read_count.value == 2


def test_replay_emits_each_row_once_across_micro_batches(
    spark, awkward_folder, tmp_path
):
    path = awkward_folder / "hourly_points.parquet"
    batch_sizes = []
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for _ in range(2):
        stream = replay(spark, str(path), schemas.HOURLY_POINTS, tmp_path / "copy")
        count_writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        run_streams(spark, {"count": count_writer}, tmp_path, SETTINGS)
    assert (len(batch_sizes), sum(batch_sizes)) == (3, pq.read_metadata(path).num_rows)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions
