"""Test reading tables by name and recovering output tables from failed writes."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import day, table, to_sorted_tuples
from wattvane.errors import ConcurrentWriteError, MissingColumnError, MissingTableError
from wattvane.sources import versioned
from wattvane.sources.catalog import Catalog
from wattvane.sources.files import StoragePath
from wattvane.sources.sites import read_series_map, read_sites
from wattvane.sources.tables import (
    read_energy,
    read_weather,
    find_unparseable_dates,
    write_csv_table,
    write_tables,
)
from wattvane.sources.versioned import MONTHLY_LAYOUT, TableLayout, VersionedTable


def weather(spark, *rows):
    return table(spark, "weather_days", "city obs_date tmax", *rows)


def inject_failure(patch, method_name, fail_on_call, and_after=False):
    """Fail the nth call to a ``StoragePath`` method; ``and_after`` also fails later calls to simulate a crash."""
    original_method = getattr(StoragePath, method_name)
    calls = []

    def failing_method(*args):
        calls.append(args)
        if len(calls) == fail_on_call or and_after and len(calls) > fail_on_call:
            raise RuntimeError("made to stop")
        return original_method(*args)

    patch.setattr(StoragePath, method_name, failing_method)


def read_csv_rows(table_dir):
    return [
        row
        for file in table_dir.glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_csv_columns_resolve_case_insensitively_by_name_or_alias(spark, tmp_path):
    (tmp_path / "weather.csv").write_text(
        'TMIN,city,TMAX,date\n50,"A, b",n/a,2025-01-01\n'
    )
    assert to_sorted_tuples(Catalog(spark, tmp_path).weather) == [
        (day(1), "A, b", None, 50.0)
    ]


def test_energy_csv_rows_are_numbered_in_file_order(spark, tmp_path):
    path = tmp_path / "energy.csv"
    path.write_text(
        "respondent,type,value,value-units,city,date\nR,D,9,MWh,A,2025-01-01\nR,DF,7,MWh,A,2025-01-01\n"
    )
    rows = to_sorted_tuples(
        read_energy(spark, path),
        "seq region_code type_code demand value_units report_zone",
    )
    assert rows == [(0, "R", "D", 9.0, "MWh", None), (1, "R", "DF", 7.0, "MWh", None)]


def test_mixed_schema_energy_csv_coalesces_regions_and_reports_unparseable_dates(
    spark, tmp_path
):
    lines = [
        "date,city,respondent,region,value,value_units",
        "2025-01-01,A,R1,,1,",
        "2025-01-02 00:00:00,B,,R2,2,",
    ]
    (tmp_path / "energy.csv").write_text(
        "\n".join([*lines, "1/3/25,A,R1,,3,", ",A,R1,,4,"])
    )
    rows = to_sorted_tuples(
        read_energy(spark, tmp_path / "energy.csv"), "demand region_code obs_date"
    )
    assert rows == [
        (1.0, "R1", day(1)),
        (2.0, "R2", day(2)),
        (3.0, "R1", None),
        (4.0, "R1", None),
    ]
    assert to_sorted_tuples(find_unparseable_dates(spark, tmp_path / "energy.csv")) == [
        ("1/3/25", 1)
    ]


def test_errors_identify_missing_table_or_column(spark, tmp_path):
    with pytest.raises(MissingTableError, match="absent.csv"):
        read_weather(spark, tmp_path / "absent.csv")
    (tmp_path / "sites.jsonl").write_text(
        '{"city": "A", "state": "S", "station_id": "X", "lat": 1, "lon": 2}'
    )
    with pytest.raises(MissingColumnError, match="region_code"):
        read_sites(spark, tmp_path / "sites.jsonl")


def test_reads_sites_from_yaml(spark, tmp_path):
    path = tmp_path / "sites.yaml"
    path.write_text(
        "cities:\n  - {name: Alder, state: North, station_id: 'X:1', region_code: PJM, lat: 4, lon: -7}\n"
    )
    sites_df = read_sites(spark, path)
    assert to_sorted_tuples(sites_df) == [("Alder", "North", "X:1", "PJM", 4.0, -7.0)]
    assert sites_df.join(read_series_map(spark), "region_code").count() == 1


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    cities = [
        " padded ",
        'a "b", c',
        "#hash",
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "",
        "null",
        "city",
        None,
    ]
    df = weather(spark, *[(city, day(1), 0.1 + 0.2) for city in cities]).select(
        "city", "obs_date", "tmax"
    )
    assert to_sorted_tuples(write_csv_table(df, tmp_path / "t")) == to_sorted_tuples(df)


def test_empty_write_preserves_existing_csv_table(spark, tmp_path):
    write_csv_table(weather(spark, ("A", day(1), 60.0)), tmp_path / "t")
    assert write_csv_table(weather(spark), tmp_path / "t").isEmpty()
    assert to_sorted_tuples(read_weather(spark, tmp_path / "t"), "city") == [("A",)]


def test_external_csv_readers_see_only_latest_commit_at_table_path(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "t.csv"
    new_city = ' New, "quoted" '
    for city in ("old", new_city):
        write_csv_table(weather(spark, (city, day(1), 60.0)), path)
    for fail_on_call in (1, 2):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="made to stop"
        ):
            inject_failure(patch, "move_to", fail_on_call)
            write_csv_table(weather(spark, ("stopped", day(1), 1.0)), path)
        assert read_csv_rows(path) == [
            {"obs_date": "2025-01-01", "city": new_city, "tmax": "60.0", "tmin": ""}
        ]
    assert spark.read.csv(str(path), header=True).count() == 1


def test_csv_table_recovers_from_crash_between_renames(spark, tmp_path, monkeypatch):
    write_csv_table(weather(spark, ("old", day(1), 60.0)), tmp_path / "t.csv")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made to stop"
    ):
        inject_failure(patch, "move_to", 2, and_after=True)
        write_csv_table(weather(spark, ("new", day(1), 1.0)), tmp_path / "t.csv")
    assert to_sorted_tuples(read_weather(spark, tmp_path / "t.csv"), "city") == [
        ("old",)
    ]
    write_csv_table(weather(spark), tmp_path / "t.csv")
    assert [row["city"] for row in read_csv_rows(tmp_path / "t.csv")] == ["old"]


def test_multi_table_commit_is_atomic_when_any_step_fails(spark, tmp_path, monkeypatch):
    def write_both_tables(city):
        write_tables(dict.fromkeys("ab", weather(spark, (city, day(1), 1.0))), tmp_path)

    def read_cities():
        return [
            to_sorted_tuples(read_weather(spark, tmp_path / name), "city")
            for name in "ab"
        ]

    write_both_tables("old")
    for fail_on_call in (1, 2, 3):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="made to stop"
        ):
            inject_failure(patch, "create_text", fail_on_call)
            write_both_tables("stopped")
        assert read_cities() == [[("old",)]] * 2
    write_both_tables("new")
    assert read_cities() == [[("new",)]] * 2


def test_file_count_per_month_partition_is_independent_of_task_count(spark, tmp_path):
    df = weather(spark, *[("A", day(n), 1.0) for n in range(1, 60)]).repartition(16)
    assert (
        len(VersionedTable(spark, tmp_path, MONTHLY_LAYOUT).replace(df).inputFiles())
        == 2
    )


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    old_df = weather(spark, ("old", day(1), 1.0))
    new_df = weather(spark, ("new", day(1), 2.0))
    write_tables({"a": old_df, "b": old_df}, tmp_path)
    with pytest.raises(PySparkException, match="made to fail"):
        write_tables(
            {
                "a": new_df,
                "b": new_df.withColumn(
                    "city", F.raise_error("made to fail").cast("string")
                ),
            },
            tmp_path,
        )
    assert [
        to_sorted_tuples(read_weather(spark, tmp_path / name), "city") for name in "ab"
    ] == [[("old",)], [("old",)]]


def test_partition_overwrite_replaces_only_written_months(spark, tmp_path):
    archive = VersionedTable(spark, tmp_path, MONTHLY_LAYOUT)
    archive.replace(
        weather(spark, ("A", day(1), 1.0), ("A", day(40), 2.0), ("A", None, 3.0))
    )
    locations_before = set(archive.locations())
    archive.replace_parts(weather(spark, ("B", day(41), 4.0)))
    archive.replace_parts(weather(spark))
    reopened = VersionedTable(spark, tmp_path)
    assert to_sorted_tuples(reopened.read(), "tmax") == [(1.0,), (3.0,), (4.0,)]
    assert to_sorted_tuples(reopened.read(["202501"]), "tmax") == [(1.0,)]
    assert len(locations_before & set(reopened.locations())) == 2


def test_superseded_directories_are_listed_but_not_deleted(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    target.replace(weather(spark, ("A", day(1), 1.0)))
    locations_before = target.locations()
    target.replace(target.read().withColumn("tmax", F.col("tmax") + 1))
    assert target.superseded() == locations_before
    assert Path(locations_before[0]).exists()


def test_upsert_updates_deletes_and_compacts_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 3)
    target = VersionedTable(
        spark, tmp_path, TableLayout(month_column="obs_date", keys=["city", "obs_date"])
    )
    target.upsert(
        weather(spark, ("A", day(1), 1.0), ("B", day(1), 1.0), ("C", day(40), 1.0)),
        batch_id=0,
    )
    target.upsert(weather(spark, ("A", day(1), 2.0)), batch_id=1)
    VersionedTable(spark, tmp_path).upsert(
        weather(spark, ("A", day(1), 99.0)), batch_id=1
    )
    target.upsert(
        weather(spark, ("B", day(1), None)).withColumn("gone", F.lit(True)),
        delete_flag="gone",
    )
    assert to_sorted_tuples(target.read(), "city tmax") == [("A", 2.0), ("C", 1.0)]
    assert len(target.locations()) == 2


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = VersionedTable(spark, tmp_path)
    second_writer = VersionedTable(spark, tmp_path)
    first_writer.replace(weather(spark))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(weather(spark))
