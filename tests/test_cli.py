"""End-to-end CLI tests, from a site list through ingestion to reporting."""

import shutil

import pytest

from wattvane import cli
from wattvane.cli import main
from wattvane.sources.live import PUBLIC_ENDPOINTS
from wattvane.sources.tables import scan_table


def test_reports_and_named_queries_run_on_ingested_tables(
    spark, awkward_folder, tmp_path, capsys
):
    def run_cli(command: str) -> str:
        assert main(command.split(), spark) == 0
        return capsys.readouterr().out

    site_args = f"--sites {awkward_folder}/sites.parquet"
    table_args = f"--weather {tmp_path}/weather.csv --energy {tmp_path}/energy.csv"
    feed_args = f"--series-map {awkward_folder}/series_map.parquet --recorded {awkward_folder}/feed_responses.parquet"
    assert "fallback" in run_cli(
        f"ingest {site_args} {feed_args} --as-of 2024-10-10 --out {tmp_path}"
    )
    assert "stale_regions" in run_cli(f"quality {table_args} --out {tmp_path}/quality")
    assert "heatmap" in run_cli(
        f"dashboard {table_args} {site_args} --city Hub --focus-city Hub --out {tmp_path}/panels"
    )
    assert "slope" in run_cli(
        f"query city_trend_lines --data {tmp_path} --out {tmp_path}"
    )
    assert "bad_bodies" in run_cli(f"query feed_health --data {tmp_path}")
    assert "open_days" in run_cli(
        f"backfill {site_args} {feed_args} {table_args} --as-of 2024-10-10 --out {tmp_path}/history"
    )
    for output_path in (
        "audit",
        "quality/city_freshness",
        "panels/series",
        "results/city_trend_lines",
    ):
        assert (
            scan_table(spark, tmp_path / output_path).filter("city = 'Hub'").count() > 0
        )


def test_service_urls_are_resolved_from_site_config_and_cli_flags(
    spark, tmp_path, capsys
):
    # The URLs are synthetic test data.
    city = "{name: A, state: S, station_id: X, region_code: R, lat: 1, lon: 2}"
    services = "{weather: 'https://file.invalid/w', daily: 'https://file.invalid/d'}"
    (tmp_path / "sites.yaml").write_text(f"cities: [{city}]\nservices: {services}")
    command = f"fetch --sites {tmp_path}/sites.yaml --out {tmp_path} --service".split()
    _, _, source = cli._load_feed_inputs(
        spark,
        cli.build_parser().parse_args([*command, "daily=https://flag.invalid/?a=b"]),
    )
    assert [endpoint.url for endpoint in source.endpoints.values()] == [
        "https://file.invalid/w",
        "https://flag.invalid/?a=b",
        PUBLIC_ENDPOINTS["hourly"].url,
    ]
    assert main([*command, "yearly=https://flag.invalid/"], spark) == 1
    assert "no service yearly" in capsys.readouterr().err


def test_missing_input_prints_one_line_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        main(
            f"quality --weather {tmp_path}/w.csv --energy {tmp_path}/e.csv --out {tmp_path}".split(),
            spark,
        )
        == 1
    )
    assert (
        capsys.readouterr().err
        == f"wattvane: Input table not found: {tmp_path}/w.csv\n"
    )


def test_stream_accepts_directory_and_rejects_single_file(
    spark, awkward_folder, tmp_path, capsys
):
    assert (
        main(
            f"stream sessions --data {awkward_folder} --out {tmp_path}/out".split(),
            spark,
        )
        == 1
    )
    assert "needs a folder" in capsys.readouterr().err
    (tmp_path / "hourly_points").mkdir()
    shutil.copy(awkward_folder / "hourly_points.parquet", tmp_path / "hourly_points")
    shutil.copy(awkward_folder / "series_map.parquet", tmp_path)
    assert (
        main(
            f"stream daily-means --data {tmp_path} --out {tmp_path}/out --state-partitions 1".split(),
            spark,
        )
        == 0
    )
    assert "is_complete" in capsys.readouterr().out


def test_help_lists_named_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "week_ahead_hourly_forecast" in capsys.readouterr().out
