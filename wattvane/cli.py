"""Fetch, check and analyse weather and electricity demand data with Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane import schemas
from wattvane.errors import ConfigurationError, WattvaneError
from wattvane.functions.dates import DEFAULT_WINDOW_DAYS, DateWindow, trailing_window
from wattvane.jobs import backfill, ingest, landing, nightly, reports
from wattvane.operators.ordering import sort_keys
from wattvane.operators.selection import Selection
from wattvane.plans.registry import get_named_queries
from wattvane.session import build_session
from wattvane.sources.catalog import Catalog
from wattvane.sources.config import is_config, read_config
from wattvane.sources.exports import EXPORT_SCHEMAS, read_export_folder
from wattvane.sources.fetch import RecordedResponseSource, ResponseSource
from wattvane.sources.live import LiveResponseSource, resolve_endpoints
from wattvane.sources.sites import read_series_map, read_sites
from wattvane.sources.tables import (
    read_energy,
    read_table,
    read_weather,
    find_unparseable_dates,
    write_table,
)
from wattvane.streaming.grid import keep_latest_figures, keep_weather_demand_pairs
from wattvane.streaming.hourly import keep_daily_means, keep_sessions, keep_sliding_load
from wattvane.streaming.inputs import read_file_stream
from wattvane.streaming.landing import land_responses
from wattvane.streaming.monitoring import monitor_freshness, raise_alerts
from wattvane.streaming.runner import StreamSettings
from wattvane.streaming.weather import keep_daily_weather

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Job name -> (job function, streaming input tables, static input tables).
_STREAMS = {
    "responses": (land_responses, ["feed_responses"], []),
    "daily-weather": (keep_daily_weather, ["station_readings"], ["sites"]),
    "daily-means": (keep_daily_means, ["hourly_points"], ["series_map"]),
    "sliding-load": (keep_sliding_load, ["hourly_points"], []),
    "sessions": (keep_sessions, ["hourly_points"], []),
    "figures": (keep_latest_figures, ["grid_records"], []),
    "pairs": (
        keep_weather_demand_pairs,
        ["station_readings", "grid_records"],
        ["sites"],
    ),
    "alerts": (raise_alerts, ["station_readings", "grid_records"], []),
    "freshness": (monitor_freshness, ["station_readings", "grid_records"], ["sites"]),
}


def _load_feed_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame, ResponseSource]:
    sites_df = read_sites(spark, args.sites)
    series_map_df = read_series_map(spark, args.series_map)
    if args.recorded:
        return (
            sites_df,
            series_map_df,
            RecordedResponseSource(
                read_table(spark, args.recorded, schemas.FEED_RESPONSES)
            ),
        )
    configured_urls = (
        read_config(spark, args.sites).get("services")
        if is_config(args.sites)
        else None
    )
    service_urls = dict(configured_urls or {}) | dict(args.service)
    return (
        sites_df,
        series_map_df,
        LiveResponseSource(
            resolve_endpoints(service_urls), connections=args.connections
        ),
    )


def _parse_service_address(text: str) -> tuple[str, str]:
    feed, _, url = text.partition("=")
    if not url:
        raise argparse.ArgumentTypeError("expected FEED=URL")
    return feed, url


def _warn_invalid_dates(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        example, row_count = (
            find_unparseable_dates(spark, path)
            .agg(F.min("date_text"), F.sum("row_count"))
            .first()
        )
        if row_count:
            log.warning(
                "%d row(s) of %s have a date that cannot be read, such as %r",
                row_count,
                path,
                example,
            )


def _warn_fetch_failures(spark: SparkSession, out_dir: str, window: DateWindow) -> None:
    for feed, reason, count in ingest.count_fetch_failures(
        spark, out_dir, window
    ).collect():
        log.warning("%d page(s) of the %s feed failed: %s", count, feed, reason)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch both feeds for every site and overwrite the weather and energy tables."""
    window = trailing_window(args.as_of, args.days)
    ingest_result = ingest.ingest(
        *_load_feed_inputs(spark, args), args.out, args.days, window.end
    )
    _warn_fetch_failures(spark, args.out, window)
    return write_table(ingest_result.audit, f"{args.out}/audit")


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run ingestion, then write data quality counts and a trend line for each city."""
    window = trailing_window(args.as_of, args.days)
    summary_df = nightly.nightly_refresh(
        *_load_feed_inputs(spark, args), args.out, args.days, window.end
    )
    _warn_fetch_failures(spark, args.out, window)
    return summary_df


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch the feeds for every site, log the attempts and count them by outcome."""
    attempts_df = ingest.fetch_feeds(
        *_load_feed_inputs(spark, args), args.out, args.days, args.as_of
    )
    return attempts_df.groupBy("feed", "outcome", "reason").count()


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch missing data to backfill gaps in the stored history."""
    window = trailing_window(args.as_of, args.days)
    history_dfs = read_weather(spark, args.weather), read_energy(spark, args.energy)
    summary_df = backfill.backfill(
        *_load_feed_inputs(spark, args), *history_dfs, args.out, args.days, window.end
    )
    _warn_fetch_failures(spark, args.out, window)
    return summary_df


def _run_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the data quality report."""
    _warn_invalid_dates(spark, args.weather, args.energy)
    return reports.quality_report(
        spark, args.weather, args.energy, args.out, args.as_of
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the backing table for each dashboard panel."""
    _warn_invalid_dates(spark, args.weather, args.energy)
    sites_df = read_sites(spark, args.sites)
    selection = Selection(args.city, args.start, args.end)
    return reports.refresh_dashboard(
        args.weather,
        args.energy,
        sites_df,
        args.out,
        selection,
        args.as_of,
        args.focus_city,
    )


def _run_load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV exports with differing headers into one typed table."""
    return landing.load_exports(
        read_export_folder(spark, args.folder, args.dataset), args.dataset, args.out
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table as Parquet files arrive in a data folder's feed tables."""
    job, streaming_tables, static_tables = _STREAMS[args.job]
    catalog = Catalog(spark, args.data)
    streams = [
        read_file_stream(spark, catalog.path(name), schemas.TABLES[name])
        for name in streaming_tables
    ]
    settings = StreamSettings(args.interval, args.state_partitions)
    job_kwargs = {"as_of": args.as_of} if job is monitor_freshness else {}
    return job(
        *streams, *map(catalog.read, static_tables), args.out, settings, **job_kwargs
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    query = get_named_queries()[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        name: value
        for name in ("as_of", "days", "train_until")
        if (value := getattr(args, name)) is not None
    }
    if unsupported_options := sorted(options.keys() - query_params.keys()):
        raise ConfigurationError(
            f"{args.name} does not take {', '.join(unsupported_options)}"
        )
    if args.out and "out_dir" in query_params:
        options["out_dir"] = args.out
    result_df = query(spark, args.data, **options)
    return (
        write_table(result_df, f"{args.out}/results/{args.name}")
        if args.out
        else result_df
    )


def _format_query_list() -> str:
    return "queries:\n" + "\n".join(
        f"  {name:<28} {query.__doc__}" for name, query in get_named_queries().items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattvane", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Command,
        out_required: bool = True,
        epilog: str | None = None,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, epilog=epilog
        )
        command.formatter_class = argparse.RawDescriptionHelpFormatter
        command.set_defaults(run=handler)
        command.add_argument("--out", required=out_required, help="output folder")
        command.add_argument(
            "--as-of", type=date.fromisoformat, help="the day to take as today"
        )
        command.add_argument(
            "--master",
            help="Spark master, such as local[8]; leave it out under spark-submit",
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        return command

    fetch_commands = (
        add_command("ingest", _run_ingest),
        add_command("nightly", _run_nightly),
        add_command("fetch", _run_fetch),
        add_command("backfill", _run_backfill),
    )
    for command in fetch_commands:
        command.add_argument(
            "--sites", required=True, help="site list: a table or a YAML file"
        )
        command.add_argument(
            "--series-map", help="table of each region's hourly series"
        )
        command.add_argument(
            "--days", type=int, default=DEFAULT_WINDOW_DAYS, help="days to go back"
        )
        command.add_argument(
            "--recorded", help="table of responses to replay in place of live calls"
        )
        command.add_argument(
            "--connections",
            type=int,
            default=LiveResponseSource.connections,
            help="parallel calls",
        )
        command.add_argument(
            "--service",
            type=_parse_service_address,
            action="append",
            default=[],
            metavar="FEED=URL",
            help="address of the weather, daily or hourly service; overrides 'services' in a YAML site list",
        )

    quality = add_command("quality", _run_quality)
    dashboard = add_command("dashboard", _run_dashboard)
    for command in (fetch_commands[-1], quality, dashboard):
        command.add_argument("--weather", required=True, help="daily weather table")
        command.add_argument("--energy", required=True, help="daily energy table")
    dashboard.add_argument(
        "--sites", required=True, help="site list: a table or a YAML file"
    )
    dashboard.add_argument(
        "--city",
        action="append",
        help="a city to select; repeat it for more (default: all)",
    )
    dashboard.add_argument(
        "--start", type=date.fromisoformat, help="first date to select"
    )
    dashboard.add_argument("--end", type=date.fromisoformat, help="last date to select")
    dashboard.add_argument(
        "--focus-city", help="draw this city's own series in place of the means"
    )

    load_csv = add_command("load-csv", _run_load_csv)
    load_csv.add_argument("dataset", choices=list(EXPORT_SCHEMAS))
    load_csv.add_argument("folder")

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=list(_STREAMS))
    stream.add_argument(
        "--data", required=True, help="data folder whose feed tables are folders"
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, take in what has arrived and stop",
    )
    stream.add_argument("--state-partitions", type=int, help="fixed by the first run")

    query = add_command(
        "query", _run_query, out_required=False, epilog=_format_query_list()
    )
    query.add_argument("name", choices=list(get_named_queries()), metavar="name")
    query.add_argument("--data", required=True, help="data folder")
    query.add_argument("--days", type=int, help="days to go back")
    query.add_argument(
        "--train-until",
        type=date.fromisoformat,
        help="last day that a model may learn from",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print the first rows of its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattvane").setLevel(logging.INFO)
    try:
        result_df = args.run(spark or build_session(args.master), args)
    except WattvaneError as error:
        print(f"wattvane: {error}", file=sys.stderr)
        return 1
    sort_keys(result_df, *result_df.columns).show(args.show, truncate=False)
    return 0
