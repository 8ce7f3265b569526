"""Data quality alerts and freshness monitoring for the station and grid streams."""

import threading
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattvane.functions.dates import is_stale, today
from wattvane.functions.temperature import (
    MAX_PLAUSIBLE_TEMP_F,
    MIN_PLAUSIBLE_TEMP_F,
    tenths_c_to_f,
)
from wattvane.operators.landed import (
    DEMAND_TYPE,
    TEMPERATURE_TYPES,
    parse_station_readings,
    parse_grid_records,
)
from wattvane.operators.sites import site_feeds
from wattvane.streaming.runner import (
    DEFAULT_SETTINGS,
    StreamSettings,
    build_append_writer,
    build_foreach_batch_writer,
    open_keyed_table,
    read_appended,
    run_streams,
)

_FEED_KEY = ["feed", "feed_key"]


def raise_alerts(
    station_readings: DataFrame,
    grid_records: DataFrame,
    out_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append a row to ``alerts`` for each out-of-range temperature or negative grid value, and return that table.

    Deduplication runs after the filter, so state holds only the records that triggered an alert.
    """
    amount = F.col("amount")
    too_hot = (F.col("datatype") == "TMAX") & (amount > MAX_PLAUSIBLE_TEMP_F)
    too_cold = (F.col("datatype") == "TMIN") & (amount < MIN_PLAUSIBLE_TEMP_F)
    temperatures = (
        parse_station_readings(station_readings)
        .withColumn("amount", tenths_c_to_f("reading"))
        .withColumn("alert_kind", F.when(too_hot, "too_hot").when(too_cold, "too_cold"))
        .withColumnsRenamed({"reading_id": "source_id", "station_id": "entity"})
    )
    grid_metrics = (
        parse_grid_records(grid_records)
        .withColumn("alert_kind", F.when(amount < 0, "negative_energy"))
        .withColumnsRenamed({"record_id": "source_id", "respondent": "entity"})
    )
    columns = ["alert_kind", "source_id", "entity", "obs_date", "amount", "received_at"]
    flagged = (
        temperatures.select(columns)
        .unionByName(grid_metrics.select(columns))
        .filter(F.col("alert_kind").isNotNull())
    )
    alerts = flagged.dropDuplicates(["alert_kind", "source_id"])
    run_streams(
        alerts.sparkSession,
        {"alerts": build_append_writer(alerts, f"{out_dir}/alerts")},
        out_dir,
        settings,
    )
    return read_appended(alerts, f"{out_dir}/alerts")


def monitor_freshness(
    station_readings: DataFrame,
    grid_records: DataFrame,
    sites: DataFrame,
    out_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Maintain and return the ``status`` table for all configured stations and regions (see ``compute_feed_status``).

    Each micro-batch updates only the sources it contains. Sources go stale when they stop sending data, so all
    are re-evaluated at startup and, unless ``as_of`` is set, whenever the date changes.
    """

    def select_reports(
        feed: str, df: DataFrame, key_column: str, is_valid: Column
    ) -> DataFrame:
        valid_date = F.when(is_valid, F.col("obs_date")).alias("obs_date")
        return df.select(
            F.lit(feed).alias("feed"),
            F.col(key_column).alias("feed_key"),
            valid_date,
            "received_at",
        )

    is_temperature = (
        F.col("datatype").isin(*TEMPERATURE_TYPES) & F.col("reading").isNotNull()
    )
    is_demand = (F.col("type_code") == DEMAND_TYPE) & F.col("amount").isNotNull()
    latest_reports = (
        select_reports(
            "weather",
            parse_station_readings(station_readings),
            "station_id",
            is_temperature,
        )
        .unionByName(
            select_reports(
                "daily", parse_grid_records(grid_records), "respondent", is_demand
            )
        )
        .groupBy(*_FEED_KEY)
        .agg(
            F.max("obs_date").alias("latest_date"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    status_tables = _FeedStatusTables(
        sites, latest_reports.schema, out_dir, settings, as_of
    )
    status_tables.judge_all_once_a_day()
    writers = {
        "status": build_foreach_batch_writer(latest_reports, status_tables.take_batch)
    }
    run_streams(
        sites.sparkSession,
        writers,
        out_dir,
        settings,
        meanwhile=status_tables.judge_all_once_a_day,
    )
    return status_tables.status.read()


def compute_feed_status(
    configured_sources: DataFrame, reports: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each source's latest valid date and last received time, flagged ``stale`` if it lags or has no data."""
    stale = F.coalesce(is_stale("latest_date", as_of), F.lit(True))
    return configured_sources.join(reports, _FEED_KEY, "left").withColumn(
        "stale", stale
    )


class _FeedStatusTables:
    """Freshness tables: ``status`` covers configured sources; ``reports`` covers all, so new sites have history."""

    def __init__(
        self,
        sites: DataFrame,
        schema: StructType,
        out_dir: str,
        settings: StreamSettings,
        as_of: date | None,
    ):
        self.reports, self.status = (
            open_keyed_table(
                sites.sparkSession, f"{out_dir}/{name}", ["feed_key", "feed"], settings
            )
            for name in ("reports", "status")
        )
        self.reports.create(schema)
        self.status.create(StructType(list(schema)).add("stale", "boolean"))
        self._configured = site_feeds(sites).select(*_FEED_KEY).distinct()
        self._as_of = as_of
        self._judged_on = None
        self._writing = threading.Lock()

    def take_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with self._writing:
            self.reports.upsert(batch_df)
            updated_sources = self._configured.join(batch_df, _FEED_KEY, "left_semi")
            self.status.upsert(
                compute_feed_status(updated_sources, batch_df, self._judged_on)
            )

    def judge_all_once_a_day(self) -> None:
        as_of = self._as_of or today()
        if as_of != self._judged_on:
            with self._writing:
                current = compute_feed_status(
                    self._configured, self.reports.read(), as_of
                ).withColumn("gone", F.lit(False))
                removed = self.status.read().join(
                    self._configured, _FEED_KEY, "left_anti"
                )
                self.status.upsert(
                    current.unionByName(removed.withColumn("gone", F.lit(True))),
                    delete_flag="gone",
                )
                self._judged_on = as_of
