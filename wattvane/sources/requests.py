"""Request definitions for the three source APIs.

The ``weather`` feed provides daily station readings, the ``daily`` feed provides daily metrics per grid region,
and the ``hourly`` feed provides a load series, used only as a fallback when the daily feed has no data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.dates import DateWindow

WEATHER_PAGE_LENGTH = 1000
DAILY_PAGE_LENGTH = 5000


@dataclass(frozen=True)
class Feed:
    """A feed definition: its name, the site column holding its request key, and its query parameter templates."""

    name: str
    key_column: str
    parameters: dict[str, str]
    only_as_fallback: bool = False

    def query(self, key: str, window: DateWindow) -> dict[str, str]:
        """Return the first-page query parameters for one station, region or series."""
        values = {"key": key, "start": window.start, "end": window.end}
        return {
            name: template.format(**values)
            for name, template in self.parameters.items()
        }


# Parameter names and values are defined by the upstream APIs.
WEATHER = Feed(
    "weather",
    "station_id",
    {
        "datasetid": "GHCND",
        "stationid": "{key}",
        "startdate": "{start}",
        "enddate": "{end}",
        "datatypeid": "TMAX,TMIN",
        "limit": str(WEATHER_PAGE_LENGTH),
    },
)
DAILY = Feed(
    "daily",
    "region_code",
    {
        "frequency": "daily",
        "data[0]": "value",
        "facets[respondent][]": "{key}",
        "start": "{start}",
        "end": "{end}",
        "sort[0][column]": "period",
        "sort[0][direction]": "asc",
        "offset": "0",
        "length": str(DAILY_PAGE_LENGTH),
    },
)
HOURLY = Feed("hourly", "series_id", {"series_id": "{key}"}, only_as_fallback=True)

FEEDS = {feed.name: feed for feed in (WEATHER, DAILY, HOURLY)}


def plan_requests(sites: DataFrame, window: DateWindow) -> DataFrame:
    """Build the first-page request for each site and feed. ``sites`` must include a ``series_id`` column.

    ``query_text`` is for display only: it is not URL-encoded and never contains credentials.
    """
    requests = [
        F.struct(
            F.lit(feed.name).alias("feed"),
            F.col(feed.key_column).alias("feed_key"),
            _format_query_text(feed, window).alias("query_text"),
            F.lit(feed.only_as_fallback).alias("only_as_fallback"),
        )
        for feed in FEEDS.values()
    ]
    return sites.select("city", F.inline(F.array(*requests))).filter(
        F.col("feed_key").isNotNull()
    )


def build_feed_requests(sites: DataFrame, feed: Feed, window: DateWindow) -> DataFrame:
    """Return ``(feed, feed_key, start_date, end_date)`` for each site with a non-null key for ``feed``."""
    return sites.filter(F.col(feed.key_column).isNotNull()).select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.key_column).alias("feed_key"),
        F.lit(window.start).alias("start_date"),
        F.lit(window.end).alias("end_date"),
    )


def _format_query_text(feed: Feed, window: DateWindow) -> Column:
    template = "&".join(
        f"{name}={value}" for name, value in feed.query("%s", window).items()
    )
    return F.format_string(template, feed.key_column)
