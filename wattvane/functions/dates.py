"""Date and time expressions that are independent of the session time zone and locale."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattvane.errors import ConfigurationError
from wattvane.functions.columns import ColumnOrName, as_column

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

DEFAULT_WINDOW_DAYS = 90
# Quality checks flag data as stale after one day; the dashboard warns only after two.
STALE_AFTER_DAYS = 1
OUTDATED_AFTER_DAYS = 2


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range."""

    start: date
    end: date

    def contains(self, date_col: ColumnOrName) -> Column:
        return as_column(date_col).between(self.start, self.end)

    @property
    def label(self) -> str:
        return f"{self.start}_{self.end}"


def today() -> date:
    return datetime.now(UTC).date()


def trailing_window(
    as_of: date | None = None, days: int = DEFAULT_WINDOW_DAYS
) -> DateWindow:
    """Return the inclusive window of ``days + 1`` dates ending on ``as_of`` (default: today in UTC)."""
    if days < 0:
        raise ConfigurationError(f"days must not be negative, got {days}")
    end = as_of or today()
    return DateWindow(end - timedelta(days=days), end)


def age_days(date_col: ColumnOrName, as_of: date | None = None) -> Column:
    """Return the days from ``date_col`` to ``as_of`` (default: today in UTC); negative for later dates."""
    return F.datediff(F.lit(as_of or today()), date_col)


def is_stale(
    date_col: ColumnOrName, as_of: date | None = None, threshold: int = STALE_AFTER_DAYS
) -> Column:
    """Check whether the date is more than ``threshold`` days old. Return null for a null date."""
    return age_days(date_col, as_of) > threshold


def weekday_index(date_col: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(date_col)


def day_name(date_col: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.element_at(F.lit(list(DAY_NAMES)), F.dayofweek(date_col))


def is_weekend(date_col: ColumnOrName) -> Column:
    return weekday_index(date_col) >= 5


def month_start(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def timestamp_to_date(timestamp_col: ColumnOrName) -> Column:
    return as_column(timestamp_col).cast("date")


def hour_index(timestamp_col: ColumnOrName) -> Column:
    """Convert a timezone-naive timestamp to whole hours since the Unix epoch, so consecutive hours differ by one."""
    return F.unix_date(timestamp_to_date(timestamp_col)) * 24 + F.hour(timestamp_col)


def hour_index_to_timestamp(index_col: ColumnOrName) -> Column:
    """Convert an ``hour_index`` to the ``timestamp_ntz`` at the start of that hour."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        hours=as_column(index_col).cast("int")
    )
