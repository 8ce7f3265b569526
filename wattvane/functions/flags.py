"""Row-level data quality flags. Missing values are not treated as outliers, so flags are never null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattvane.functions.columns import ColumnOrName, as_column, nan_to_null
from wattvane.functions.temperature import MAX_PLAUSIBLE_TEMP_F, MIN_PLAUSIBLE_TEMP_F


def is_temp_outlier(
    upper_bound: float = MAX_PLAUSIBLE_TEMP_F, lower_bound: float = MIN_PLAUSIBLE_TEMP_F
) -> Column:
    """Check whether ``tmax`` is above ``upper_bound`` or ``tmin`` is below ``lower_bound``."""
    return F.coalesce(
        (nan_to_null("tmax") > upper_bound) | (F.col("tmin") < lower_bound),
        F.lit(False),
    )


def is_energy_outlier() -> Column:
    """Check whether ``demand`` is negative."""
    return F.coalesce(F.col("demand") < 0, F.lit(False))


def count_row_nulls(columns: Iterable[ColumnOrName]) -> Column:
    """Count the null values across ``columns`` in each row."""
    return sum((as_column(col).isNull().cast("int") for col in columns), F.lit(0))
