"""Small helpers for numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Means of identical values can differ due to floating-point error; treat a relative range below this as constant.
ROUNDING_TOLERANCE = 1e-13


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.nanvl(col, F.lit(None))


def clip_lower(col: ColumnOrName, lower_bound: float = 0.1) -> Column:
    """Clip values to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    col = as_column(col)
    return F.when(col < lower_bound, lower_bound).otherwise(col)


def has_variance(col: ColumnOrName) -> Column:
    """Return an aggregate expression that checks whether values differ by more than rounding error."""
    max_value = F.max(col)
    return max_value - F.min(col) > F.abs(max_value) * ROUNDING_TOLERANCE


def clamp(col: Column, limit: float) -> Column:
    """Clamp values to ``[-limit, limit]``, preserving nulls."""
    return F.when(col > limit, limit).when(col < -limit, -limit).otherwise(col)


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its dictionary key, for use in ``select`` or ``agg``."""
    return [col.alias(name) for name, col in columns.items()]
