"""Temperature units, limits, bins and degree days. Temperatures are in °F unless stated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattvane.functions.columns import ColumnOrName, as_column, clip_lower

# Readings outside these limits are treated as instrument or transmission errors.
MIN_PLAUSIBLE_TEMP_F = -50.0
MAX_PLAUSIBLE_TEMP_F = 130.0

# Upper edges of the right-closed temperature bins, their labels, and the heatmap's display range.
BIN_EDGES = (50, 60, 70, 80, 90)
RANGE_LABELS = ("<50", "50-60", "60-70", "70-80", "80-90", ">90")
BIN_LABELS = ("<50°F", "50-60°F", "60-70°F", "70-80°F", "80-90°F", ">90°F")
HEATMAP_TEMP_BOUNDS = (-50, 200)

# The conventional mean temperature at which buildings need neither heating nor cooling.
DEGREE_DAY_BASE = 65.0


def tenths_c_to_f(tenths_c: ColumnOrName) -> Column:
    """Convert tenths of °C to °F. Keep the factors separate so results match stored history bit for bit."""
    return as_column(tenths_c).cast("double") * 0.1 * 9 / 5 + 32


def is_plausible(temperature: ColumnOrName) -> Column:
    return as_column(temperature).between(MIN_PLAUSIBLE_TEMP_F, MAX_PLAUSIBLE_TEMP_F)


def null_if_implausible(temperature: ColumnOrName) -> Column:
    """Replace temperatures outside the plausible range with null."""
    temperature = as_column(temperature)
    return F.when(is_plausible(temperature), temperature)


def _bin_label(temperature: Column, labels: tuple[str, ...]) -> Column:
    label_expr = F.when(temperature <= BIN_EDGES[0], labels[0])
    for edge, label in zip((*BIN_EDGES[1:], float("inf")), labels[1:], strict=True):
        label_expr = label_expr.when(temperature <= edge, label)
    return label_expr


def temp_range(temperature: ColumnOrName) -> Column:
    """Return the label of the right-closed bin, or null for null or NaN. The outer bins are unbounded."""
    return _bin_label(as_column(temperature), RANGE_LABELS)


def temp_bin(temperature: ColumnOrName) -> Column:
    """Return the heatmap label of the right-closed bin, or null outside the heatmap's display range."""
    temperature = as_column(temperature)
    in_bounds = (temperature > HEATMAP_TEMP_BOUNDS[0]) & (
        temperature <= HEATMAP_TEMP_BOUNDS[1]
    )
    return F.when(in_bounds, _bin_label(temperature, BIN_LABELS))


def heating_degrees(
    mean_temp: ColumnOrName, base: Column | float = DEGREE_DAY_BASE
) -> Column:
    return clip_lower(base - as_column(mean_temp), 0.0)


def cooling_degrees(
    mean_temp: ColumnOrName, base: Column | float = DEGREE_DAY_BASE
) -> Column:
    return clip_lower(as_column(mean_temp) - base, 0.0)
