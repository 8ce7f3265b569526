"""Default dates for the named queries.

A data directory is a snapshot, so query dates are pinned to it to keep results independent of the run date.
Override these dates for a different snapshot. The jobs themselves default to today.
"""

from datetime import date

FEED_CAPTURE_DATE = date(2024, 10, 10)
QUALITY_AS_OF_DATE = date(2024, 10, 1)
DASHBOARD_AS_OF_DATE = date(2024, 10, 3)

FORECAST_TRAIN_END_DATE = date(2024, 6, 30)
CLASSIFIER_TRAIN_END_DATE = date(2024, 3, 31)
