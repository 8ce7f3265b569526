"""Find consecutive runs (gaps and islands) in series with at most one row per day or hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def group_by_run(df: DataFrame, keys: Sequence[str], time_index: Column) -> GroupedData:
    """Group rows that share ``keys`` and have consecutive integer ``time_index`` values.

    The index minus the row number is constant within a run, so it serves as the ``run`` ID.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(time_index))
    return df.withColumn("run", time_index - row_number).groupBy(*keys, "run")
