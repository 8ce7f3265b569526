"""Exponential smoothing of daily demand with additive weekly seasonality."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.functions.columns import nan_to_null
from wattvane.functions.dates import weekday_index


def smooth_demand(
    daily: DataFrame, level_gain: float = 0.3, weekday_gain: float = 0.1
) -> DataFrame:
    """Add the one-step-ahead forecast ``expected`` and the updated ``smoothed_level`` to ``daily_demand``.

    Each step depends on the previous step's error, which window functions cannot express. Each city's days are
    therefore collected into a date-sorted array, bounded in size by the date range, and each step is vectorized
    across all cities in a batch.
    """

    @F.arrow_udf("struct<expected: array<double>, smoothed_level: array<double>>")
    def smooth_batch(weekday_lists: pa.Array, demand_lists: pa.Array) -> pa.Array:
        weekdays = weekday_lists.flatten().to_numpy()
        demands = demand_lists.flatten().to_numpy()
        lengths = demand_lists.value_lengths().to_numpy()
        list_offsets = np.append(0, np.cumsum(lengths))
        expected = np.full(len(demands), np.nan)
        levels = demands.copy()
        seasonal = np.zeros((len(lengths), 7))
        for step in range(1, lengths.max(initial=0)):
            city_idx = np.flatnonzero(lengths > step)
            day_idx = list_offsets[city_idx] + step
            expected[day_idx] = (
                levels[day_idx - 1] + seasonal[city_idx, weekdays[day_idx]]
            )
            error = demands[day_idx] - expected[day_idx]
            levels[day_idx] = levels[day_idx - 1] + level_gain * error
            seasonal[city_idx, weekdays[day_idx]] += weekday_gain * error
        result_arrays = [
            pa.ListArray.from_arrays(list_offsets, values)
            for values in (expected, levels)
        ]
        return pa.StructArray.from_arrays(result_arrays, ["expected", "smoothed_level"])

    day = F.struct("obs_date", weekday_index("obs_date").alias("weekday"), "demand")
    return (
        daily.repartition("city")
        .groupBy("city")
        .agg(F.sort_array(F.collect_list(day)).alias("days"))
        .select(
            "city",
            "days.obs_date",
            "days.demand",
            smooth_batch("days.weekday", "days.demand").alias("walked"),
        )
        .select("city", "obs_date", "demand", "walked.*")
        .select(
            "city",
            F.inline(F.arrays_zip("obs_date", "demand", "expected", "smoothed_level")),
        )
        .withColumn("expected", nan_to_null("expected"))
    )
