"""Tests for partitioning in the hourly series operators."""

import pytest
from pyspark.sql import functions as F

from tests.building import table
from tests.comparing import assert_same_table
from wattvane.operators import hourly
from wattvane.operators.repair import repair_hourly_load
from wattvane.workspace import TASK_ROWS_SETTING

OPERATORS = [
    repair_hourly_load,
    hourly.hourly_loads,
    hourly.load_profile,
    hourly.daily_peak_and_ramp,
    hourly.load_duration_curve,
    hourly.stuck_stretches,
]


def make_hourly_points(spark, series_count):
    rows = [
        (n, f"H{n // 24}", f"20250101{n % 24:02d}", 100 + n // 8)
        for n in range(24 * series_count)
    ]
    return table(
        spark, "hourly_points", "point_id series_id hour_text demand", *rows, *rows[::7]
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_series_are_distributed_across_small_partitions(spark, operator):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "300")
    result = (
        operator(make_hourly_points(session, 240))
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert result["task"].to_pandas().value_counts().max() < result.num_rows / 10
    assert_same_table(
        result.drop_columns("task"), operator(make_hourly_points(spark, 240)).toArrow()
    )
