"""Compare Spark results with DuckDB's, regardless of row order."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class ShuffleStats(NamedTuple):
    """The number of records a shuffle wrote (``rows``) and its child plan (``source``)."""

    rows: int
    source: str


def collect_shuffle_stats(df: DataFrame) -> list[ShuffleStats]:
    """Execute ``df`` and return statistics for each shuffle in its plan."""

    def find_shuffles(node) -> Iterator[ShuffleStats]:
        node = node.plan() if node.nodeName().endswith("QueryStage") else node
        if node.nodeName() == "Exchange":
            yield ShuffleStats(
                node.metrics().apply("shuffleRecordsWritten").value(),
                node.child().toString(),
            )
        for index in range(node.children().size()):
            yield from find_shuffles(node.children().apply(index))

    df.collect()
    return list(find_shuffles(df._jdf.queryExecution().executedPlan().executedPlan()))


@contextmanager
def recording_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Record, per session, the plan of every DataFrame written, materialized or collected inside the block."""
    plans = defaultdict(list)

    def wrap_action(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans[df.sparkSession].append(get_executed_plan(df))
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in {
            DataFrameWriter: ("save", "parquet"),
            DataFrame: ("collect", "toArrow"),
        }.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield plans


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that column names, types, nulls and values match, with a tolerance for float summation order."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = pc.coalesce(
                pc.equal(actual_col, expected_col),
                pc.and_(actual_col.is_null(), expected_col.is_null()),
            ).to_numpy()
        mismatches = np.flatnonzero(~matches.astype(bool))
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}: "
            f"{actual.take(mismatches[:2]).to_pylist()} != {expected.take(mismatches[:2]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
