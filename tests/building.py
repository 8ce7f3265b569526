"""Helpers for building small test tables from a subset of their columns."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattvane import schemas


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is Wednesday, 2025-01-01."""
    return date(2024, 12, 31) + timedelta(number)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))


def make_records(columns: str, rows: Iterable[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def table(spark: SparkSession, name: str, columns: str = "", *rows: tuple) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, make_records(columns, rows)), schemas.TABLES[name]
    )


def write_parquet_tables(folder: Path, **tables: Iterable[Mapping]) -> None:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")


def to_sorted_tuples(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [
        tuple(row) for row in (df.select(*columns.split()) if columns else df).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
