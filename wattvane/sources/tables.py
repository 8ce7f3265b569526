"""Read tables in any supported format, resolving columns by name, and write output tables."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from wattvane import schemas
from wattvane.errors import MissingColumnError, MissingTableError
from wattvane.functions.parsing import iso_to_date, parse_number, parse_table_date
from wattvane.sources.csv_tables import CsvTable
from wattvane.sources.files import StoragePath
from wattvane.sources.versioned import (
    PARQUET_LAYOUT,
    TableLayout,
    VersionedTable,
    commit_atomically,
)
from wattvane.workspace import run_concurrently

# Energy exports often omit these columns. The rest are required by the dashboard or the quality report.
_OPTIONAL_ENERGY_COLUMNS = ("subregion", "type_code", "report_zone", "feed_source")


def read_table(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read a Parquet, CSV (with header), JSON Lines or wattvane-managed table and conform it to ``schema``."""
    return conform_to_schema(
        scan_table(spark, path), schema, optional, origin=str(path)
    )


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily weather table at ``path``."""
    return read_table(spark, path, schemas.WEATHER_DAYS)


def read_energy(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily energy table at ``path``, generating ``seq`` in storage order if the column is missing."""
    df = scan_table(spark, path)
    if "seq" not in map(str.lower, df.columns):
        df = df.withColumn("seq", F.monotonically_increasing_id())
    return conform_to_schema(
        df, schemas.ENERGY_DAYS, _OPTIONAL_ENERGY_COLUMNS, origin=str(path)
    )


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` with its source column names. External CSVs are read as strings, without type inference."""
    path = str(path)
    location = StoragePath(spark, path)
    managed_csv = CsvTable(spark, path)
    if managed_csv.exists():
        return managed_csv.read()
    if not location.exists():
        raise MissingTableError(f"Input table not found: {path}")
    if location.holds("_versions"):
        return VersionedTable(spark, path).read()
    first_entry = next(
        (name for name in location.names() if not name.startswith(("_", "."))), None
    )
    if first_entry in (None, "data"):
        raise MissingTableError(f"Input folder holds no data files: {path}")
    suffixes = first_entry.lower().split(".")[1:]
    if "csv" in suffixes:
        # Require matching headers across files; Spark would otherwise bind columns by position.
        return spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    if "json" in suffixes or "jsonl" in suffixes:
        return spark.read.json(path, primitivesAsString=True)
    return spark.read.parquet(path)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    optional: Collection[str] = (),
    origin: str = "the input",
) -> DataFrame:
    """Select and cast the columns of ``schema``, matching names and aliases case-insensitively.

    Files with mixed schemas may have the same column under several aliases; the first non-null value is used.
    """
    sources = {target: _find_matching_fields(df, target.name) for target in schema}
    if missing := [
        target.name
        for target, fields in sources.items()
        if not fields and target.name not in optional
    ]:
        raise MissingColumnError(
            f"{origin} lacks the columns {missing}; it has {df.columns}"
        )
    return df.select(
        *(
            _coalesce_fields(sources[target], target.dataType).alias(target.name)
            for target in schema
        )
    )


def find_unparseable_dates(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(date_text, row_count)`` for each non-null date string in a daily table that fails to parse."""
    df = scan_table(spark, path)
    date_fields = _find_matching_fields(df, "obs_date")
    date_text = _coalesce_fields(
        [field for field in date_fields if field.dataType == StringType()], StringType()
    )
    unparseable = df.filter(
        date_text.isNotNull() & _coalesce_fields(date_fields, DateType()).isNull()
    )
    return unparseable.groupBy(date_text.alias("date_text")).agg(
        F.count("*").alias("row_count")
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values."""
    if data_type == DateType():
        return iso_to_date(text)
    if data_type == DoubleType():
        return parse_number(text)
    return text.try_cast(data_type)


def _find_matching_fields(df: DataFrame, column: str) -> list[StructField]:
    fields_by_name = {field.name.lower(): field for field in reversed(df.schema.fields)}
    return [
        fields_by_name[name]
        for name in schemas.get_column_aliases(column)
        if name in fields_by_name
    ]


def _coalesce_fields(fields: Sequence[StructField], data_type: DataType) -> Column:
    def cast_field(field: StructField) -> Column:
        if field.dataType != StringType():
            return F.col(field.name).cast(data_type)
        return (
            parse_table_date(field.name)
            if data_type == DateType()
            else parse_as(F.col(field.name), data_type)
        )

    return F.coalesce(*map(cast_field, fields), F.lit(None).cast(data_type))


def write_table(
    df: DataFrame, path: str, layout: TableLayout = PARQUET_LAYOUT
) -> DataFrame:
    """Overwrite the table at ``path`` and return the written rows."""
    return VersionedTable(df.sparkSession, path, layout).replace(df)


def write_csv_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table (with header) at ``path`` unless ``df`` is empty, and return the written rows."""
    return CsvTable(df.sparkSession, path).replace(df)


def write_tables(
    results: Mapping[str, DataFrame], out_dir: str
) -> dict[str, DataFrame]:
    """Overwrite multiple tables under ``out_dir`` in one atomic commit, so a failure leaves no partial update."""
    spark = next(iter(results.values())).sparkSession
    tables = {name: VersionedTable(spark, f"{out_dir}/{name}") for name in results}
    staged = run_concurrently(
        spark, *[partial(tables[name].stage, df) for name, df in results.items()]
    )
    commit_atomically(dict(zip(tables.values(), staged, strict=True)))
    return {name: table.read() for name, table in tables.items()}


def write_routed_tables(
    df: DataFrame,
    destination: Column,
    columns: Mapping[str, Sequence[str]],
    out_dir: str,
) -> dict[str, DataFrame]:
    """Route each row to the table named by ``destination`` in a single pass, committing like ``write_tables``.

    ``columns`` maps each table name to its output columns.
    """
    spark = df.sparkSession
    staging_dir = f"{out_dir}/_drafts/{uuid.uuid4().hex}"
    df.withColumn("destination", destination).write.parquet(
        staging_dir, partitionBy="destination"
    )
    tables = {name: VersionedTable(spark, f"{out_dir}/{name}") for name in columns}
    commit_atomically(
        {
            table: table.adopt(
                StoragePath(spark, f"{staging_dir}/destination={name}"),
                df.select(*columns[name]).schema,
            )
            for name, table in tables.items()
        }
    )
    return {name: table.read() for name, table in tables.items()}
