"""Parquet streaming sources: read new files from a landing directory or replay an existing table."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattvane import schemas
from wattvane.errors import MissingTableError
from wattvane.sources.catalog import Catalog
from wattvane.sources.files import StoragePath
from wattvane.sources.versioned import LARGE_ROW_LAYOUT, TableLayout, VersionedTable
from wattvane.streaming.runner import StreamSettings
from wattvane.workspace import run_concurrently

REPLAY_BATCHES = 3
# On-disk input bytes per state partition: the target size while cores are idle, and the upper limit.
_MIN_BYTES_PER_PARTITION = 384 * 1024
_MAX_BYTES_PER_PARTITION = 256 * 1024 * 1024


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in the directory ``path``, oldest first."""
    if not StoragePath(spark, str(path)).is_folder():
        raise MissingTableError(
            f"A stream needs a folder for files to arrive in, and {path} is not one"
        )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(path))
    )


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    copy_dir: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``batches`` micro-batches, leaving rows unchanged.

    A table with enough files is streamed in place. Otherwise it is split into smaller files under
    ``copy_dir``. The copy is written only once, because a resumed stream tracks processed files by name.
    """
    if StoragePath(spark, path).file_count() <= batches:
        source_df = spark.read.schema(schema).parquet(path)
        rows_per_file = math.ceil(
            source_df.count() / (batches * _estimate_state_partitions(spark, path))
        )
        layout = TableLayout(
            write_options={
                **LARGE_ROW_LAYOUT.write_options,
                "maxRecordsPerFile": rows_per_file,
            }
        )
        replay_table = VersionedTable(spark, copy_dir, layout)
        if not replay_table.exists():
            replay_table.replace(source_df)
        (path,) = replay_table.locations()
    data_file_count = StoragePath(spark, path).file_count() - 1
    return read_file_stream(
        spark, path, schema, max(1, math.ceil(data_file_count / batches))
    )


def replay_tables(
    catalog: Catalog, out_dir: str, *names: str
) -> tuple[list[DataFrame], StreamSettings]:
    """Return a ``replay`` stream for each named table, and settings with state partitions sized to the input.

    Every state partition writes checkpoint files in every micro-batch, so small tables use fewer partitions.
    """
    spark = catalog.spark
    paths = {name: catalog.path(name) for name in names}
    tasks = [
        partial(
            replay, spark, paths[name], schemas.TABLES[name], f"{out_dir}/replay/{name}"
        )
        for name in names
    ]
    return run_concurrently(spark, *tasks), StreamSettings(
        state_partitions=_estimate_state_partitions(spark, *paths.values())
    )


def _estimate_state_partitions(spark: SparkSession, *paths: str) -> int:
    total_bytes = sum(StoragePath(spark, path).size() for path in paths)
    parallelism = min(
        math.ceil(total_bytes / _MIN_BYTES_PER_PARTITION),
        spark.sparkContext.defaultParallelism,
    )
    return max(parallelism, math.ceil(total_bytes / _MAX_BYTES_PER_PARTITION), 1)
