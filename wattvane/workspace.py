"""Shared scratch storage for intermediate results that must survive executor loss."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wattvane.errors import ConfigurationError
from wattvane.sources.files import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
TASK_ROWS_SETTING = "spark.wattvane.taskRows"
DEFAULT_TASK_ROWS = 400_000
# Below this row count, a separate task is not worth the overhead, even if a core is idle.
_MIN_ROWS_PER_CORE = 20_000

T = TypeVar("T")

_pinned_folders: ContextVar[list["_ScratchFolder"] | None] = ContextVar(
    "held_pins", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wattvane-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def pin(
    rows: DataFrame, split_by: str | None = None, **write_options: int | str
) -> DataFrame:
    """Materialize ``rows`` in the shared folder, optionally partitioned by ``split_by``, and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    The files are deleted when the enclosing ``releasing_pins`` block ends, or at application exit if there is none.
    """
    folder = _ScratchFolder(rows.sparkSession)
    tracked_folders = _pinned_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    rows.write.mode("errorifexists").options(**write_options).parquet(
        folder.path, partitionBy=split_by
    )
    if tracked_folders is None:
        folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def releasing_pins() -> Iterator[None]:
    """On exit, delete all files written by ``pin`` within the block or decorated function."""
    tracked_folders: list[_ScratchFolder] = []
    token = _pinned_folders.set(tracked_folders)
    try:
        yield
    finally:
        _pinned_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def pin_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` in the caller's context, then delete its intermediate ``pin`` files."""
    caller_context = copy_context()
    with releasing_pins():
        return caller_context.run(pin, build())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session's runtime config, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class _ScratchFolder(StoragePath):
    """A randomly named temporary folder owned by this run. The library never deletes any other paths."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "pinned")
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row processing.

    Text compresses so well that a table that takes minutes to parse can fit in one split. A scan that already
    uses more than half the cores is returned unchanged, which avoids shuffling large inputs.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if 2 * rows.rdd.getNumPartitions() > num_cores
        else rows.repartition(num_cores, *keys)
    )


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate the number of tasks needed to process ``dfs`` with a bounded row count per task.

    Spark sizes tasks by compressed bytes, but feed rows use many times more memory when sorted or hashed.
    Rows are counted eagerly, which is cheap for stored Parquet.
    """
    spark = dfs[0].sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    row_count = sum(df.count() for df in dfs)
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_CORE
    )
    return max(1, usable_cores, math.ceil(row_count / rows_per_task))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
