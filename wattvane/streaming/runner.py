"""Start checkpointed streaming queries and await their termination."""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wattvane.sources.versioned import TableLayout, VersionedTable
from wattvane.workspace import pin, releasing_pins, session_settings

# Store state on disk in RocksDB with changelog checkpointing, so it can exceed executor memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and state partitioning settings for a streaming job.

    Without ``interval``, the job processes the available data and returns. With a trigger interval such as
    ``"5 minutes"``, it runs until stopped. ``state_partitions`` also sets the bucket count of the job's tables.
    It defaults to the session's shuffle partitions and is fixed by the first run. There is no watermark, so late
    records are never dropped and state grows without bound.
    """

    interval: str | None = None
    state_partitions: int | None = None

    def partitions(self, spark: SparkSession) -> int:
        return self.state_partitions or int(spark.conf.get(_PARTITIONS_SETTING))


DEFAULT_SETTINGS = StreamSettings()


def open_keyed_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    settings: StreamSettings,
    month_column: str | None = None,
    precedence: Sequence[str] = (),
) -> VersionedTable:
    """Open a table bucketed by its first key, so each upsert touches only the buckets for the batch's keys."""
    return VersionedTable(
        spark,
        path,
        TableLayout(
            month_column, keys[0], settings.partitions(spark), keys, precedence
        ),
    )


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer for Spark's Parquet file sink, whose metadata log guarantees exactly-once output."""
    return stream_df.writeStream.format("parquet").option("path", path)


def read_appended(stream_df: DataFrame, path: str) -> DataFrame:
    """Read the rows committed so far by a writer from ``build_append_writer``."""
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def build_foreach_batch_writer(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that materializes each micro-batch's updated rows before passing them to ``handler``.

    Streaming state advances only if every partition is computed. Without materialization, a join may skip
    partitions when its other side is empty, and a handler that reads the batch twice would recompute it.
    """

    @releasing_pins()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(pin(batch_df), batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def build_upsert_writer(
    stream_df: DataFrame,
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a writer that idempotently upserts each micro-batch's updated rows, applying ``transform`` if given."""
    if transform is None:
        table.create(stream_df.schema)
        return stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )
    table.create(transform(stream_df).schema)
    return build_foreach_batch_writer(
        stream_df, lambda batch_df, _: table.upsert(transform(batch_df))
    )


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    out_dir: str,
    settings: StreamSettings,
    meanwhile: Callable[[], None] = lambda: None,
) -> None:
    """Run the named writers concurrently, resuming from ``checkpoints/<name>``. Stop all queries if one fails.

    ``meanwhile`` is called about once a second, even when no new data arrives.
    """
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    queries = []
    try:
        # Each query copies the session config at startup, so the original values can be restored right afterwards.
        with _SETTINGS_LOCK:
            with session_settings(
                spark,
                _STATE_SETTINGS
                | {_PARTITIONS_SETTING: str(settings.partitions(spark))},
            ):
                for name, writer in writers.items():
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=f"{out_dir}/checkpoints/{name}"
                        )
                    )
        active_queries = queries
        while active_queries := [
            query for query in active_queries if not query.awaitTermination(1)
        ]:
            meanwhile()
    finally:
        for query in queries:
            query.stop()
