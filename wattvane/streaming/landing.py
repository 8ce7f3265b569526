"""Ingest API responses into landing tables as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.sources.payloads import flatten_records, is_successful_response
from wattvane.sources.versioned import LARGE_ROW_LAYOUT, PARQUET_LAYOUT, VersionedTable
from wattvane.streaming.runner import DEFAULT_SETTINGS, StreamSettings, run_streams
from wattvane.workspace import run_concurrently

_LAYOUTS = {
    "records": PARQUET_LAYOUT,
    "response_log": PARQUET_LAYOUT,
    "quarantine": LARGE_ROW_LAYOUT,
}


def land_responses(
    responses: DataFrame, out_dir: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append flattened ``records``, a ``response_log`` and a ``quarantine`` of failed responses, exactly once.

    Each micro-batch is read and validated once for all three tables, and each table tracks its committed batches.
    Returns a cumulative ingestion summary per feed and key.
    """
    spark = responses.sparkSession
    validated = responses.withColumn("is_good", is_successful_response())
    tables = {
        name: VersionedTable(spark, f"{out_dir}/{name}", layout)
        for name, layout in _LAYOUTS.items()
    }
    for name, df in _outputs(validated).items():
        tables[name].create(df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            outputs = _outputs(batch_df.persist())
            run_concurrently(
                spark,
                *[
                    partial(tables[name].append, df, batch_id)
                    for name, df in outputs.items()
                ],
            )
        finally:
            batch_df.unpersist()

    run_streams(
        spark,
        {"landing": validated.writeStream.foreachBatch(write_batch)},
        out_dir,
        settings,
    )

    response_log = tables["response_log"].read()
    records = tables["records"].read()
    keys = ["feed", "feed_key"]
    response_stats = response_log.groupBy(*keys).agg(
        F.count_if("is_good").alias("good_responses"),
        F.count_if(~F.col("is_good")).alias("bad_responses"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return response_stats.join(records.groupBy(*keys).count(), keys, "left").select(
        *keys,
        "good_responses",
        "bad_responses",
        F.coalesce("count", F.lit(0)).alias("record_count"),
        "last_fetched_at",
    )


def _outputs(validated: DataFrame) -> dict[str, DataFrame]:
    return {
        "records": flatten_records(validated.filter("is_good")),
        "response_log": validated.drop("payload"),
        "quarantine": validated.filter(~F.col("is_good")).drop("is_good"),
    }
