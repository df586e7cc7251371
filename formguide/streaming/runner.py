"""Helpers for reading file streams and starting ``foreachBatch`` queries."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formguide.sources.schemas import declared_schema


def read_file_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    batch_handler: Callable[[DataFrame, str], object],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, label)`` for each micro-batch. A replayed batch gets the same label.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps running; otherwise it processes the available
    data and stops. Labels include the query id, so if the ``_progress`` checkpoint is lost, the new query's batches
    are not mistaken for committed ones. The new query must then receive only files the old one did not process.
    """
    checkpoint_dir = f"{output_dir}/_progress/{name}"

    @cache
    def get_query_id() -> str:
        return (
            stream_df.sparkSession.read.schema("id string")
            .json(f"{checkpoint_dir}/metadata")
            .first()
            .id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, f"{get_query_id()}-{batch_id}")

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(process_batch)
        .start()
    )
