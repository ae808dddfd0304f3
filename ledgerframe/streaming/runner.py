"""Stream sources and the run-to-completion helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_glob``.

    New files are picked up as they appear; ``max_files_per_trigger`` bounds
    the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now through ``process_batch`` and stop.

    ``process_batch(batch_df, batch_id)`` must be idempotent per batch id:
    a batch interrupted before its commit is replayed with the same rows.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
