"""The size of the batches in which Spark hands texts to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

MAX_BYTES, DEFAULT = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Lower the session's bound on the bytes of a batch, if it is still the default.

    What a worker makes of a text can take many times its size, and several
    workers share an executor's memory. A bound that the session was given stays.
    """
    if spark.conf.get(MAX_BYTES) == DEFAULT:
        spark.conf.set(MAX_BYTES, size)
