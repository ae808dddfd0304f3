"""Immutable table versions on plain Parquet.

Parquet files cannot be updated in place, and Spark refuses to overwrite a
table it is reading. A mutation therefore writes the table's next state as a
new version folder ``<root>/v=<n>``; the previous version stays readable, so
a failed or repeated write never corrupts the state it was computed from.
Writing version ``n`` twice from the same input gives the same files, which
makes retried streaming batches idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class VersionedTable:
    """A table stored as immutable version folders ``<root>/v=<n>``, and a mark for each published one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/v={int(version)}"

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` (replacing an unfinished earlier attempt) and read it back.

        The returned DataFrame reads the written files, so later steps do not
        recompute the lineage that produced them.
        """
        df.write.mode("overwrite").parquet(self.path(version))
        return self.read(version, df.schema)

    def read(self, version: int, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(version))

    def publish(self, version: int) -> None:
        """Record ``version`` as published, after its files are complete; earlier marks stay."""
        self.spark.range(1).select(F.lit(int(version)).alias("version")).write.mode("overwrite").parquet(
            f"{self.root}/_published/{int(version)}"
        )

    def head(self) -> int | None:
        """The last published version, or None when nothing was published yet."""
        try:
            marks = self.spark.read.schema("version int").parquet(f"{self.root}/_published/*")
        except AnalysisException as error:
            if error.getCondition() in NOTHING_WRITTEN:
                return None
            raise
        return marks.agg(F.max("version")).first()[0]


class BatchLog:
    """An append-only log whose rows are grouped by the batch that wrote them.

    Each batch owns the folder ``<root>/batch_id=<n>``; rewriting a batch
    replaces its rows instead of adding them again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={int(batch_id)}")

    def read(self, schema=None) -> DataFrame:
        """All logged rows; empty (with ``schema``) when no batch was written yet."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.parquet(self.root)
        except AnalysisException as error:
            if schema is None or error.getCondition() not in NOTHING_WRITTEN:
                raise
            return self.spark.createDataFrame([], schema)
