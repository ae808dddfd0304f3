"""Insert guards and delete auditing on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerframe.operators.guards import delete_audit, split_tagged, tag_rows
from ledgerframe.sources.versioned import BatchLog, VersionedTable
from ledgerframe.streaming.runner import run_until_caught_up


def stream_guard(
    spark: SparkSession,
    incoming: DataFrame,
    rules: Sequence[tuple[Column, str]],
    folder: str,
) -> DataFrame:
    """Route each arriving row to ``<folder>/accepted`` or, with its message, to
    ``<folder>/rejected``; returns every routed row with ``accepted`` and ``message``.

    Each output is keyed by batch id, so a replayed batch replaces its own
    rows and the result does not depend on how rows split into batches.
    """
    accepted_log = BatchLog(spark, f"{folder}/accepted")
    rejected_log = BatchLog(spark, f"{folder}/rejected")

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_rows(batch, rules).persist()
        accepted, rejected = split_tagged(tagged)
        accepted_log.write(accepted, batch_id)
        rejected_log.write(rejected, batch_id)
        tagged.unpersist()

    run_until_caught_up(incoming, process, f"{folder}/_checkpoint")
    columns = incoming.columns
    accepted = accepted_log.read(incoming.schema).select(
        *columns, F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("message")
    )
    rejected_schema = StructType([*incoming.schema.fields, StructField("message", StringType(), True)])
    rejected = rejected_log.read(rejected_schema).select(*columns, F.lit(False).alias("accepted"), "message")
    return accepted.unionByName(rejected)


def stream_delete_audit(
    spark: SparkSession,
    requests: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Apply delete requests arriving on a stream to ``table`` and log what was deleted.

    Batch ``n`` reads the table version written by batch ``n - 1`` (the
    initial ``table`` for batch 0), writes the next version ``n`` and logs
    the deleted rows under batch ``n``; both come from that one snapshot.
    Returns (final table, deletion log).
    """
    versions = VersionedTable(spark, f"{folder}/table")
    log = BatchLog(spark, f"{folder}/log")
    schema = table.schema

    def process(batch: DataFrame, batch_id: int) -> None:
        snapshot = table if batch_id == 0 else versions.read(batch_id - 1, schema)
        batch = batch.persist()
        kept, deleted = delete_audit(snapshot, batch, keys)
        log.write(deleted, batch_id)
        versions.commit(kept, batch_id)
        versions.publish(batch_id)
        batch.unpersist()

    run_until_caught_up(requests, process, f"{folder}/_checkpoint")
    head = versions.head()
    final = table if head is None else versions.read(head, schema)
    return final, log.read(schema).select(*table.columns)
