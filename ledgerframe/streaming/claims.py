"""Streaming upkeep of claim-reserving tables: balances, quarantine, current examiner,
publish bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerframe.functions.text import name_key
from ledgerframe.operators.extremes import rows_at_extreme
from ledgerframe.session import run_folder
from ledgerframe.sources.tables import SCHEMAS, TableSet, table_path
from ledgerframe.sources.versioned import BatchLog
from ledgerframe.streaming.runner import parquet_stream, run_until_caught_up

EXAMINER_FIELD = "examinercode"


class KeyedTable:
    """A table kept current by upserts: each batch writes the rows of the keys it touched, and
    a key's rows are those of the newest batch that wrote it."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema: StructType):
        self.batches = BatchLog(spark, folder)
        self.keys = keys
        self.schema = schema

    def current(self) -> DataFrame:
        """The rows as of the last batch."""
        written = self.batches.read(StructType([*self.schema.fields, StructField("batch_id", LongType(), True)]))
        # A NULL key is a group of its own here, unlike in the latest-row queries.
        newest = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return written.withColumn("_rank", F.rank().over(newest)).filter("_rank = 1").select(*self.schema.fieldNames())

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        self.batches.write(updates.select(*self.schema.fieldNames()), batch_id)


TOTALS_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "claimant_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "total_reserve_amount", "type": "double", "nullable": True, "metadata": {}},
            {"name": "change_count", "type": "long", "nullable": True, "metadata": {}},
            {"name": "last_entered_date", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
        ],
    }
)


def stream_reserve_totals(spark: SparkSession, reserve: DataFrame, folder: str) -> DataFrame:
    """Per-claimant balance, change count and latest change time, kept current as changes arrive.

    Repeated deliveries are dropped with streaming deduplication on
    ``reserve_id`` (its state remembers every id seen, across restarts), then
    a running aggregate per claimant emits the claimants each batch changed,
    which are upserted into the balance table.
    """
    table = KeyedTable(spark, f"{folder}/totals", ["claimant_id"], TOTALS_SCHEMA)
    running = (
        reserve.dropDuplicates(["reserve_id"])
        .groupBy("claimant_id")
        .agg(
            F.sum("reserve_amount").alias("total_reserve_amount"),
            F.count(F.lit(1)).alias("change_count"),
            F.max("entered_date").alias("last_entered_date"),
        )
    )
    run_until_caught_up(running, table.upsert, f"{folder}/_checkpoint", output_mode="update")
    return table.current()


BOUNDS_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "claim_number", "type": "string", "nullable": True, "metadata": {}},
            {"name": "first_publish_date", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
            {"name": "last_publish_date", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
            {"name": "published_count", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def stream_publish_bounds(spark: SparkSession, reserving_tool: DataFrame, folder: str) -> DataFrame:
    """First and last publish time and publish count per claim, kept current as worksheets
    arrive (a running aggregate upserted by claim number)."""
    table = KeyedTable(spark, f"{folder}/bounds", ["claim_number"], BOUNDS_SCHEMA)
    running = (
        reserving_tool.filter(F.col("is_published") == 1)
        .groupBy("claim_number")
        .agg(
            F.min("entered_on").alias("first_publish_date"),
            F.max("entered_on").alias("last_publish_date"),
            F.count(F.lit(1)).alias("published_count"),
        )
    )
    run_until_caught_up(running, table.upsert, f"{folder}/_checkpoint", output_mode="update")
    return table.current()


EXAMINER_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "claim_log_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "pk", "type": "long", "nullable": True, "metadata": {}},
            {"name": "new_value", "type": "string", "nullable": True, "metadata": {}},
            {"name": "entry_date", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
        ],
    }
)


def stream_current_examiner(spark: SparkSession, claim_log: DataFrame, folder: str) -> DataFrame:
    """Each claim's current examiner entries, kept current as log entries arrive.

    Each batch adds the latest entries of the claims it mentions, without reading
    earlier batches; the latest of those are picked when the table is read. So a
    late entry never replaces a newer one, and one at the same time joins it as a
    tie. A repeated delivery of an entry is recognised by its ``claim_log_id``.
    """
    table = BatchLog(spark, f"{folder}/current")

    def latest(entries: DataFrame) -> DataFrame:
        # Entries with one claim_log_id are copies, so whole-row distinct removes repeats.
        return rows_at_extreme(entries.distinct(), "pk", "entry_date")

    def process(batch: DataFrame, batch_id: int) -> None:
        entries = batch.filter((name_key("field_name") == EXAMINER_FIELD) & F.col("entry_date").isNotNull())
        table.write(latest(entries.select(*EXAMINER_SCHEMA.fieldNames())), batch_id)

    run_until_caught_up(claim_log, process, f"{folder}/_checkpoint")
    return latest(table.read(EXAMINER_SCHEMA).select(*EXAMINER_SCHEMA.fieldNames())).select(
        F.col("pk").alias("claim_id"),
        F.col("new_value").alias("current_examiner"),
        F.col("entry_date").alias("assigned_date"),
    )


def quarantine_outcome(
    reserve: DataFrame, claimant: DataFrame, reserve_type: DataFrame, staff: DataFrame
) -> DataFrame:
    """Reserve rows with ``outcome``: the first failing rule, else 'accepted'.

    Rules in order: unknown_claimant, unknown_type (NULL or not a type),
    missing_amount, unknown_user (NULL or no staff user, ignoring case and
    trailing spaces).
    """
    claimants = claimant.select("claimant_id").distinct().withColumn("_claimant_ok", F.lit(True))
    types = reserve_type.select("reserve_type_id", F.lit(True).alias("_type_ok"))
    users = staff.select(name_key("user_name").alias("_user_key"), F.lit(True).alias("_user_ok"))
    types, users = types.distinct(), users.distinct()
    checked = (
        reserve.join(claimants, "claimant_id", "left")
        .join(types, "reserve_type_id", "left")
        .withColumn("_user_key", name_key("entered_by"))
        .join(users, "_user_key", "left")
    )
    outcome = (
        F.when(F.col("_claimant_ok").isNull(), F.lit("unknown_claimant"))
        .when(F.col("_type_ok").isNull(), F.lit("unknown_type"))
        .when(F.col("reserve_amount").isNull(), F.lit("missing_amount"))
        .when(F.col("_user_ok").isNull(), F.lit("unknown_user"))
        .otherwise(F.lit("accepted"))
    )
    return checked.withColumn("outcome", outcome).select(*reserve.columns, "outcome")


def stream_reserve_quarantine(
    spark: SparkSession,
    reserve: DataFrame,
    claimant: DataFrame,
    reserve_type: DataFrame,
    staff: DataFrame,
    folder: str,
) -> DataFrame:
    """Judge each arriving reserve change once: accepted rows go to a clean table, the others
    to quarantine with their reason. Returns (reserve_id, outcome) per distinct change.

    The ids of all claimants are written once before the stream starts, so batches
    are checked against them and not against the whole claimant table.
    """
    known = BatchLog(spark, f"{folder}/claimants")
    ids = claimant.select("claimant_id").distinct()
    known.write(ids, 0)
    claimants = known.read(ids.schema)
    clean = BatchLog(spark, f"{folder}/clean")
    quarantine = BatchLog(spark, f"{folder}/quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        judged = quarantine_outcome(batch, claimants, reserve_type, staff).persist()
        clean.write(judged.filter(F.col("outcome") == "accepted").drop("outcome"), batch_id)
        quarantine.write(judged.filter(F.col("outcome") != "accepted"), batch_id)
        judged.unpersist()

    run_until_caught_up(reserve.dropDuplicates(["reserve_id"]), process, f"{folder}/_checkpoint")
    accepted = clean.read(reserve.schema).select("reserve_id", F.lit("accepted").alias("outcome"))
    held_schema = StructType([*reserve.schema.fields, StructField("outcome", StringType(), True)])
    held = quarantine.read(held_schema).select("reserve_id", "outcome")
    return accepted.unionByName(held)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: each streams one table of ``base``, stored as one file or many.
# Called again with the same ``folder``, a job goes on after its last committed batch.
# ``max_files_per_trigger`` bounds the files of a micro-batch; without it, a first run takes all there are.
# ---------------------------------------------------------------------------


def _table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None) -> DataFrame:
    # A pattern finds the files whether the path is a file or a folder; a plain path must be a folder.
    path = table_path(base, name)
    return parquet_stream(spark, f"{path[:-1]}[{path[-1]}]", SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)


def stream_reserve_totals_job(
    spark: SparkSession, base: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-claimant balance, change count and latest change time, kept current as changes arrive. Streams its
    table of ``base``; outputs and checkpoints go to ``folder``, by default a new one below ``spark.checkpoint.dir``.
    """
    return stream_reserve_totals(
        spark, _table_stream(spark, base, "reserve", max_files_per_trigger), folder or run_folder(spark, "reserve_totals")
    )


def stream_publish_bounds_job(
    spark: SparkSession, base: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """First and last publish time and publish count per claim, kept current as worksheets arrive (a running
    aggregate upserted by claim number). Streams its table of ``base``; outputs and checkpoints go to
    ``folder``, by default a new one below ``spark.checkpoint.dir``.
    """
    return stream_publish_bounds(
        spark, _table_stream(spark, base, "reserving_tool", max_files_per_trigger), folder or run_folder(spark, "publish_bounds")
    )


def stream_current_examiner_job(
    spark: SparkSession, base: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each claim's current examiner entries, kept current as log entries arrive. Streams its table of
    ``base``; outputs and checkpoints go to ``folder``, by default a new one below ``spark.checkpoint.dir``.
    """
    return stream_current_examiner(
        spark, _table_stream(spark, base, "claim_log", max_files_per_trigger), folder or run_folder(spark, "current_examiner")
    )


def stream_reserve_quarantine_job(
    spark: SparkSession, base: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Judge each arriving reserve change once: accepted rows go to a clean table, the others to quarantine
    with their reason. Returns (reserve_id, outcome) per distinct change. Streams its table of
    ``base``; outputs and checkpoints go to ``folder``, by default a new one below ``spark.checkpoint.dir``.
    """
    t = TableSet(spark, base)
    return stream_reserve_quarantine(
        spark,
        _table_stream(spark, base, "reserve", max_files_per_trigger),
        t.claimant,
        t.reserve_type,
        t.staff,
        folder or run_folder(spark, "reserve_quarantine"),
    )
