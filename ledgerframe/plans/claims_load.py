"""Load raw claims extracts into tables whose references hold.

Parents are loaded before their children, and a child is checked against the
accepted parents only, so rejecting a claimant also rejects all that belongs to
it. Every table is written once: the rows that pass in one folder, those that
don't in another for each set of failing references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.constraints import failing_references
from ledgerframe.operators.dedupe import distinct_by_key
from ledgerframe.session import run_folder
from ledgerframe.sources.tables import TableSet

# Tables in the order they are loaded, with their references: column -> (table, column).
REFERENCES: dict[str, dict[str, tuple[str, str]]] = {
    "claim": {},
    "patient": {},
    "claimant_type": {},
    "claim_status": {},
    "reserve_type": {},
    "claimant": {
        "claim_id": ("claim", "claim_id"),
        "patient_id": ("patient", "patient_id"),
        "claimant_type_id": ("claimant_type", "claimant_type_id"),
        "claim_status_id": ("claim_status", "claim_status_id"),
    },
    "reserve": {"claimant_id": ("claimant", "claimant_id"), "reserve_type_id": ("reserve_type", "reserve_type_id")},
    "claim_log": {"pk": ("claim", "claim_id")},
    "claimant_log": {"claimant_id": ("claimant", "claimant_id")},
    "reserving_tool": {"claim_number": ("claim", "claim_number")},
}
PASSED = "none"


def load_table(raw: DataFrame, parents: dict[str, DataFrame], path: str) -> tuple[DataFrame, DataFrame]:
    """Write each row once, and return the accepted and the rejected ones.

    The accepted rows lie in ``failing=none`` below ``path``. The first column is
    the table's id. Rejected rows come back with ``failing``, their failing columns.
    """
    rows = distinct_by_key(raw, raw.columns[0])
    checked = failing_references(rows, parents)
    failing = F.when(F.size("failing") > 0, F.array_join("failing", ",")).otherwise(PASSED)
    checked.withColumn("failing", failing).write.partitionBy("failing").parquet(path)
    written = raw.sparkSession.read.schema(raw.schema.add("failing", "string")).parquet(path)
    rejected = written.where(F.col("failing") != PASSED).withColumn("failing", F.split("failing", ","))
    return written.where(F.col("failing") == PASSED).drop("failing"), rejected


def rejections(rejected: DataFrame, table: str) -> DataFrame:
    """(table_name, row_id, column_name, value) for each failing reference of the rejected rows."""
    id_column, columns = rejected.columns[0], list(REFERENCES[table])
    values = F.create_map(*[part for c in columns for part in (F.lit(c), F.col(c).cast("string"))])
    return rejected.select(
        F.lit(table).alias("table_name"), F.col(id_column).cast("long").alias("row_id"),
        F.explode("failing").alias("column_name"), values.alias("values"),
    ).select("table_name", "row_id", "column_name", F.col("values")[F.col("column_name")].alias("value"))


def load_claims(tables: dict[str, DataFrame], folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """(accepted rows of every table, one row per rejected row and failing reference)."""
    accepted: dict[str, DataFrame] = {}
    report = None
    for name, references in REFERENCES.items():
        parents = {column: accepted[parent].select(key) for column, (parent, key) in references.items()}
        accepted[name], rejected = load_table(tables[name], parents, f"{folder}/{name}")
        if references:
            found = rejections(rejected, name)
            report = found if report is None else report.unionByName(found)
    return accepted, report


def claims_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Every reference that fails while the claims extracts are loaded. Reads the tables below ``base`` and writes
    the accepted and the rejected rows of each below ``spark.checkpoint.dir``.
    """
    t = TableSet(spark, base)
    return load_claims({name: getattr(t, name) for name in REFERENCES}, run_folder(spark, "claims_load"))[1]
