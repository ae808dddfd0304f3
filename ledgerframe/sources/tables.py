"""Declared schemas of the source tables and a reader that enforces them.

Every table is one Parquet dataset named ``<name>.parquet`` below a base
folder. Reading with the declared schema (instead of inferring it) keeps
the column types stable across files and lets Parquet skip columns and
row groups the query does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    # Claim reserving.
    "office": _schema(("office_id", I), ("office_desc", S), ("state", S)),
    "staff": _schema(
        ("user_name", S), ("supervisor", S), ("office_id", I), ("title", S),
        ("last_first_name", S), ("reserve_limit", D),
    ),
    "claim": _schema(("claim_id", L), ("claim_number", S), ("examiner_code", S), ("reported_date", T)),
    "claimant": _schema(
        ("claimant_id", L), ("claim_id", L), ("patient_id", L), ("claimant_type_id", I),
        ("claim_status_id", I), ("reopened_reason_id", I), ("reopened_date", T),
    ),
    "claimant_type": _schema(("claimant_type_id", I), ("claimant_type_desc", S)),
    "claim_status": _schema(("claim_status_id", I), ("claim_status_desc", S)),
    "patient": _schema(("patient_id", L), ("last_name", S), ("first_name", S), ("middle_name", S)),
    "reserve": _schema(
        ("reserve_id", L), ("claimant_id", L), ("reserve_type_id", I), ("reserve_amount", D),
        ("entered_by", S), ("entered_date", T),
    ),
    "reserve_type": _schema(
        ("reserve_type_id", I), ("is_active", I), ("code", S), ("description", S), ("parent_id", I),
    ),
    "claim_log": _schema(
        ("claim_log_id", L), ("pk", L), ("field_name", S), ("old_value", S), ("new_value", S),
        ("entry_date", T),
    ),
    "claimant_log": _schema(
        ("claimant_log_id", L), ("claimant_id", L), ("field_name", S), ("old_value", S), ("new_value", S),
        ("entry_date", T),
    ),
    "reserving_tool": _schema(
        ("reserving_tool_id", L), ("claim_number", S), ("entered_on", T), ("is_published", I),
        ("medical_amount", D), ("td_amount", D), ("pd_amount", D), ("expense_amount", D),
    ),
    # Admissions export.
    "gt_results": _schema(
        ("student_id", L), ("school_year", S), ("submitted_at", T), ("entering_grade_level", I),
        ("overall_score", I), ("school_preferences", S), ("school_assigned", S),
    ),
    # Reviews.
    "series": _schema(("id", L), ("title", S), ("genre", S)),
    "reviewers": _schema(("id", L), ("first_name", S), ("last_name", S)),
    "reviews": _schema(("id", L), ("series_id", L), ("reviewer_id", L), ("rating", DecimalType(2, 1))),
    # Social network.
    "users": _schema(("id", L), ("username", S), ("created_at", T), ("age", I)),
    "photos": _schema(("id", L), ("user_id", L), ("image_url", S)),
    "likes": _schema(("user_id", L), ("photo_id", L)),
    "tags": _schema(("id", I), ("tag_name", S)),
    "photo_tags": _schema(("photo_id", L), ("tag_id", I)),
    "follows": _schema(("follower_id", L), ("followee_id", L)),
    "unfollows": _schema(("follower_id", L), ("followee_id", L)),
}

# Tables the jobs create, with the text lengths they declare.
OUTPUT_SCHEMAS: dict[str, StructType] = {
    "medical_cases": _schema(
        ("reserving_tool_id", L), ("claim_number", S), ("worst_case_medical_reserve", D),
    ),
    "patient_totals": _schema(("claim_number", S), ("total_reserve_amount", D), ("patient_name", S)),
    "largest_publishes": _schema(
        ("reserving_tool_id", L), ("claim_number", S), ("published_date", T),
        ("total_reserving_amount", D),
    ),
    "total_incurred": _schema(("claimant_id", L), ("claim_number", S), ("total_incurred_amount", D)),
}

# Declared varchar lengths of the created tables.
TEXT_LENGTHS: dict[str, dict[str, int]] = {
    "medical_cases": {"claim_number": 30},
    "patient_totals": {"claim_number": 30, "patient_name": 255},
    "largest_publishes": {"claim_number": 30},
    "total_incurred": {"claim_number": 30},
}


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` below ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class TableSet:
    """Lazy access to the tables below one base folder: ``TableSet(spark, base).claim``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        # One reader per table: the folder is listed once however often a job uses the table.
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def raw(self, name: str) -> DataFrame:
        """Read a table whose schema is not declared here, as stored."""
        return self.spark.read.parquet(table_path(self.base, name))
