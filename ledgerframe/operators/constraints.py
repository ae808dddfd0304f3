"""Key, reference and length checks.

Parquet enforces no constraints, so each check is a job that returns the
violating rows; ``ensure_none`` turns a check into a guard that fails a job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or carried by more than one row, with their row count."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter((F.col("rows") > 1) | null_key)


def failing_references(df: DataFrame, parents: Mapping[str, DataFrame], name: str = "failing") -> DataFrame:
    """Add ``name``: the columns of each row whose reference is not NULL and matches no parent.

    ``parents`` gives, for each column to check, a DataFrame whose only column
    holds the values it may have.
    """
    checked = df
    for i, (column, parent) in enumerate(parents.items()):
        known = parent.toDF(f"_parent{i}").distinct()
        checked = checked.join(known, F.col(column) == F.col(f"_parent{i}"), "left")
    missing = [
        F.when(F.col(column).isNotNull() & F.col(f"_parent{i}").isNull(), F.lit(column)) for i, column in enumerate(parents)
    ]
    return checked.select(*df.columns, F.array_compact(F.array(*missing)).alias(name))


def length_violation(lengths: Mapping[str, int]) -> Column:
    """TRUE on rows whose text is longer than its declared ``varchar(n)`` length."""
    cond = F.lit(False)
    for c, n in lengths.items():
        cond = cond | F.coalesce(F.length(F.col(c)) > n, F.lit(False))
    return cond


def ensure_none(violations: DataFrame, what: str) -> None:
    """Fail when ``violations`` has a row; stops reading at the first one."""
    if not violations.isEmpty():
        raise ValueError(f"constraint violated: {what}")
