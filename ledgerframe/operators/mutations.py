"""Set-based table mutations.

Parquet tables cannot be updated in place, so every mutation returns the
table's next state as a DataFrame; callers write it as a new version
(``ledgerframe.sources.VersionedTable``). All assignments of one statement
read the old row values, as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _truth(cond: Column | None) -> Column:
    """A predicate as two-valued logic: UNKNOWN counts as not matching."""
    return F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = e, ... [WHERE p]``: rewrite columns on rows where ``p`` is TRUE.

    One projection evaluates the predicate and every assignment against the
    old values; column types are kept.
    """
    hit = _truth(where)
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.when(hit, e.cast(types[c])).otherwise(F.col(c)) for c, e in assignments.items()}
    )


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: drop rows where ``p`` is TRUE; UNKNOWN rows stay."""
    return df.filter(~_truth(where))


def add_column(df: DataFrame, name: str, dtype: DataType | str) -> DataFrame:
    """``ALTER TABLE t ADD c type``: a new nullable column of NULLs."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise when two rows of ``df`` share a key; reads until the first repeat."""
    repeated = df.groupBy(*keys).count().filter(F.col("count") > 1)
    if not repeated.isEmpty():
        raise ValueError(f"{what}: key {list(keys)} is not unique")


def update_from_join(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    check_unique: bool = True,
) -> DataFrame:
    """``UPDATE t SET c = e FROM t JOIN s ON k``.

    Matched rows take ``e`` (computed from source columns) even when it is
    NULL; unmatched rows keep their values. A source key matching two rows
    would make the result ambiguous, so it raises unless ``check_unique`` is
    off. A match marker, not ``coalesce``, tells matched from unmatched.
    """
    if check_unique:
        require_unique(source.select(*on), on, "update source")
    src = source.select(
        *on,
        *[e.alias(f"_new_{c}") for c, e in assignments.items()],
        F.lit(True).alias("_matched"),
    )
    types = dict(target.dtypes)
    joined = target.join(src, list(on), "left")
    out = joined.withColumns(
        {
            c: F.when(F.col("_matched"), F.col(f"_new_{c}").cast(types[c])).otherwise(F.col(c))
            for c in assignments
        }
    )
    return out.select(*target.columns)


def insert_rows(
    spark: SparkSession, df: DataFrame, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """``INSERT INTO t [(cols)] VALUES ...``: append literal rows; unlisted columns are NULL."""
    new = spark.createDataFrame([tuple(r.get(f.name) for f in df.schema) for r in rows], df.schema)
    return df.unionByName(new)


def insert_select(target_schema: StructType, df: DataFrame) -> DataFrame:
    """``INSERT INTO t SELECT ...``: match columns by position and cast to the target types."""
    if len(df.columns) != len(target_schema):
        raise ValueError(
            f"insert has {len(df.columns)} columns, target has {len(target_schema)}"
        )
    return df.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target_schema)]
    )
