"""Bucketing and pivoting of amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five reserve buckets: 1 Medical, 2 TD, 3 PD, 4 Rehab, 5 Expense.
RESERVE_BUCKETS = (1, 2, 3, 4, 5)


def parent_rollup(type_id, parent_id, buckets: Sequence[int] = RESERVE_BUCKETS) -> Column:
    """The bucket of a category: its parent when the parent is a bucket, else itself when it
    is one, else NULL."""
    t = F.col(type_id) if isinstance(type_id, str) else type_id
    p = F.col(parent_id) if isinstance(parent_id, str) else parent_id
    return F.when(p.isin(*buckets), p).when(t.isin(*buckets), t)


def pivot_sum(
    df: DataFrame,
    group_cols: Sequence,
    pivot_col: str,
    value_col: str,
    values: Sequence[int],
    name: str = "bucket_{}",
) -> DataFrame:
    """Sum ``value_col`` into one column per listed ``pivot_col`` value.

    Written as conditional sums in a single hash aggregate (partial
    aggregation before the shuffle, no value-discovery job). A cell with no
    row, or only NULL values, is NULL; NULL group keys form their own group.
    """
    aggs = [
        F.sum(F.when(F.col(pivot_col) == v, F.col(value_col))).alias(name.format(v)) for v in values
    ]
    return df.groupBy(*group_cols).agg(*aggs)


def null_as_zero_sum(*cols) -> Column:
    """Sum of columns reading NULL as 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0))
    return total
