"""Running totals and latest values within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(
    rows: DataFrame, by: Sequence[str], at: str, value: Column, block: Column, name: str,
    combine: Callable[..., Column], merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """(by, at, name) with ``combine`` over a group's values up to and including each ``at``.

    Values per block are combined and carried forward first, and each block is
    then worked through on its own, so a group that holds a large share of all
    rows is worked on in as many pieces as it has blocks.
    """
    keys = list(by)
    moments = rows.groupBy(*keys, at).agg(combine(value).alias("_here")).withColumn("_block", block)
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        moments.groupBy(*keys, "_block").agg(combine(F.col("_here")).alias("_all"))
        .withColumn("_before", combine(F.col("_all")).over(before))
        .drop("_all")
    )
    so_far = Window.partitionBy(*keys, "_block").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moments.join(blocks, [*keys, "_block"], "inner").select(
        *keys, at, merge(F.col("_before"), combine(F.col("_here")).over(so_far)).alias(name)
    )


def running_total(
    rows: DataFrame, by: Sequence[str], at: str, value: Column, block: Column, name: str = "total"
) -> DataFrame:
    """(by, at, total) with the sum of ``value`` over a group's rows up to and including each ``at``.

    Rows of a group with the same ``at`` share one total, and NULL values add
    nothing. ``block`` is any expression of ``at`` that never falls as ``at``
    rises, such as its day; a large group is summed in as many pieces.
    """

    def plus(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return _running(rows, by, at, value, block, name, F.sum, plus)


def running_latest(
    rows: DataFrame, by: Sequence[str], at: str, value: Column, block: Column, name: str = "latest"
) -> DataFrame:
    """(by, at, latest) with the greatest ``value`` of a group's rows up to and including each ``at``.

    With a struct that begins with the time, that is the value last set; NULL
    until there is one. ``block`` is as in ``running_total``.
    """
    return _running(rows, by, at, value, block, name, F.max, lambda a, b: F.greatest(a, b))
