"""Rows at the latest or earliest time of each key, ties kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_at_extreme(
    df: DataFrame, by: str | list[str], order_col: str, latest: bool = True
) -> DataFrame:
    """Every row whose ``order_col`` equals the latest (or earliest) value of its group.

    Rows with a NULL time or key never win. Ties all survive, like joining back
    an aggregate on (key, time), but with a single shuffle: a ``rank() == 1``
    filter is planned as a window group limit that already drops losing rows
    before the shuffle, which also tames hot keys.
    """
    keys = [by] if isinstance(by, str) else list(by)
    cond = F.col(order_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    order = F.col(order_col).desc() if latest else F.col(order_col).asc()
    w = Window.partitionBy(*keys).orderBy(order)
    return (
        df.filter(cond)
        .withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def first_last_pairs(
    df: DataFrame, by: str, order_col: str, value_col: str, names: dict[str, str]
) -> DataFrame:
    """Pair every row at a group's earliest time with every row at its latest time.

    Ties multiply: two first rows and three last rows give six pairs. Each
    side is a ``rows_at_extreme`` pass, whose group limit keeps only the
    candidate rows of every partition before the shuffle, so even a group
    holding a large share of the rows never travels whole; the pairing join
    then only sees tied rows. ``names`` maps ``first_time``, ``last_time``,
    ``first_value`` and ``last_value`` to output column names.
    """
    rows = df.select(by, order_col, value_col)
    firsts = rows_at_extreme(rows, by, order_col, latest=False).select(
        F.col(by), F.col(order_col).alias(names["first_time"]), F.col(value_col).alias(names["first_value"])
    )
    lasts = rows_at_extreme(rows, by, order_col, latest=True).select(
        F.col(by), F.col(order_col).alias(names["last_time"]), F.col(value_col).alias(names["last_value"])
    )
    return firsts.join(lasts, by, "inner").select(
        by, names["first_time"], names["last_time"], names["first_value"], names["last_value"]
    )


def with_group_bounds(df: DataFrame, by: str | list[str], col: str, names: tuple[str, str]) -> DataFrame:
    """Put the group's minimum and maximum of ``col`` on every row (``names`` = (min, max)).

    Same result as ``min(col) OVER (PARTITION BY by)`` and ``max(...)``, but
    the bounds come from a grouped aggregate (partial aggregation before the
    shuffle) joined back on the key, so a group holding a large share of the
    rows is split by adaptive skew-join handling instead of being sorted
    whole inside one window task. Rows with a NULL key form one group.
    """
    keys = [by] if isinstance(by, str) else list(by)
    bounds = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.min(col).alias(names[0]), F.max(col).alias(names[1])
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return df.join(bounds, same, "left").drop(*[f"_{k}" for k in keys])
