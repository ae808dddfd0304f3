"""Top-k and relational division."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; include a unique column last so ties are decided.

    Planned as a per-partition top-k followed by a merge of k rows per
    partition (``TakeOrderedAndProject``), never a full sort.
    """
    return df.orderBy(*order).limit(k)


def matches_everything(counts: DataFrame, count_col: str, universe: DataFrame) -> DataFrame:
    """Rows whose ``count_col`` equals the number of rows of ``universe``.

    Relational division by counting: the universe size is an uncorrelated
    scalar subquery evaluated once inside the plan.
    """
    total = universe.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col(count_col) == total)
