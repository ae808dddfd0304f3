"""Parent-pointer hierarchies: fixed-depth chains and the full ancestor closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.text import name_key


def parent_edges(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(child, parent) pairs of stored ids, matching pointers by ``name_key``.

    NULL or dangling pointers give no edge.
    """
    child = df.select(F.col(id_col).alias("child"), name_key(parent_col).alias("_pkey")).filter(
        F.col("_pkey").isNotNull()
    )
    parent = df.select(F.col(id_col).alias("parent"), name_key(id_col).alias("_pkey"))
    return child.join(parent, "_pkey", "inner").select("child", "parent")


def ancestor_closure(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Every (id, ancestor, depth) reachable in one or more steps, depth the fewest steps.

    Each round joins the pairs known so far with each other, which doubles
    the length of the paths covered, so rounds grow with the logarithm of the
    longest chain. It ends when a round finds no new pair, which also ends
    loops. Every round is written with ``checkpoint()`` (which needs
    ``spark.checkpoint.dir``).
    """
    edges = parent_edges(df, id_col, parent_col)
    known = edges.select(
        F.col("child").alias("node"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth")
    ).distinct().checkpoint()
    before, pairs = 0, known.count()
    while pairs > before:
        onward = known.select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("_next"), F.col("depth").alias("_more")
        )
        longer = known.join(onward, "ancestor", "inner").select(
            "node", F.col("_next").alias("ancestor"), (F.col("depth") + F.col("_more")).alias("depth")
        )
        known = (
            known.unionByName(longer).groupBy("node", "ancestor").agg(F.min("depth").alias("depth")).checkpoint()
        )
        before, pairs = pairs, known.count()
    return known.withColumnRenamed("node", id_col)
