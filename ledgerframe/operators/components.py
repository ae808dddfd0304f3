"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame) -> DataFrame:
    """Hang every node below the lowest node next to it.

    ``edges`` holds (node, root) with node > root. First the neighbours above
    a node move to its lowest neighbour, then the neighbours below it do.
    Lowest neighbours come from a plain aggregate joined back, so that a node
    with very many neighbours is summed in parts and its join can be split.
    """
    both = edges.union(edges.select("root", "node"))
    low = both.groupBy("node").agg(F.min("root").alias("low"))
    low = low.select("node", F.least("node", "low").alias("low"))
    above = (
        both.join(low, "node")
        .where((F.col("root") > F.col("node")) & (F.col("root") != F.col("low")))
        .select(F.col("root").alias("node"), F.col("low").alias("root"))
        .distinct()
    )
    lowest = above.groupBy("node").agg(F.min("root").alias("low"))
    below = above.join(lowest, "node").where(F.col("root") != F.col("low"))
    return below.select(F.col("root").alias("node"), F.col("low").alias("root")).union(lowest).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The lowest node that each node can reach.

    ``edges`` has two whole-number columns, each row linking two nodes. The
    result has one row (node, root) per node that can reach a lower one; a
    node without a row is the lowest of its component. Rounds grow with the
    logarithm of a component's size, and each is written to the shared
    checkpoint folder, so a lost executor costs one round at most. Edges that
    hold a null or link a node with itself are ignored.
    """
    a, b = (F.col(name) for name in edges.columns)
    stars = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
        .checkpoint()
    )
    mark = [F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")]
    before = stars.agg(*mark).first()
    while before[0]:
        stars = _star(stars).checkpoint()
        after = stars.agg(*mark).first()
        if after == before:
            break
        before = after
    return stars
