"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are dealt to shards by a hash of their id, and each shard cuts its
vectors at medians into a tree of tight bounding boxes. No vector in a box has
a greater product with a query than the sum, over the components, of the
greater product with the box's two sides. Boxes are visited best first, until
that bound falls below the k-th score found. Every query first searches the
shard that it lies in; the k-th score it finds there goes along to the others.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerframe.llm.vector_join import is_finite_vector
from ledgerframe.llm.whole_vectors import as_longs, exact_pair, first_best, on_grid

LEAF_ROWS = 512
FOUND = "query_id long, vec_id long, score long"


class BoxTree:
    """Vectors in a KD-tree: median splits of the widest side, tight boxes, each leaf a run of rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.low, self.high, self.below = [], [], []
        order = np.arange(len(ids))
        self._grow(rows, order, 0, len(ids))
        self.ids, self.rows = ids[order], rows[order]
        self.low, self.high = np.array(self.low).T, np.array(self.high).T

    def _grow(self, rows: np.ndarray, order: np.ndarray, start: int, end: int) -> int:
        """Add the box of a run of ``order`` and those below it, sorting the run on the way."""
        node, members = len(self.below), order[start:end]
        held = rows[members]
        low, high = held.min(axis=0), held.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.below.append(slice(start, end))
        if len(members) > LEAF_ROWS and (high > low).any():
            order[start:end] = members[np.argsort(held[:, (high - low).argmax()], kind="stable")]
            half = (start + end) // 2
            self.below[node] = (self._grow(rows, order, start, half), self._grow(rows, order, half, end))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The greatest product that each query can have in each box."""
        return np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows that reach ``least``, without row ``own``; ties to lower ids."""
        ids, scores, boxes = np.empty(0, np.int64), np.empty(0), [(-bounds[0], 0)]
        while boxes and -boxes[0][0] >= least:
            below = self.below[heapq.heappop(boxes)[1]]
            if isinstance(below, tuple):
                for node in below:
                    heapq.heappush(boxes, (-bounds[node], node))
                continue
            products = self.rows[below] @ query
            good = (products >= least) & (self.ids[below] != own)
            ids, scores = np.append(ids, self.ids[below][good]), np.append(scores, products[good])
            if len(ids) > k:
                best = first_best(ids, scores, k)
                ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = max(least, scores.min())
        return ids, scores


def _search_shard(k: int, scale: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Search the tree of a shard's stored rows for all its queries."""

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        stored, queries = shard[shard["stored"]], shard[shard["asks"]]
        found = []
        if len(stored) and len(queries):
            held, rows = exact_pair(on_grid(stored["vector"], scale), on_grid(queries["vector"], scale))
            tree = BoxTree(stored["id"].to_numpy(), held)
            for own, query, bounds, least in zip(queries["id"], rows, tree.bounds(rows), queries["least"]):
                ids, scores = tree.search(own, query, bounds, k, least)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": as_longs(scores)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def top_k_products(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    query_every: int = 20,
    k: int = 20,
    scale: int = 64,
    rows_per_shard: int = 8192,
    queries_per_block: int = 4096,
) -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner product.

    Components x count as floor(scale * x), so scores are whole and exact.
    Queries are the vectors whose id ``query_every`` divides; every vector is a
    candidate. Returns query_id, rank (from 1), vec_id and score, ties to the
    lower id; fewer than k rows if there are fewer other vectors.

    Vectors take no part if they or their id are null, if they are empty, or if
    a component is null or not finite. Vectors of different lengths are not
    compared. Of rows that repeat an id, the least vector counts. An empty
    table gives an empty result. Scores beyond 64 bits are returned as the
    nearest whole number that fits.
    """
    table = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    table = table.where(F.col("id").isNotNull() & is_finite_vector(F.col("vector")))
    table = table.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    table = table.checkpoint()
    count = table.count()
    n_shards, n_blocks = math.ceil(max(1, count) / rows_per_shard), math.ceil(max(1, count) / query_every / queries_per_block)

    shard, asks = F.pmod(F.xxhash64("id"), F.lit(n_shards)), F.col("id") % query_every == 0
    search = _search_shard(k, scale)
    stored = table.select("id", "vector", "size", shard.alias("shard"), F.lit(True).alias("stored"))
    at_home = (
        stored.withColumn("asks", asks).withColumn("least", F.lit(-math.inf))
        .groupBy("size", "shard").applyInPandas(search, FOUND).checkpoint()
    )
    kth = at_home.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
    queries = (
        table.where(asks)
        .join(kth.where(F.col("n") == k).select(F.col("query_id").alias("id"), "least"), "id", "left")
        # A little less than the score, so that rounding a large one to a double loses no tie.
        .withColumn("least", F.coalesce(F.col("least") - F.abs(F.col("least").cast("double")) * 1e-15, F.lit(-math.inf)))
        .withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(n_blocks)))
        .withColumn("home", shard)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<long>")))
        .where("shard != home")
        .select("id", "vector", "size", "shard", F.lit(False).alias("stored"), F.lit(True).alias("asks"), "least", "block")
    )
    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>"))
    everywhere = stored.select("*", F.lit(False).alias("asks"), F.lit(0.0).alias("least"), blocks.alias("block"))
    elsewhere = everywhere.union(queries).groupBy("size", "shard", "block").applyInPandas(search, FOUND)

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        at_home.union(elsewhere)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
