"""Hard negatives for contrastive training: near vectors of another label, but not too near.

Every vector stores its angles to a few reference directions. By the triangle
inequality on the sphere, two vectors with angles a and b to one direction lie
at least |a - b| and at most a + b apart (or 2 pi - a - b, if that is less).
Each direction so bounds their cosine from both sides, and the product of their
norms turns that into bounds of their score. Only where these bounds overlap
the scores that are wanted is the exact whole-number score worked out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerframe.llm.vector_join import is_finite_vector
from ledgerframe.llm.whole_vectors import as_longs, exact_pair, first_best, on_grid

# Angles and products are rounded; bounds are widened by more than their errors.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9
PAIRS = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def lengths_and_angles(rows: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norm of each row, and its angle to each direction; a row of zeros is a right angle from all."""
    rows, directions = rows.astype(np.float64), directions.astype(np.float64)
    top = np.maximum(1, np.abs(rows).max(axis=1))
    norms = np.linalg.norm(rows / top[:, None], axis=1)
    cosines = (rows / top[:, None]) @ directions.T / np.maximum(norms, 1e-300)[:, None]
    return norms * top, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(norm: float, angles: np.ndarray, norms: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that a vector can have with each of the others, from norms and stored angles."""
    product = norm * norms
    if not others.shape[1]:
        return -product * (1 + SCORE_SLACK) - 1, product * (1 + SCORE_SLACK) + 1
    nearest = np.abs(others - angles).max(axis=1) - ANGLE_SLACK
    both = others + angles
    farthest = np.minimum(both, 2 * math.pi - both).min(axis=1) + ANGLE_SLACK
    slack = product * SCORE_SLACK + 1
    return (
        product * np.cos(np.minimum(farthest, math.pi)) - slack,
        product * np.cos(np.maximum(nearest, 0)) + slack,
    )


def _store_angles(directions: dict[int, np.ndarray], scale: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Add each vector's norm and its angles to the directions of its length."""

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                norms, angles = lengths_and_angles(on_grid(rows["vector"], scale), directions.get(size, np.empty((0, size))))
                yield rows.assign(norm=norms, angles=list(angles))

    return store


def _search(scale: int, keep: Callable) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Let ``keep`` pick the rows of a shard for each anchor of a block."""

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        stored, anchors = tile[tile["stored"]], tile[~tile["stored"]]
        found = []
        if len(stored) and len(anchors):
            rows, queries = exact_pair(on_grid(stored["vector"], scale), on_grid(anchors["vector"], scale))
            ids, labels = stored["id"].to_numpy(), stored["label"].to_numpy()
            norms, angles = stored["norm"].to_numpy(), np.stack(stored["angles"].to_numpy())
            for anchor, query in zip(anchors.itertuples(), queries):
                low, high = score_bounds(anchor.norm, np.asarray(anchor.angles), norms, angles)
                found += keep(anchor, query, rows, ids, labels == anchor.label, low, high)
        columns = [c.split()[0] for c in PAIRS.split(", ")]
        return pd.concat(found)[columns] if found else pd.DataFrame({c: [] for c in columns})

    return search


def _nearest_of_label(k: int, batch: int = 1024) -> Callable:
    """The ``k`` best rows of an anchor's own label, scored in the order of what they can reach."""

    def keep(anchor, query, rows, ids, same, low, high) -> list[pd.DataFrame]:
        able = (same & (ids != anchor.id)).nonzero()[0]
        able = able[np.argsort(-high[able], kind="stable")]
        at, scores = np.empty(0, np.int64), np.empty(0, rows.dtype)
        for start in range(0, len(able), batch):
            part = able[start : start + batch]
            if len(at) == k and high[part[0]] < scores.min():
                break
            at, scores = np.append(at, part), np.append(scores, rows[part] @ query)
            best = first_best(ids[at], scores, k)
            at, scores = at[best], scores[best]
        scores = as_longs(scores)
        return [pd.DataFrame({"anchor_id": anchor.id, "positive_id": ids[at], "positive_score": scores, "found_id": ids[at], "score": scores})]

    return keep


def _within_shares(k: int, least: int, most: int) -> Callable:
    """For each positive, the ``k`` best rows of other labels that score between two percentages of its score."""

    def keep(anchor, query, rows, ids, same, low, high) -> list[pd.DataFrame]:
        wanted = [(p["id"], int(p["score"])) for p in anchor.positives if p["score"] >= 0]
        if not wanted:
            return []
        bottom, top = min(s for _, s in wanted) * least / 100, max(s for _, s in wanted) * most / 100
        at = (~same & (high >= bottom - abs(bottom) * SCORE_SLACK) & (low <= top + abs(top) * SCORE_SLACK)).nonzero()[0]
        scores, found = rows[at] @ query, []
        for positive, score in wanted:
            # Whole limits: the least score at or above one share and the greatest at or below the other.
            fits = ((scores >= -(-least * score // 100)) & (scores <= most * score // 100)).nonzero()[0]
            best = fits[first_best(ids[at[fits]], scores[fits], k)]
            found.append(pd.DataFrame({
                "anchor_id": anchor.id, "positive_id": positive, "positive_score": score,
                "found_id": ids[at[best]], "score": as_longs(scores[best]),
            }))
        return found

    return keep


def mine_hard_negatives(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    anchor_every: int = 100,
    n_positives: int = 5,
    n_negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    n_directions: int = 8,
    rows_per_shard: int = 32_768,
    anchors_per_block: int = 1024,
) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels within a share of its score.

    Components x count as floor(scale * x), so scores are whole and exact.
    Anchors are the vectors whose id ``anchor_every`` divides. An anchor's
    positives are the ``n_positives`` other vectors of its label with the
    highest inner product; its negatives for one of them have another label and
    ``least_percent`` to ``most_percent`` of that positive's score. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, higher scores first and ties to lower ids; a pair without
    negatives has no row.

    Rows take no part if their id, label or vector is null, or if the vector is
    empty or holds a null or non-finite component. Vectors of different lengths
    are not compared. Of rows that repeat an id, the one with the least label
    and vector counts. An empty table gives an empty result. Every anchor meets
    every vector, in blocks of bounded size.
    """
    table = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite_vector(F.col("vector")))
    table = table.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    table = table.withColumn("size", F.size("vector"))

    directions: dict[int, np.ndarray] = {}
    for size, chosen in pd.DataFrame(
        table.orderBy(F.xxhash64("id")).limit(n_directions).select("size", "vector").collect(), columns=["size", "vector"]
    ).groupby("size"):
        rows = np.stack(chosen["vector"].to_numpy()).astype(np.float64)
        rows = rows[np.abs(rows).max(axis=1) > 0]
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        directions[size] = rows / np.linalg.norm(rows, axis=1, keepdims=True)

    kind = table.schema["label"].dataType.simpleString()
    element = table.schema["vector"].dataType.simpleString()
    stored = table.mapInPandas(
        _store_angles(directions, scale), f"id long, label {kind}, vector {element}, size int, norm double, angles array<double>"
    ).checkpoint()
    n_rows, n_anchors = stored.agg(F.count(F.lit(1)), F.count_if(F.col("id") % anchor_every == 0)).first()
    n_shards, n_blocks = max(1, -(-n_rows // rows_per_shard)), max(1, -(-n_anchors // anchors_per_block))

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    none = F.lit(None).cast("array<struct<id: long, score: long>>")
    shards = stored.select(
        "*", F.lit(True).alias("stored"), none.alias("positives"),
        F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int").alias("shard"), every(n_blocks).alias("block"),
    )

    def against_all(anchors: DataFrame, keep: Callable) -> DataFrame:
        """What ``keep`` finds for each anchor in each shard."""
        asking = anchors.select(
            *stored.columns, F.lit(False).alias("stored"), "positives", every(n_shards).alias("shard"),
            F.pmod(F.xxhash64("id", F.lit("block")), F.lit(n_blocks)).cast("int").alias("block"),
        )
        return shards.unionByName(asking).groupBy("size", "shard", "block").applyInPandas(_search(scale, keep), PAIRS)

    def best(found: DataFrame, k: int, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = stored.where(F.col("id") % anchor_every == 0)
    near = best(against_all(anchors.withColumn("positives", none), _nearest_of_label(n_positives)), n_positives, "anchor_id")
    positives = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives")
    )
    negatives = against_all(
        anchors.join(positives, "id"), _within_shares(n_negatives, least_percent, most_percent)
    )
    return best(negatives, n_negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
