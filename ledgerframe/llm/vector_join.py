"""Exact near-duplicate search among embedding vectors: a metric range join.

Vectors are scaled to length one, where a least cosine is a greatest distance
r. A few of them are pivots, and each vector's home is the cell of its nearest
pivot. A vector within r of one whose home is cell p is, by the triangle
inequality, at most 2 r farther from p than from its own pivot; so each
vector is also copied to the cells it is that near to. After that the cells
need nothing from each other: the vectors at home in a cell are compared with
all that it holds. Large cells are cut into tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.components import connected_components


COPY_COST = 1000


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, each scaled to length one."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _to_cells(pivots: list[np.ndarray], radius: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Copy each vector to its home cell and to those that it may have links in."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                own = [p for p in pivots if len(p) == size]
                if not own:
                    yield rows.assign(size=size, cell=0, home=True)
                    continue
                cosines = unit_rows(rows["vector"]) @ unit_rows(pd.Series(own)).T
                far = np.sqrt(np.maximum(0, 2 - 2 * cosines))
                home = far.argmin(axis=1)
                near = far <= far.min(axis=1, keepdims=True) + 2 * radius + 1e-9
                row, cell = near.nonzero()
                yield rows.iloc[row].assign(size=size, cell=cell, home=home[row] == cell)

    return assign


def useful_pivots(pivots: list[np.ndarray], sample: list[np.ndarray], radius: float, n_vectors: int) -> int:
    """How many of the pivots to use, judged by what they do to a sample.

    More pivots leave fewer pairs to compare, but copy more vectors to further
    cells. Copying one costs about as much as comparing it with COPY_COST others.
    """
    cosines = unit_rows(pd.Series(sample)) @ unit_rows(pd.Series(pivots)).T
    far, costs = np.sqrt(np.maximum(0, 2 - 2 * cosines)), {}
    for n in {min(4**i, len(pivots)) for i in range(len(pivots).bit_length() + 1)}:
        nearest = far[:, :n].argmin(axis=1)
        held = far[:, :n] <= far[:, :n].min(axis=1, keepdims=True) + 2 * radius
        compared = (np.bincount(nearest, minlength=n) / len(sample)) @ held.mean(axis=0)
        costs[n] = compared + held.sum(axis=1).mean() * COPY_COST / n_vectors
    return min(costs, key=lambda n: (costs[n], n))


def _compare_tile(min_cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between the two sides of a tile: counts, and enough edges to span them."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        left, right = tile[tile["left"]], tile[~tile["left"]]
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "links": [], "other": []})
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        copies, across = right["copies"].to_numpy(), unit_rows(right["vector"]).T
        nodes, place = np.unique(np.concatenate([ids, others]), return_inverse=True)
        group, mine, theirs = np.arange(len(nodes)), place[: len(ids)], place[len(ids) :]
        counts, edges = np.zeros(len(ids), np.int64), []
        for start in range(0, len(ids), 512):
            part = slice(start, start + 512)
            linked = unit_rows(left["vector"].iloc[part]) @ across >= min_cosine
            linked &= ids[part, None] != others
            counts[part] = linked @ copies
            for i in linked.any(axis=1).nonzero()[0]:
                met = np.unique(group[np.append(theirs[linked[i]], mine[start + i])])
                if len(met) > 1:
                    edges += [(nodes[g], nodes[met[0]]) for g in met[1:]]
                    group[np.isin(group, met)] = met[0]
        ends = np.array(edges, np.int64).reshape(-1, 2)
        counted = pd.DataFrame({"id": ids, "links": counts, "other": None})[counts > 0]
        spanning = pd.DataFrame({"id": ends[:, 0], "links": 0, "other": ends[:, 1]})
        return pd.concat([counted, spanning]) if len(spanning) else counted

    return compare


def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    min_cosine: float = 0.98,
    max_pivots: int = 256,
    sample_rows: int = 2048,
    tile_rows: int = 16384,
) -> DataFrame:
    """Links between vectors of one label whose cosine reaches ``min_cosine``.

    Returns one row per row of ``vectors``: its id, ``n_links`` (how many
    other vectors it is linked with), ``component_id`` (the lowest id that
    links lead to, its own included) and ``kept`` (whether that is its own).

    Equal vectors are compared once and counted as often as they occur.
    Vectors link with nothing if they or their label are null, if they are
    empty or all zero, or if a component is null or not finite; vectors of
    different lengths don't link either. Rows without an id take no part and
    get no component. Rows that repeat an id count as vectors of their own
    but share their component. An empty table gives an empty result.

    Pivots are up to ``max_pivots`` of the vectors first in hash order, as many as
    save work on a sample of ``sample_rows``; they decide how the work is dealt
    out, not what is found. Vectors that all lie about equally far apart are best
    compared without any, so work then grows with the square of their number.
    """
    table = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
        F.col(label_column).alias("label"),
    )
    usable = table.where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite_vector(F.col("vector"))
        & F.exists("vector", lambda x: x != 0)
    )
    distinct = usable.groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    ).checkpoint()

    radius = math.sqrt(2 - 2 * min_cosine)
    first = distinct.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()
    sample = [np.array(row[0], np.float64) for row in first]
    alike = [v for v in sample if len(v) == len(sample[0])]
    n_pivots = useful_pivots(alike[:max_pivots], alike, radius, distinct.count()) if alike else 0
    assign = _to_cells(alike[:n_pivots], radius)
    kind = f"id long, label {dict(table.dtypes)['label']}, vector {dict(table.dtypes)['vector']}, copies long"
    held = distinct.select("id", "label", "vector", "copies").mapInPandas(
        assign, f"{kind}, size int, cell int, home boolean"
    )

    cell = ["label", "size", "cell"]
    blocks = held.groupBy(cell).agg(
        F.ceil(F.count_if("home") / tile_rows).alias("home_blocks"),
        F.ceil(F.count(F.lit(1)) / tile_rows).alias("all_blocks"),
    ).where("home_blocks > 0")
    tiles = F.expr("""
        concat(
            if(home, transform(sequence(0, all_blocks - 1),
                b -> struct(pmod(xxhash64(id), home_blocks) AS a, b AS b, true AS left)), array()),
            transform(sequence(0, home_blocks - 1),
                a -> struct(a AS a, pmod(xxhash64(id), all_blocks) AS b, false AS left)))
    """)
    found = (
        held.join(blocks, cell)
        .select(*cell, "id", "vector", "copies", F.explode(tiles).alias("tile"))
        .select(*cell, "id", "vector", "copies", "tile.*")
        .groupBy(*cell, "a", "b")
        .applyInPandas(_compare_tile(min_cosine), "id long, links long, other long")
        .checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("other IS NOT NULL").select("id", "other"))
    classes = (
        distinct.join(links, "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("root"),
        )
    )
    known = F.col("id").isNotNull()
    component = F.when(known, F.coalesce("root", "id"))
    return table.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_column),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )
