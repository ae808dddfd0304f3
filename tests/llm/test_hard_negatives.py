"""Hard negatives and whole-number scores against plain Python on small rows."""

import math

import numpy as np
import pytest

from ledgerframe.llm.hard_negatives import lengths_and_angles, mine_hard_negatives, score_bounds
from ledgerframe.llm.topk_search import top_k_products


def plain_negatives(rows, every, n_positives, n_negatives, scale):
    grid = {i: (label, [math.floor(x * scale) for x in vector]) for i, label, vector in rows}
    score = {(a, b): sum(x * y for x, y in zip(grid[a][1], grid[b][1])) for a in grid if a % every == 0 for b in grid}
    found = []
    for a in (i for i in grid if i % every == 0):
        same = sorted((-score[a, b], b) for b in grid if b != a and grid[b][0] == grid[a][0])[:n_positives]
        for minus, positive in same:
            fits = [(-score[a, b], b) for b in grid if grid[b][0] != grid[a][0] and -30 * minus <= 100 * score[a, b] <= -90 * minus]
            found += [(a, positive, k, b, -minus, -s) for k, (s, b) in enumerate(sorted(fits)[:n_negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("size, rows_per_shard", [(0.5, 32_768), (0.5, 70), (4e5, 70)])
def test_negatives_equal_brute_force(spark, size, rows_per_shard):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(240, 5)) * size, 2).tolist() + [[size] * 5] * 20 + [[0.0] * 5] * 5
    rows = [(i, i % 3 if i % 5 else 0, v) for i, v in enumerate(vectors)]
    odd = [(400, None, [1.0] * 5), (410, 1, None), (420, 1, [None] * 5), (430, 1, [math.inf] * 5), (None, 1, [1.0] * 5), (440, 1, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:9]], "vec_id long, label int, embedding array<double>, score string")
    out = mine_hard_negatives(table, anchor_every=10, n_positives=3, n_negatives=4, rows_per_shard=rows_per_shard, anchors_per_block=10)
    assert sorted(map(tuple, out.collect())) == plain_negatives(rows, 10, 3, 4, 256)
    assert mine_hard_negatives(table.limit(0)).count() == 0


def test_bounds_hold_every_score():
    rng = np.random.default_rng(5)
    rows = np.floor(rng.normal(size=(300, 6)) * 50)
    rows[:20] = rows[20:40] * 2
    norms, angles = lengths_and_angles(rows, np.eye(6)[:3])
    for i in range(0, 300, 7):
        low, high = score_bounds(norms[i], angles[i], norms, angles)
        scores = rows @ rows[i]
        assert (low <= scores).all() and (scores <= high).all()


def test_top_k_is_exact_for_large_components(spark):
    rng = np.random.default_rng(6)
    vectors = [[float(x) for x in row] for row in rng.integers(-400_000, 400_000, (60, 40))] + [[3e6] * 40, [3e6] * 39 + [3e6 + 1]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [[int(x) * 64 for x in v] for v in vectors]
    want = []
    for i in range(0, len(whole), 20):
        best = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in enumerate(whole) if j != i)[:5]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    got = top_k_products(table, k=5, rows_per_shard=25)
    assert sorted(map(tuple, got.collect())) == want
