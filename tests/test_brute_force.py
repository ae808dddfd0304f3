"""Operators checked against plain-Python answers on random rows (NULLs, ties and repeats included)."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerframe.functions.numbers import round_ratio_half_away
from ledgerframe.operators.extremes import rows_at_extreme
from ledgerframe.operators.pivot import parent_rollup, pivot_sum


def test_round_ratio_matches_decimal_half_up(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**6, 10**6), rng.choice([1, 2, 3, 4, 8, 16, 20, 40, 125, 7, 9, rng.randint(1, 999)]))
             for _ in range(3000)]
    pairs += [(n, d) for n in range(-40, 41) for d in (8, 16, 40)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_away("n", "d", 2)).collect()]
    for (n, d), value in zip(pairs, got):
        q = Decimal(n) / Decimal(d)
        expected = float((abs(q)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(q))
        assert value == expected, (n, d, value, expected)


def test_rows_at_extreme_matches_brute_force(spark):
    rng = random.Random(5)
    days = [dt.datetime(2020, 1, d) for d in range(1, 6)] + [None]
    data = [(rng.choice([1, 2, 3, 4, None]), i, rng.choice(days)) for i in range(400)]
    df = spark.createDataFrame(data, "k int, id int, t timestamp_ntz")
    for latest in (True, False):
        got = sorted((r.k, r.id) for r in rows_at_extreme(df, "k", "t", latest=latest).collect())
        best = {}
        for k, _, t in data:
            if k is None or t is None:
                continue
            best[k] = t if k not in best else (max(best[k], t) if latest else min(best[k], t))
        expected = sorted((k, i) for k, i, t in data if k is not None and t is not None and t == best[k])
        assert got == expected


def test_pivot_sum_matches_brute_force(spark):
    rng = random.Random(3)
    data = [
        (rng.choice(["a", "b", None]), rng.choice([1, 2, 3, 6, 7, 11, None]), rng.choice([None, 1, 2, 10]),
         rng.choice([None, 1.5, -2.0, 4.0, 0.0]))
        for _ in range(500)
    ]
    df = spark.createDataFrame(data, "g string, type int, parent int, amt double")
    bucketed = df.withColumn("b", parent_rollup("type", "parent", (1, 2, 3)))
    got = {r.g: (r.bucket_1, r.bucket_2, r.bucket_3) for r in pivot_sum(bucketed, ["g"], "b", "amt", [1, 2, 3]).collect()}
    expected = {}
    for g, t, p, a in data:
        b = p if p in (1, 2, 3) else (t if t in (1, 2, 3) else None)
        cells = expected.setdefault(g, [None, None, None])
        if b is not None and a is not None:
            cells[b - 1] = a if cells[b - 1] is None else cells[b - 1] + a
    assert got == {g: tuple(v) for g, v in expected.items()}
    assert bucketed.filter(F.col("b").isNull()).count() == sum(
        1 for _, t, p, _ in data if p not in (1, 2, 3) and t not in (1, 2, 3)
    )
