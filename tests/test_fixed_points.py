"""Influence and fair ratings against linear algebra on small made-up networks."""

import random
from decimal import Decimal

import numpy as np
import pytest

from ledgerframe.plans.reviews import series_fair_ratings
from ledgerframe.plans.social import account_influence
from tables import table


def test_influence_solves_its_equations(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(30), min(rng.randrange(45), rng.randrange(45))) for _ in range(150)] + [(i, 3) for i in range(30)]
    df = table(spark, "follows", [{"follower_id": a, "followee_id": b} for a, b in [*pairs, *pairs[:5], (None, 1), (1, None)]])
    known = {(a, b) for a, b in pairs if a != b}
    users = sorted({u for pair in known for u in pair})
    given = np.array([[float((a, b) in known) for a in users] for b in users])
    follows = given.sum(axis=0)
    given = np.where(follows > 0, given / np.maximum(follows, 1), 1 / len(users))
    want = np.linalg.solve(np.eye(len(users)) - 0.85 * given, np.full(len(users), 0.15 / len(users)))
    got = {r.user_id: r for r in account_influence(df).collect()}
    assert sorted(got) == users
    assert [got[u].influence for u in users] == pytest.approx(want.tolist(), rel=1e-5)
    assert all(got[u].followers == sum(b == u for _, b in known) for u in users)
    assert account_influence(df.limit(0)).count() == 0


def test_fair_ratings_have_the_least_error(spark):
    rng = random.Random(5)
    reviews = [(min(rng.randrange(12), rng.randrange(12)), rng.randrange(15), round(rng.uniform(1, 9.9), 1)) for _ in range(200)]
    rows = [{"series_id": s, "reviewer_id": v, "rating": r} for s, v, r in reviews]
    odd = [{"series_id": 1, "reviewer_id": 1}, {"series_id": 1, "rating": 9.9}, {"reviewer_id": 1, "rating": 9.9}]
    df = table(spark, "reviews", [{k: Decimal(str(v)) if k == "rating" else v for k, v in row.items()} for row in rows + odd])
    series = table(spark, "series", [{"id": i, "title": "same"} for i in range(2, 20)])
    mean = np.mean([r for *_, r in reviews])
    left = np.zeros((27, 27)) + np.diag([5.0] * 27)
    right = np.zeros(27)
    for s, v, r in reviews:
        at = [s, 12 + v]
        left[np.ix_(at, at)] += 1
        right[at] += r - mean
    offsets = np.linalg.solve(left, right)
    got = {r.series_id: r for r in series_fair_ratings(series, df).collect()}
    assert sorted(got) == sorted({s for s, *_ in reviews if s >= 2})
    for s, r in got.items():
        own = [rating for of, _, rating in reviews if of == s]
        assert (r.ratings, r.avg_rating, r.fair_rating) == (len(own), pytest.approx(np.mean(own)), pytest.approx(mean + offsets[s], rel=1e-4))
    assert series_fair_ratings(series, df.limit(0)).count() == 0
