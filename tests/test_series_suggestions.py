"""Suggestions against ratings that were held back, on made-up reviewers with a taste for some genres."""

import random
from collections import defaultdict
from decimal import Decimal

from ledgerframe.plans.reviews import series_suggestions
from tables import table


def test_suggestions_are_rated_higher_than_others(spark):
    rng = random.Random(6)
    genres = {s: f"g{s % 6}" for s in range(90)}
    quality = {s: rng.gauss(0, 0.6) for s in genres}
    likes = {(v, g): rng.gauss(0, 1.2) for v in range(80) for g in set(genres.values())}
    rating = {(s, v): min(9.9, max(1.0, 5.5 + quality[s] + likes[v, genres[s]] + rng.gauss(0, 0.4))) for s in genres for v in range(80)}
    shown = {key for key in rating if rng.random() < 0.3}
    reviews = table(spark, "reviews", [{"series_id": s, "reviewer_id": v, "rating": Decimal(f"{rating[s, v]:.1f}")} for s, v in shown])
    series = table(spark, "series", [{"id": s, "title": f"t{s}", "genre": g} for s, g in genres.items()])
    reviewers = table(spark, "reviewers", [{"id": v} for v in range(82)])
    found = defaultdict(list)
    for r in series_suggestions(series, reviewers, reviews, k=5).orderBy("reviewer_id", "position").collect():
        found[r.reviewer_id].append(r)
    assert sorted(found) == list(range(82)) and all([r.position for r in held] == [1, 2, 3, 4, 5] for held in found.values())
    suggested = [(r.series_id, v) for v, held in found.items() for r in held if v < 80]
    assert not shown & set(suggested)
    hidden = [value for key, value in rating.items() if key not in shown]
    mean = sum(hidden) / len(hidden)
    assert sum(rating[key] for key in suggested) / len(suggested) > mean + 1.2
    best = sorted(genres, key=lambda s: -quality[s])[:5]
    popular = [rating[s, v] for s in best for v in range(80) if (s, v) not in shown]
    assert sum(rating[key] for key in suggested) / len(suggested) > sum(popular) / len(popular) + 0.3
    assert series_suggestions(series, reviewers, reviews.limit(0)).count() == 0
