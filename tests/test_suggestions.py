"""Follow suggestions against a plain walk over all pairs of follows."""

import random
from collections import Counter

import pytest

from ledgerframe.plans.social import follow_suggestions
from tables import table


@pytest.mark.parametrize("paths_per_part", [1_000_000, 7])
def test_suggestions_equal_a_plain_walk(spark, paths_per_part):
    rng = random.Random(3)
    pairs = [(rng.randrange(40), min(rng.randrange(40), rng.randrange(40))) for _ in range(300)]
    pairs += [(i, 0) for i in range(40)] + pairs[:9] + [(None, 1), (2, None)]
    df = table(spark, "follows", [{"follower_id": a, "followee_id": b} for a, b in pairs])
    follows = {}
    for a, b in pairs:
        if None not in (a, b) and a != b:
            follows.setdefault(a, set()).add(b)
    want = []
    for user, theirs in follows.items():
        shared = Counter(c for b in theirs for c in follows.get(b, ()) if c != user and c not in theirs)
        best = sorted(shared.items(), key=lambda s: (-s[1], s[0]))[:10]
        want += [(user, c, n, place) for place, (c, n) in enumerate(best, 1)]
    assert sorted(map(tuple, follow_suggestions(df, paths_per_part=paths_per_part).collect())) == sorted(want)
    assert follow_suggestions(df.limit(0)).count() == 0
