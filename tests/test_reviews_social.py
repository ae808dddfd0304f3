import datetime as dt
from decimal import Decimal

import pytest

from ledgerframe.operators.guards import GuardRejected
from ledgerframe.plans import reviews as rv
from ledgerframe.plans import social as so
from tables import rows, table


@pytest.fixture(scope="module")
def catalogue(spark):
    series = table(spark, "series", [
        {"id": 1, "title": "Alpha", "genre": "Drama"},
        {"id": 2, "title": "Beta", "genre": "Drama"},
        {"id": 3, "title": "Beta", "genre": "Comedy"},
        {"id": 4, "title": "Gamma", "genre": "Comedy"},
        {"id": 5, "title": "Delta", "genre": "Horror"},
    ])
    reviewers = table(spark, "reviewers", [
        {"id": 1, "first_name": "Ann", "last_name": "Lee"},
        {"id": 2, "first_name": "Ann", "last_name": "Lee"},
        {"id": 3, "first_name": "Bo", "last_name": None},
        {"id": 4, "first_name": "Cy", "last_name": "Ng"},
    ])

    def rev(i, s, r, rating):
        return {"id": i, "series_id": s, "reviewer_id": r, "rating": None if rating is None else Decimal(rating)}

    reviews = table(spark, "reviews", [
        rev(1, 1, 1, "2.0"), rev(2, 1, 2, "2.5"), rev(3, 1, 3, "2.5"), rev(4, 1, 3, "2.4"),
        rev(5, 2, 1, "8.0"), rev(6, 3, 2, "9.0"),
        rev(7, 4, 3, "7.0"), rev(8, 4, 3, None),
        rev(9, 5, 1, None), rev(10, 5, 2, None),
        rev(11, 99, 1, "1.0"),
    ])
    return series, reviewers, reviews


def test_series_and_genre_means(catalogue):
    series, _, reviews = catalogue
    means = dict(rows(rv.series_avg_rating(series, reviews)))
    assert means["Alpha"] == pytest.approx(2.35) and means["Beta"] == 8.5 and means["Delta"] is None
    genres = dict(rows(rv.genre_avg_rating(series, reviews)))
    # Drama: (2.0+2.5+2.5+2.4+8.0)/5 = 3.48; Comedy: (9.0+7.0)/2 = 8.0.
    assert genres == {"Drama": 3.48, "Comedy": 8.0, "Horror": None}
    assert rv.series_ratings(series, reviews).count() == 10


def test_rounded_mean_half_goes_up(spark):
    series = table(spark, "series", [{"id": 1, "title": "T", "genre": "G"}])
    reviews = table(spark, "reviews", [
        {"id": i, "series_id": 1, "reviewer_id": 1, "rating": Decimal(v)}
        for i, v in enumerate(["2.3", "2.4", "2.3", "2.4", "2.3", "2.4", "2.3", "2.4", "2.4", "2.3",
                               "2.3", "2.4", "2.3", "2.4", "2.3", "2.4", "2.3", "2.4", "2.4", "2.4"])
    ])
    # Mean is exactly 2.355 (47.1 / 20): rounds to 2.36.
    assert rows(rv.genre_avg_rating(series, reviews)) == [("G", 2.36)]


def test_unreviewed_series_counts_null_ratings(catalogue, spark):
    series, _, reviews = catalogue
    extra = table(spark, "series", [{"id": 6, "title": "Omega", "genre": "X"}])
    out = sorted(r.unreviewed_series for r in rv.unreviewed_series(series.unionByName(extra), reviews).collect())
    assert out == ["Delta", "Delta", "Gamma", "Omega"]


def test_reviewer_stats_merge_namesakes_and_inactive(catalogue):
    _, reviewers, reviews = catalogue
    stats = {(r.first_name, r.last_name): r for r in rv.reviewer_stats(reviewers, reviews).collect()}
    ann = stats[("Ann", "Lee")]
    # Reviewers 1 and 2 share a name: ratings 2.0, 8.0, 1.0, 2.5, 9.0 and two NULLs.
    assert (ann["count"], ann.max_rating, ann.min_rating, ann.avg_rating, ann.status) == (5, 9.0, 1.0, 4.5, "active")
    cy = stats[("Cy", "Ng")]
    assert (cy["count"], cy.max_rating, cy.min_rating, cy.avg_rating, cy.status) == (0, 0.0, 0.0, 0.0, "inactive")
    order = [k for k in (tuple(r[:2]) for r in rv.reviewer_stats(reviewers, reviews).collect())]
    assert order[-1] == ("Cy", "Ng")


def test_review_details_null_names(catalogue):
    series, reviewers, reviews = catalogue
    details = rv.review_details(series, reviews, reviewers).collect()
    assert [r.title for r in details] == sorted(r.title for r in details)
    assert {r.reviewer for r in details if r.title == "Gamma"} == {None}
    assert rv.reviewer_ratings(reviewers, reviews).count() == 11


@pytest.fixture(scope="module")
def network(spark):
    users = table(spark, "users", [
        {"id": i, "username": f"user{i}", "created_at": dt.datetime(2020, 1, 1 + (i % 3)), "age": a}
        for i, a in [(1, 17), (2, 18), (3, None), (4, 40), (5, 30), (6, 22), (7, 50)]
    ] + [{"id": 8, "username": "late", "created_at": None, "age": 20}])
    photos = table(spark, "photos", [
        {"id": 10, "user_id": 1, "image_url": "a"}, {"id": 11, "user_id": 1, "image_url": "b"},
        {"id": 12, "user_id": 99, "image_url": "c"}, {"id": 13, "user_id": None, "image_url": "d"},
    ])
    likes = table(spark, "likes", [
        {"user_id": 2, "photo_id": 10}, {"user_id": 2, "photo_id": 10}, {"user_id": 2, "photo_id": 11},
        {"user_id": 2, "photo_id": 12}, {"user_id": 3, "photo_id": 10}, {"user_id": 3, "photo_id": 11},
        {"user_id": 3, "photo_id": 12}, {"user_id": 3, "photo_id": 13}, {"user_id": 4, "photo_id": 12},
        {"user_id": 5, "photo_id": 12}, {"user_id": 6, "photo_id": 12},
    ])
    return users, photos, likes


def test_oldest_and_weekdays(network):
    users, _, _ = network
    assert [r.id for r in so.oldest_users(users).collect()] == [8, 3, 6, 1, 4]
    days = {r.day: r.num_of_users for r in so.signups_by_weekday(users).collect()}
    assert days == {None: 1, "Wednesday": 2, "Thursday": 3, "Friday": 2}


def test_photos_and_likes(network, spark):
    users, photos, likes = network
    assert sorted(r.id for r in so.users_without_photos(users, photos).collect()) == [2, 3, 4, 5, 6, 7, 8]
    # Photo 12 has the most likes but no owner in users; photo 10 wins over 11 on id.
    assert rows(so.most_liked_photo(photos, likes, users)) == [(10, "a", 3, "user1")]
    assert rows(so.avg_posts_per_user(photos, users)) == [(0.5,)]
    assert rows(so.avg_posts_per_user(photos, users.limit(0))) == [(None,)]
    everything = rows(so.users_liking_everything(likes, users, photos))
    assert everything == [("user2", 2, 4), ("user3", 3, 4)]
    assert rows(so.users_liking_everything(likes, users, photos, distinct=True)) == [("user3", 3, 4)]


def test_top_hashtags_ties_by_id(spark):
    tags = table(spark, "tags", [{"id": i, "tag_name": f"t{i}"} for i in range(1, 8)])
    photo_tags = table(spark, "photo_tags", [
        {"photo_id": p, "tag_id": t} for t in (7, 6, 5, 4, 3, 2) for p in (1, 2)
    ] + [{"photo_id": 9, "tag_id": 1}, {"photo_id": 9, "tag_id": 42}, {"photo_id": 8, "tag_id": 42},
         {"photo_id": 7, "tag_id": 42}])
    assert [tuple(r) for r in so.top_hashtags(photo_tags, tags).collect()] == [
        (2, "t2"), (2, "t3"), (2, "t4"), (2, "t5"), (2, "t6")
    ]


def test_guards_quarantine_and_abort(network, spark, scratch_dir):
    users, _, _ = network
    tagged = {r.id: (r.accepted, r.message) for r in so.check_incoming(users, so.adult_rules()).collect()}
    assert tagged[1] == (False, "Must be an adult") and tagged[2] == (True, None) and tagged[3] == (True, None)
    empty = table(spark, "users", [])
    out = so.guarded_insert(spark, users, so.adult_rules(), empty, scratch_dir)
    assert out.count() == 8
    assert spark.read.parquet(f"{scratch_dir}/table/v=1").count() == 7
    assert [r.message for r in spark.read.parquet(f"{scratch_dir}/rejected/v=1").collect()] == ["Must be an adult"]
    abort_dir = f"{scratch_dir}/abort"
    with pytest.raises(GuardRejected):
        so.guarded_insert(spark, users, so.adult_rules(), empty, abort_dir, mode="abort")
    import os
    assert not os.path.exists(abort_dir)
    follows = table(spark, "follows", [
        {"follower_id": 1, "followee_id": 1}, {"follower_id": 1, "followee_id": 2},
        {"follower_id": None, "followee_id": 2},
    ])
    tagged = rows(so.check_incoming(follows, so.self_follow_rules()))
    assert tagged == [(1, 1, False, "You can't follow yourself"), (1, 2, True, None), (None, 2, True, None)]


def test_capture_unfollows(spark, scratch_dir):
    follows = table(spark, "follows", [
        {"follower_id": 10, "followee_id": 1}, {"follower_id": 10, "followee_id": 2}, {"follower_id": 3, "followee_id": 1},
    ])
    requests = table(spark, "follows", [
        {"follower_id": 10, "followee_id": 1}, {"follower_id": 10, "followee_id": 1}, {"follower_id": 10, "followee_id": 9},
    ])
    log = so.capture_unfollows(spark, follows, requests, scratch_dir)
    assert rows(log) == [(10, 1)]
    assert rows(spark.read.parquet(f"{scratch_dir}/follows/v=1")) == [(3, 1), (10, 2)]
