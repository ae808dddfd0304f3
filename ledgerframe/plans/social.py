"""Photo-sharing analytics and write guards over ``users``, ``photos``, ``likes``, ``tags``,
``photo_tags``, ``follows`` and ``unfollows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.dates import weekday_name
from ledgerframe.functions.numbers import round_ratio_half_away
from ledgerframe.operators.guards import delete_audit, refuse_rejected, split_tagged, tag_rows
from ledgerframe.operators.ranking import matches_everything, top_k
from ledgerframe.sources.versioned import BatchLog, VersionedTable

ADULT_RULES_MESSAGE = "Must be an adult"
SELF_FOLLOW_MESSAGE = "You can't follow yourself"


def adult_rules(min_age: int = 18):
    """Insert rules for users: younger than ``min_age`` is rejected; NULL age passes."""
    return [(F.col("age") < min_age, ADULT_RULES_MESSAGE)]


def self_follow_rules():
    """Insert rules for follows: following yourself is rejected; NULL ids pass."""
    return [(F.col("follower_id") == F.col("followee_id"), SELF_FOLLOW_MESSAGE)]


def oldest_users(users: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` earliest accounts (NULL time first, ties by id), in that order."""
    return top_k(users, k, [F.col("created_at").asc_nulls_first(), F.col("id").asc()]).select("id", "username")


def signups_by_weekday(users: DataFrame) -> DataFrame:
    """Sign-ups per full weekday name, busiest first."""
    return (
        users.groupBy(weekday_name("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("num_of_users"))
        .orderBy(F.col("num_of_users").desc(), F.col("day").asc_nulls_first())
    )


def users_without_photos(users: DataFrame, photos: DataFrame) -> DataFrame:
    """Users whose id is no photo's owner."""
    # Distinct owners first: a user with a very large share of the photos collapses map-side.
    owners = photos.select(F.col("user_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return users.join(owners, "id", "left_anti").select("id", "username")


def most_liked_photo(photos: DataFrame, likes: DataFrame, users: DataFrame) -> DataFrame:
    """The photo with the most likes (ties by lower id) whose owner exists, with the owner.

    Likes are counted per photo before any join, and the label joins happen
    before the single-row top-k.
    """
    counts = likes.groupBy(F.col("photo_id").alias("id")).agg(F.count(F.lit(1)).alias("total"))
    labelled = (
        counts.join(photos.select("id", "user_id", "image_url"), "id", "inner")
        .join(users.select(F.col("id").alias("user_id"), "username"), "user_id", "inner")
        .select("id", "image_url", "total", "username")
    )
    return top_k(labelled, 1, [F.col("total").desc(), F.col("id").asc()])


def avg_posts_per_user(photos: DataFrame, users: DataFrame, places: int = 4) -> DataFrame:
    """Photos per user, users who never posted included, to ``places`` decimals."""
    user_count = users.agg(F.count(F.lit(1))).scalar()
    return photos.agg(round_ratio_half_away(F.count(F.lit(1)), user_count, places).alias("avg"))


def top_hashtags(photo_tags: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most used tags (ties by tag id) with their use count."""
    counts = photo_tags.groupBy(F.col("tag_id").alias("id")).agg(F.count(F.lit(1)).alias("total"))
    labelled = counts.join(tags.select("id", "tag_name"), "id", "inner")
    return top_k(labelled, k, [F.col("total").desc(), F.col("id").asc()]).select("total", "tag_name")


def users_liking_everything(likes: DataFrame, users: DataFrame, photos: DataFrame, distinct: bool = False) -> DataFrame:
    """Users whose like count equals the number of photos.

    Likes rows are counted as they are; ``distinct=True`` counts distinct
    photos instead, for data where a like can repeat.
    """
    counted = likes.dropDuplicates(["user_id", "photo_id"]) if distinct else likes
    totals = counted.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_likes"))
    return matches_everything(
        totals.join(users.select(F.col("id").alias("user_id"), "username"), "user_id", "inner"),
        "total_likes",
        photos,
    ).select("username", "user_id", "total_likes")


def check_incoming(incoming: DataFrame, rules) -> DataFrame:
    """One row per incoming row with ``accepted`` and ``message``."""
    return tag_rows(incoming, rules)


def guarded_insert(
    spark: SparkSession,
    incoming: DataFrame,
    rules,
    table: DataFrame,
    folder: str,
    mode: str = "quarantine",
) -> DataFrame:
    """Append the accepted incoming rows to ``table`` as its next version and keep the
    rejected rows with their message; returns every incoming row tagged.

    The rows are tagged once and both outputs are written from that result.
    ``abort`` mode raises before anything is written when a row is rejected.
    """
    tagged = tag_rows(incoming, rules).checkpoint()
    if mode == "abort":
        refuse_rejected(tagged)
    accepted, rejected = split_tagged(tagged)
    VersionedTable(spark, f"{folder}/table").commit(table.unionByName(accepted), 1)
    VersionedTable(spark, f"{folder}/rejected").commit(rejected, 1)
    return tagged


def capture_unfollows(
    spark: SparkSession, follows: DataFrame, requests: DataFrame, folder: str
) -> DataFrame:
    """Delete the requested follows and log each deleted follow; returns the log.

    Both outputs come from one snapshot of ``follows``: the next state is
    written as a new version and the deleted rows go to the ``unfollows``
    log under the same write number.
    """
    kept, deleted = delete_audit(follows.checkpoint(), requests, ["follower_id", "followee_id"])
    BatchLog(spark, f"{folder}/unfollows").write(deleted, 0)
    VersionedTable(spark, f"{folder}/follows").commit(kept, 1)
    return BatchLog(spark, f"{folder}/unfollows").read(deleted.schema).select("follower_id", "followee_id")


def follow_suggestions(follows: DataFrame, k: int = 10, paths_per_part: int = 1_000_000) -> DataFrame:
    """Up to ``k`` accounts for each user that the accounts they follow also follow.

    ``shared`` counts the accounts in between; the highest come first, ties by
    lower id. Users themselves and accounts they follow already are left out, as
    are follows with a missing id, of oneself, or given twice.

    An account in between gives as many pairs as it has followers times accounts
    it follows. Where these are very many, its followers are dealt to parts that
    are paired on their own, so no task gets more than about ``paths_per_part``.
    """
    known = follows.select("follower_id", "followee_id").where("follower_id != followee_id").distinct()
    middle = (
        known.groupBy(F.col("followee_id").alias("via")).agg(F.count(F.lit(1)).alias("followers"))
        .join(known.groupBy(F.col("follower_id").alias("via")).agg(F.count(F.lit(1)).alias("follows")), "via")
        .select("via", F.ceil(F.col("followers") * F.col("follows") / paths_per_part).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("user_id"), F.col("parts")).cast("int")
    users = known.select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("via")).join(middle, "via")
    theirs = known.select(F.col("follower_id").alias("via"), F.col("followee_id").alias("suggested_id")).join(middle, "via")
    paths = users.select("via", "user_id", part.alias("part")).join(
        theirs.select("via", "suggested_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")), ["via", "part"]
    )
    candidates = (
        paths.where("user_id != suggested_id")
        .groupBy("user_id", "suggested_id").agg(F.count(F.lit(1)).alias("shared"))
        .join(known.toDF("user_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")
    )
    best = Window.partitionBy("user_id").orderBy(F.col("shared").desc(), "suggested_id")
    return candidates.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "user_id", "suggested_id", "shared", "position"
    )


def account_influence(follows: DataFrame, given: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Influence of every account: followers count more the more influential they are themselves.

    An account gives the share ``given`` of its influence to those it follows, in
    equal parts, or to everyone if it follows nobody; the rest comes to all alike.
    Influence sums to 1 over all accounts. Follows with a missing id, of
    oneself, or given twice don't count.

    A round adds up what each account receives from those that follow it. Whatever is
    then missing from 1 went to everyone, in equal parts. Rounds go on until no
    influence changes by more than ``tolerance`` of itself.
    """
    known = follows.select("follower_id", "followee_id").where("follower_id != followee_id").distinct().checkpoint()
    followers = known.groupBy(F.col("followee_id").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    follows_n = known.groupBy(F.col("follower_id").alias("user_id")).agg(F.count(F.lit(1)).alias("follows"))
    accounts = followers.join(follows_n, "user_id", "full").withColumn("followers", F.coalesce("followers", F.lit(0))).checkpoint()
    n = max(1, accounts.count())
    scores, change = accounts.withColumn("influence", F.lit(1 / n)), 1.0
    while change > tolerance:
        parts = scores.where("follows > 0").select(F.col("user_id").alias("follower_id"), (F.col("influence") / F.col("follows")).alias("part"))
        received = known.join(parts, "follower_id").groupBy(F.col("followee_id").alias("user_id")).agg(F.sum("part").alias("received"))
        settled = scores.withColumnRenamed("influence", "before").join(received, "user_id", "left").checkpoint()
        to_all = (1 - given * (settled.agg(F.sum("received")).first()[0] or 0.0)) / n
        settled = settled.withColumn("influence", given * F.coalesce("received", F.lit(0.0)) + to_all)
        change = settled.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0] or 0.0
        scores = settled.drop("before", "received")
    return scores.drop("follows")
