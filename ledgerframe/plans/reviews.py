"""Review analytics over ``series``, ``reviewers`` and ``reviews``.

Ratings are ``decimal(2,1)``. Means are computed from the exact decimal sum
and the count; rounded means use integer arithmetic so a mean that lands on
a half always rounds away from zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.numbers import round_ratio_half_away, safe_divide
from ledgerframe.functions.text import join_strict


def _partial_sums(reviews: DataFrame, key: str) -> DataFrame:
    """Per ``key``: rating sum in tenths (exact), rating count, review count and extremes.

    Reviews are reduced to one row per key before any join, so a series or
    reviewer with a large share of the reviews is summed map-side.
    """
    return reviews.groupBy(key).agg(
        F.sum((F.col("rating") * 10).cast("long")).alias("_tenths"),
        F.count("rating").alias("_n"),
        F.count(F.lit(1)).alias("_reviews"),
        F.max("rating").alias("_max"),
        F.min("rating").alias("_min"),
    )


def _mean():
    """Unrounded mean from combined partial sums."""
    return safe_divide(F.sum("_tenths"), F.sum("_n") * 10)


def _rounded_mean(places: int = 2):
    """Mean of non-NULL ratings to ``places`` decimals, halves away from zero; NULL if none."""
    return round_ratio_half_away(F.sum("_tenths"), F.sum("_n") * 10, places)


def _series_sums(series: DataFrame, reviews: DataFrame) -> DataFrame:
    return _partial_sums(reviews, "series_id").join(
        series.select(F.col("id").alias("series_id"), "title", "genre"), "series_id", "inner"
    )


def _rated(series: DataFrame, reviews: DataFrame) -> DataFrame:
    return reviews.join(
        series.select(F.col("id").alias("series_id"), "title", "genre"), "series_id", "inner"
    )


def series_ratings(series: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every rating with its series title, by title."""
    # Sorting by review id within a title lets the range sort split a title with very many reviews.
    return _rated(series, reviews).orderBy("title", "id").select("title", "rating")


def series_avg_rating(series: DataFrame, reviews: DataFrame) -> DataFrame:
    """Unrounded mean rating per title (namesake series merge), lowest first, NULL first."""
    return (
        _series_sums(series, reviews)
        .groupBy("title")
        .agg(_mean().alias("avg_rating"))
        .orderBy(F.col("avg_rating").asc_nulls_first(), F.col("title").asc_nulls_first())
    )


def reviewer_ratings(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every rating with its reviewer's first and last name."""
    return reviews.join(
        reviewers.select(F.col("id").alias("reviewer_id"), "first_name", "last_name"), "reviewer_id", "inner"
    ).select("first_name", "last_name", "rating")


def unreviewed_series(series: DataFrame, reviews: DataFrame) -> DataFrame:
    """Titles of series with no review, and one row per NULL-rated review of a series."""
    counts = reviews.groupBy("series_id").agg(F.count_if(F.col("rating").isNull()).alias("_unrated"))
    titles = series.select(F.col("id").alias("series_id"), F.col("title").alias("unreviewed_series"))
    # A series without any review counts as one row; one with ratings only has none.
    times = F.coalesce("_unrated", F.lit(1))
    return (
        titles.join(counts, "series_id", "left")
        .filter(times > 0)
        .select("unreviewed_series", F.explode(F.sequence(F.lit(1), times)).alias("_copy"))
        .drop("_copy")
    )


def genre_avg_rating(series: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rating per genre to two places, highest first."""
    return (
        _series_sums(series, reviews)
        .groupBy("genre")
        .agg(_rounded_mean().alias("avg_rating"))
        .orderBy(F.col("avg_rating").desc(), F.col("genre").asc_nulls_first())
    )


def reviewer_stats(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewer name (namesakes merge): rating count, extremes and rounded mean (0 when
    there are none) and whether any review exists; by unrounded mean, highest first."""
    joined = reviewers.select(F.col("id").alias("reviewer_id"), "first_name", "last_name").join(
        _partial_sums(reviews, "reviewer_id"), "reviewer_id", "left"
    )
    return (
        joined.groupBy("first_name", "last_name")
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("count"),
            F.coalesce(F.max("_max").cast("double"), F.lit(0.0)).alias("max_rating"),
            F.coalesce(F.min("_min").cast("double"), F.lit(0.0)).alias("min_rating"),
            F.coalesce(_rounded_mean(), F.lit(0.0)).alias("avg_rating"),
            F.when(F.sum("_reviews") > 0, F.lit("active")).otherwise(F.lit("inactive")).alias("status"),
            _mean().alias("_mean"),
        )
        # Names break ties; every reviewer without ratings shares the NULL mean.
        .orderBy(F.col("_mean").desc_nulls_last(), "first_name", "last_name")
        .drop("_mean")
    )


def review_details(series: DataFrame, reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Title, rating and reviewer full name of every review, by title."""
    return (
        _rated(series, reviews)
        .join(
            reviewers.select(F.col("id").alias("reviewer_id"), "first_name", "last_name"),
            "reviewer_id",
            "inner",
        )
        .orderBy("title", "id")
        .select("title", "rating", join_strict("first_name", "last_name", sep=" ").alias("reviewer"))
    )


@dataclass(frozen=True)
class RatingModel:
    """Ratings as a mean plus an offset per series and per reviewer.

    ``pairs`` has the sum and number of ratings per series and reviewer; the
    offsets have the id and ``offset``.
    """

    mean: float
    pairs: DataFrame
    by_series: DataFrame
    by_reviewer: DataFrame


def fit_ratings(reviews: DataFrame, strength: float = 5.0, tolerance: float = 1e-5) -> RatingModel:
    """The offsets of series and reviewers with the least squared errors.

    ``strength`` times the squares of the offsets counts as error too, so little
    evidence means a small offset. Each side's offsets follow from the other's, so
    they are worked out in turn until what is still to come is below ``tolerance``
    of every series' mean plus offset. Reviews without a rating, series or reviewer
    don't count.
    """
    counted = reviews.where("rating IS NOT NULL AND series_id IS NOT NULL AND reviewer_id IS NOT NULL")
    pairs = counted.groupBy("series_id", "reviewer_id").agg(
        F.sum(F.col("rating").cast("double")).alias("sum"), F.count(F.lit(1)).alias("n")
    ).checkpoint()
    total, n = pairs.agg(F.sum("sum"), F.sum("n")).first()
    mean = total / n if n else 0.0

    def offsets(of: str, other: str, known: DataFrame | None) -> DataFrame:
        """Offsets of one side, given those of the other."""
        rated = pairs if known is None else pairs.join(known, other)
        taken = F.lit(0.0) if known is None else F.col("offset")
        left = F.sum(F.col("sum") - F.col("n") * (mean + taken))
        return rated.groupBy(of).agg((left / (F.sum("n") + strength)).alias("offset"))

    by_series, step = offsets("series_id", "reviewer_id", None).checkpoint(), None
    while True:
        by_reviewer = offsets("reviewer_id", "series_id", by_series)
        better = offsets("series_id", "reviewer_id", by_reviewer).checkpoint()
        both = better.join(by_series.withColumnRenamed("offset", "before"), "series_id")
        change, least = both.agg(F.max(F.abs(F.col("offset") - F.col("before"))), F.min(F.abs(mean + F.col("offset")))).first()
        by_series = better
        # Steps shrink by about the same factor each time, which bounds the sum of all that follow.
        shrinks = change / step if change and step else None
        if not change or (shrinks is not None and shrinks < 1 and change * shrinks / (1 - shrinks) <= tolerance * least):
            return RatingModel(mean, pairs, by_series, offsets("reviewer_id", "series_id", by_series))
        step = change


def series_fair_ratings(series: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rating of every reviewed series, corrected for strict and lenient reviewers and for few reviews.

    All reviewed series take part in the correction, but only those in ``series`` are returned.
    """
    model = fit_ratings(reviews)
    sums = model.pairs.groupBy("series_id").agg(F.sum("n").alias("ratings"), (F.sum("sum") / F.sum("n")).alias("avg_rating"))
    return (
        series.select(F.col("id").alias("series_id"), "title")
        .join(sums, "series_id").join(model.by_series, "series_id")
        .select("series_id", "title", "ratings", "avg_rating", (F.lit(model.mean) + F.col("offset")).alias("fair_rating"))
    )


def series_suggestions(
    series: DataFrame, reviewers: DataFrame, reviews: DataFrame, k: int = 5, strength: float = 2.0
) -> DataFrame:
    """The ``k`` series that each reviewer would probably rate highest, of those they haven't rated.

    The expected rating is the series' fair rating, plus how lenient the reviewer
    is, plus how much more or less than that they gave the genre so far. Series
    are taken from the genres that a reviewer has rated and from the ``k`` best
    overall, so nobody is compared with every series. Returns reviewer_id,
    series_id, title, expected_rating and position; ties go to lower ids.
    """
    model = fit_ratings(reviews)
    known = series.select(F.col("id").alias("series_id"), "title", F.coalesce("genre", F.lit("")).alias("genre"))
    rated = model.pairs.join(model.by_series.withColumnRenamed("offset", "series_offset"), "series_id").join(known.drop("title"), "series_id")
    left = F.col("sum") - F.col("n") * (model.mean + F.col("series_offset") + F.col("offset"))
    tastes = (
        rated.join(model.by_reviewer, "reviewer_id").groupBy("reviewer_id", "genre")
        .agg((F.sum(left) / (F.sum("n") + strength)).alias("taste"), F.count(F.lit(1)).alias("seen"))
        .checkpoint()
    )
    # Whoever has rated n series of a genre finds k new ones among its k + n best.
    most = k + (tastes.agg(F.max("seen")).first()[0] or 0)
    in_genre = Window.partitionBy("genre").orderBy(F.col("series_offset").desc(), "series_id")
    ranked = known.join(model.by_series.withColumnRenamed("offset", "series_offset"), "series_id")
    ranked = ranked.withColumn("rank", F.row_number().over(in_genre)).where(F.col("rank") <= most).checkpoint()
    of_taste = tastes.join(ranked, "genre").where(F.col("rank") <= k + F.col("seen")).select("reviewer_id", "series_id")
    best = ranked.orderBy(F.col("series_offset").desc(), "series_id").limit(k)
    everyone = reviewers.select(F.col("id").alias("reviewer_id")).where("reviewer_id IS NOT NULL").distinct()
    overall = everyone.withColumn("series_id", F.explode(F.lit([row.series_id for row in best.collect()]).cast("array<long>")))

    expected = F.lit(model.mean) + F.col("series_offset") + F.coalesce("offset", F.lit(0.0)) + F.coalesce("taste", F.lit(0.0))
    order = Window.partitionBy("reviewer_id").orderBy(F.col("expected_rating").desc(), "series_id")
    return (
        of_taste.join(everyone, "reviewer_id", "left_semi").union(overall).distinct()
        .join(model.pairs.select("reviewer_id", "series_id"), ["reviewer_id", "series_id"], "left_anti")
        .join(ranked.drop("rank"), "series_id")
        .join(model.by_reviewer, "reviewer_id", "left")
        .join(tastes.drop("seen"), ["reviewer_id", "genre"], "left")
        .select("reviewer_id", "series_id", "title", expected.alias("expected_rating"))
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
    )
