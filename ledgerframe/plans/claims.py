"""Shared building blocks of the claim-reserving jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.text import name_key
from ledgerframe.operators.dedupe import distinct_by_key
from ledgerframe.operators.pivot import RESERVE_BUCKETS, parent_rollup, pivot_sum


def distinct_changes(reserve: DataFrame, *cols: str) -> DataFrame:
    """Reserve changes with each ``reserve_id`` once, keeping ``cols`` (all when none given).

    Repeated deliveries of a change are exact copies, so any copy will do.
    """
    keep = ["reserve_id", *[c for c in cols if c != "reserve_id"]] if cols else reserve.columns
    return distinct_by_key(reserve.select(*keep), "reserve_id")


def bucket_lookup(reserve_type: DataFrame, buckets=RESERVE_BUCKETS) -> DataFrame:
    """(reserve_type_id, bucket) for the types that roll up to a bucket."""
    return reserve_type.select(
        "reserve_type_id", parent_rollup("reserve_type_id", "parent_id", buckets).alias("bucket")
    ).filter(F.col("bucket").isNotNull())


def bucketed_changes(
    reserve: DataFrame,
    reserve_type: DataFrame,
    *cols: str,
    buckets=RESERVE_BUCKETS,
) -> DataFrame:
    """Distinct reserve changes with their ``bucket``.

    The bucket is the type's parent when that is a bucket, else the type
    itself when it is one. Changes of any other, unknown or NULL type are
    left out before the big table is shuffled for deduplication.
    """
    types = bucket_lookup(reserve_type, buckets)
    keep = ["reserve_id", "reserve_type_id", *[c for c in cols if c not in ("reserve_id", "reserve_type_id")]]
    bucketed = reserve.select(*keep).join(types, "reserve_type_id", "inner")
    return distinct_by_key(bucketed.select("reserve_id", "bucket", *keep[2:]), "reserve_id")


def claimant_bucket_sums(changes: DataFrame, buckets=RESERVE_BUCKETS) -> DataFrame:
    """``bucket_1..bucket_n`` sums per claimant from bucketed changes.

    Aggregating per claimant first collapses a hot claimant (one claimant may
    hold a large share of all changes) in the map-side partial aggregate,
    before anything is joined.
    """
    return pivot_sum(changes, ["claimant_id"], "bucket", "reserve_amount", buckets)


def claimant_totals(reserve: DataFrame, name: str = "total") -> DataFrame:
    """Sum of distinct change amounts per claimant (NULLs ignored, NULL if none)."""
    return (
        distinct_changes(reserve, "claimant_id", "reserve_amount")
        .groupBy("claimant_id")
        .agg(F.sum("reserve_amount").alias(name))
    )


def staff_lookup(staff: DataFrame, *cols: str) -> DataFrame:
    """Staff rows keyed by ``_user_key`` for case- and padding-insensitive matching."""
    return staff.select(name_key("user_name").alias("_user_key"), *cols)


def examiner_offices(claim: DataFrame, staff: DataFrame, office: DataFrame) -> DataFrame:
    """(claim_id, office_id, office_desc) through the claim's examiner; failing links drop."""
    users, offices = staff_lookup(staff, "office_id"), office.select("office_id", "office_desc")
    return (
        claim.select("claim_id", name_key("examiner_code").alias("_user_key"))
        .join(users, "_user_key", "inner")
        .join(offices, "office_id", "inner")
        .select("claim_id", "office_id", "office_desc")
    )
