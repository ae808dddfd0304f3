"""What the histories of claims show: limit breaches, reopenings and possible duplicates.

Histories are cut into days where a claim or claimant has very many entries, so
each is worked on in pieces. Repeated deliveries (same id) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.dates import calendar_days, clock_micros
from ledgerframe.functions.numbers import from_cents, in_cents
from ledgerframe.functions.text import name_key
from ledgerframe.operators.components import connected_components
from ledgerframe.operators.dedupe import distinct_by_key
from ledgerframe.operators.running import running_latest, running_total
from ledgerframe.plans.claims import distinct_changes
from ledgerframe.sources.tables import TableSet

REOPENED, CLOSED = "2", "3"
END_OF_TIME = "9999-12-31"


def _day(column: str) -> Column:
    return F.to_date(column)


# ---------------------------------------------------------------------------
# Limit breaches
# ---------------------------------------------------------------------------


def limit_breach_periods(
    claim: DataFrame, claimant: DataFrame, reserve: DataFrame, claim_log: DataFrame, staff: DataFrame
) -> DataFrame:
    """Unbroken periods in which a claim's reserves stood at or above its examiner's limit.

    The limit is that of the staff user whom the latest examiner entry names
    (of several matches the lowest name); without one there is no limit. A
    period goes on if the examiner changes while the reserves stay too high.
    ``peak_excess`` is the most by which they exceeded the limit.
    """
    claims = claim.select("claim_id")
    claimants = claimant.select("claimant_id", "claim_id").join(claims, "claim_id", "left_semi")
    changes = distinct_changes(reserve, "claimant_id", "reserve_amount", "entered_date").join(claimants, "claimant_id")
    limits = staff.groupBy(name_key("user_name").alias("_user")).agg(F.min(F.struct("user_name", "reserve_limit")).alias("user"))
    examiners = (
        distinct_by_key(
            claim_log.where((name_key("field_name") == "examinercode") & F.col("entry_date").isNotNull())
            .select("claim_log_id", F.col("pk").alias("claim_id"), "entry_date", name_key("new_value").alias("_user")),
            "claim_log_id",
        )
        .join(claims, "claim_id", "left_semi")
        .join(limits, "_user", "left")
    )
    named = F.struct(F.col("entry_date").alias("since"), "claim_log_id", F.col("user.reserve_limit").alias("limit"))
    events = changes.select(
        "claim_id", F.col("entered_date").alias("at"), in_cents("reserve_amount").alias("cents"),
        F.lit(None).cast("struct<since: timestamp_ntz, claim_log_id: bigint, limit: double>").alias("examiner"),
    ).unionByName(
        examiners.select("claim_id", F.col("entry_date").alias("at"), F.lit(None).cast("long").alias("cents"), named.alias("examiner"))
    )
    balances = running_total(events, ["claim_id"], "at", F.col("cents"), _day("at"), "balance")
    holders = running_latest(events, ["claim_id"], "at", F.col("examiner"), _day("at"), "holder")
    excess = from_cents("balance") - F.col("holder.limit")
    moments = balances.join(holders, ["claim_id", "at"]).select("claim_id", "at", excess.alias("excess"))
    moments = moments.withColumn("fine", F.coalesce(F.col("excess") < 0, F.lit(True)).cast("int"))
    # All moments of one period have seen the same number of moments without a breach.
    seen = moments.join(running_total(moments, ["claim_id"], "at", F.col("fine"), _day("at"), "period"), ["claim_id", "at"]).checkpoint()
    periods = seen.where("fine = 0").groupBy("claim_id", "period").agg(
        F.min("at").alias("started_at"), F.max("excess").alias("peak_excess")
    )
    ends = seen.where("fine = 1").select("claim_id", (F.col("period") - 1).alias("period"), F.col("at").alias("ended_at"))
    return periods.join(ends, ["claim_id", "period"], "left").select("claim_id", "started_at", "ended_at", "peak_excess")


def limit_breach_periods_job(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken periods in which a claim's reserves stood at or above its examiner's limit. Reads the tables
    below ``base``.
    """
    t = TableSet(spark, base)
    return limit_breach_periods(t.claim, t.claimant, t.reserve, t.claim_log, t.staff)


# ---------------------------------------------------------------------------
# Reopenings
# ---------------------------------------------------------------------------


def reopenings(claimant_log: DataFrame) -> DataFrame:
    """Every reopening of a claimant with the closings around it and its reason."""
    entries = distinct_by_key(
        claimant_log.where("entry_date IS NOT NULL").select(
            "claimant_log_id", "claimant_id", name_key("field_name").alias("field"), "new_value", "entry_date"
        ),
        "claimant_log_id",
    )
    in_order = Window.partitionBy("claimant_id").orderBy("entry_date", "claimant_log_id")
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    closed = F.when(F.col("new_value") == CLOSED, F.col("entry_date"))
    changed = (
        entries.where((F.col("field") == "claimstatusid") & F.col("new_value").isNotNull())
        .withColumn("previous", F.lag("new_value").over(in_order))
        .where(~F.col("new_value").eqNullSafe(F.col("previous")))
    )
    found = changed.select(
        "claimant_log_id", "claimant_id", "new_value", F.col("entry_date").alias("reopened_date"),
        F.last(closed, ignorenulls=True).over(before).alias("closed_date"),
        F.first(closed, ignorenulls=True).over(after).alias("reclosed_date"),
    ).where(F.col("new_value") == REOPENED).drop("new_value")
    reasons = (
        entries.where(F.col("field") == "reopenedreasonid")
        .groupBy("claimant_id", F.col("entry_date").alias("reopened_date"))
        .agg(F.max(F.struct("claimant_log_id", "new_value")).alias("entry"))
        .select("claimant_id", "reopened_date", F.col("entry.new_value").alias("reason"))
    )
    return found.join(reasons, ["claimant_id", "reopened_date"], "left")


def claimant_reopen_history(claimant_log: DataFrame, reserve: DataFrame) -> DataFrame:
    """Every reopening of every claimant: closings before and after, reason, and what was reserved meanwhile.

    ``reserve_added`` sums the changes entered from the reopening until before
    the next closing: the balance just before the one less that just before the other.
    """
    found = reopenings(claimant_log).checkpoint()
    instant = F.expr("interval 1 microsecond")
    until = F.coalesce("reclosed_date", F.lit(END_OF_TIME).cast("timestamp_ntz"))
    ends = found.withColumn("from", F.col("reopened_date") - instant).withColumn("until", until - instant)
    changes = distinct_changes(reserve, "claimant_id", "reserve_amount", "entered_date").join(
        found.select("claimant_id").distinct(), "claimant_id", "left_semi"
    )
    nothing = F.lit(0).cast("long").alias("cents")
    moments = changes.select("claimant_id", F.col("entered_date").alias("at"), in_cents("reserve_amount").alias("cents"))
    for end in ("from", "until"):
        moments = moments.unionByName(ends.select("claimant_id", F.col(end).alias("at"), nothing))
    balances = running_total(moments, ["claimant_id"], "at", F.col("cents"), _day("at"), "balance")
    # Only the balances at the ends of a reopening are needed.
    wanted = ends.select("claimant_id", F.explode(F.array("from", "until")).alias("at")).distinct()
    balances = balances.join(wanted, ["claimant_id", "at"], "left_semi").checkpoint()
    for end in ("from", "until"):
        ends = ends.join(balances.select("claimant_id", F.col("at").alias(end), F.col("balance").alias(f"{end}_cents")), ["claimant_id", end])
    return ends.select(
        "claimant_log_id", "claimant_id", "reopened_date", "closed_date",
        calendar_days("closed_date", "reopened_date").alias("days_closed"), "reclosed_date", "reason",
        from_cents(F.col("until_cents") - F.col("from_cents")).alias("reserve_added"),
    )


def claimant_reopen_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Every reopening of every claimant, with the closings around it and what was reserved meanwhile. Reads the
    tables below ``base``.
    """
    t = TableSet(spark, base)
    return claimant_reopen_history(t.claimant_log, t.reserve)


# ---------------------------------------------------------------------------
# Possible duplicates
# ---------------------------------------------------------------------------


def duplicate_claims(claim: DataFrame, claimant: DataFrame, days: int = 90) -> DataFrame:
    """Groups of claims that share a patient and were reported at most ``days`` times 24 hours apart.

    A patient's claims are dealt to spans of that length. Those in one span are
    all linked, so each is tied to the span's lowest; and two neighbouring spans
    are linked if the last report of one and the first of the next are near
    enough. So a patient with very many claims never gives a row per pair.
    """
    length = days * 24 * 3600 * 1_000_000
    claims = (
        claimant.where("patient_id IS NOT NULL").select("patient_id", "claim_id").distinct()
        .join(claim.where("reported_date IS NOT NULL").select("claim_id", clock_micros("reported_date").alias("at")), "claim_id")
        .withColumn("span", F.floor(F.col("at") / length))
    )
    spans = claims.groupBy("patient_id", "span").agg(
        F.min("claim_id").alias("lowest"), F.min(F.struct("at", "claim_id")).alias("first"), F.max(F.struct("at", "claim_id")).alias("last")
    )
    inside = claims.join(spans, ["patient_id", "span"]).where("claim_id != lowest").select("claim_id", F.col("lowest").alias("other"))
    following = spans.select("patient_id", (F.col("span") - 1).alias("span"), F.col("first").alias("next"))
    across = spans.join(following, ["patient_id", "span"]).where(F.col("next.at") - F.col("last.at") <= length)
    links = inside.union(across.select("last.claim_id", "next.claim_id")).where("claim_id != other").checkpoint()

    lowest = connected_components(links)
    linked = links.select("claim_id").union(links.select("other")).distinct()
    grouped = linked.join(lowest.toDF("claim_id", "group_id"), "claim_id", "left").select(
        "claim_id", F.coalesce("group_id", "claim_id").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("claims"))
    return grouped.join(sizes, "group_id").select("claim_id", "group_id", "claims")


def duplicate_claims_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of claims that may report the same injury. Reads the tables below ``base``."""
    t = TableSet(spark, base)
    return duplicate_claims(t.claim, t.claimant)
