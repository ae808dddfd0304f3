"""Claim-reserving reports and table maintenance.

Tables: ``office``, ``staff`` (system users), ``claim``, ``claimant``,
``claimant_type``, ``claim_status``, ``patient``, ``reserve`` (one row per
reserve change; a balance is a sum of changes), ``reserve_type``,
``claim_log`` (field-change history) and ``reserving_tool`` (saved reserve
worksheets).

Conventions shared by every job:

* User names (examiner codes, ``entered_by``, supervisor pointers) match
  staff ``user_name`` ignoring case and trailing spaces; outputs show the
  stored staff text.
* ``reserve`` and ``claim_log`` may deliver a row more than once; rows with
  the same id are copies and count once.
* Reserve changes are aggregated per claimant before they are joined to
  anything, so the largest table is never shuffled by a skewed business key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.dates import calendar_days, day_after, parse_month_first
from ledgerframe.functions.numbers import from_cents, in_cents, safe_divide
from ledgerframe.functions.text import join_strict, name_key
from ledgerframe.operators.constraints import (
    ensure_none,
    failing_references,
    length_violation,
    primary_key_violations,
)
from ledgerframe.operators.dedupe import distinct_by_key
from ledgerframe.operators.extremes import first_last_pairs, rows_at_extreme, with_group_bounds
from ledgerframe.operators.hierarchy import ancestor_closure
from ledgerframe.operators.mutations import add_column, insert_select, update_from_join
from ledgerframe.operators.pivot import RESERVE_BUCKETS, null_as_zero_sum
from ledgerframe.operators.ranking import top_k
from ledgerframe.plans.claims import (
    bucketed_changes,
    claimant_bucket_sums,
    claimant_totals,
    distinct_changes,
    examiner_offices,
    staff_lookup,
)
from ledgerframe.session import run_folder
from ledgerframe.sources.tables import OUTPUT_SCHEMAS, TEXT_LENGTHS, TableSet
from ledgerframe.sources.versioned import VersionedTable

BUCKET_COLS = [f"bucket_{b}" for b in RESERVE_BUCKETS]

# Offices under review, compared ignoring case and trailing spaces.
REVIEW_OFFICES = ("san francisco", "san diego", "sacramento")
# Claimant types that are always kept by the review.
ALWAYS_REVIEWED_TYPES = ("first aid", "medical only")
EXAMINER_FIELD = "examinercode"
DEFAULT_CLAIM_NUMBER = "500008648-1"
DEFAULT_AS_OF = "1/1/2019"


def _published(reserving_tool: DataFrame) -> DataFrame:
    return reserving_tool.filter(F.col("is_published") == 1)


def _examiner_entries(claim_log: DataFrame) -> DataFrame:
    return claim_log.filter(
        (name_key("field_name") == EXAMINER_FIELD) & F.col("entry_date").isNotNull()
    )


# ---------------------------------------------------------------------------
# Reserve bucket review
# ---------------------------------------------------------------------------

REPORT_KEYS = [
    "claim_number", "office_desc", "examiner_code", "supervisor_code", "manager_code",
    "examiner_title", "supervisor_title", "manager_title", "examiner_name", "supervisor_name",
    "manager_name", "claim_status_desc", "claimant_name", "reopened_date", "claimant_type_desc",
    "state", "reserve_limit",
]


def _passes_review(medical_limit: float, expense_limit: float) -> Column:
    """Whether a row of bucket totals stays in the review, from its office, type, limit and buckets."""
    office_key = name_key("office_desc")
    total = null_as_zero_sum(*BUCKET_COLS)
    return (
        name_key("claimant_type_desc").isin(*ALWAYS_REVIEWED_TYPES)
        | ((office_key == "san diego") & (total >= F.col("reserve_limit")))
        | (
            office_key.isin("sacramento", "san francisco")
            & (
                (F.coalesce(F.col("bucket_1"), F.lit(0.0)) > medical_limit)
                | (F.coalesce(F.col("bucket_5"), F.lit(0.0)) > expense_limit)
                | (null_as_zero_sum("bucket_2", "bucket_3", "bucket_4") > 0)
            )
        )
    )


def _in_review() -> Column:
    """Claimants that are open (1), or reopened (2) with a reason other than 3."""
    reason = F.col("reopened_reason_id")
    return (F.col("claim_status_id") == 1) | ((F.col("claim_status_id") == 2) & reason.isNotNull() & (reason != 3))


def examiner_chain_lookups(staff: DataFrame, office: DataFrame, offices=REVIEW_OFFICES) -> list[DataFrame]:
    """Lookups resolving an examiner key to the examiner, its supervisor, its manager and its
    office (only the offices listed), each a projection of a lookup table."""
    ex = staff.select(
        name_key("user_name").alias("_user_key"),
        F.col("user_name").alias("examiner_code"),
        F.col("title").alias("examiner_title"),
        F.col("last_first_name").alias("examiner_name"),
        "reserve_limit",
        "office_id",
        name_key("supervisor").alias("_sup_key"),
    )
    sup = staff.select(
        name_key("user_name").alias("_sup_key"),
        F.col("user_name").alias("supervisor_code"),
        F.col("title").alias("supervisor_title"),
        F.col("last_first_name").alias("supervisor_name"),
        name_key("supervisor").alias("_mgr_key"),
    )
    mgr = staff.select(
        name_key("user_name").alias("_mgr_key"),
        F.col("user_name").alias("manager_code"),
        F.col("title").alias("manager_title"),
        F.col("last_first_name").alias("manager_name"),
    )
    offs = office.filter(name_key("office_desc").isin(*offices)).select("office_id", "office_desc", "state")
    return [ex, sup, mgr, offs]


def reserve_bucket_report(
    claimant: DataFrame,
    claim: DataFrame,
    staff: DataFrame,
    office: DataFrame,
    claimant_type: DataFrame,
    reserve: DataFrame,
    claim_status: DataFrame,
    reserve_type: DataFrame,
    patient: DataFrame,
    *,
    dedupe: bool = False,
    medical_limit: float = 800.0,
    expense_limit: float = 100.0,
) -> DataFrame:
    """Reserve totals in five buckets for claims meeting the review rules.

    A claimant enters when its claim's examiner has a supervisor and a
    manager, the examiner's office is under review, its status is open (1) or
    reopened (2) with a reopen reason other than 3, and it has changes of a
    bucketed type. Amounts are summed into ``bucket_1..bucket_5`` per
    distinct combination of the 17 descriptive columns; each result row is
    then repeated once per claimant of its claim (``dedupe=True`` keeps one).
    A row is kept when the claimant type is First Aid or Medical Only; or the
    office is San Diego and the bucket total reaches the examiner's limit; or
    the office is Sacramento or San Francisco and bucket 1 exceeds
    ``medical_limit``, bucket 5 exceeds ``expense_limit`` or buckets 2-4 sum
    above zero (empty buckets read as 0 in the rules, and stay NULL in the
    output).
    """
    statuses = claim_status.select("claim_status_id", "claim_status_desc")
    types = claimant_type.select("claimant_type_id", "claimant_type_desc")
    ex, sup, mgr, offs = examiner_chain_lookups(staff, office)

    reviewed = claimant.filter(_in_review()).select("claimant_id", "claim_id", "patient_id", "claimant_type_id", "claim_status_id", "reopened_date")

    claims = (
        claim.select("claim_id", "claim_number", name_key("examiner_code").alias("_user_key"))
        .join(ex, "_user_key", "inner")
        .join(sup, "_sup_key", "inner")
        .join(mgr, "_mgr_key", "inner")
        .join(offs, "office_id", "inner")
        .drop("_user_key", "_sup_key", "_mgr_key", "office_id")
    )

    names = patient.select(
        "patient_id",
        join_strict(
            "last_name", F.trim(join_strict("first_name", "middle_name", sep=" ")), sep=", "
        ).alias("claimant_name"),
    )

    # Few claimants qualify, so only their changes are deduplicated and summed.
    qualifying = reviewed.join(claims, "claim_id", "inner")
    sums = claimant_bucket_sums(
        bucketed_changes(
            reserve.join(qualifying.select("claimant_id"), "claimant_id", "left_semi"),
            reserve_type, "claimant_id", "reserve_amount",
        )
    )
    rows = (
        sums.join(qualifying, "claimant_id", "inner")
        .join(statuses, "claim_status_id", "inner")
        .join(types, "claimant_type_id", "inner")
        .join(names, "patient_id", "left")
    )
    report = rows.groupBy(*REPORT_KEYS).agg(*[F.sum(c).alias(c) for c in BUCKET_COLS])

    keep = _passes_review(medical_limit, expense_limit)
    report = report.filter(F.coalesce(keep, F.lit(False)))
    if dedupe:
        return report.select(*REPORT_KEYS, *BUCKET_COLS)

    # Claimants are counted only for the claims that survived the review: the kept claims are few,
    # so adaptive execution broadcasts them and the claimant table is read without a shuffle.
    kept = report.select("claim_number").distinct()
    per_claim = (
        claim.select("claim_id", "claim_number")
        .join(kept, "claim_number", "left_semi")
        .join(claimant.select("claim_id"), "claim_id", "inner")
        .groupBy("claim_number")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        report.join(per_claim, "claim_number", "inner")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
        .select(*REPORT_KEYS, *BUCKET_COLS)
    )


def reserve_bucket_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Reserve totals in five buckets for claims meeting the review rules. Reads the tables below ``base``."""
    t = TableSet(spark, base)
    return reserve_bucket_report(
        t.claimant, t.claim, t.staff, t.office, t.claimant_type, t.reserve,
        t.claim_status, t.reserve_type, t.patient,
    )


def claimant_bucket_report(
    claimant: DataFrame,
    claim: DataFrame,
    staff: DataFrame,
    office: DataFrame,
    claimant_type: DataFrame,
    reserve: DataFrame,
    claim_status: DataFrame,
    reserve_type: DataFrame,
    patient: DataFrame,
    *,
    medical_limit: float = 800.0,
    expense_limit: float = 100.0,
) -> DataFrame:
    """The five-bucket reserve review with one row per claimant.

    The rules are those of ``reserve_bucket_report``, applied to each claimant's
    own buckets, so claimants who look alike stay apart. Amounts are summed in
    cents. Of users whose names match, the lowest counts.
    """
    lowest = staff.groupBy(name_key("user_name").alias("_key")).agg(F.min("user_name").alias("user_name"))
    users = staff.join(lowest.select("user_name"), "user_name", "left_semi")
    ex, sup, mgr, offs = examiner_chain_lookups(users, office)
    claims = (
        claim.select("claim_id", "claim_number", name_key("examiner_code").alias("_user_key"))
        .join(ex, "_user_key").join(sup, "_sup_key").join(mgr, "_mgr_key").join(offs, "office_id")
        .drop("_user_key", "_sup_key", "_mgr_key", "office_id")
    )
    qualifying = claimant.filter(_in_review()).join(claims, "claim_id")
    changes = bucketed_changes(
        reserve.join(qualifying.select("claimant_id"), "claimant_id", "left_semi"), reserve_type, "claimant_id", "reserve_amount"
    )
    cents = claimant_bucket_sums(changes.withColumn("reserve_amount", in_cents("reserve_amount")))
    name = join_strict("last_name", F.trim(join_strict("first_name", "middle_name", sep=" ")), sep=", ")
    return (
        cents.select("claimant_id", *[from_cents(c).alias(c) for c in BUCKET_COLS])
        .join(qualifying, "claimant_id")
        .join(claim_status.select("claim_status_id", "claim_status_desc"), "claim_status_id")
        .join(claimant_type.select("claimant_type_id", "claimant_type_desc"), "claimant_type_id")
        .join(patient.select("patient_id", name.alias("claimant_name")), "patient_id", "left")
        .filter(F.coalesce(_passes_review(medical_limit, expense_limit), F.lit(False)))
        .select("claimant_id", *REPORT_KEYS, *BUCKET_COLS)
    )


def claimant_bucket_report_job(spark: SparkSession, base: str) -> DataFrame:
    """The five-bucket reserve review with one row per claimant. Reads the tables below ``base``."""
    t = TableSet(spark, base)
    return claimant_bucket_report(
        t.claimant, t.claim, t.staff, t.office, t.claimant_type, t.reserve,
        t.claim_status, t.reserve_type, t.patient,
    )


# ---------------------------------------------------------------------------
# Bucket totals and quantiles
# ---------------------------------------------------------------------------


def claimant_bucket_totals(reserve: DataFrame, reserve_type: DataFrame) -> DataFrame:
    """Reserve balance of every claimant with a bucketed change, split into the five buckets."""
    return claimant_bucket_sums(bucketed_changes(reserve, reserve_type, "claimant_id", "reserve_amount"))


def claimant_bucket_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Reserve balance of every claimant with a bucketed change, split into the five buckets. Reads the tables
    below ``base``.
    """
    t = TableSet(spark, base)
    return claimant_bucket_totals(t.reserve, t.reserve_type)


def claim_bucket_totals(
    reserve: DataFrame, reserve_type: DataFrame, claimant: DataFrame, claim: DataFrame
) -> DataFrame:
    """Reserve balance per claim in five buckets: every claimant of the claim combined.

    One row per claim with a bucketed change; changes of claimants missing
    from ``claimant`` or ``claim`` are left out. Per-claimant sums are
    formed first, so the join only sees one row per claimant.
    """
    sums = claimant_bucket_totals(reserve, reserve_type)
    return (
        sums.join(claimant.select("claimant_id", "claim_id"), "claimant_id", "inner")
        .groupBy("claim_id")
        .agg(*[F.sum(c).alias(c) for c in BUCKET_COLS])
        .join(claim.select("claim_id", "claim_number"), "claim_id", "inner")
        .select("claim_id", "claim_number", *BUCKET_COLS)
    )


def claim_bucket_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Reserve balance per claim in five buckets: every claimant of the claim combined. Reads the tables below
    ``base``.
    """
    t = TableSet(spark, base)
    return claim_bucket_totals(t.reserve, t.reserve_type, t.claimant, t.claim)


def office_bucket_totals(
    reserve: DataFrame,
    reserve_type: DataFrame,
    claimant: DataFrame,
    claim: DataFrame,
    staff: DataFrame,
    office: DataFrame,
) -> DataFrame:
    """Reserve balance per examiner office in five buckets.

    A change reaches an office through claimant, claim, examiner and the
    examiner's office; changes failing a link are left out.
    """
    sums = claimant_bucket_totals(reserve, reserve_type)
    return (
        sums.join(claimant.select("claimant_id", "claim_id"), "claimant_id", "inner")
        .join(examiner_offices(claim, staff, office), "claim_id", "inner")
        .groupBy("office_id", "office_desc")
        .agg(*[F.sum(c).alias(c) for c in BUCKET_COLS])
    )


def office_bucket_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Reserve balance per examiner office in five buckets. Reads the tables below ``base``."""
    t = TableSet(spark, base)
    return office_bucket_totals(t.reserve, t.reserve_type, t.claimant, t.claim, t.staff, t.office)


def reserve_amount_quantiles(
    reserve: DataFrame, reserve_type: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Exact change count and approximate median and 90th percentile of amounts per bucket.

    ``percentile_approx`` merges fixed-size sketches, so a bucket holding most
    of the rows still aggregates in parallel; rank error is about
    ``1 / accuracy``.
    """
    changes = bucketed_changes(reserve, reserve_type, "reserve_amount").filter(
        F.col("reserve_amount").isNotNull()
    )
    q = F.percentile_approx("reserve_amount", [0.5, 0.9], accuracy)
    return (
        changes.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("change_count"), q.alias("_q"))
        .select(
            F.col("bucket").cast("int").alias("bucket"),
            "change_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
        )
    )


def reserve_amount_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact change count and approximate median and 90th percentile of amounts per bucket. Reads the tables
    below ``base``.
    """
    t = TableSet(spark, base)
    return reserve_amount_quantiles(t.reserve, t.reserve_type)


def distinct_patients_per_office(
    claimant: DataFrame, claim: DataFrame, staff: DataFrame, office: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct non-NULL patients per examiner office (HyperLogLog++, ``rsd``
    relative standard deviation)."""
    return (
        claimant.select("claim_id", "patient_id")
        .join(examiner_offices(claim, staff, office), "claim_id", "inner")
        .groupBy("office_id", "office_desc")
        .agg(F.approx_count_distinct("patient_id", rsd).alias("distinct_patients"))
    )


def distinct_patients_per_office_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct non-NULL patients per examiner office (HyperLogLog++, ``rsd`` relative standard
    deviation). Reads the tables below ``base``.
    """
    t = TableSet(spark, base)
    return distinct_patients_per_office(t.claimant, t.claim, t.staff, t.office)


# ---------------------------------------------------------------------------
# Staff and offices
# ---------------------------------------------------------------------------


def users_per_office(office: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff count per office description, offices without staff as 0, largest first."""
    return (
        office.select("office_id", "office_desc")
        .join(staff.select("office_id", "user_name"), "office_id", "left")
        .groupBy(F.col("office_desc").alias("office"))
        .agg(F.count("user_name").alias("user_count"))
        .orderBy(F.col("user_count").desc(), F.col("office").asc_nulls_first())
    )


def users_per_office_job(spark: SparkSession, base: str) -> DataFrame:
    """Staff count per office description, offices without staff as 0, largest first. Reads the tables below
    ``base``.
    """
    t = TableSet(spark, base)
    return users_per_office(t.office, t.staff)


def staff_reporting_chain(staff: DataFrame) -> DataFrame:
    """Supervisor and manager of each user with a complete chain (stored user names)."""
    user = staff.select("user_name", name_key("supervisor").alias("_sup"))
    sup = staff.select(
        name_key("user_name").alias("_sup"),
        F.col("user_name").alias("supervisor_code"),
        name_key("supervisor").alias("_mgr"),
    )
    mgr = staff.select(name_key("user_name").alias("_mgr"), F.col("user_name").alias("manager_code"))
    return (
        user.join(sup, "_sup", "inner")
        .join(mgr, "_mgr", "inner")
        .select("user_name", "supervisor_code", "manager_code")
    )


def staff_reporting_chain_job(spark: SparkSession, base: str) -> DataFrame:
    """Supervisor and manager of each user with a complete chain (stored user names). Reads the tables below
    ``base``.
    """
    return staff_reporting_chain(TableSet(spark, base).staff)


def staff_hierarchy_closure(staff: DataFrame) -> DataFrame:
    """Every ancestor of every user up the supervisor chain, with the fewest steps."""
    return ancestor_closure(staff.select("user_name", "supervisor"), "user_name", "supervisor").select(
        "user_name", "ancestor", F.col("depth").cast("int").alias("depth")
    )


def staff_hierarchy_closure_job(spark: SparkSession, base: str) -> DataFrame:
    """Every ancestor of every user up the supervisor chain, with the fewest steps. Reads the tables below
    ``base``.
    """
    return staff_hierarchy_closure(TableSet(spark, base).staff)


def examiner_open_claims(staff: DataFrame, claim: DataFrame, claimant: DataFrame) -> DataFrame:
    """Per staff user: claims assigned, and claimants of them still open (1) or reopened (2)."""
    open_per_claim = claimant.groupBy("claim_id").agg(
        F.count(F.when(F.col("claim_status_id").isin(1, 2), F.lit(1))).alias("_open")
    )
    per_user = (
        claim.select("claim_id", name_key("examiner_code").alias("_user_key"))
        .filter(F.col("_user_key").isNotNull())
        .join(open_per_claim, "claim_id", "left")
        .groupBy("_user_key")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("_open").alias("open_claimants"))
    )
    return staff.select("user_name", name_key("user_name").alias("_user_key")).join(
        per_user, "_user_key", "left"
    ).select(
        "user_name",
        F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
        F.coalesce(F.col("open_claimants"), F.lit(0)).cast("long").alias("open_claimants"),
    )


def examiner_open_claims_job(spark: SparkSession, base: str) -> DataFrame:
    """Per staff user: claims assigned, and claimants of them still open (1) or reopened (2). Reads the tables
    below ``base``.
    """
    t = TableSet(spark, base)
    return examiner_open_claims(t.staff, t.claim, t.claimant)


# ---------------------------------------------------------------------------
# Reserve changes by user and office
# ---------------------------------------------------------------------------


def reserve_changes_by_user(reserve: DataFrame, staff: DataFrame, office_id: int = 1) -> DataFrame:
    """Distinct reserve changes entered by each staff user of one office."""
    users = staff_lookup(staff.filter(F.col("office_id") == office_id), "user_name")
    return (
        reserve.select("reserve_id", name_key("entered_by").alias("_user_key"))
        .join(users, "_user_key", "inner")
        .groupBy(F.col("user_name").alias("entered_by"))
        .agg(F.countDistinct("reserve_id").alias("reserve_changes"))
    )


def reserve_changes_by_user_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct reserve changes entered by each staff user of one office. Reads the tables below ``base``."""
    t = TableSet(spark, base)
    return reserve_changes_by_user(t.reserve, t.staff)


def reserve_changes_for_office(
    reserve: DataFrame, staff: DataFrame, office: DataFrame, office_name: str = "san francisco"
) -> DataFrame:
    """Every distinct change entered by a user of the named office, with the office's text."""
    offices = office.filter(name_key("office_desc") == office_name.lower().rstrip()).select(
        "office_id", "office_desc"
    )
    users = staff.join(offices, "office_id", "inner").select(
        name_key("user_name").alias("_user_key"), "office_desc"
    )
    rows = reserve.withColumn("_user_key", name_key("entered_by")).join(users, "_user_key", "inner")
    return distinct_by_key(rows, "reserve_id").select("office_desc", *reserve.columns)


def reserve_changes_for_office_job(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct change entered by a user of the named office, with the office's text. Reads the tables
    below ``base``.
    """
    t = TableSet(spark, base)
    return reserve_changes_for_office(t.reserve, t.staff, t.office)


# ---------------------------------------------------------------------------
# One claim's changes
# ---------------------------------------------------------------------------


def _claim_changes(reserve: DataFrame, claimant: DataFrame, claim: DataFrame, claim_number: str) -> DataFrame:
    """Distinct changes of the claimants of claims numbered ``claim_number``.

    Changes are the left side of the join, so adaptive execution can split
    a claimant that holds a large share of them.
    """
    claimants = (
        claim.filter(F.col("claim_number") == claim_number)
        .select("claim_id", "claim_number")
        .join(claimant.select("claimant_id", "claim_id"), "claim_id", "inner")
        .select("claimant_id", "claim_number")
    )
    rows = reserve.select("reserve_id", "claimant_id", "reserve_amount").join(
        claimants, "claimant_id", "inner"
    )
    return distinct_by_key(rows, "reserve_id")


def reserve_proportion(
    reserve: DataFrame, claimant: DataFrame, claim: DataFrame, claim_number: str = DEFAULT_CLAIM_NUMBER
) -> DataFrame:
    """Each change on one claim with its claimant's total and its share of that total."""
    changes = _claim_changes(reserve, claimant, claim, claim_number)
    totals = changes.groupBy("claimant_id").agg(F.sum("reserve_amount").alias("total_reserve_amount"))
    return changes.join(totals, "claimant_id", "inner").select(
        "reserve_id",
        "claim_number",
        "reserve_amount",
        "total_reserve_amount",
        safe_divide("reserve_amount", "total_reserve_amount").alias("reserve_proportion"),
    )


def reserve_proportion_job(spark: SparkSession, base: str) -> DataFrame:
    """Each change on one claim with its claimant's total and its share of that total. Reads the tables below
    ``base``.
    """
    t = TableSet(spark, base)
    return reserve_proportion(t.reserve, t.claimant, t.claim)


def reserve_with_total(
    reserve: DataFrame, claimant: DataFrame, claim: DataFrame, claim_number: str = DEFAULT_CLAIM_NUMBER
) -> DataFrame:
    """Each change on one claim with the claim's total as a single value.

    The total is one value only when at most one claimant has changes;
    otherwise the job fails, as a scalar subquery returning two rows would.
    """
    # The claim's changes are few; checkpointing them lets the ambiguity check and the
    # result share one scan of the reserve table.
    changes = _claim_changes(reserve, claimant, claim, claim_number).checkpoint()
    if changes.select("claimant_id").distinct().limit(2).count() > 1:
        raise ValueError(
            f"claim {claim_number}: more than one claimant has reserve changes; the total is ambiguous"
        )
    total = changes.agg(F.sum("reserve_amount")).scalar()
    return changes.select(
        "reserve_id", "claim_number", "reserve_amount", total.alias("total_reserve_amount")
    )


def reserve_with_total_job(spark: SparkSession, base: str) -> DataFrame:
    """Each change on one claim with the claim's total as a single value. Reads the tables below ``base``."""
    t = TableSet(spark, base)
    return reserve_with_total(t.reserve, t.claimant, t.claim)


# ---------------------------------------------------------------------------
# Claim log and worksheets
# ---------------------------------------------------------------------------


def current_examiner(claim_log: DataFrame) -> DataFrame:
    """Latest examiner entry per claim; entries tied at the latest time all appear."""
    # Copies of an entry collapse in the map-side partial aggregate of the deduplication, so
    # even a heavily repeated entry never reaches the window as one large tied group.
    entries = distinct_by_key(
        _examiner_entries(claim_log).select("claim_log_id", "pk", "new_value", "entry_date"), "claim_log_id"
    )
    latest = rows_at_extreme(entries, "pk", "entry_date", latest=True)
    return latest.select(
        F.col("pk").alias("claim_id"),
        F.col("new_value").alias("current_examiner"),
        F.col("entry_date").alias("assigned_date"),
    ).orderBy("claim_id", "current_examiner")


def current_examiner_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest examiner entry per claim; entries tied at the latest time all appear. Reads the tables below
    ``base``.
    """
    return current_examiner(TableSet(spark, base).claim_log)


def examiner_assignment_history(claim_log: DataFrame) -> DataFrame:
    """Every examiner assignment of every claim with its start and end.

    An assignment ends at the claim's next later examiner entry; entries at
    the same time share both dates, and current ones have no end.
    """
    entries = distinct_by_key(
        _examiner_entries(claim_log).select("claim_log_id", "pk", "new_value", "entry_date"), "claim_log_id"
    ).select(
        "claim_log_id", F.col("pk").alias("claim_id"), F.col("new_value").alias("examiner"),
        F.col("entry_date").alias("assigned_date"),
    )
    # Ends are found among distinct times, so entries at one time need not meet in one window.
    times = entries.select("claim_id", "assigned_date").distinct()
    following = Window.partitionBy("claim_id").orderBy("assigned_date")
    ends = times.withColumn("ended_date", F.lead("assigned_date").over(following))
    return entries.join(ends, ["claim_id", "assigned_date"], "inner").select(
        "claim_log_id", "claim_id", "examiner", "assigned_date", "ended_date"
    )


def examiner_assignment_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Every examiner assignment of every claim with its start and end. Reads the tables below ``base``."""
    return examiner_assignment_history(TableSet(spark, base).claim_log)


def examiner_caseload_by_month(claim_log: DataFrame) -> DataFrame:
    """Number of claims that each examiner held at the end of every month, from the claim log.

    An assignment counts in the months whose end it spans, up to the month of
    the last examiner entry. Examiners are compared and shown in upper case
    without trailing spaces.
    """
    history = examiner_assignment_history(claim_log)
    last = history.agg(F.max(F.trunc("assigned_date", "month"))).scalar()
    first_month = F.trunc("assigned_date", "month")
    # An assignment that ended in a month was no longer held at that month's end.
    last_month = F.coalesce(F.add_months(F.trunc("ended_date", "month"), -1), last)
    month = F.expr("interval 1 month")
    spans = history.filter(F.col("examiner").isNotNull() & (first_month <= last_month)).select(
        F.upper(F.rtrim("examiner")).alias("examiner"), "claim_id", first_month.alias("first"), last_month.alias("last")
    )
    # An examiner may get a claim back: of each span only the months beyond all earlier ones count.
    earlier = Window.partitionBy("examiner", "claim_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    first_new = F.greatest("first", F.add_months(F.max("last").over(earlier), 1))
    held = spans.select("examiner", first_new.alias("first"), "last").where("first <= last")
    # The number held changes only where a span begins or has ended.
    changes = held.select(
        "examiner",
        F.explode(F.array(
            F.struct(F.col("first").alias("month"), F.lit(1).alias("change")),
            F.struct(F.add_months("last", 1).alias("month"), F.lit(-1).alias("change")),
        )).alias("at"),
    ).groupBy("examiner", "at.month").agg(F.sum("at.change").alias("change"))
    in_order = Window.partitionBy("examiner").orderBy("month")
    steps = changes.select(
        "examiner", "month", F.sum("change").over(in_order).alias("claims"), F.lead("month").over(in_order).alias("until")
    )
    months = F.explode(F.sequence("month", F.add_months("until", -1), month))
    return steps.where("claims > 0").select("examiner", months.alias("month"), "claims")


def examiner_caseload_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Number of claims that each examiner held at the end of every month. Reads the tables below ``base``."""
    return examiner_caseload_by_month(TableSet(spark, base).claim_log)


def examiner_assigned_as_of(claim_log: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest examiner assignment time per claim, counting entries up to the end of ``as_of``."""
    cut = day_after(parse_month_first(as_of))
    return (
        _examiner_entries(claim_log)
        .filter(F.col("entry_date") < cut)
        .groupBy(F.col("pk").alias("claim_id"))
        .agg(F.max("entry_date").alias("examiner_assigned_date"))
    )


def examiner_assigned_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest examiner assignment time per claim, counting entries up to the end of ``as_of``. Reads the
    tables below ``base``.
    """
    return examiner_assigned_as_of(TableSet(spark, base).claim_log)


def last_publish_as_of(reserving_tool: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest published worksheet time per claim, counting worksheets up to the end of ``as_of``."""
    cut = day_after(parse_month_first(as_of))
    return (
        _published(reserving_tool)
        .filter(F.col("entered_on") < cut)
        .groupBy("claim_number")
        .agg(F.max("entered_on").alias("last_published_date"))
    )


def last_publish_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest published worksheet time per claim, counting worksheets up to the end of ``as_of``. Reads the
    tables below ``base``.
    """
    return last_publish_as_of(TableSet(spark, base).reserving_tool)


def reserve_balance_as_of(
    reserve: DataFrame, claimant: DataFrame, claim: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Balance per claimant from the distinct changes entered up to the end of ``as_of``."""
    cut = day_after(parse_month_first(as_of))
    totals = claimant_totals(reserve.filter(F.col("entered_date") < cut), "balance")
    return (
        totals.join(claimant.select("claimant_id", "claim_id"), "claimant_id", "inner")
        .join(claim.select("claim_id", "claim_number"), "claim_id", "inner")
        .select("claimant_id", "claim_number", "balance")
    )


def reserve_balance_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    """Balance per claimant from the distinct changes entered up to the end of ``as_of``. Reads the tables
    below ``base``.
    """
    t = TableSet(spark, base)
    return reserve_balance_as_of(t.reserve, t.claimant, t.claim)


PUBLISH_NAMES = {
    "first_time": "first_publish_date",
    "last_time": "last_publish_date",
    "first_value": "first_medical_amount",
    "last_value": "last_medical_amount",
}


def first_last_publish(reserving_tool: DataFrame) -> DataFrame:
    """Medical amount at each claim's first and last publish; ties multiply."""
    return first_last_pairs(
        _published(reserving_tool), "claim_number", "entered_on", "medical_amount", PUBLISH_NAMES
    )


def first_last_publish_job(spark: SparkSession, base: str) -> DataFrame:
    """Medical amount at each claim's first and last publish; ties multiply. Reads the tables below ``base``."""
    return first_last_publish(TableSet(spark, base).reserving_tool)


def first_last_publish_window(reserving_tool: DataFrame) -> DataFrame:
    """Medical amount at each claim's first and last publish, ordered by claim number.

    Every worksheet gets its claim's first and last publish time; those at
    one of these times are then paired, so ties multiply.
    """
    bounded = with_group_bounds(
        _published(reserving_tool).select("claim_number", "entered_on", "medical_amount"),
        "claim_number", "entered_on", ("first_publish_date", "last_publish_date"),
    )
    key = ["claim_number", "first_publish_date", "last_publish_date"]
    firsts = bounded.filter(F.col("entered_on") == F.col("first_publish_date"))
    lasts = bounded.filter(F.col("entered_on") == F.col("last_publish_date"))
    return (
        firsts.select(*key, F.col("medical_amount").alias("first_medical_amount"))
        .join(lasts.select(*key, F.col("medical_amount").alias("last_medical_amount")), key, "inner")
        .orderBy("claim_number", "first_medical_amount", "last_medical_amount")
    )


def first_last_publish_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Medical amount at each claim's first and last publish, ordered by claim number. Reads the tables below
    ``base``.
    """
    return first_last_publish_window(TableSet(spark, base).reserving_tool)


def publish_span_days(reserving_tool: DataFrame) -> DataFrame:
    """Calendar days between each claim's first and last publish, longest first."""
    return (
        _published(reserving_tool)
        .groupBy("claim_number")
        .agg(
            F.min("entered_on").alias("first_publish_date"),
            F.max("entered_on").alias("last_publish_date"),
        )
        .withColumn("difference", calendar_days("first_publish_date", "last_publish_date"))
        # The claim number breaks ties, so many claims with the same span still sort in parallel.
        .orderBy(F.col("difference").desc(), "claim_number")
    )


def publish_span_days_job(spark: SparkSession, base: str) -> DataFrame:
    """Calendar days between each claim's first and last publish, longest first. Reads the tables below
    ``base``.
    """
    return publish_span_days(TableSet(spark, base).reserving_tool)


def largest_publishes(reserving_tool: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` published worksheets with the largest total, typed as the staging table.

    The total is NULL when any part is NULL; NULL totals rank last and ties
    go to the lower worksheet id.
    """
    total = (
        F.col("medical_amount") + F.col("td_amount") + F.col("pd_amount") + F.col("expense_amount")
    )
    rows = _published(reserving_tool).select(
        "reserving_tool_id",
        "claim_number",
        F.col("entered_on").alias("published_date"),
        total.alias("total_reserving_amount"),
    )
    top = top_k(
        rows, k, [F.col("total_reserving_amount").desc_nulls_last(), F.col("reserving_tool_id").asc()]
    )
    return insert_select(OUTPUT_SCHEMAS["largest_publishes"], top)


def largest_publishes_job(spark: SparkSession, base: str) -> DataFrame:
    """The five published worksheets with the largest total, typed as the staging table. Reads the tables
    below ``base`` and writes the result as a new version below ``spark.checkpoint.dir``.
    """
    table = VersionedTable(spark, run_folder(spark, "largest_publishes"))
    return table.commit(largest_publishes(TableSet(spark, base).reserving_tool), 1).orderBy(
        F.col("total_reserving_amount").desc_nulls_last(), "reserving_tool_id"
    )


# ---------------------------------------------------------------------------
# Staged totals
# ---------------------------------------------------------------------------


def patient_reserve_totals(
    claim: DataFrame, claimant: DataFrame, reserve: DataFrame, patient: DataFrame
) -> DataFrame:
    """Reserve total per (claim number, patient name), with ``fits``: whether a row keeps to the
    text lengths that the staging table declares."""
    totals = claimant_totals(reserve, "_total")
    name = F.trim(join_strict("last_name", "first_name", "middle_name", sep=" "))
    rows = (
        totals.join(claimant.select("claimant_id", "claim_id", "patient_id"), "claimant_id", "inner")
        .join(claim.select("claim_id", "claim_number"), "claim_id", "inner")
        .join(patient.select("patient_id", name.alias("patient_name")), "patient_id", "inner")
        .groupBy("claim_number", "patient_name")
        .agg(F.sum("_total").alias("total_reserve_amount"))
    )
    staged = insert_select(
        OUTPUT_SCHEMAS["patient_totals"], rows.select("claim_number", "total_reserve_amount", "patient_name")
    )
    return staged.withColumn("fits", ~length_violation(TEXT_LENGTHS["patient_totals"]))


def _write_split(rows: DataFrame, flag: str, folder: str) -> DataFrame:
    """Write rows once, in one folder per value of ``flag``, and return those where it is TRUE."""
    rows.write.partitionBy(flag).parquet(folder)
    schema = rows.drop(flag).schema
    return rows.sparkSession.read.schema(schema.add(flag, "boolean")).parquet(folder).filter(flag).drop(flag)


def patient_reserve_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Reserve total per (claim number, patient name), for the rows that fit the staging table. Reads the
    tables below ``base``. All rows are written once below ``spark.checkpoint.dir``, in a folder for those
    that fit and one for those set aside.
    """
    t = TableSet(spark, base)
    return _write_split(
        patient_reserve_totals(t.claim, t.claimant, t.reserve, t.patient), "fits", run_folder(spark, "patient_totals")
    )


def total_incurred(reserve: DataFrame, claimant: DataFrame, claim: DataFrame) -> DataFrame:
    """Total incurred per claimant with its claim number, ordered by claimant."""
    rows = (
        claimant_totals(reserve, "total_incurred_amount")
        .join(claimant.select("claimant_id", "claim_id"), "claimant_id", "inner")
        .join(claim.select("claim_id", "claim_number"), "claim_id", "inner")
        .select("claimant_id", "claim_number", "total_incurred_amount")
    )
    return insert_select(OUTPUT_SCHEMAS["total_incurred"], rows)


def total_incurred_job(spark: SparkSession, base: str, view: str = "total_incurred") -> DataFrame:
    """Fill the keyed scratch table and expose it to the session as a temp view.

    The primary key is checked on the computed rows before they are written.
    """
    t = TableSet(spark, base)
    rows = total_incurred(t.reserve, t.claimant, t.claim).checkpoint()
    ensure_none(primary_key_violations(rows, ["claimant_id"]), "total_incurred primary key claimant_id")
    staged = VersionedTable(spark, run_folder(spark, "total_incurred")).commit(rows, 1)
    staged.createOrReplaceTempView(view)
    return staged.orderBy("claimant_id")


# ---------------------------------------------------------------------------
# Medical reserve cases
# ---------------------------------------------------------------------------


def medical_case_rows(reserving_tool: DataFrame) -> DataFrame:
    """``worst_case_medical_reserve = medical_amount * 2`` for every worksheet, typed as the
    medical cases table (NULL stays NULL)."""
    return insert_select(
        OUTPUT_SCHEMAS["medical_cases"],
        reserving_tool.select(
            "reserving_tool_id", "claim_number", (F.col("medical_amount") * 2).alias("worst")
        ),
    )


def worst_case_reserve(cases: DataFrame, reserving_tool: DataFrame) -> DataFrame:
    """Rows for the medical cases table, with ``accepted``.

    A row is rejected if its id is NULL or no worksheet of ``reserving_tool``
    has it, or if its claim number is longer than 30 characters.
    """
    checked = failing_references(cases, {"reserving_tool_id": reserving_tool.select("reserving_tool_id")})
    refers = F.col("reserving_tool_id").isNotNull() & (F.size("failing") == 0)
    return checked.withColumn("accepted", refers & ~length_violation(TEXT_LENGTHS["medical_cases"])).drop("failing")


def load_medical_cases(cases: DataFrame, reserving_tool: DataFrame, folder: str) -> DataFrame:
    """Create the empty typed table (version 0) and append the accepted rows (version 1).

    Rejected rows are written to ``rejected`` beside the table's versions.
    """
    spark = cases.sparkSession
    table = VersionedTable(spark, folder)
    created = table.commit(spark.createDataFrame([], OUTPUT_SCHEMAS["medical_cases"]), 0)
    checked = worst_case_reserve(cases, reserving_tool)
    checked.where("NOT accepted").drop("accepted").write.parquet(f"{folder}/rejected")
    return table.commit(created.unionByName(checked.where("accepted").drop("accepted")), 1)


def worst_case_reserve_job(spark: SparkSession, base: str) -> DataFrame:
    """Accepted rows of the medical cases table. Reads the tables below ``base`` and writes the result as a
    new version below ``spark.checkpoint.dir``.
    """
    t = TableSet(spark, base)
    return load_medical_cases(medical_case_rows(t.reserving_tool), t.reserving_tool, run_folder(spark, "medical_cases"))


def best_case_projected(medical_cases: DataFrame) -> DataFrame:
    """The cases with ``best_case_medical_reserve``: half the worst case, 0 kept as 0."""
    w = F.col("worst_case_medical_reserve")
    return medical_cases.withColumn(
        "best_case_medical_reserve", F.when(w == 0, F.lit(0.0)).otherwise(w / 2)
    )


def best_case_projected_job(spark: SparkSession, base: str) -> DataFrame:
    """Projection only: every worksheet with both cases, nothing written."""
    return best_case_projected(medical_case_rows(TableSet(spark, base).reserving_tool))


def best_case_backfill(medical_cases: DataFrame, reserving_tool: DataFrame) -> DataFrame:
    """Add ``best_case_medical_reserve`` and fill it with ``medical_amount * 0.5`` of the
    matching worksheet; fails when a worksheet id repeats."""
    widened = add_column(medical_cases, "best_case_medical_reserve", "double")
    return update_from_join(
        widened,
        reserving_tool,
        ["reserving_tool_id"],
        {"best_case_medical_reserve": F.col("medical_amount") * 0.5},
    )


def best_case_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """Add ``best_case_medical_reserve`` and fill it with ``medical_amount * 0.5`` of the matching worksheet;
    fails when a worksheet id repeats. Reads the tables below ``base`` and writes the result as a new
    version below ``spark.checkpoint.dir``.
    """
    t = TableSet(spark, base)
    folder = run_folder(spark, "medical_cases")
    cases = load_medical_cases(medical_case_rows(t.reserving_tool), t.reserving_tool, folder)
    return VersionedTable(spark, folder).commit(best_case_backfill(cases, t.reserving_tool), 2)


# ---------------------------------------------------------------------------
# Reserve types and deduplication
# ---------------------------------------------------------------------------


def add_reserve_type(
    reserve_type: DataFrame, description: str = "fatality misc", parent_id: int = 10, code: str = ""
) -> DataFrame:
    """Append one active type numbered after the largest id, under ``parent_id``.

    The new id comes from a global aggregate inside the plan, not from the
    driver.
    """
    new = reserve_type.agg(
        (F.max("reserve_type_id") + 1).cast("int").alias("reserve_type_id"),
    ).select(
        "reserve_type_id",
        F.lit(1).cast("int").alias("is_active"),
        F.lit(code).alias("code"),
        F.lit(description).alias("description"),
        F.lit(parent_id).cast("int").alias("parent_id"),
    )
    return reserve_type.unionByName(new)


def add_reserve_type_job(spark: SparkSession, base: str) -> DataFrame:
    """Append one active type numbered after the largest id, under ``parent_id``. Reads the tables below
    ``base`` and writes the result as a new version below ``spark.checkpoint.dir``.
    """
    t = TableSet(spark, base)
    return VersionedTable(spark, run_folder(spark, "reserve_type")).commit(add_reserve_type(t.reserve_type), 1)


def dedupe_reserve_changes(reserve: DataFrame) -> DataFrame:
    """One row per ``reserve_id``; distinct changes with equal values all stay."""
    return distinct_by_key(reserve, "reserve_id")


def dedupe_reserve_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per ``reserve_id``; distinct changes with equal values all stay. Reads the tables below
    ``base`` and writes the result as a new version below ``spark.checkpoint.dir``.
    """
    t = TableSet(spark, base)
    return VersionedTable(spark, run_folder(spark, "reserve")).commit(dedupe_reserve_changes(t.reserve), 1)


# ---------------------------------------------------------------------------
# Limits and integrity
# ---------------------------------------------------------------------------


def reserve_limit_breaches(
    reserve: DataFrame, claimant: DataFrame, claim: DataFrame, staff: DataFrame
) -> DataFrame:
    """Claims whose total reserve reaches their examiner's reserve limit."""
    per_claim = (
        claimant_totals(reserve, "_total")
        .join(claimant.select("claimant_id", "claim_id"), "claimant_id", "inner")
        .groupBy("claim_id")
        .agg(F.sum("_total").alias("total_reserve_amount"))
    )
    examiners = staff_lookup(
        staff.filter(F.col("reserve_limit").isNotNull()),
        F.col("user_name").alias("examiner_code"),
        "reserve_limit",
    )
    return (
        claim.select("claim_id", "claim_number", name_key("examiner_code").alias("_user_key"))
        .join(examiners, "_user_key", "inner")
        .join(per_claim, "claim_id", "inner")
        .filter(F.col("total_reserve_amount") >= F.col("reserve_limit"))
        .select("claim_number", "examiner_code", "reserve_limit", "total_reserve_amount")
    )


def reserve_limit_breaches_job(spark: SparkSession, base: str) -> DataFrame:
    """Claims whose total reserve reaches their examiner's reserve limit. Reads the tables below ``base``."""
    t = TableSet(spark, base)
    return reserve_limit_breaches(t.reserve, t.claimant, t.claim, t.staff)


def _violations(df: DataFrame, check: str, value) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(v.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(check).alias("check"), "value", "rows"
    )


def claim_integrity_report(
    claim: DataFrame,
    claimant: DataFrame,
    patient: DataFrame,
    reserve: DataFrame,
    reserve_type: DataFrame,
    staff: DataFrame,
    claim_log: DataFrame,
    reserving_tool: DataFrame,
    max_text: int = 30,
) -> DataFrame:
    """(check, value, rows) for every failing key, reference and length check.

    Reserve changes are deduplicated once and pre-aggregated per
    (claimant, type, user) before the reference checks, so the three reserve
    checks share one pass over the largest table.
    """
    users = staff.select(name_key("user_name").alias("_user_key"), F.lit(True).alias("_known_user"))
    types = reserve_type.select("reserve_type_id", F.lit(True).alias("_known_type"))
    users, types = users.distinct(), types.distinct()
    changes = (
        distinct_changes(reserve, "claimant_id", "reserve_type_id", "entered_by")
        .groupBy("claimant_id", "reserve_type_id", "entered_by")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    claimant_ids = claimant.select("claimant_id", F.lit(True).alias("_known_claimant")).distinct()
    flagged = (
        changes.join(claimant_ids, "claimant_id", "left")
        .join(types, "reserve_type_id", "left")
        .withColumn("_user_key", name_key("entered_by"))
        .join(users, "_user_key", "left")
    )

    def failing(check: str, col: str, bad):
        return F.when(
            bad, F.struct(F.lit(check).alias("check"), F.col(col).cast("string").alias("value"))
        )

    reserve_checks = (
        flagged.select(
            F.explode(
                F.filter(
                    F.array(
                        failing("reserve_claimant", "claimant_id", F.col("_known_claimant").isNull()),
                        failing(
                            "reserve_type", "reserve_type_id",
                            F.col("reserve_type_id").isNotNull() & F.col("_known_type").isNull(),
                        ),
                        failing(
                            "reserve_user", "entered_by",
                            F.col("entered_by").isNotNull() & F.col("_known_user").isNull(),
                        ),
                    ),
                    lambda x: x.isNotNull(),
                )
            ).alias("_c"),
            "_n",
        )
        .groupBy(F.col("_c.check").alias("check"), F.col("_c.value").alias("value"))
        .agg(F.sum("_n").alias("rows"))
    )

    def dangling(child: DataFrame, key: str, parent: DataFrame, parent_key: str, check: str) -> DataFrame:
        """Rows per non-NULL ``key`` value of ``child`` with no parent: counted per value first,
        so a heavily repeated dangling value is summed map-side before the anti join."""
        counted = (
            child.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("_k"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        return counted.join(parent.select(F.col(parent_key).alias("_k")), "_k", "left_anti").select(
            F.lit(check).alias("check"), F.col("_k").cast("string").alias("value"), "rows"
        )

    # One pass over claimant flags its three checks; a claimant id is counted by an aggregate.
    per_claimant = (
        claimant.groupBy("claimant_id", "claim_id", "patient_id").agg(F.count(F.lit(1)).alias("_n"))
        .join(claim.select("claim_id", F.lit(True).alias("_known_claim")).distinct(), "claim_id", "left")
        .join(patient.select("patient_id", F.lit(True).alias("_known_patient")).distinct(), "patient_id", "left")
    )

    def checked(check: str, col: str, bad):
        return F.struct(F.lit(check).alias("check"), F.col(col).cast("string").alias("value"), bad.alias("bad"))

    claimant_checks = (
        per_claimant.select(
            F.explode(
                F.array(
                    checked("claimant_pk", "claimant_id", F.lit(True)),
                    checked("claimant_claim", "claim_id", F.col("_known_claim").isNull() & F.col("claim_id").isNotNull()),
                    checked(
                        "claimant_patient", "patient_id",
                        F.col("_known_patient").isNull() & F.col("patient_id").isNotNull(),
                    ),
                )
            ).alias("_c"),
            "_n",
        )
        .filter("_c.bad")
        .groupBy(F.col("_c.check").alias("check"), F.col("_c.value").alias("value"))
        .agg(F.sum("_n").alias("rows"))
        .filter((F.col("check") != "claimant_pk") | (F.col("rows") > 1) | F.col("value").isNull())
    )

    checks = [
        claimant_checks,
        reserve_checks,
        _violations(
            claim.filter(F.col("examiner_code").isNotNull())
            .withColumn("_user_key", name_key("examiner_code"))
            .join(users, "_user_key", "left_anti"),
            "claim_examiner",
            "examiner_code",
        ),
        dangling(
            distinct_by_key(claim_log.select("claim_log_id", "pk"), "claim_log_id"), "pk", claim, "claim_id",
            "log_claim",
        ),
        dangling(reserving_tool, "claim_number", claim, "claim_number", "tool_claim"),
        _violations(
            claim.select("claim_number")
            .unionAll(reserving_tool.select("claim_number"))
            .filter(F.length("claim_number") > max_text),
            "claim_number_length",
            "claim_number",
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", "value", F.col("rows").cast("long").alias("rows"))


def claim_integrity_report_job(spark: SparkSession, base: str) -> DataFrame:
    """(check, value, rows) for every failing key, reference and length check. Reads the tables below ``base``
    and writes the result as a new version below ``spark.checkpoint.dir``.
    """
    t = TableSet(spark, base)
    report = claim_integrity_report(
        t.claim, t.claimant, t.patient, t.reserve, t.reserve_type, t.staff, t.claim_log, t.reserving_tool
    )
    return VersionedTable(spark, run_folder(spark, "claim_integrity")).commit(report, 1)
