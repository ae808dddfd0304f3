"""How reserves developed: claim timelines, reconciliation, projection and monthly movement.

All sums are formed in whole cents. Repeated deliveries of a reserve change or
log entry (same id) count once. A claimant or claim may hold a large share of
all changes: joins on them are left to adaptive execution to split, and running
balances are built from sums per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.numbers import from_cents, in_cents, safe_divide
from ledgerframe.functions.text import name_key
from ledgerframe.operators.dedupe import distinct_by_key
from ledgerframe.operators.running import running_total
from ledgerframe.plans.claims import bucket_lookup, bucketed_changes, distinct_changes
from ledgerframe.session import run_folder
from ledgerframe.sources.tables import TableSet
from ledgerframe.sources.versioned import VersionedTable

WORKSHEET_AMOUNTS = {1: "medical_amount", 2: "td_amount", 3: "pd_amount", 5: "expense_amount"}


def published(reserving_tool: DataFrame) -> DataFrame:
    """Worksheets that were published."""
    return reserving_tool.where(F.col("is_published") == 1)


# ---------------------------------------------------------------------------
# Timeline
# ---------------------------------------------------------------------------


def claim_events(
    claim: DataFrame, claimant: DataFrame, reserve: DataFrame, claim_log: DataFrame, reserving_tool: DataFrame
) -> DataFrame:
    """Reserve changes, log entries and published worksheets of known claims, in one table.

    ``cents`` holds the amounts that count towards the balance: those of reserve changes.
    """

    def event(kind: str, key: str, time: str, amount: Column, field: Column, value: Column, cents: Column) -> list[Column]:
        return [
            F.col("claim_id"), F.lit(kind).alias("event_type"), F.col(key).alias("event_id"), F.col(time).alias("event_time"),
            amount.cast("double").alias("amount"), field.alias("field_name"), value.alias("new_value"), cents.alias("cents"),
        ]

    none, no_text, no_cents = F.lit(None), F.lit(None).cast("string"), F.lit(None).cast("long")
    claimants = claimant.select("claimant_id", "claim_id").join(claim.select("claim_id"), "claim_id", "left_semi")
    changes = distinct_changes(
        reserve.where("entered_date IS NOT NULL"), "claimant_id", "reserve_amount", "entered_date"
    ).join(claimants, "claimant_id")
    entries = distinct_by_key(
        claim_log.where("entry_date IS NOT NULL").select(
            "claim_log_id", F.col("pk").alias("claim_id"), "entry_date", "field_name", "new_value"
        ),
        "claim_log_id",
    ).join(claim.select("claim_id"), "claim_id", "left_semi")
    worksheets = published(reserving_tool).where("entered_on IS NOT NULL").join(
        claim.select("claim_id", "claim_number"), "claim_number"
    )
    total = sum((F.col(c) for c in list(WORKSHEET_AMOUNTS.values())[1:]), F.col(WORKSHEET_AMOUNTS[1]))
    amount = F.col("reserve_amount")
    return (
        changes.select(*event("reserve", "reserve_id", "entered_date", amount, no_text, no_text, in_cents(amount)))
        .unionByName(entries.select(
            *event("log", "claim_log_id", "entry_date", none, F.col("field_name"), F.col("new_value"), no_cents)
        ))
        .unionByName(worksheets.select(
            *event("worksheet", "reserving_tool_id", "entered_on", total, no_text, no_text, no_cents)
        ))
    )


def claim_timeline(
    claim: DataFrame, claimant: DataFrame, reserve: DataFrame, claim_log: DataFrame, reserving_tool: DataFrame
) -> DataFrame:
    """Every event of every claim with the claim's reserve balance at that moment.

    The balance adds up all changes of the claim's claimants entered until then,
    so events at the same time share one balance.
    """
    events = claim_events(claim, claimant, reserve, claim_log, reserving_tool)
    balances = running_total(events, ["claim_id"], "event_time", F.col("cents"), F.to_date("event_time"), "balance")
    return events.join(balances, ["claim_id", "event_time"]).select(
        "claim_id", "event_type", "event_id", "event_time", "amount", "field_name", "new_value",
        from_cents("balance").alias("reserve_balance"),
    )


def claim_timeline_job(spark: SparkSession, base: str) -> DataFrame:
    """Every event of every claim with the claim's reserve balance at that moment. Reads the tables below ``base``."""
    t = TableSet(spark, base)
    return claim_timeline(t.claim, t.claimant, t.reserve, t.claim_log, t.reserving_tool)


# ---------------------------------------------------------------------------
# Worksheets against booked reserves
# ---------------------------------------------------------------------------


def worksheet_reconciliation(
    reserving_tool: DataFrame, claim: DataFrame, claimant: DataFrame, reserve: DataFrame, reserve_type: DataFrame
) -> DataFrame:
    """Each claim's latest published worksheet against the reserves booked at that moment, per bucket.

    Every claim number has its own cut-off: the time of its latest published
    worksheet (of several, the one with the highest id). Changes are matched with
    that time and summed only up to it.
    """
    latest = (
        published(reserving_tool)
        .groupBy("claim_number")
        .agg(F.max(F.struct("entered_on", "reserving_tool_id", *WORKSHEET_AMOUNTS.values())).alias("sheet"))
        .join(claim.select("claim_number"), "claim_number", "left_semi")
    )
    cut_offs = (
        claimant.select("claimant_id", "claim_id")
        .join(claim.select("claim_id", "claim_number"), "claim_id")
        .join(latest.select("claim_number", F.col("sheet.entered_on").alias("published_on")), "claim_number")
        .select("claimant_id", "claim_number", "published_on")
    )
    booked = (
        bucketed_changes(reserve, reserve_type, "claimant_id", "reserve_amount", "entered_date")
        .join(cut_offs, "claimant_id")
        .where(F.col("entered_date") <= F.col("published_on"))
        .groupBy("claim_number", F.col("bucket").cast("int").alias("bucket"))
        .agg(F.sum(in_cents("reserve_amount")).alias("cents"))
    )
    amounts = F.explode(F.array(*[
        F.struct(F.lit(bucket).alias("bucket"), F.col("sheet")[column].alias("worksheet_amount"))
        for bucket, column in WORKSHEET_AMOUNTS.items()
    ]))
    sheets = latest.select("claim_number", F.col("sheet.entered_on").alias("published_on"), amounts.alias("part"))
    cents = F.coalesce("cents", F.lit(0))
    return (
        sheets.select("claim_number", "published_on", "part.*")
        .join(booked, ["claim_number", "bucket"], "left")
        .select(
            "claim_number", "bucket", "published_on", "worksheet_amount", from_cents(cents).alias("booked_amount"),
            from_cents(in_cents("worksheet_amount") - cents).alias("difference"),
        )
    )


def worksheet_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    """Each claim's latest published worksheet against the reserves booked at that moment. Reads the tables
    below ``base``.
    """
    t = TableSet(spark, base)
    return worksheet_reconciliation(t.reserving_tool, t.claim, t.claimant, t.reserve, t.reserve_type)


# ---------------------------------------------------------------------------
# Development per report year
# ---------------------------------------------------------------------------


def development_cells(reserve: DataFrame, claimant: DataFrame, claim: DataFrame) -> DataFrame:
    """Cents booked per report year and year after it, from changes with a claim, report date and amount.

    Changes entered before the claim's report year belong to its first year.
    """
    claimants = (
        claimant.select("claimant_id", "claim_id")
        .join(claim.select("claim_id", F.year("reported_date").alias("report_year")), "claim_id")
        .where("report_year IS NOT NULL")
        .select("claimant_id", "report_year")
    )
    later = F.greatest(F.year("entered_date") - F.col("report_year"), F.lit(0))
    return (
        distinct_changes(reserve.where("reserve_amount IS NOT NULL"), "claimant_id", "reserve_amount", "entered_date")
        .join(claimants, "claimant_id")
        .groupBy("report_year", later.alias("development_year"))
        .agg(F.sum(in_cents("reserve_amount")).alias("cents"))
    )


def projected_development(cells: DataFrame) -> DataFrame:
    """Complete the triangle of report and development years by the chain-ladder method.

    ``cells`` has report_year, development_year and cents, a row per pair of
    years at most. Years that have passed show the sum booked by then. Each later
    one is the year before times a factor: the growth from that development year
    to the next, over all report years that have seen both. Without anything to
    grow from, the factor is NULL, and so is all that rests on it.
    """
    ends = cells.agg(
        F.min("report_year").alias("first"), F.max(F.col("report_year") + F.col("development_year")).alias("last")
    )
    # The triangle has one row per report year; its grid of years is made from the first and the last one.
    first, last = ends.select("first").scalar(), ends.select("last").scalar()
    booked = (
        cells.groupBy("report_year")
        .agg(F.collect_list(F.struct("development_year", "cents")).alias("cells"))
        .withColumn("known", last - F.col("report_year"))
        .withColumn("year", F.explode(F.sequence(F.lit(0), last - first)))
        .withColumn("cents", F.when(F.col("year") <= F.col("known"), F.aggregate(
            F.filter("cells", lambda c: c["development_year"] <= F.col("year")), F.lit(0).cast("long"), lambda s, c: s + c["cents"]
        )))
        .drop("cells")
        .checkpoint()
    )
    growth = booked.select(
        "year", "cents", F.lead("cents").over(Window.partitionBy("report_year").orderBy("year")).alias("next")
    ).where("next IS NOT NULL")
    factors = growth.groupBy("year").agg(safe_divide(F.sum("next"), F.sum("cents")).alias("factor"))
    factors = factors.agg(F.sort_array(F.collect_list(F.struct("year", "factor")))["factor"]).scalar()
    latest = F.max(F.when(F.col("year") == F.col("known"), from_cents("cents"))).over(Window.partitionBy("report_year"))
    triangle = booked.withColumn("factors", factors).withColumn("present", latest).checkpoint()
    ahead = F.slice("factors", F.col("known") + 1, F.greatest(F.col("year") - F.col("known"), F.lit(0)))
    amount = F.when(F.col("year") <= F.col("known"), from_cents("cents")).otherwise(
        F.aggregate(ahead, F.col("present"), lambda amount, factor: amount * factor)
    )
    return triangle.select(
        "report_year", F.col("year").cast("int").alias("development_year"), amount.alias("amount"),
        (F.col("year") > F.col("known")).alias("projected"),
    )


def reserve_projection(reserve: DataFrame, claimant: DataFrame, claim: DataFrame) -> DataFrame:
    """Reserves per claim report year and year of development, with the years to come projected."""
    return projected_development(development_cells(reserve, claimant, claim).checkpoint())


def reserve_projection_job(spark: SparkSession, base: str) -> DataFrame:
    """Reserves per claim report year and year of development, with the years to come projected. Reads the
    tables below ``base``.
    """
    t = TableSet(spark, base)
    return reserve_projection(t.reserve, t.claimant, t.claim)


# ---------------------------------------------------------------------------
# Monthly movement
# ---------------------------------------------------------------------------


def claimant_offices(claimant: DataFrame, claim: DataFrame, staff: DataFrame, office: DataFrame) -> DataFrame:
    """(claimant_id, office_id) through the claim's examiner; of users whose names match, the lowest counts."""
    users = (
        staff.groupBy(name_key("user_name").alias("_user_key"))
        .agg(F.min(F.struct("user_name", "office_id")).alias("user"))
        .select("_user_key", F.col("user.office_id").alias("office_id"))
        .join(office.select("office_id"), "office_id", "left_semi")
    )
    return (
        claimant.select("claimant_id", "claim_id")
        .join(claim.select("claim_id", name_key("examiner_code").alias("_user_key")), "claim_id")
        .join(users, "_user_key")
        .select("claimant_id", "office_id")
    )


def placed_changes(
    reserve: DataFrame, reserve_type: DataFrame, claimant: DataFrame, claim: DataFrame, staff: DataFrame, office: DataFrame
) -> DataFrame:
    """Reserve changes with their bucket and office, and ``reason`` if one of them or the amount is missing."""
    return (
        reserve.join(bucket_lookup(reserve_type), "reserve_type_id", "left")
        .join(claimant_offices(claimant, claim, staff, office), "claimant_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("reserve_amount").isNull(), "no amount")
            .when(F.col("bucket").isNull(), "no bucket")
            .when(F.col("office_id").isNull(), "no office"),
        )
    )


def reserve_rollforward(placed: DataFrame) -> DataFrame:
    """Opening balance, increases, decreases and closing balance per office, bucket and month.

    ``placed`` comes from ``placed_changes``; changes with a reason don't count.
    The months of an office and bucket run without a gap from their first change
    to the last month in which any office had one.
    """
    cents = in_cents("reserve_amount")
    counted = distinct_by_key(
        placed.where("reason IS NULL").select("reserve_id", "office_id", "bucket", "reserve_amount", "entered_date"), "reserve_id"
    )
    moved = (
        counted.groupBy("office_id", F.col("bucket").cast("int").alias("bucket"), F.trunc("entered_date", "month").alias("month"))
        .agg(F.sum(F.greatest(cents, F.lit(0))).alias("up"), F.sum(F.least(cents, F.lit(0))).alias("down"))
        .checkpoint()
    )
    last = moved.agg(F.max("month")).scalar()
    calendar = moved.groupBy("office_id", "bucket").agg(F.min("month").alias("first")).select(
        "office_id", "bucket", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month")
    )
    earlier = Window.partitionBy("office_id", "bucket").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    up, down = F.coalesce("up", F.lit(0)), F.coalesce("down", F.lit(0))
    return (
        calendar.join(moved, ["office_id", "bucket", "month"], "left")
        .select("office_id", "bucket", "month", up.alias("up"), down.alias("down"))
        .withColumn("opening", F.coalesce(F.sum(F.col("up") + F.col("down")).over(earlier), F.lit(0)))
        .select(
            "office_id", "bucket", "month", from_cents("opening").alias("opening"), from_cents("up").alias("increases"),
            from_cents("down").alias("decreases"), from_cents(F.col("opening") + F.col("up") + F.col("down")).alias("closing"),
        )
    )


def changes_set_aside(placed: DataFrame, columns: list[str]) -> DataFrame:
    """Changes that the movement leaves out, each once, with the reason."""
    return distinct_by_key(placed.where("reason IS NOT NULL").select(*columns, "reason"), "reserve_id")


def reserve_rollforward_job(spark: SparkSession, base: str) -> DataFrame:
    """Monthly reserve movement per office and bucket. Reads the tables below ``base``.

    Below ``spark.checkpoint.dir`` it writes the movement, and beside it, in
    ``set_aside``, the changes that have no amount, bucket or office.
    """
    t = TableSet(spark, base)
    placed = placed_changes(t.reserve, t.reserve_type, t.claimant, t.claim, t.staff, t.office)
    folder = run_folder(spark, "reserve_rollforward")
    changes_set_aside(placed, t.reserve.columns).write.parquet(f"{folder}/set_aside")
    return VersionedTable(spark, f"{folder}/movement").commit(reserve_rollforward(placed), 1)
