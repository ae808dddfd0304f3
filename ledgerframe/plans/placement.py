"""Placement of students into schools with limited seats, from the admissions export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.matching import place_by_priority
from ledgerframe.session import run_folder
from ledgerframe.sources.exports import combine_years, snake_case_columns, write_yearly_tables
from ledgerframe.sources.tables import TableSet

RESULTS_TABLE = "G&T Results"
# Headers of the yearly result tables, and the column each holds.
RESULT_HEADERS = {
    "Student ID": "student_id",
    "Overall Score": "overall_score",
    "School Assigned": "school",
    "Choice": "choice",
}


def applicants(results: DataFrame) -> DataFrame:
    """The latest application of every student without a school, per year, with its ``choices``.

    Rows without a student, time or score don't count. A student has a school
    once any row of the year names one. Of applications at the same time the one
    with the highest score counts, then the last preference text.
    """
    named = F.coalesce(F.trim("school_assigned"), F.lit(""))
    has_school = F.max((named != "") & (F.lower(named) != "none"))
    latest = F.max(F.struct("submitted_at", "overall_score", "school_preferences"))
    parts = F.transform(F.split("school_preferences", "[,/]"), lambda part: F.trim(part))
    return (
        results.where("student_id IS NOT NULL AND submitted_at IS NOT NULL AND overall_score IS NOT NULL")
        .groupBy("school_year", "student_id")
        .agg(has_school.alias("has_school"), latest.alias("latest"))
        .where("NOT has_school")
        .select("school_year", "student_id", "latest.*")
        .withColumn("choices", F.coalesce(F.filter(parts, lambda part: part != ""), F.array().cast("array<string>")))
    )


def school_placement(results: DataFrame) -> DataFrame:
    """A school for every applicant, by score, within equal seats per school.

    Students choose in the order of score (highest first), time of application
    and id; each gets the first of its choices that still has a seat. A year's
    schools share out half as many seats as there are applicants, rounded up per
    school. ``choice`` is the school's place among the student's choices; both
    are NULL for students who get none.
    """
    students = applicants(results).checkpoint()
    priority = F.struct((-F.col("overall_score")).alias("score"), "submitted_at", "student_id")
    choices = students.select(
        "school_year", "student_id", priority.alias("priority"), F.posexplode("choices").alias("choice", "school")
    ).withColumn("choice", F.col("choice") + 1)
    seats = (
        students.groupBy("school_year").agg(F.count(F.lit(1)).alias("students"))
        .join(choices.groupBy("school_year").agg(F.count_distinct("school").alias("schools")), "school_year")
        .select("school_year", F.ceil(F.col("students") / (2 * F.col("schools"))).alias("seats"))
        .checkpoint()
    )
    placed = place_by_priority(
        choices, seats, within=["school_year"], applicant="student_id", option="school", choice="choice",
        priority="priority", block=F.struct("priority.score", F.to_date("priority.submitted_at")),
    )
    return students.join(placed.drop("priority"), ["school_year", "student_id"], "left").select(
        "school_year", "student_id", "overall_score", "school", F.col("choice").cast("int").alias("choice")
    )


def school_placement_job(spark: SparkSession, base: str) -> DataFrame:
    """A school for every applicant, by score, within equal seats per school. Reads the tables below ``base``.

    Each year's placements are written below ``spark.checkpoint.dir`` as a table
    of its own, such as ``G&T Results 2017-18``, with the headers of the original
    export, and can be queried under that name. The result is read back from
    these tables.
    """
    placements = school_placement(TableSet(spark, base).gt_results).checkpoint()
    tables = write_yearly_tables(placements, run_folder(spark, "placement"), RESULTS_TABLE, RESULT_HEADERS)
    if not tables:
        return placements
    years = {year: snake_case_columns(table, RESULT_HEADERS) for year, table in tables.items()}
    return combine_years(years).select(placements.columns)
