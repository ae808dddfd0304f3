"""Clean-up of a yearly admissions export (``gt_results``).

Each step is a set-based ``UPDATE`` or ``DELETE`` limited to one school
year; it returns the table's next state, repeated rows kept. Every step is
row-local, so a whole script collapses into one projection and one filter
over a single scan, and is written once as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.text import first_token
from ledgerframe.operators.mutations import delete_where, update_where
from ledgerframe.session import run_folder
from ledgerframe.sources.tables import TableSet
from ledgerframe.sources.versioned import VersionedTable

UPDATE_YEAR = "2017-18"
DELETE_YEAR = "2018-19"


def _year(school_year: str) -> Column:
    return F.col("school_year") == school_year


def _unplaced() -> Column:
    """No school assigned yet: NULL, or text that trims to 'none' in any case."""
    return F.col("school_assigned").isNull() | (F.lower(F.trim(F.col("school_assigned"))) == "none")


def fill_missing_grade(results: DataFrame, school_year: str = UPDATE_YEAR) -> DataFrame:
    """A NULL entering grade becomes 1."""
    return update_where(
        results,
        {"entering_grade_level": F.lit(1)},
        _year(school_year) & F.col("entering_grade_level").isNull(),
    )


def assign_single_preference(results: DataFrame, school_year: str = UPDATE_YEAR) -> DataFrame:
    """Unassigned (NULL) students scoring at least 99 get their whole preference text."""
    return update_where(
        results,
        {"school_assigned": F.col("school_preferences")},
        _year(school_year) & F.col("school_assigned").isNull() & (F.col("overall_score") >= 99),
    )


def normalize_preferences(results: DataFrame, school_year: str = UPDATE_YEAR) -> DataFrame:
    """Every '/' in the preference list becomes ','; nothing else changes."""
    return update_where(
        results,
        {"school_preferences": F.replace(F.col("school_preferences"), F.lit("/"), F.lit(","))},
        _year(school_year),
    )


def _assign_first_choice_only(results: DataFrame, school_year: str) -> DataFrame:
    return update_where(
        results,
        {"school_assigned": first_token("school_preferences")},
        _year(school_year) & (F.col("overall_score") == 99) & _unplaced(),
    )


def assign_first_choice(results: DataFrame, school_year: str = UPDATE_YEAR) -> DataFrame:
    """After normalising separators, unplaced students scoring exactly 99 get the text before
    the first comma of their preferences (all of it when there is no comma), untrimmed."""
    return _assign_first_choice_only(normalize_preferences(results, school_year), school_year)


def preferred_school(results: DataFrame, school_year: str = UPDATE_YEAR) -> DataFrame:
    """Normalised preferences of one year with the first comma's position (0 if none) and the
    first-choice school."""
    prefs = F.replace(F.col("school_preferences"), F.lit("/"), F.lit(","))
    return (
        results.filter(_year(school_year))
        .select(prefs.alias("school_preferences"))
        .select(
            "school_preferences",
            F.locate(",", F.col("school_preferences")).cast("int").alias("comma_index"),
            first_token("school_preferences").alias("preferred_school"),
        )
        .withColumn(
            "comma_index", F.when(F.col("school_preferences").isNotNull(), F.col("comma_index"))
        )
    )


def delete_blank_results(results: DataFrame, school_year: str = DELETE_YEAR) -> DataFrame:
    """Rows of the year with no submission time are removed, whatever else they hold."""
    return delete_where(results, _year(school_year) & F.col("submitted_at").isNull())


def admissions_results_cleanup(
    results: DataFrame, update_year: str = UPDATE_YEAR, delete_year: str = DELETE_YEAR
) -> DataFrame:
    """The whole script in order: grades, single-preference assignment, separators,
    first-choice assignment, then removal of blank rows."""
    out = fill_missing_grade(results, update_year)
    out = assign_single_preference(out, update_year)
    out = normalize_preferences(out, update_year)
    out = _assign_first_choice_only(out, update_year)
    return delete_blank_results(out, delete_year)


def _write_next(spark: SparkSession, next_state: DataFrame) -> DataFrame:
    return VersionedTable(spark, run_folder(spark, "gt_results")).commit(next_state, 1)


def fill_missing_grade_job(spark: SparkSession, base: str) -> DataFrame:
    """A NULL entering grade becomes 1. Reads the tables below ``base`` and writes the result as a new version
    below ``spark.checkpoint.dir``.
    """
    return _write_next(spark, fill_missing_grade(TableSet(spark, base).gt_results))


def assign_single_preference_job(spark: SparkSession, base: str) -> DataFrame:
    """Unassigned (NULL) students scoring at least 99 get their whole preference text. Reads the tables below
    ``base`` and writes the result as a new version below ``spark.checkpoint.dir``.
    """
    return _write_next(spark, assign_single_preference(TableSet(spark, base).gt_results))


def normalize_preferences_job(spark: SparkSession, base: str) -> DataFrame:
    """Every '/' in the preference list becomes ','; nothing else changes. Reads the tables below ``base`` and
    writes the result as a new version below ``spark.checkpoint.dir``.
    """
    return _write_next(spark, normalize_preferences(TableSet(spark, base).gt_results))


def assign_first_choice_job(spark: SparkSession, base: str) -> DataFrame:
    """After normalising separators, unplaced students scoring exactly 99 get the text before the first comma
    of their preferences (all of it when there is no comma), untrimmed. Reads the tables below ``base`` and
    writes the result as a new version below ``spark.checkpoint.dir``.
    """
    return _write_next(spark, assign_first_choice(TableSet(spark, base).gt_results))


def delete_blank_results_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the year with no submission time are removed, whatever else they hold. Reads the tables below
    ``base`` and writes the result as a new version below ``spark.checkpoint.dir``.
    """
    return _write_next(spark, delete_blank_results(TableSet(spark, base).gt_results))


def admissions_results_cleanup_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole script in order: grades, single-preference assignment, separators, first-choice assignment,
    then removal of blank rows. Reads the tables below ``base`` and writes the result as a new version
    below ``spark.checkpoint.dir``.
    """
    return _write_next(spark, admissions_results_cleanup(TableSet(spark, base).gt_results))


def preferred_school_job(spark: SparkSession, base: str) -> DataFrame:
    """Normalised preferences of one year with the first comma's position (0 if none) and the first-choice
    school. Reads the tables below ``base``.
    """
    return preferred_school(TableSet(spark, base).gt_results)
