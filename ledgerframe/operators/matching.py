"""Placement of applicants into options with limited seats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.running import running_total


def place_by_priority(
    choices: DataFrame,
    seats: DataFrame,
    *,
    within: Sequence[str],
    applicant: str,
    option: str,
    choice: str,
    priority: str,
    block: Column,
) -> DataFrame:
    """Give each applicant the first choice that still has a seat, best priority first.

    ``choices`` has a row per applicant and option: the columns ``within``
    (placements that stand alone, such as years), applicant, option, ``choice``
    (its place in the applicant's list) and ``priority`` (lowest first, unique).
    ``seats`` has ``within`` and ``seats``, the same for each option there.
    Returns the row of ``choices`` that each placed applicant gets.

    All options rank applicants alike, so placing one applicant after another
    gives the same result as rounds in which everyone asks for the best option
    still open to them and full options turn away those of lowest priority. A
    full option only ever keeps a last priority that it accepts. That can only
    get stricter, and applicants it turns away move on in the next round, so a
    round works on all applicants at once. The number of rounds depends on how
    options fill up one after another, and is at most their number.
    ``block`` is an expression of ``priority`` as in ``running_total``.
    """
    keys = [*within, option]
    choices = choices.checkpoint()
    last = choices.select(*keys, F.col(priority).alias("last")).limit(0)
    while True:
        still_open = choices.join(last, keys, "left").where(F.col("last").isNull() | (F.col(priority) <= F.col("last")))
        asked = (
            still_open.groupBy(*within, applicant)
            .agg(F.min(F.struct(choice, option, priority)).alias("ask"))
            .select(*within, applicant, "ask.*")
            .checkpoint()
        )
        wanted = asked.groupBy(*keys).agg(F.count(F.lit(1)).alias("asking")).join(seats, list(within))
        full = wanted.where(F.col("asking") > F.col("seats")).select(*keys, "seats").checkpoint()
        if full.isEmpty():
            return asked
        crowd = asked.join(full.select(*keys), keys, "left_semi")
        taken = running_total(crowd, keys, priority, F.lit(1), block, "taken").join(full, keys)
        stricter = taken.where(F.col("taken") == F.col("seats")).select(*keys, F.col(priority).alias("last"))
        last = last.join(stricter.select(*keys), keys, "left_anti").unionByName(stricter).checkpoint()
