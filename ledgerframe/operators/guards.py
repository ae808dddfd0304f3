"""Insert guards and delete auditing: the row rules a database would run as triggers.

A guard tests every incoming row against ordered rules. A rule fires only
when its test is TRUE, so NULLs pass. ``quarantine`` mode keeps both sets;
``abort`` mode refuses the whole write when any row is rejected, and checks
that with an explicit action before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class GuardRejected(ValueError):
    """A write refused by an insert guard (SQLSTATE 45000)."""

    sqlstate = "45000"


def tag_rows(df: DataFrame, rules: Sequence[tuple[Column, str]]) -> DataFrame:
    """Add ``accepted`` and ``message``: the message of the first rule whose test is TRUE."""
    message = F.lit(None).cast("string")
    for test, text in reversed(list(rules)):
        message = F.when(F.coalesce(test, F.lit(False)), F.lit(text)).otherwise(message)
    return df.withColumn("message", message).withColumn("accepted", F.col("message").isNull()).select(
        *df.columns, "accepted", "message"
    )


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the tag columns, rejected rows with their message)."""
    accepted = tagged.filter(F.col("accepted")).drop("accepted", "message")
    rejected = tagged.filter(~F.col("accepted")).drop("accepted")
    return accepted, rejected


def refuse_rejected(tagged: DataFrame) -> None:
    """Raise with the message of a rejected row, if there is one."""
    first = tagged.filter(~F.col("accepted")).select("message").limit(1).collect()
    if first:
        raise GuardRejected(first[0]["message"])


def guard(
    df: DataFrame, rules: Sequence[tuple[Column, str]], mode: str = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Check incoming rows. Returns (accepted, rejected); ``abort`` raises on any rejection."""
    if mode not in ("quarantine", "abort"):
        raise ValueError(f"unknown guard mode {mode!r}")
    tagged = tag_rows(df, rules)
    if mode == "abort":
        refuse_rejected(tagged)
    return split_tagged(tagged)


def delete_audit(
    table: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Delete the rows whose keys are requested, and return (kept, deleted).

    ``deleted`` holds the old values of every removed row, ready to append to
    an audit log; a request that matches nothing logs nothing, and a repeated
    request deletes (and logs) a row once. Both outputs come from the same
    ``table`` snapshot.
    """
    wanted = requests.select(*keys).dropDuplicates(list(keys))
    kept = table.join(wanted, list(keys), "left_anti")
    deleted = table.join(wanted, list(keys), "left_semi")
    return kept, deleted
