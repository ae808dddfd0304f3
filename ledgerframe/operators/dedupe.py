"""Removal of repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per ``key``, for tables whose rows with equal keys are exact copies.

    Because copies are exact, deduplicating whole rows gives one row per key.
    Grouping by every column keeps the work in a hash aggregate even when the
    rows carry text (keeping one copy with ``first()`` of a text column would
    fall back to a sort-based aggregate), and the map-side partial aggregate
    collapses copies before the shuffle, so even a heavily repeated row never
    travels whole. Project to the needed columns and apply filters before
    calling this; with exact copies both give the same rows and shuffle less.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the DataFrame")
    return df.distinct()
