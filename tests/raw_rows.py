"""Rows of a stored table as plain Python values, for brute-force answers."""

from types import SimpleNamespace

import pyarrow.parquet as pq


def raw(base, name, once=False):
    """All rows of a table; with ``once``, rows that repeat the first column are left out."""
    held = [SimpleNamespace(**row) for row in pq.read_table(f"{base}/{name}.parquet").to_pylist()]
    if not once:
        return held
    key = next(iter(vars(held[0])))
    return list({getattr(row, key): row for row in held}.values())


def same(text):
    """How names are compared: without case and trailing spaces."""
    return None if text is None else text.lower().rstrip(" ")
