"""Exact numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num, den) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_ratio_half_away(num, den, places: int) -> Column:
    """Round the exact ratio ``num / den`` of two integers to ``places`` decimals.

    Halves go away from zero. The rounding is done on integers, so a mean of
    decimal values that lands exactly on a half is never pushed the wrong way
    by binary floating point. NULL when ``den`` is 0 or either side is NULL.
    """
    scale = 10**places
    n, d = _col(num).cast("long"), _col(den).cast("long")
    top = F.abs(n) * (2 * scale) + F.abs(d)
    bottom = F.abs(d) * 2
    # floor(top / bottom) with integers only: top - pmod(top, bottom) is a multiple of bottom.
    magnitude = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    rounded = magnitude * F.signum(n).cast("long") * F.signum(d).cast("long")
    return F.when(d != 0, rounded.cast("double") / scale)


def in_cents(amount) -> Column:
    """An amount of money as a whole number of cents, which adds up without rounding errors."""
    return F.round(_col(amount) * 100).cast("long")


def from_cents(cents) -> Column:
    """A whole number of cents as an amount of money."""
    return _col(cents) / 100.0
