"""Date helpers. Timestamps are ``timestamp_ntz``, so nothing depends on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month_first(text: str) -> dt.date:
    """Parse a month-first date such as ``'1/1/2019'`` or ``'12/31/2020'``."""
    return dt.datetime.strptime(text.strip(), "%m/%d/%Y").date()


def month_first_date(c) -> Column:
    """Parse month-first text (``'1/1/2019'``, ``'12/31/2020'``) in a column to a date; text
    that does not parse gives NULL."""
    return F.try_to_date(_col(c), "M/d/yyyy")


def day_after(day: dt.date) -> Column:
    """The midnight that ends ``day``, as a ``timestamp_ntz`` literal.

    ``ts < day_after(d)`` keeps every time on or before ``d`` and, being a
    plain comparison with a constant, is pushed down to the Parquet scan.
    """
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def calendar_days(start, end) -> Column:
    """Midnights crossed from ``start`` to ``end``: 23:59 to 00:01 the next day is 1."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def weekday_name(c) -> Column:
    """Full English weekday name (``'Monday'`` ... ``'Sunday'``), NULL stays NULL."""
    return F.date_format(_col(c).cast("date"), "EEEE")


def clock_micros(c) -> Column:
    """Microseconds on the clock since 1970-01-01, whatever the session's time zone; every day has 24 hours."""
    t = _col(c)
    seconds = F.unix_date(t.cast("date")) * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return (seconds.cast("long") * 1_000_000 + F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
