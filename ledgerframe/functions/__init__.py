"""Column-level helpers built from ``pyspark.sql.functions``.

All of them stay inside the JVM (no Python UDFs), so they take part in
whole-stage code generation and predicate pushdown where Spark allows it.
"""

from ledgerframe.functions.dates import (
    calendar_days,
    day_after,
    month_first_date,
    parse_month_first,
    weekday_name,
)
from ledgerframe.functions.numbers import round_ratio_half_away, safe_divide
from ledgerframe.functions.text import (
    first_token,
    join_strict,
    name_key,
    text_key,
)

__all__ = [
    "calendar_days",
    "day_after",
    "month_first_date",
    "parse_month_first",
    "weekday_name",
    "round_ratio_half_away",
    "safe_divide",
    "first_token",
    "join_strict",
    "name_key",
    "text_key",
]
