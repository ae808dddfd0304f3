"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """Matching key for user names and other codes: case and trailing spaces ignored.

    ``'abc1234 '``, ``'ABC1234'`` and ``'Abc1234'`` share one key. Leading
    spaces still count, as in a padded-comparison SQL collation.
    """
    return F.lower(F.rtrim(_col(c)))


# Descriptions are compared by the same rule as user names.
text_key = name_key


def first_token(c, sep: str = ",") -> Column:
    """Text before the first ``sep``, all of it when there is none, NULL stays NULL.

    ``'A,B'`` -> ``'A'``; ``'A'`` -> ``'A'``; ``',B'`` -> ``''``.
    """
    return F.substring_index(_col(c), sep, 1)


def join_strict(*parts, sep: str = "") -> Column:
    """Concatenate with ``sep`` between parts; any NULL part makes the result NULL.

    ``concat_ws`` would skip NULLs instead, which is not what a string ``+``
    does in SQL.
    """
    cols = []
    for i, p in enumerate(parts):
        if i and sep:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)
