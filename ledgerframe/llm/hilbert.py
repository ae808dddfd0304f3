"""Cut a table into shards along a Hilbert curve.

Several metadata columns are quantised to a grid, whose cells a Hilbert curve
visits so that neighbours on the curve are neighbours in every column. Rows
sorted by their place on it and cut into runs give files with narrow ranges in
all of these columns at once, so a filter on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row's cell, given as one coordinate of ``bits`` bits per column.

    From the highest bit down, each level says which half of the cube a cell
    lies in along every axis, and turns the smaller cube into the curve's
    starting position; the bits, as a Gray code, are the place.
    """
    x = np.array(cells, np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in range(n):
            high = (x[axis] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            place = (place << 1) | ((x[axis] >> level) & 1)
    return place


def _common_prefix(low: str, high: str) -> int:
    return next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))


def _as_number(column: Column, kind: str, low: object, high: object) -> Column:
    """A number that orders values as the column does; for text, from the bytes after what all values share."""
    if kind != "string":
        return column.cast("double")
    tail = F.substring(column, _common_prefix(low or "", high or "") + 1, 6)
    return F.conv(F.rpad(F.substring(F.hex(tail), 1, 12), 12, "0"), 16, 10).cast("double")


def hilbert_shards(
    table: DataFrame,
    *,
    dimensions: Sequence[str],
    tie_breakers: Sequence[str],
    n_shards: int,
    bits: int = 10,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to the rows of a table: runs of equal length along a Hilbert curve.

    ``dimensions`` are number or text columns, each scaled between its least
    and greatest value over the whole table to ``bits`` bits (at most 62 in
    all); nulls and not-a-number come first. Rows of one cell are ordered by
    ``tie_breakers``, so the cut can go through a cell however many rows it
    has. Shards differ by one row at most, and slots number a shard's rows
    from 0. Repeated rows are rows of their own; an empty table stays empty.
    Existing columns named shard or slot are replaced.
    """
    if len(dimensions) * bits > 62:
        raise ValueError("the place on the curve must fit 62 bits")
    kinds, table = dict(table.dtypes), table.drop("shard", "slot")
    ends = table.agg(*[f(c).alias(f"{c} {f.__name__}") for c in dimensions for f in (F.min, F.max)]).first()
    numbers = [_as_number(F.col(c), kinds[c], ends[2 * i], ends[2 * i + 1]) for i, c in enumerate(dimensions)]
    scaled = table.select(F.struct("*").alias("row"), F.array(*numbers).alias("numbers"))
    finite = [F.when(F.abs(F.col("numbers")[i]) < float("inf"), F.col("numbers")[i]) for i in range(len(numbers))]
    spans = scaled.agg(F.array(*map(F.min, finite)), F.array(*map(F.max, finite))).first()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        low, high = (np.array(span, np.float64) for span in spans)
        values = np.stack(numbers.to_numpy()).astype(np.float64)
        part = (np.clip(values, low, high) - low) / np.where(high > low, high - low, 1)
        cells = np.nan_to_num(part * ((1 << bits) - 1)).astype(np.int64)
        return pd.Series(hilbert_index(cells, bits))

    # One sort over the whole table. It is written once, so that each row keeps its partition and place in it.
    ordered = (
        scaled.select("row", place("numbers").alias("curve"))
        .repartitionByRange("curve", *[F.col("row")[c] for c in tie_breakers])
        .sortWithinPartitions("curve", *[F.col("row")[c] for c in tie_breakers])
        .select("row", F.monotonically_increasing_id().alias("at"))
        .checkpoint()
    )
    part, inside = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted(ordered.groupBy(part).count().collect())  # a row per partition
    starts = np.cumsum([0, *[n for _, n in counts]]).tolist()
    first = table.sparkSession.createDataFrame(
        [(p, s) for (p, _), s in zip(counts, starts)], "part long, start long"
    )
    total = max(1, starts[-1])
    ranked = (
        ordered.withColumn("part", part)
        .join(F.broadcast(first), "part")
        .withColumn("rank", F.col("start") + inside)
        .withColumn("shard", F.expr(f"rank * {n_shards} div {total}"))
        .withColumn("begin", F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}"))
    )
    return ranked.select("row.*", F.col("shard").cast("int"), (F.col("rank") - F.col("begin")).alias("slot"))
