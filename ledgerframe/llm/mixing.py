"""Mix the sources of a corpus to target weights.

The documents of each source are laid end to end in a pseudorandom order and
cut into blocks of a fixed number of words. How many of a source's blocks each
output shard takes is drawn from a multinomial distribution. The n-th block
that the mix takes from a source is found by a pseudorandom permutation of the
source's block numbers, and joined by that number.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerframe.llm.batches import bound_batches

WORD = r"[^\x20\x09-\x0D]+"
SLOTS_PER_ROW = 65_536
PIECE = "array<struct<block: long, skipped: long, n_words: long, text: string>>"
RUNS = "array<struct<shard: int, begin: long, end: long>>"


@dataclass(frozen=True)
class Mix:
    """``documents``: all documents and what they count; ``shares``: (source, size, target); ``pieces``: the shards.

    Sizes and targets are in words. ``number`` and ``start`` tell a document
    apart from others with its id: its source's number, and that of its first
    word there. Documents without words share them with the next one.
    """

    documents: DataFrame
    shares: DataFrame
    pieces: DataFrame


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def number_rows(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Add ``number``: the place of each row, from 0, in the order given."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part, inside = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted(ordered.groupBy(part).count().collect())  # a row per partition
    before = np.cumsum([0, *[n for _, n in counts]]).tolist()
    starts = rows.sparkSession.createDataFrame([(p, n) for (p, _), n in zip(counts, before)], "part long, before long")
    numbered = ordered.withColumn("part", part).join(F.broadcast(starts), "part")
    return numbered.withColumn("number", F.col("before") + inside).drop("at", "part", "before")


def share_out(sources: DataFrame, total_share: float, most_repeats: int) -> DataFrame:
    """Add ``target`` to sources with a weight and a size: their share of ``total_share`` times all sizes.

    No target exceeds ``most_repeats`` times its source's size; what a source
    can't give goes to the others by weight. So all that stop at their limit are
    those below a common level per weight, which rises as they are found.
    """
    most, level = F.col("size") * most_repeats, 0.0
    total = total_share * (sources.agg(F.sum("size")).first()[0] or 0)
    while True:
        full = most <= F.col("weight") * level
        capped, weights = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (capped or 0)) / weights if weights else level
        if higher <= level:
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))
        level = higher


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each index below ``size`` in the pseudorandom permutation that ``key`` names.

    A Feistel network permutes the smallest even number of bits that holds
    ``size``; places at or above ``size`` go through it until they fall below.
    """
    index, size, key = (np.asarray(x).astype(np.uint64) for x in (index, size, key))
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    place, away = index.copy(), np.ones(len(index), bool)
    while away.any():
        bits, name = half[away], key[away]
        low = (np.uint64(1) << bits) - np.uint64(1)
        left, right = place[away] >> bits, place[away] & low
        for turn in range(1, 5):
            mixed = (right + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15) ^ name * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        place[away] = (left << bits) | right
        away = place >= size
    return place.astype(np.int64)


def draw_runs(number: int, slots: int, n_shards: int, seed: int) -> list[tuple[int, int, int]]:
    """(shard, begin, end): the slots of a source that each shard takes, multinomial over the shards."""
    ends = np.cumsum(np.random.default_rng([seed, number]).multinomial(slots, [1 / n_shards] * n_shards)).tolist()
    return [(shard, begin, end) for shard, (begin, end) in enumerate(zip([0, *ends], ends)) if end > begin]


def cut(text: str | None, size: int, start: int, block_words: int) -> list[tuple[int, int, int, str]]:
    """The parts of a text that fall in each block, if its first word is number ``start`` of its source.

    Each part is (block, words of the block before it, words, text). A part ends
    where the next one's first word begins, so the parts joined are the text. A
    text without words has no part.
    """
    if not size:
        return []
    first, last = start // block_words, (start + size - 1) // block_words
    counts = np.diff([start, *range((first + 1) * block_words, start + size, block_words), start + size]).tolist()
    words, edges = re.finditer(WORD, text), [0]
    next(words)
    for count in counts[:-1]:
        edges.append(next(islice(words, count - 1, None)).start())
    skipped = [start - first * block_words] + [0] * (last - first)
    return [
        (block, before, count, text[a:b])
        for block, before, count, a, b in zip(range(first, last + 1), skipped, counts, edges, [*edges[1:], len(text)])
    ]


def first_words(text: str, n: int) -> str:
    """A text up to its ``n``-th word."""
    return text[: next(islice(re.finditer(WORD, text), n - 1, None)).end()]


def mix_sources(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    carry: Sequence[str] = (),
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 2048,
    n_shards: int = 64,
    seed: int = 17,
) -> Mix:
    """Mix whole documents so that each source takes up its share of the words.

    Sources in code-point order, null last, get ``weights`` in turn. The mix
    has ``total_share`` times the words of all documents, but takes no block
    more than ``most_repeats`` times; what a source can't give goes to the
    others by weight. The last block taken from a source is cut to the words
    still missing, so each source meets its target to the word. Equal calls give
    equal mixes.

    ``documents`` has the id, source, number, start and size of all documents.
    ``pieces`` has a row per part of a document that a shard holds: shard,
    position (sorting by it shuffles the shard), number, start, the id, the
    source, the columns in ``carry``, n_words and text. Documents without words
    (null, empty or blank) belong to their source but have no piece. Rows that
    repeat an id are documents of their own. An empty table gives an empty mix.
    """
    bound_batches(documents.sparkSession)
    rows_per_bucket = 10_000
    n_buckets = max(64, documents.count() // rows_per_bucket)
    laid = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("whole"), F.col(source_column).alias("of"),
        F.struct(*[F.col(c) for c in carry], F.lit(0).alias("_")).alias("carried"),
        word_count(F.col(text_column)).alias("size"), F.xxhash64(text_column).alias("twin"),
        F.xxhash64(id_column, text_column, F.lit(seed)).alias("order"),
    ).withColumn("bucket", F.pmod("order", F.lit(n_buckets)))
    lean = laid.select("id", "of", "size", "bucket", "order", "twin").checkpoint()
    buckets = lean.groupBy("of", "bucket").agg(F.sum("size").alias("words")).checkpoint()

    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = number_rows(buckets.groupBy("of").agg(F.sum("words").alias("size")), F.col("of").asc_nulls_last())
    sources = share_out(sources.withColumn("weight", turn), total_share, most_repeats)

    # A source's last block may be short. It is always the first one taken, so the words of any number of slots are known.
    blocks = F.expr(f"(size + {block_words - 1}) div {block_words}")
    short = blocks * block_words - F.col("size")
    sources = (
        sources.withColumn("blocks", blocks).withColumn("short", short)
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn("rest", F.when(F.col("size") > 0, F.col("wanted") % F.col("size")).otherwise(0))
        .withColumn("rest_slots", F.when(F.col("rest") > 0, F.expr(f"(rest + short + {block_words - 1}) div {block_words}")).otherwise(0))
        .withColumn("slots", F.when(F.col("size") > 0, F.expr("wanted div size") * F.col("blocks") + F.col("rest_slots")).otherwise(0))
        .withColumn("spare", F.when(F.col("rest") > 0, F.col("rest_slots") * block_words - F.col("short") - F.col("rest")).otherwise(0))
        .withColumn("last_words", F.when(F.col("rest_slots") == 1, block_words - F.col("short")).otherwise(block_words) - F.col("spare"))
        .checkpoint()
    )

    @F.pandas_udf(RUNS)
    def runs(numbers: pd.Series, slots: pd.Series) -> pd.Series:
        return pd.Series([draw_runs(*row, n_shards, seed) for row in zip(numbers.tolist(), slots.tolist())], dtype=object)

    @F.pandas_udf("long")
    def place(turns: pd.Series, blocks: pd.Series, numbers: pd.Series) -> pd.Series:
        """A permutation of the blocks, turned so that the last block comes first."""
        first = permuted(np.zeros(len(turns), np.int64), blocks, numbers + seed)
        return pd.Series((permuted(turns, blocks, numbers + seed) - first - 1) % blocks.to_numpy())

    begins = F.explode(F.expr(f"sequence(run.begin, run.end - 1, {SLOTS_PER_ROW})"))
    slots = (
        sources.where("slots > 0")
        .select("number", "blocks", "slots", "rest", "last_words", F.explode(runs("number", "slots")).alias("run"))
        .select("*", begins.alias("begin"))
        .repartition("number", "begin")
        .select("*", F.explode(F.expr(f"sequence(begin, least(begin + {SLOTS_PER_ROW}, run.end) - 1)")).alias("turn"))
        .select(
            "number", "run.shard", F.xxhash64("number", "turn", F.lit(seed)).alias("position"),
            place(F.col("turn") % F.col("blocks"), "blocks", "number").alias("block"),
            F.when((F.col("rest") > 0) & (F.col("turn") == F.col("slots") - 1), F.col("last_words")).otherwise(block_words).alias("room"),
        )
    )

    before = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumn("offset", F.coalesce(F.sum("words").over(before), F.lit(0)))
    offsets = offsets.join(sources.select(F.col("of").alias("offset_of"), "number"), F.col("of").eqNullSafe(F.col("offset_of")))
    offsets = offsets.select("number", "offset_of", F.col("bucket").alias("offset_bucket"), "offset")
    inside = Window.partitionBy("of", "bucket").orderBy("order", "id", "size", "twin").rowsBetween(Window.unboundedPreceding, -1)

    def started(rows: DataFrame) -> DataFrame:
        """Add the number of each document's source, and that of its first word there."""
        return (
            rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, F.col("of").eqNullSafe(F.col("offset_of")) & (F.col("bucket") == F.col("offset_bucket")))
            .withColumn("start", F.col("offset") + F.col("inside"))
        )

    @F.pandas_udf(PIECE)
    def parts(texts: pd.Series, sizes: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([cut(*row, block_words) for row in zip(texts, sizes.tolist(), starts.tolist())], dtype=object)

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else first_words(text, n) for text, n in zip(texts, counts.tolist())], dtype=object)

    fits = F.least("n_words", F.col("room") - F.col("skipped"))
    whole = F.col("fits") == F.col("n_words")
    pieces = (
        started(laid)
        .select("id", "of", "carried", "number", "start", F.explode(parts("whole", "size", "start")).alias("piece"))
        .select("id", "of", "carried", "number", "start", "piece.*")
        .join(slots.hint("merge"), ["number", "block"])  # slots compress well, so Spark would take them for small
        .withColumn("fits", fits).where("fits > 0")
        # Only texts that must be shortened go to Python.
        .withColumn("text", F.when(whole, F.col("text")).otherwise(shortened(F.when(~whole, F.col("text")), "fits")))
        .select(
            "shard", "position", "number", "start", F.col("id").alias(id_column), F.col("of").alias(source_column),
            *[F.col("carried")[c].alias(c) for c in carry], F.col("fits").alias("n_words"), F.col("text").alias(text_column),
        )
    )
    counted = started(lean).select(F.col("id").alias(id_column), F.col("of").alias(source_column), "number", "start", "size")
    return Mix(counted, sources.select("number", F.col("of").alias("source"), "size", "target"), pieces)
