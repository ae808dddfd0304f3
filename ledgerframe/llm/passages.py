"""Remove passages that repeat an earlier one, within a document or across documents.

A window is a fixed number of consecutive words. Each window is anchored at its
group of words with the lowest hash, so equal windows have equal anchors, and
neighbouring windows mostly share theirs: a run of them is a passage. Equal
passages are counted once. Different passages with one anchor meet in a
reference shard, where each is streamed through a suffix automaton of all
earlier ones. The automaton gives the longest match that ends at each word, and
so shows every window that came up before.

Runs of windows are never longer than a window less one group of words, so a
passage is short, however long a repeat is; a document's runs are put together
again when its words are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerframe.session import run_folder

GROUP_WORDS = 6
FACTOR = 0x9E3779B97F4A7C15
COMMON_SHARE = 10_000


class SuffixAutomaton:
    """All runs of words of the passages added so far, as the paths of a graph."""

    def __init__(self) -> None:
        self.then: list[dict[bytes, int]] = [{}]
        self.shorter, self.length = [-1], [0]

    def _state(self, then: dict[bytes, int], shorter: int, length: int) -> int:
        self.then.append(then)
        self.shorter.append(shorter)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the longest path of ``state`` plus ``word``, cut out of a longer one if need be."""
        found = self.then[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        copy = self._state(dict(self.then[found]), self.shorter[found], self.length[state] + 1)
        self.shorter[found] = copy
        while state >= 0 and self.then[state].get(word) == found:
            self.then[state][word] = copy
            state = self.shorter[state]
        return copy

    def add(self, words: Sequence[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.then[last]:
                last = self._split(last, word)
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and word not in self.then[state]:
                self.then[state][word] = new
                state = self.shorter[state]
            if state >= 0:
                self.shorter[new] = self._split(state, word)
            last = new

    def matches(self, words: Sequence[bytes]) -> list[int]:
        """Length of the longest run of words that ends at each word and was added before."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.then[state]:
                state = self.shorter[state]
                length = self.length[state]
            if word in self.then[state]:
                state, length = self.then[state][word], length + 1
            found.append(length)
        return found


def _joined(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``left`` followed by ``right``, which is ``n`` words long."""
    return left * np.uint64(pow(FACTOR, n, 1 << 64)) + right


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive words, from the words' hashes."""
    found, done, power, size = None, 0, words, 1
    while n >= size:
        if n & size:
            found = power if found is None else _joined(power[: len(power) - done], found[size:], done)
            done += size
        power, size = _joined(power[: max(0, len(power) - size)], power[size:], size), 2 * size
    return found


def runs(words: Sequence[bytes], window: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and hash of each run of a text, and the hashes of all windows."""
    if len(words) < window:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, np.uint64))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    groups, windows = run_hashes(hashes, GROUP_WORDS), run_hashes(hashes, window)
    lowest = np.lib.stride_tricks.sliding_window_view(groups, window - GROUP_WORDS + 1).argmin(axis=1)
    anchors = lowest + np.arange(len(lowest))
    first = np.concatenate([[0], (np.diff(anchors) != 0).nonzero()[0] + 1])
    count = np.diff([*first, len(anchors)])
    # The first and the last window overlap, so together they tell the whole passage.
    whole = _joined(windows[first], windows[first + count - 1], 1) * np.uint64(FACTOR) + count.astype(np.uint64)
    return first, count, groups[anchors[first]], whole, windows


def _find_runs(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs((text.as_py() or "").encode().split(), window)[:4] for text in batch.column("text")]
            if not found:
                continue
            first, count, anchor, whole = (np.concatenate(part) for part in zip(*found))
            of = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(of), batch.column("twin").take(of), pa.array(first.astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                names=["id", "twin", "start", "n", "anchor", "whole"],
            )

    return find


def _cut(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The words of the passages asked for; those with a crowded anchor fall into single windows instead."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, twin, text, asks in zip(batch["id"], batch["twin"], batch["text"], batch["asks"]):
                words = text.encode().split()
                windows = runs(words, window)[4].view(np.int64) if any(a["crowded"] for a in asks) else None
                for ask in asks:
                    start, n = ask["start"], ask["n"]
                    if ask["crowded"]:
                        rows += [(id_, twin, at, 1, int(windows[at]), None) for at in range(start, start + n)]
                    else:
                        rows.append((id_, twin, start, n, ask["anchor"], b" ".join(words[start : start + n + window - 1])))
            yield pd.DataFrame(rows, columns=["id", "twin", "start", "n", "anchor", "words"])

    return cut


def _judge(window: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Stream a shard's passages, in their order, through the automaton of those before."""

    def judge(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates(["id", "twin", "start"]).sort_values(["id", "twin", "start"], na_position="first")
        automaton, found = SuffixAutomaton(), []
        for row, passage in enumerate(shard["words"]):
            words = passage.split()
            ends = automaton.matches(words)[window - 1 :]
            found += [(row, at) for at, length in enumerate(ends) if length >= window]
            automaton.add(words)
        rows, at = np.array(found, np.int64).reshape(-1, 2).T
        judged = shard.iloc[rows][["id", "twin", "start"]]
        return judged.assign(start=judged["start"] + at, n=1)

    return judge


def join_counted(rows: DataFrame, counted: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``value`` to the rows whose keys are in ``counted``, which has it and ``count``, the rows of each key.

    Keys that hold more than a ``COMMON_SHARE``-th of all rows are sent to every
    task, as there can't be more than that many of them. Rows of the others are
    dealt by key, and those already served by their place, so no task gets all
    rows of a common key.
    """
    total = counted.agg(F.sum("count")).first()[0] or 0
    common = F.col("count") * COMMON_SHARE > total
    served = F.broadcast(counted.where(common).select(*keys, F.struct(value).alias("_common")))
    dealt = counted.where(~common).select(*keys, F.struct(value).alias("_dealt"), F.xxhash64(*keys).alias("_task"))
    task = F.when(F.col("_common").isNull(), F.xxhash64(*keys)).otherwise(F.xxhash64("id", "start"))
    joined = rows.join(served, list(keys), "left").withColumn("_task", task).join(dealt, ["_task", *keys], "left")
    found = F.coalesce("_common", "_dealt")
    return joined.where(found.isNotNull()).select(*rows.columns, found[value].alias(value))


def _later(passages: DataFrame, of: Sequence[str], path: str) -> tuple[DataFrame, DataFrame]:
    """(the first of all equal passages, with their place; the others)."""
    place = F.struct("id", "twin", "start", "n")
    firsts = _written(passages.groupBy(*of).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("count")), path)
    others = join_counted(passages, firsts.where("count > 1"), of, "first").where(place > F.col("first"))
    return firsts, others.select("id", "twin", "start", "n")


def _written(rows: DataFrame, path: str) -> DataFrame:
    """The same rows, read back from compressed files in the shared folder."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def remove_repeats(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 20,
    passages_per_shard: int = 2048,
) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which also starts earlier.

    Words are runs of characters other than ASCII white space, unchanged. A
    window starts earlier in a document with a lower id, or nearer to the start
    of the same one. Windows are judged on the texts as given. Returns the id,
    n_words, n_removed and ``kept``: the words that stay, joined by one space.

    Null texts have no words. Null ids come before all others. Rows that repeat
    an id are documents of their own, in the order of a hash of their texts; rows
    equal in both count as one document and get the same result. Other columns
    are ignored, and an empty table gives an empty result.
    """
    folder = run_folder(documents.sparkSession, "passages")
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Where ids repeat, a hash of the text tells the rows apart; it costs space wherever passages are moved.
    unique = docs.groupBy("id").count().where("count > 1").isEmpty()
    docs = docs.select("id", (F.lit(0).cast("long") if unique else F.xxhash64("text")).alias("twin"), "text")
    kind = docs.schema["id"].dataType.simpleString()
    span = f"id {kind}, twin long, start int, n int"
    found = docs.mapInArrow(_find_runs(window), f"{span}, anchor long, whole long")

    # Passages whose anchor is found once can't repeat. The others are few, and written once.
    shared = found.groupBy("anchor").count().where("count > 1").withColumn("shared", F.lit(True))
    shared = _written(shared, f"{folder}/anchors")
    passages = _written(join_counted(found, shared, ["anchor"], "shared").drop("shared"), f"{folder}/passages")
    firsts, copies = _later(passages, ["anchor", "whole"], f"{folder}/firsts")
    kinds = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    asks = firsts.join(kinds, "anchor").select("first.*", "anchor", (F.col("kinds") > passages_per_shard).alias("crowded"))
    asked = asks.groupBy("id", "twin").agg(F.collect_list(F.struct("start", "n", "anchor", "crowded")).alias("asks"))

    def of_document(rows: DataFrame) -> Column:
        return docs["id"].eqNullSafe(rows["id"]) & (docs["twin"] == rows["twin"])

    asking = docs.join(asked, of_document(asked)).select(docs["id"], docs["twin"], "text", "asks")
    cut = _written(asking.mapInPandas(_cut(window), f"{span}, anchor long, words binary"), f"{folder}/cut")
    _, windows = _later(cut.where("words IS NULL").drop("words"), ["anchor"], f"{folder}/windows")
    mixed = cut.where("words IS NOT NULL")
    n_shards = max(1, mixed.count() // passages_per_shard)
    partly = mixed.groupBy(F.pmod("anchor", F.lit(n_shards)).alias("shard")).applyInPandas(_judge(window), span)

    spans = copies.union(windows).union(partly).groupBy("id", "twin").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, spans):
            words = (text or "").encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            for run in () if gone is None else gone:
                edges[run["start"]] += 1
                edges[run["start"] + run["n"] + window - 1] -= 1
            stays = (np.cumsum(edges)[:-1] == 0).tolist()
            left = [word for word, stay in zip(words, stays) if stay]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return (
        docs.join(spans, of_document(spans), "left")
        .select(docs["id"].alias(id_column), kept("text", "spans").alias("result")).select(id_column, "result.*")
    )
