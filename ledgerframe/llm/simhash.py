"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

A fingerprint has 64 bits, so 8 bytes. Two that differ in at most b bits
differ in at most b bytes: at least 8 - b bytes agree, each in its place. Lists
for single bytes would each hold 1/256 of all fingerprints, so the index has a
list for each choice of 8 - b places and the bytes found there. Two
fingerprints meet in a list exactly if the count of bytes they share reaches
that minimum, and those that meet are verified bit by bit. What a list holds
differs in b bytes only, which bounds its length by 256 to the power b.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.batches import bound_batches
from ledgerframe.operators.components import connected_components

CHUNK_WORDS = 100_000
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text over shingles of words, each hashed with XXH64.

    ``bytes.lower`` and ``bytes.split`` know only the ASCII letters and the
    six ASCII white-space characters. A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, n, CHUNK_WORDS):
        part = words[start : min(start + CHUNK_WORDS, n) + size - 1]
        joined, lengths = b" ".join(part), np.fromiter(map(len, part), np.int64, len(part))
        ends = np.cumsum(lengths + 1) - 1
        begins = (ends - lengths)[: len(part) - size + 1].tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begins, ends[size - 1 :].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def linked_in_list(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that span all links of at most ``max_bits`` bits within one list."""
    values = np.unique(values).view(np.uint64)
    group, edges = np.arange(len(values)), []
    for i in range(len(values) - 1):
        close = np.bitwise_count(values[i + 1 :] ^ values[i]) <= max_bits
        met = np.unique(group[i + 1 :][close])
        met = met[met != group[i]]
        if len(met):
            edges += [(int(values[i].view(np.int64)), int(values[g].view(np.int64))) for g in met]
            group[np.isin(group, met)] = group[i]
    return edges


def simhash_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per row of ``documents``: its id, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the lowest id that links lead
    to, its own included. Equal fingerprints are linked and compared once.
    Null and empty texts have fingerprint zero and are linked like others, and
    very long ones are hashed whole. Rows
    without an id are grouped too; a group of such rows alone has no id. Rows
    that repeat an id stay rows of their own. An empty table gives an empty
    result.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: index lists grow with it")

    bound_batches(documents.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        found = [fingerprint(text.encode(), shingle_words) if text else 0 for text in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(lists: pd.Series) -> pd.Series:
        return lists.map(lambda held: linked_in_list(np.array(held, np.int64), max_bits))

    table = documents.select(
        F.col(id_column).cast("long").alias("id"), hashed(F.col(text_column)).alias("fingerprint")
    ).checkpoint()
    distinct = table.groupBy("fingerprint").agg(F.min("id").alias("id"))

    places = combinations(range(8), 8 - max_bits)
    masks = [int.from_bytes(bytes(255 * (i in kept) for i in range(8)), "little", signed=True) for kept in places]
    # Fingerprints are small, so few tasks hold them all; their many list entries need more. Dealing them by a hash of
    # their own keeps Spark from leaving them where they are.
    n_tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = distinct.select("fingerprint").repartition(n_tasks, F.xxhash64("fingerprint"))
    lists = (
        dealt.select("fingerprint", F.posexplode(F.array([F.lit(m).cast("long") for m in masks])).alias("list", "mask"))
        .groupBy("list", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"))
        .agg(F.collect_list("fingerprint").alias("held"))
        .where(F.size("held") > 1)
    )
    edges = lists.select(F.explode(links("held")).alias("edge")).select("edge.a", "edge.b")
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return table.join(classes, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
