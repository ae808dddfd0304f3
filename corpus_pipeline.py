"""From raw documents to token ids: toxicity filter, near-duplicate removal, source mix, encoding.

``STAGES`` names the steps in order. Each takes (spark, docs, base) and returns
a DataFrame; all but the last return the columns of ``documents``. ``run``
applies them, writing each result as Parquet for the next step to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import queries
from ledgerframe.llm.mixing import mix_sources
from ledgerframe.llm.piece_encoding import encode_documents
from ledgerframe.llm.simhash import simhash_groups
from ledgerframe.session import run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    scored = queries.toxicity_model(spark, docs, base).score(docs.select(*COLUMNS), score_column="toxicity")
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the lowest id.

    Of rows that repeat its id one stays. Rows without an id can't be told
    apart and all stay.
    """
    groups = simhash_groups(docs, shingle_words=3, max_bits=2).where("doc_id IS NOT NULL").checkpoint()
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(others.union(repeated), "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The parts of documents that the mix takes, as often as it takes them.

    They come in the order that the mix has drawn: shard by shard, each shuffled.
    """
    pieces = mix_sources(docs, carry=["lang"]).pieces.orderBy("shard", "position", "number", "start")
    return pieces.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each text, for training."""
    encoded = encode_documents(docs, queries.vocabulary(queries.PIECE_MODEL))
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a folder; results lie in the shared checkpoint folder."""
    docs, folder = queries.read(spark, base, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
