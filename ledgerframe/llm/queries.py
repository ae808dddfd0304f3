"""Jobs over the tables of a folder: each applies one operator to a whole table.

Every job takes (spark, base), where ``base`` holds ``<name>.parquet``, and
returns a DataFrame. Jobs that use a vocabulary file read it from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.chat import render_chats
from ledgerframe.llm.hilbert import hilbert_shards
from ledgerframe.llm.mixing import mix_sources
from ledgerframe.llm.passages import remove_repeats
from ledgerframe.llm.piece_encoding import decoded, encode_documents
from ledgerframe.llm.simhash import simhash_groups
from ledgerframe.llm.token_counts import count_tokens
from ledgerframe.llm.topk_search import top_k_products
from ledgerframe.llm.toxicity import ToxicityModel, fit_toxicity
from ledgerframe.llm.url_rules import judge_urls
from ledgerframe.llm.vector_join import near_duplicate_vectors

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
PIECE_MODEL, BYTE_BPE = "piece_bpe_32k.model", "byte_bpe_50k.json"
MIX_BLOCK_WORDS = 256
TOXIC_FROM = 0.3
CONTEXT_TOKENS = 512
DOCUMENT_SHARDS = 24


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def vocabulary(name: str) -> bytes:
    """A vocabulary file from the folder in TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings of one label at a cosine of 0.98 or more, as links and components."""
    return near_duplicate_vectors(read(spark, base, "embeddings"), min_cosine=0.98)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2 and 1 takes."""
    mix = mix_sources(read(spark, base, "documents"), block_words=MIX_BLOCK_WORDS)
    taken = mix.pieces.groupBy("number", "start").agg(F.sum("n_words").alias("taken"))
    shares = mix.shares.select("number", F.col("size").alias("source_size"), "target")
    words = F.when(F.col("size") > 0, F.col("taken"))
    return (
        mix.documents.join(taken.hint("merge"), ["number", "start"], "left")
        .join(shares, "number")
        .select("doc_id", "size", "source_size", "target", F.coalesce(words, F.lit(0)).alias("taken"), "source")
    )


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may learn from: a quarter, by checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, documents: DataFrame, base: str) -> ToxicityModel:
    """The toxicity model of the labelled documents that are not held out."""
    labels = read(spark, base, "labels").where(~held_out(F.col("doc_id")))
    return fit_toxicity(documents, labels)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The probability that each document is toxic."""
    documents = read(spark, base, "documents")
    scored = toxicity_model(spark, documents, base).score(documents.select("doc_id", "text"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Documents grouped by fingerprints that differ in two bits at most."""
    return simhash_groups(read(spark, base, "documents"), shingle_words=3, max_bits=2)


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    model = vocabulary(PIECE_MODEL)
    encoded = encode_documents(read(spark, base, "documents").select("doc_id", "text"), model)
    same = decoded(F.col("ids"), model).eqNullSafe(F.coalesce("text", F.lit("")))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), same.alias("round_trip"), "ids")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding."""
    return top_k_products(read(spark, base, "embeddings"), query_every=20, k=20, scale=64)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Documents in 24 shards of equal row counts along a curve through language, source and length."""
    text = F.col("text")
    lean = read(spark, base, "documents").select(
        "doc_id", "lang", "source", F.log1p("n_chars").alias("log_chars"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    sharded = hilbert_shards(
        lean, dimensions=["lang", "source", "log_chars"], tie_breakers=["text_crc32", "doc_id"], n_shards=DOCUMENT_SHARDS
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def chat_texts(spark: SparkSession, base: str) -> DataFrame:
    """Chat text of every logged conversation that no other one continues."""
    return render_chats(read(spark, base, "conversations"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they exceed 512."""
    counted = count_tokens(read(spark, base, "documents").select("doc_id", "text"), vocabulary(BYTE_BPE).decode())
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judge_urls(read(spark, base, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats earlier passages of 20 words or more, and a digest of the rest."""
    rest = remove_repeats(read(spark, base, "documents"), window=20)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
