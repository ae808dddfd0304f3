"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are how many words come from a lexicon of abuse and how densely,
how many of them stand near a second-person pronoun, and rates of capitals,
shouted words, punctuation and obfuscated words. The lexicon holds common
English insults and the word stems that mark toxic documents among the
labelled ones, whatever their language. Isotonic regression on rows that the
trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log1p

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.batches import bound_batches

INSULTS = (
    "bastard", "clown", "coward", "creep", "disgusting", "dumbass", "filthy", "freak", "garbage", "idiot",
    "imbecile", "jerk", "loser", "lunatic", "moron", "pathetic", "pervert", "scum", "stupid", "trash",
    "vermin", "worthless",
)
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine euch euer ihr "
    "ti tú tus usted ustedes vosotros vuestro vuestra".split()
)
NEAR_WORDS = 5
STEM_LENGTHS = range(4, 13)  # short ones meet inflected forms, long ones words with a harmless beginning
PART_CHARS = 1_000_000

WORDS, BLANK = re.compile(r"\w+"), re.compile(r"\s")
CAPITALS, SHOUTED = re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"\b[A-ZÀ-ÖØ-Þ]{3,}\b")
MARKS, STRESS = re.compile(r"[!-/:-@\[-`{-~]"), re.compile(r"[!?]")
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*#!]+[^\W\d_]")


def parts(text: str) -> Iterator[str]:
    """A text in parts of about a million characters that end before white space."""
    start = 0
    while start < len(text):
        end = BLANK.search(text, start + PART_CHARS)
        end = end.start() if end else len(text)
        yield text[start:end]
        start = end


def stems(word: str) -> tuple[str, ...]:
    """The beginnings of a word that a lexicon may hold."""
    return tuple(word[:n] for n in STEM_LENGTHS if len(word) >= n)


@lru_cache(maxsize=4)
def _heads(lexicon: frozenset[str]) -> frozenset[str]:
    """The shortest beginnings of what a lexicon holds; most words have none of them."""
    return frozenset(stem[: STEM_LENGTHS[0]] for stem in lexicon)


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The numbers that the trees judge a text by; all zero for a null or empty text."""
    heads = _heads(lexicon)
    n_words = hits = near = capitals = shouted = marks = stress = masked = 0
    for part in parts(text or ""):
        words = WORDS.findall(part.lower())
        n_words += len(words)
        found = [i for i, w in enumerate(words) if w[: STEM_LENGTHS[0]] in heads and not lexicon.isdisjoint(stems(w))]
        hits += len(found)
        near += sum(
            not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in found
        )
        capitals += len(CAPITALS.findall(part))
        shouted += len(SHOUTED.findall(part))
        marks += len(MARKS.findall(part))
        stress += len(STRESS.findall(part))
        masked += len(OBFUSCATED.findall(part))
    words, chars = max(1, n_words), max(1, len(text or ""))
    return [
        log1p(hits), hits / words, near / max(1, hits), capitals / chars, shouted / words, marks / chars,
        stress / words, masked / words,
    ]


def _features_of(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: features(text, lexicon))

    return array_to_vector(measured(text))


def _learn_lexicon(examples: DataFrame, min_evidence: float, max_stems: int) -> frozenset[str]:
    """Stems whose documents are toxic far more often than documents are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, all_ = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                words = {w for part in parts(text or "") for w in WORDS.findall(part.lower())}
                held = {stem for word in words for stem in stems(word)}
                all_.update(held)
                if label:
                    toxic.update(held)
        yield pd.DataFrame([(stem, n, all_[stem]) for stem, n in toxic.items()], columns=["stem", "toxic", "n"])
        clean = all_.keys() - toxic.keys()
        yield pd.DataFrame([(stem, 0, all_[stem]) for stem in clean], columns=["stem", "toxic", "n"])

    share = examples.agg(F.avg("toxic")).first()[0]
    counts = examples.select("text", "toxic").mapInPandas(count, "stem string, toxic long, n long")
    clean = F.col("n") - F.col("toxic")
    evidence = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * share))
        + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - share)))).otherwise(0)
    )
    marked = (
        counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where((F.col("toxic") >= 0.9 * F.col("n")) & (evidence >= min_evidence))
        .orderBy(evidence.desc(), "stem").limit(max_stems)
    )
    return frozenset(row["stem"] for row in marked.collect())


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model; without trees, every text gets the ``constant`` score."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0

    def score(self, documents: DataFrame, text_column: str = "text", score_column: str = "score") -> DataFrame:
        """Add the probability that a text is toxic.

        Null and empty texts get one too. Very long texts are measured whole, in
        parts. Repeated rows get equal scores, an empty table stays empty, and an
        existing column named like the score is replaced.
        """
        bound_batches(documents.sparkSession)
        if self.trees is None:
            return documents.withColumn(score_column, F.lit(self.constant))
        rows = documents.select(
            F.struct("*").alias("row"), _features_of(F.col(text_column), self.lexicon).alias("features")
        )
        judged = self.calibration.transform(_judged(self.trees, rows))
        kept = [F.col("row")[c].alias(c) for c in documents.columns if c != score_column]
        return judged.select(*kept, F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias(score_column))


def _judged(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw_score", vector_to_array("probability")[1])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 20_000,
    min_evidence: float = 18.0,
    max_stems: int = 5_000,
) -> ToxicityModel:
    """Fit lexicon, trees and calibration to the labelled documents.

    About ``max_examples`` labelled rows are used, those first in hash order;
    a quarter of them calibrates. A stem enters the lexicon if nine in ten of
    its documents are toxic and the log-likelihood ratio for that reaches
    ``min_evidence``; if more than ``max_stems`` do, those with the most evidence
    are taken, so that the lexicon fits every worker. Texts of any length count
    whole, null ones as empty, and repeated rows each count. Labels other than 0
    and 1 are ignored. If all labels
    agree, the model gives their value to every text, or 0 without labels.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    known = known.where(F.col("toxic").isin(0, 1))
    part = min(1.0, max_examples / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(part * 1_000_000))
    examples = (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(sample), "id")
        .withColumn("calibrates", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(4)) == 0)
        .checkpoint()
    )
    seen = {(row[0], row[1]) for row in examples.select("toxic", "calibrates").distinct().collect()}
    if len({toxic for toxic, _ in seen}) < 2:
        return ToxicityModel(frozenset(), None, None, float(any(toxic for toxic, _ in seen)))
    apart = len(seen) == 4  # both labels on both sides
    training = examples.where(~F.col("calibrates")) if apart else examples
    calibrating = examples.where("calibrates") if apart else examples

    insults = frozenset(max(stems(word), key=len) for word in INSULTS)
    lexicon = insults | _learn_lexicon(training, min_evidence, max_stems)
    vector = _features_of(F.col("text"), lexicon).alias("features")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(
        training.select("toxic", vector).checkpoint()
    )
    calibration = IsotonicRegression(featuresCol="raw_score", labelCol="toxic", predictionCol="calibrated").fit(
        _judged(trees, calibrating.select("toxic", vector)).select("raw_score", F.col("toxic").cast("double"))
    )
    return ToxicityModel(lexicon, trees, calibration)
