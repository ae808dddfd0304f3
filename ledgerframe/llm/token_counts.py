"""Token counts of whole texts for a byte-level BPE tokenizer, without encoding every word.

A pre-tokenizer cuts a text into words, and merges never leave a word. Which
vocabulary strings encode alone as a single token is worked out once, ahead
of the job. Words among them count as one token; only the others are merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerframe.llm.batches import bound_batches

# The split pattern of byte-level BPE tokenizers; \p{White_Space} is what they take as white space.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
KNOWN_WORDS = 200_000
GROUP_WORDS = 100_000
TEXTS = 64


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    texts = [text for text in tokenizer.decode_batch([[i] for i in ids]) if text and PRE_TOKEN.fullmatch(text)]
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(
        text for text, encoding in zip(texts, found) if len(encoding.ids) == 1 and len(PRE_TOKEN.findall(text)) == 1
    )


class TokenCounter:
    """Counts tokens as the tokenizer described by ``definition`` (its JSON file) makes them."""

    def __init__(self, definition: str, whole: frozenset[str]) -> None:
        parts = json.loads(definition)
        splitter, added = parts["pre_tokenizer"] or {}, parts["added_tokens"]
        plain = not parts["normalizer"] and splitter.get("type") == "ByteLevel" and splitter["use_regex"]
        odd = any(token[k] for token in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if not plain or splitter["add_prefix_space"] or odd:
            raise ValueError("only byte-level BPE tokenizers with the usual split pattern can be counted")
        self.tokenizer, self.whole = Tokenizer.from_str(definition), whole
        specials = sorted((token["content"] for token in added), key=len, reverse=True)  # the longest one counts
        self.added = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        self.known = dict.fromkeys(whole, 1)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; strings of added tokens inside a text count as one each."""
        counts = np.zeros(len(texts), np.int64)
        words = self._words(texts, counts)
        while group := list(islice(words, TEXTS)):
            self._merge(set(chain.from_iterable(found for _, found in group)))
            for i, found in group:
                counts[i] += sum(map(self.known.__getitem__, found))
        return counts

    def _words(self, texts: list[str], counts: np.ndarray) -> Iterator[tuple[int, list[str]]]:
        for i, text in enumerate(texts):
            parts = self.added.split(text)
            counts[i] += len(parts) - 1
            for part in parts:
                if len(part) < GROUP_WORDS:
                    yield i, PRE_TOKEN.findall(part)
                else:
                    found = (match[0] for match in PRE_TOKEN.finditer(part))
                    while some := list(islice(found, GROUP_WORDS)):
                        yield i, some

    def _merge(self, words: set[str]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known = dict.fromkeys(self.whole, 1)
        new = [word for word in words if word not in self.known]
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, found)))


def count_tokens(
    documents: DataFrame, definition: str, *, text_column: str = "text", count_column: str = "n_tokens"
) -> DataFrame:
    """Add the number of tokens of whole texts, without begin, end, truncation or padding.

    ``definition`` is the content of a ``tokenizers`` JSON file, read where the
    job starts and sent along. Null and empty texts have no tokens. Existing
    columns stay, but for one named like the result; repeated rows are counted
    like others, and an empty table stays empty.
    """
    whole = whole_tokens(Tokenizer.from_str(definition))
    bound_batches(documents.sparkSession)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(definition, whole)
        for texts in batches:
            yield pd.Series(counter.count(texts.fillna("").tolist()))

    return documents.withColumn(count_column, counted(F.col(text_column)))
