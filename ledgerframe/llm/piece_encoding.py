"""Encode and decode whole documents with a SentencePiece model, on the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerframe.llm.batches import bound_batches
from ledgerframe.llm.piece_model import BYTE, SPACE, UNIGRAM, build, parse, splits_at_spaces

SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_START = re.compile(f"[^{SPACE}]{SPACE}")
KNOWN_SEGMENTS = 150_000
GROUP_CHARS = 250_000
WORDS_AT_ONCE = 2_000


class PieceCodec:
    """Token ids of texts and back, for the bytes of one model file."""

    def __init__(self, data: bytes) -> None:
        model = parse(data)
        self.tokenizer = build(model)
        # Words encode alike wherever they stand, so each is encoded once while it is remembered.
        self.by_segment = splits_at_spaces(model) and not self.tokenizer.get_added_tokens_decoder()
        self.words = Tokenizer(self.tokenizer.model)
        self.known: dict[str, bytes] = {}
        self.prefixed = model.add_dummy_prefix
        self.only_marks_spaces = (
            self.prefixed and model.escape_whitespaces and not model.charsmap and not model.remove_extra_whitespaces
        )
        self.bytes = [
            bytes([int(text[1:-1], 16)]) if kind == BYTE else text.replace(SPACE, " ").encode()
            for text, _, kind in model.pieces
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids without begin or end; the library encodes on as many threads as it is allowed."""
        if not self.by_segment:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(encoding.ids, np.int32) for encoding in found]
        encoded: list[list[bytes]] = [[] for _ in texts]
        for group in self._groups(texts):
            self._learn(set(chain.from_iterable(segments for _, segments in group)))
            for i, segments in group:
                encoded[i].append(b"".join(map(self.known.__getitem__, segments)))
        return [np.frombuffer(b"".join(ids), np.int32) for ids in encoded]

    def _normal(self, text: str) -> str:
        if self.only_marks_spaces:
            return (SPACE + text if text else "").replace(" ", SPACE)
        return self.tokenizer.normalizer.normalize_str(text)

    def _groups(self, texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
        """Numbered texts as segments, in groups of bounded size; a long text continues in the next group."""
        group, chars = [], 0
        for i, text in enumerate(texts):
            text, start = self._normal(text), 0
            while start < len(text) or not start:
                cut = WORD_START.search(text, start + GROUP_CHARS - chars)
                end = cut.end() - 1 if cut else len(text)
                group.append((i, SEGMENT.findall(text, start, end)))
                chars, start = chars + end - start, max(end, 1)
                if chars >= GROUP_CHARS:
                    yield group
                    group, chars = [], 0
        yield group

    def _learn(self, segments: set[str]) -> None:
        if len(self.known) > KNOWN_SEGMENTS:
            self.known.clear()
        new = [segment for segment in segments if segment not in self.known]
        for part in batched(new, WORDS_AT_ONCE):
            for segment, encoding in zip(part, self.words.encode_batch_fast(part, add_special_tokens=False)):
                self.known[segment] = array("i", encoding.ids).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The normalised text that ids stand for."""
        text = b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text[:1] == " " else text


@lru_cache(maxsize=1)
def _codec(data: bytes) -> PieceCodec:
    # Spark names the cores of a task in OMP_NUM_THREADS; the library's threads keep to them too.
    os.environ.setdefault("RAYON_NUM_THREADS", os.environ.get("OMP_NUM_THREADS", "0"))
    return PieceCodec(data)


def equally_good(ids: list[int], others: list[int], scores: list[float]) -> bool:
    """Whether two encodings have the same total score, but for rounding to single precision."""
    totals = [sum(scores[i] for i in side) for side in (ids, others)]
    return abs(totals[0] - totals[1]) <= 1e-5 * max(1.0, *map(abs, totals))


def check_parity(data: bytes) -> None:
    """Raise unless the rebuilt tokenizer encodes as SentencePiece does.

    The texts compared are made of all pieces of the vocabulary, in several
    orders and spacings, with rare and unknown characters between them. Of
    encodings with the same total score, a unigram model may choose either:
    SentencePiece's choice there depends on how sums round over the whole text.
    """
    model = parse(data)
    scores = [score for _, score, _ in model.pieces]
    pieces = [text.replace(SPACE, " ") for text, *_ in model.pieces]
    joined = [between.join(pieces[i::499]) for between in ("", " ", "  \n", "é世\U0001f600") for i in range(499)]
    theirs = sentencepiece.SentencePieceProcessor(model_proto=data)
    texts, codec = ["", " ", "\t", *joined], _codec(data)
    for text, ids in zip(texts, codec.encode(texts)):
        wanted, ids = theirs.encode(text), ids.tolist()
        tie = model.kind == UNIGRAM and codec.decode(ids) == codec.decode(wanted) and equally_good(ids, wanted, scores)
        if wanted != ids and not tie:
            raise ValueError(f"the rebuilt tokenizer differs from SentencePiece on {text[:80]!r}")


def encode_documents(
    documents: DataFrame, model: bytes, *, text_column: str = "text", ids_column: str = "ids"
) -> DataFrame:
    """Add the token ids of whole texts, as SentencePiece gives them without begin or end.

    ``model`` is the content of a SentencePiece model file, read where the
    job starts and sent along, so executors need no file. Null and empty texts
    have no ids, and very long ones are encoded whole, in parts. Existing columns stay, but for one named like the result;
    repeated rows are encoded like others, and an empty table stays empty.
    """
    check_parity(model)
    bound_batches(documents.sparkSession)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model)
        for texts in batches:
            yield pd.Series(codec.encode(texts.fillna("").tolist()), dtype=object)
        codec.known.clear()  # the worker may serve other jobs next

    return documents.withColumn(ids_column, encode(F.col(text_column)))


def decoded(ids: Column, model: bytes) -> Column:
    """The text that a column of token ids stands for."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(_codec(model).decode, na_action="ignore")

    return decode(ids)
