"""A unigram model, written by hand, encodes as SentencePiece does."""

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_file

from ledgerframe.llm.piece_encoding import PieceCodec, check_parity
from ledgerframe.llm.piece_model import BYTE, CONTROL, NORMAL, UNIGRAM, UNKNOWN

WORDS = ["▁the", "▁then", "the", "hen", "en", "▁a", "an", "and", "▁and", "nd", "**", "é", "▁", "he", "th", "<", ">", "0x", "un"]


def handmade(byte_fallback):
    """A small model whose scores are chosen, not learned; no two ways to cut a word score alike."""
    model = model_file.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = UNIGRAM, byte_fallback
    model.normalizer_spec.remove_extra_whitespaces = False
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)] if byte_fallback else []
    pieces += [(word, -3 - 0.37 * i**0.7, NORMAL) for i, word in enumerate(WORDS)]
    pieces += [(letter, -11 - 0.13 * i**1.1, NORMAL) for i, letter in enumerate("adehnkstux*0123456789ABCDEF")]
    for text, score, kind in pieces:
        model.pieces.add(piece=text, score=score, type=kind)
    return model.SerializeToString()


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_models_encode_alike(byte_fallback):
    data, rng = handmade(byte_fallback), random.Random(2)
    check_parity(data)
    parts = ["the", "then", " and", " ", "  ", "é", "世", "<unk>", "<s>", "<0x41>", "***", "sand", "x", "\n", "hen"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)]
    theirs, codec = sentencepiece.SentencePieceProcessor(model_proto=data), PieceCodec(data)
    different = [t for t, ids in zip(texts, codec.encode(texts)) if theirs.encode(t) != ids.tolist()]
    # Where two of three stars form a piece, either pair may be taken: both ways have the same score.
    assert all("***" in t for t in different)
    if byte_fallback:
        assert all(codec.decode(ids.tolist()) == t for t, ids in zip(texts, codec.encode(texts)))
