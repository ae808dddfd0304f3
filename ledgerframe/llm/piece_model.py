"""Rebuild a SentencePiece model as a tokenizer of the ``tokenizers`` library.

The model file is a protocol buffer. Only the fields that decide how a text
is encoded are read: the pieces with their scores and types, the model type
and byte fallback of the trainer, and the normaliser's settings. From them
``build`` makes an equivalent tokenizer, unigram or BPE.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE = "▁"
# Pieces that no text may match begin with this character, which is reserved and stands in no text.
HIDDEN = "\uffff"
NEVER = -1e6
# Values of the model file's enumerations.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass
class PieceModel:
    """What a SentencePiece model file says about encoding."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True
    escape_whitespaces: bool = True

    def unknown_id(self) -> int:
        return next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value, at
        shift += 7


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protocol buffer message."""
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        wire = key & 7
        if wire == 0:
            value, at = _varint(data, at)
        else:
            size = {1: 8, 5: 4}.get(wire)
            if size is None:
                if wire != 2:
                    raise ValueError(f"not a SentencePiece model: wire type {wire}")
                size, at = _varint(data, at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def parse(data: bytes) -> PieceModel:
    """Read the bytes of a ``.model`` file."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece[1].decode("utf-8"), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            normalizer = dict(_fields(value))
            model.charsmap = normalizer.get(2, b"")
            model.add_dummy_prefix = bool(normalizer.get(3, 1))
            model.remove_extra_whitespaces = bool(normalizer.get(4, 1))
            model.escape_whitespaces = bool(normalizer.get(5, 1))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError(f"only unigram and BPE models can be rebuilt, not model type {model.kind}")
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score first.

    SentencePiece joins the neighbours whose union scores highest, the
    leftmost pair on a tie; a merge list in score order does the same.
    """
    scores = {text: score for text, score, kind in model.pieces if kind in (NORMAL, USER_DEFINED, UNUSED)}
    found = [
        (-score, text[:cut], text[cut:])
        for text, score in scores.items()
        for cut in range(1, len(text))
        if text[:cut] in scores and text[cut:] in scores
    ]
    found.sort(key=lambda merge: merge[0])
    return [(left, right) for _, left, right in found]


def splits_at_spaces(model: PieceModel) -> bool:
    """Whether no piece holds a space marker after another character.

    Then no merge crosses from one word to the next, so a text may be cut
    before each run of markers and every part encoded on its own.
    """
    return all(SPACE not in text.lstrip(SPACE) for text, _, kind in model.pieces if kind == NORMAL)


def _unigram(model: PieceModel) -> models.Unigram:
    """The pieces with their scores, such that a text matches only pieces that stand for text.

    Byte pieces must keep their names, so that unknown characters fall back to
    them; a score below all others keeps them from matching a text like ``<0x41>``,
    as long as the vocabulary has its characters.
    """
    vocabulary = [
        (HIDDEN + text, 0.0) if kind in (UNKNOWN, CONTROL, UNUSED) else (text, NEVER if kind == BYTE else score)
        for text, score, kind in model.pieces
    ]
    return models.Unigram(vocabulary, model.unknown_id(), model.byte_fallback)


def build(model: PieceModel) -> Tokenizer:
    """The equivalent tokenizer; it adds no begin or end token."""
    ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
    if model.kind == UNIGRAM:
        core = _unigram(model)
    else:
        core = models.BPE(
            ids, _merges(model), unk_token=model.pieces[model.unknown_id()][0],
            fuse_unk=True, byte_fallback=model.byte_fallback,
        )
    tokenizer = Tokenizer(core)
    steps = []
    if model.charsmap:
        steps.append(normalizers.Precompiled(model.charsmap))
    if model.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE if model.escape_whitespaces else " "))
    if model.escape_whitespaces:
        steps.append(normalizers.Replace(" ", SPACE))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if splits_at_spaces(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    user_defined = [text for text, _, kind in model.pieces if kind == USER_DEFINED]
    tokenizer.add_tokens([AddedToken(text, normalized=True) for text in user_defined])
    tail = [decoders.Strip(" ", 1, 0)] if model.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *tail]
    )
    return tokenizer
