"""Tokenizers against their libraries, toxicity by held-out accuracy, and the pipeline."""

import os
import random
import sys
import unicodedata
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerframe.llm import queries
from ledgerframe.llm.piece_encoding import PieceCodec, check_parity, decoded, encode_documents
from ledgerframe.llm.token_counts import TokenCounter, count_tokens, whole_tokens
from ledgerframe.llm.toxicity import features, fit_toxicity, parts

# Made-up texts with odd spacing, rare characters and strings of special tokens.
ODD_TEXTS = [
    "", " ", "  a   b ", "\n\n x\ty ", "it's 12 o'clock!!", "▁▁ a▁b", "<s> </s> <unk> <0x41>", "a<|endoftext|> b<|endoftext|>",
    "नमस्ते ​  x", "\U0001f600\U0001f600 é é", "\x00\x1c\x85  z", "word " * 3000,
]


@pytest.fixture(scope="module")
def piece_model():
    return queries.vocabulary(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def byte_bpe():
    return queries.vocabulary(queries.BYTE_BPE).decode()


def test_pieces_equal_sentencepiece_and_decode_back(spark, piece_model, monkeypatch):
    check_parity(piece_model)
    monkeypatch.setattr("ledgerframe.llm.piece_encoding.GROUP_CHARS", 50)
    codec, theirs = PieceCodec(piece_model), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    encoded = [ids.tolist() for ids in codec.encode(ODD_TEXTS)]
    assert encoded == theirs.encode(ODD_TEXTS)
    assert [codec.decode(ids) for ids in encoded] == [theirs.decode(ids) for ids in encoded]
    assert [codec.tokenizer.decode(ids, skip_special_tokens=False) for ids in encoded[:4]] == ODD_TEXTS[:4]

    table = spark.createDataFrame([(1, "a b", 1), (1, "a b", 1), (2, None, 2), (3, "", 3)], "doc_id long, text string, ids int")
    out = encode_documents(table, piece_model).withColumn("back", decoded(F.col("ids"), piece_model)).collect()
    assert [(r.doc_id, r.ids, r.back) for r in out] == [
        (1, theirs.encode("a b"), "a b"), (1, theirs.encode("a b"), "a b"), (2, [], ""), (3, [], "")
    ]
    assert encode_documents(table.limit(0), piece_model).count() == 0


def test_token_counts_equal_the_library(spark, byte_bpe, monkeypatch):
    tokenizer = Tokenizer.from_str(byte_bpe)
    letters = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co")]
    texts = ODD_TEXTS + [between.join(letters[i : i + 500]) for between in ("", " ", "a") for i in range(0, len(letters), 500)]
    monkeypatch.setattr("ledgerframe.llm.token_counts.GROUP_WORDS", 200)
    counter = TokenCounter(byte_bpe, whole_tokens(tokenizer))
    assert len(counter.whole) > 40_000
    found, want = counter.count(texts).tolist(), [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [t[:40] for t, a, b in zip(texts, found, want) if a != b] == []
    table = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert [r.n_tokens for r in count_tokens(table, byte_bpe).collect()] == [0, 2]
    assert count_tokens(table.limit(0), byte_bpe).count() == 0


def test_texts_are_measured_in_parts_without_loss(monkeypatch):
    monkeypatch.setattr("ledgerframe.llm.toxicity.PART_CHARS", 10)
    text = "You STUPID clown! " * 20
    assert "".join(parts(text)) == text
    hits, density, near, *_ = features(text, frozenset({"stupid", "clown"}))
    assert hits > 3 and density == pytest.approx(2 / 3) and near > 0.4
    assert features(None, frozenset({"clown"})) == features("", frozenset({"clown"})) == [0.0] * 8


def test_toxicity_holds_on_documents_it_has_not_seen(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(2000)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(5, 80))
        toxic = i % 5 == 0
        if toxic:  # invented insults that share a stem
            text += ["zorg" + rng.choice(words) for _ in range(2)]
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic), "x"))
    rows += [(1000, None, None, "x"), (1001, "", 0, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = fit_toxicity(table, table.where("doc_id % 4 != 2"))
    scored = model.score(table).where("doc_id % 4 = 2 OR doc_id >= 1000").collect()
    wrong = [r.doc_id for r in scored if (r.score >= 0.3) != bool(r.toxic)]
    assert len(wrong) <= 3 and {1000, 1001}.isdisjoint(wrong) and all(0 <= r.score <= 1 for r in scored)
    assert fit_toxicity(table, table.limit(0)).score(table).where("score = 0").count() == len(rows)
    assert fit_toxicity(table, table.where("toxic = 1")).constant == 1.0


def test_pipeline_filters_groups_mixes_and_encodes(spark, tables_root):
    base = str(tables_root / "sf0.001")
    docs, seen = queries.read(spark, base, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base).checkpoint()
        seen.append(docs)
    toxic, unique, mixed, encoded = seen
    assert toxic.columns == unique.columns == mixed.columns == list(corpus_pipeline.COLUMNS)
    assert unique.count() == unique.select("doc_id").distinct().count() < toxic.count() <= 200
    assert mixed.join(unique, "doc_id", "left_anti").count() == 0
    assert encoded.count() == mixed.count() and encoded.where("n_tokens = 0").count() == 0


def test_one_of_repeated_documents_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (3, "other words here now"), (None, "a b c d")]
    table = spark.createDataFrame([(*r, "en", "s", 7) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "3", "None"]
