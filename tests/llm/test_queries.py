"""The jobs over whole tables, against plain Python on the tables with missing, odd and repeated values."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from ledgerframe.llm import queries

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the vocabulary files")


@pytest.fixture(scope="module")
def base(tables_root):
    return str(tables_root / "odd")


def rows_of(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def documents(base):
    return rows_of(base, "documents")


def words(text):
    return (text or "").encode().split()


def components(nodes, linked):
    """Lowest node that each can reach, for nodes in ascending order."""
    root = {n: n for n in nodes}
    for a, b in linked:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()} if low != high else root
    return root


def vectors(base):
    """Finite vectors by id."""
    held = {r["vec_id"]: (r["label"], r["embedding"]) for r in rows_of(base, "embeddings")}
    return {i: (k, v) for i, (k, v) in held.items() if v and all(x is not None and math.isfinite(x) for x in v)}


def test_embedding_near_duplicates(spark, base):
    fine = vectors(base)
    ids = sorted(i for i, (label, v) in fine.items() if label is not None and any(v))
    unit = np.array([fine[i][1] for i in ids], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.98)) if a != b and fine[ids[a]][0] == fine[ids[b]][0]]
    counts, root = Counter(a for a, _ in linked), components(ids, linked)
    got = queries.embedding_near_duplicates(spark, base).collect()
    assert {r.vec_id for r in got} == {r["vec_id"] for r in rows_of(base, "embeddings")}
    for r in got:
        assert (r.n_links, r.component_id) == (counts[r.vec_id], root.get(r.vec_id, r.vec_id))
        assert r.kept == (r.vec_id == r.component_id)


def test_source_mix(spark, base, documents):
    got = queries.source_mix(spark, base).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((d["doc_id"], len(words(d["text"]))) for d in documents)
    sizes, taken, target = Counter(), Counter(), {}
    for d in documents:
        sizes[d["source"]] += len(words(d["text"]))
    for r in got:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(taken[s] == round(t) for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_toxicity_scores(spark, base, documents):
    got = queries.toxicity_scores(spark, base).collect()
    assert sorted(r.doc_id for r in got) == sorted(d["doc_id"] for d in documents)
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_document_near_duplicates(spark, base, documents):
    prints = {}
    for d in documents:
        held = words(re.sub("[A-Z]+", lambda m: m[0].lower(), d["text"] or ""))
        shingles = [b" ".join(held[i : i + 3]) for i in range(max(1, len(held) - 2))] if held else []
        ones = Counter(bit for s in shingles for bit in range(64) if xxhash.xxh64_intdigest(s, 42) >> bit & 1)
        prints[d["doc_id"]] = sum(1 << bit for bit, n in ones.items() if 2 * n > len(shingles))
    distinct = np.array(sorted(set(prints.values())), np.uint64)
    near = np.bitwise_count(distinct[:, None] ^ distinct) <= 2
    root = components(distinct.tolist(), [(int(distinct[a]), int(distinct[b])) for a, b in zip(*near.nonzero()) if a < b])
    lowest = defaultdict(lambda: math.inf)
    for i, p in prints.items():
        lowest[root[p]] = min(lowest[root[p]], i)
    got = queries.document_near_duplicates(spark, base).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", lowest[root[p]]) for i, p in prints.items()}


def test_document_pieces_and_token_counts(spark, base, documents):
    folder, texts = Path(os.environ["TOKENIZER_DIR"]), {d["doc_id"]: d["text"] or "" for d in documents}
    pieces = sentencepiece.SentencePieceProcessor(model_file=str(folder / queries.PIECE_MODEL))
    for r in queries.document_pieces(spark, base).collect():
        ids = pieces.encode(texts[r.doc_id])
        assert (r.ids, r.n_tokens) == (ids, len(ids)) and r.round_trip == (pieces.decode(ids) == texts[r.doc_id])
    tokens = Tokenizer.from_file(str(folder / queries.BYTE_BPE))
    for r in queries.document_token_counts(spark, base).collect():
        n = len(tokens.encode(texts[r.doc_id], add_special_tokens=False))
        assert tuple(r)[1:] == (len(texts[r.doc_id].encode()), n, n > 512)


def test_nearest_embeddings(spark, base):
    fine = vectors(base)
    ids = np.array(sorted(fine))
    grid = np.floor(np.array([fine[i][1] for i in ids.tolist()], np.float64) * 64).astype(np.int64)
    want = []
    for at in (ids % 20 == 0).nonzero()[0]:
        scores = grid @ grid[at]
        best = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != ids[at])[:20]
        want += [(int(ids[at]), rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, base).collect())) == want


def test_document_shards(spark, base, documents):
    got = queries.document_shards(spark, base).collect()
    texts = {d["doc_id"]: d["text"] for d in documents}
    slots = defaultdict(list)
    for r in got:
        text = texts[r.doc_id]
        assert r.size == len((text or "").encode()) + 8 and r.law == "rows" and r.grown_shard is None
        assert r.text_crc32 == (None if text is None else zlib.crc32(text.encode()))
        slots[r.shard].append(r.slot)
    assert len(got) == len(documents) and sorted(slots) == list(range(24))
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_chat_texts(spark, base):
    chats = defaultdict(set)
    for r in rows_of(base, "conversations"):
        chats[r["conv_id"]].add((r["turn"], r["role"], r["text"]))
    got = {r.conv_id: r for r in queries.chat_texts(spark, base).collect()}
    assert got.keys() <= chats.keys()
    for conv_id, held in chats.items():
        if len({turn for turn, *_ in held}) < len(held):
            continue  # turns with one number have no order of their own
        ordered = sorted(held, key=lambda t: (t[0] is not None, t[0]))
        chat = "".join(f"<|{role or 'user'}|>\n{text or ''}\n" for _, role, text in ordered)
        assert got[conv_id].chat == chat if conv_id in got else any(r.chat.startswith(chat) for r in got.values())


def test_url_verdicts(spark, base):
    pages = {p["page_id"]: p["url"] for p in rows_of(base, "pages")}
    for r in queries.url_verdicts(spark, base).collect():
        _, found, rest = (pages[r.page_id] or "").partition("://")
        host, path = re.match("([^/?#]*)([^?#]*)", rest if found else "").groups()
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [
            (len(rule), rule, verdict) for verdict, rule in queries.URL_RULES
            if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
        ]
        assert tuple(r)[1:] == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_documents_without_repeats(spark, base, documents):
    seen, want = set(), {}
    for d in sorted(documents, key=lambda d: d["doc_id"]):
        held, gone = words(d["text"]), set()
        for at in range(len(held) - 19):
            key = tuple(held[at : at + 20])
            gone |= set(range(at, at + 20)) if key in seen else set()
            seen.add(key)
        kept = b" ".join(w for i, w in enumerate(held) if i not in gone)
        want[d["doc_id"]] = (len(held), len(gone), sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeats(spark, base).collect()} == want


