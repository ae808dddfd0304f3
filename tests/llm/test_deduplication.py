"""Near-duplicate operators against brute force on small rows, odd ones included."""

import numpy as np
import pytest
import xxhash

from ledgerframe.operators.components import connected_components
from ledgerframe.llm.simhash import fingerprint, linked_in_list, simhash_groups
from ledgerframe.llm.vector_join import near_duplicate_vectors, useful_pivots


def lowest_reachable(links):
    """The lowest index that each row of a square link matrix reaches."""
    reach = np.array(links, bool) | np.eye(len(links), dtype=bool)
    while True:
        further = (reach.astype(np.int64) @ reach) > 0
        if (further == reach).all():
            return reach.argmax(axis=1)
        reach = further


@pytest.mark.parametrize("edges", [
    [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7), (9, 8), (8, 9), (4, 4), (None, 3)],
    [(50, i) for i in range(10, 90)] + [(91, 90)],
])
def test_components_reach_the_lowest_node(spark, edges):
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = sorted({n for edge in edges if None not in edge for n in edge})
    links = [[(a, b) in edges or (b, a) in edges for b in nodes] for a in nodes]
    assert [found.get(n, n) for n in nodes] == [nodes[i] for i in lowest_reachable(links)]


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("tile_rows, copy_cost", [(16384, 1000), (7, 0)])
def test_vector_links_equal_brute_force(spark, monkeypatch, tile_rows, copy_cost):
    monkeypatch.setattr("ledgerframe.llm.vector_join.COPY_COST", copy_cost)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(scale=0.07, size=16)).tolist() for i in range(150)]
    vectors += [vectors[0]] * 9 + [[2 * x for x in vectors[1]]] + rng.normal(size=(40, 16)).tolist()
    rows = [(i, v, i % 12 % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.1]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    out = near_duplicate_vectors(table, tile_rows=tile_rows).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out}

    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows[: len(vectors)]])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    roots = lowest_reachable(links)
    np.fill_diagonal(links, False)
    assert len(out) == len(rows) and links.sum() > 100
    assert {i: got[i] for i in range(len(vectors))} == {
        i: (int(links[i].sum()), int(roots[i]), bool(roots[i] == i)) for i in range(len(vectors))
    }
    assert got[1006] == (1, 1006, True) and got[1007] == (1, 1006, False)  # a pair of its own length
    assert all(got[i] == (0, i, True) for i in (1000, 1001, 1002, 1003, 1004, 1005, 2000))


def test_vector_links_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int, n_links int, vector string"
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    twice = [(1, [1.0, 0.0], 1, 7, "x")] * 2 + [(None, [1.0, 0.0], 1, 7, "x")]
    out = near_duplicate_vectors(spark.createDataFrame(twice, schema)).collect()
    assert sorted(map(tuple, out), key=str) == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, False)]


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_long_short_and_blank_texts(monkeypatch):
    texts = ["", " \t\n", "One", "one TWO", "Ä b\x0bc", "ä b c", " ".join(f"w{i % 50}" for i in range(1000))]
    monkeypatch.setattr("ledgerframe.llm.simhash.CHUNK_WORDS", 64)
    assert [fingerprint(t.encode(), 3) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_lists_span_all_links_within_two_bits():
    values = np.array([0, 1, 3, 7, 0x1F, 0x7000, 0x7001, 1 << 63], np.uint64).view(np.int64)
    edges = linked_in_list(values, 2)
    index = {v: i for i, v in enumerate(values.tolist())}
    joined = np.zeros((8, 8), bool)
    for a, b in edges:
        joined[index[a], index[b]] = joined[index[b], index[a]] = True
    close = np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)) <= 2
    assert lowest_reachable(joined).tolist() == lowest_reachable(close).tolist()


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [f"word{i}" for i in rng.integers(0, 500, 400)]
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(0, 400, 8)]
    texts += [" ".join(f"x{n}" for n in rng.integers(0, 900, 60)) for _ in range(60)] + ["", None, " ", texts[3]]
    rows = [(len(texts) - i, t, "a", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, id int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(table).collect()}
    rows.sort()
    marks = np.array([plain_fingerprint(t or "") for _, t, *_ in rows], np.uint64)
    roots = lowest_reachable(np.bitwise_count(marks[:, None] ^ marks) <= 2)
    assert got == {row[0]: (f"{int(m):016x}", rows[r][0]) for row, m, r in zip(rows, marks, roots)}
    assert len(set(roots)) < len(rows) - 10
    assert simhash_groups(table.limit(0)).count() == 0


def test_pivots_are_used_where_they_save_work():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    clustered = [v for v in centres.repeat(20, axis=0) + rng.normal(size=(800, 16)) * 0.01]
    scattered = [v for v in rng.normal(size=(800, 64))]
    for vectors in (clustered, scattered):
        rng.shuffle(vectors)
    assert useful_pivots(clustered[:64], clustered, 0.2, 10**7) > 1
    assert useful_pivots(scattered[:64], scattered, 0.2, 10**5) == 1
