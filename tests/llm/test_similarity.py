"""Near copies, vector links, nearest vectors and components against brute force."""

import math
import random

import numpy as np
import pytest

from hackney.llm import near_copies
from hackney.llm.components import connected_components
from hackney.llm.near_copies import drop_near_copies, group_near_copies
from hackney.llm.nearest import nearest_vectors
from hackney.llm.vector_links import link_vectors


def _groups(n, linked):
    root = list(range(n))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        root[max(top(a), top(b))] = min(top(a), top(b))
    return [top(x) for x in range(n)]


def test_components_of_a_chain_a_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 if i <= 40 else 100 for i in [*range(41), *range(100, 130)]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size, percent, block", [(3, 85, 256), (5, 80, 256), (5, 80, 8)])
def test_near_copies_equal_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_copies, "_BLOCK", block)  # families of more texts are compared through their central texts
    rng = random.Random(size)
    texts = [None, "", "  ", "one", "one", "One", "one two"]
    for base in range(6):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice((12, 60, 400)))]
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _groups(len(sets), linked)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row_key string")
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in group_near_copies(docs, size, percent).collect()}
    assert got == {i: (expected[i], len(sets[i])) for i in range(len(sets))}
    kept = drop_near_copies(docs, size, percent)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_near_copies_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert group_near_copies(docs).count() == 3 and group_near_copies(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [c + rng.normal(size=16) * s for c in centres for s in (0, 0, 0.1, 0.3, 0.4, 0.5)] + [centres[0] + rng.normal(size=16) * 0.05 for _ in range(80)]
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] * 16]
    values = [(i, [float(x) for x in r]) for i, r in enumerate(rows)] + [(len(rows) + i, v) for i, v in enumerate(odd)]
    good = np.array([v for _, v in values[:len(rows)]], dtype=np.float32).astype(float)
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    return spark.createDataFrame(values, "vec_id long, embedding array<float>"), good @ good.T, len(odd)


def test_vector_links_equal_all_pairs(spark, vectors):
    df, cosines, n_odd = vectors
    linked = (cosines >= 0.9) & ~np.eye(len(cosines), dtype=bool)
    groups = _groups(len(cosines), zip(*np.nonzero(linked)))
    expected = {i: (int(linked[i].sum()), groups[i]) for i in range(len(groups))} | {len(groups) + i: (0, len(groups) + i) for i in range(n_odd)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()} == expected
    assert link_vectors(df.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark, vectors):
    df, cosines, _ = vectors
    n = len(cosines)
    longer = df.where(f"vec_id < {n // 2}").selectExpr("vec_id + 10000 AS vec_id", "concat(embedding, array(0f, 0f)) AS embedding")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df.where(f"vec_id < {n}").unionByName(longer)).collect()}
    for first, part in ((0, cosines), (10000, cosines[:n // 2, :n // 2])):
        linked = (part >= 0.9) & ~np.eye(len(part), dtype=bool)
        groups = _groups(len(part), zip(*np.nonzero(linked)))
        assert {i: got[first + i] for i in range(len(part))} == {i: (int(linked[i].sum()), first + groups[i]) for i in range(len(part))}


def test_nearest_vectors_reach_the_recall(spark, vectors):
    df, cosines, _ = vectors
    exact = {}
    for q in range(0, len(cosines), 10):
        order = sorted((i for i in range(len(cosines)) if i != q), key=lambda i: (-round(cosines[q, i], 12), i))
        exact[q] = order[:5]
    queries = df.where("vec_id % 10 = 0")
    for relax, least in ((1.0, 1.0), (4.0, 0.9)):
        found = {}
        for r in nearest_vectors(df, queries, relax=relax, shard_rows=100).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
        assert np.mean([len(set(found[q]) & set(exact[q])) / 5 for q in exact]) >= least
    assert nearest_vectors(df.limit(3), queries.limit(1)).count() == 2


def test_nearest_vectors_find_copies_of_a_repeated_row(spark):
    copies = [(1, [1.0, 2.0])] * 9 + [(i, [1.0, 2.0]) for i in (2, 2, 3, 4, 5, 6, 7)] + [(i, [1.0, 1.0 + i]) for i in range(10, 20)]
    df = spark.createDataFrame(copies, "vec_id long, embedding array<float>")
    for query, expected in ((1, [2, 2, 3, 4, 5]), (7, [1] * 5)):
        found = nearest_vectors(df, df.where(f"vec_id = {query}"), relax=1.0).orderBy("rank").collect()
        assert [r.vec_id for r in found] == expected
