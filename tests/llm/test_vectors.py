"""Operators on embeddings against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.spherical_filters import ProductCode, near_duplicate_vectors
from shelfwise.llm.topk_search import search_blocks, top_k_search

SCHEMA = "vec_id long, embedding array<float>, id string, unit string, length int"
ODD = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] * 4), (904, [float("nan")] * 8), (905, [float("inf")] * 8), (None, [1.0] * 8)]


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "a", "b", 1) for i, v in rows], SCHEMA)


def groups(seed=0):
    random = np.random.default_rng(seed)
    base = random.standard_normal((150, 8))
    near = [base[i] + 0.15 * random.standard_normal(8) for i in range(40) for _ in range(i % 4)]
    return np.array([*base, *near, base[0], base[0], 2 * base[1]], dtype=np.float32)


def test_linked_vectors_equal_brute_force(spark):
    x = groups()
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(near, root[None, :], len(x)).min(axis=1))
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in
             near_duplicate_vectors(table(spark, [*enumerate(x.tolist()), *ODD]), "vec_id", "embedding").collect()}
    assert {i: found[i] for i in range(len(x))} == {i: (int(n), int(r)) for i, (n, r) in enumerate(zip(near.sum(axis=1), root))}
    assert all(found[i] == (0, i) for i, _ in ODD)
    assert near_duplicate_vectors(table(spark, ODD).limit(0), "vec_id", "embedding").count() == 0


def test_similar_vectors_share_filters_in_large_tables():
    random, code = np.random.default_rng(0), ProductCode(64, 10_000_000)
    x, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in random.standard_normal((2, 500, 64)))
    other -= (other * x).sum(axis=1, keepdims=True) * x
    y = 0.9 * x + np.sqrt(1 - 0.9**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    parts = range(0, 500, 100)
    pairs = zip(*(np.concatenate([code.decode(v[i : i + 100]) for i in parts]) for v in (x, y)))
    shared = np.array([len(np.intersect1d(a, b)) for a, b in pairs])
    assert shared.mean() >= 20 and (shared == 0).sum() <= 2


def test_search_equals_brute_force(spark):
    x = np.concatenate([groups(), groups()])  # every score ties with another
    found = top_k_search(table(spark, [*enumerate(x.tolist()), *ODD]), "vec_id", "embedding", F.col("id") % 20 == 0, k=7).collect()
    whole = np.floor(64 * x.astype(np.float64))
    want = set()
    for q in range(0, len(x), 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:7]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == want
    few = top_k_search(table(spark, [(0, [1.0]), (1, [2.0]), (2, [1.0, 2.0])]), "vec_id", "embedding", F.col("id") == 0)
    assert [tuple(r) for r in few.collect()] == [(0, 1, 1, 8192)]
    assert top_k_search(table(spark, ODD).limit(0), "vec_id", "embedding", F.col("id") == 0).count() == 0


def test_scores_beyond_double_precision_are_exact():
    x = np.array([[2.0**30 + 1, 1.0], [2.0**30, 3.0]])
    _, ids, scores = search_blocks(np.array([9]), x[:1], np.array([1, 2]), x, 2)
    assert ids.tolist() == [1, 2] and scores.tolist() == [(2**30 + 1) ** 2 + 1, (2**30 + 1) * 2**30 + 3]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (101, 101), (None, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(links, "a", "b").collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}
