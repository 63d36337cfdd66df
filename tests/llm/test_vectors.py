"""Vector search and near-duplicate vectors against all pairs."""

import math

import numpy as np

from partmend.llm.embedding_forest import near_duplicate_vectors
from partmend.llm import vector_search
from partmend.llm.vector_search import nearest

ODD = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] + [0.0] * 7, [1.0, 2.0]]


def made_up_vectors(spark, n=1500, odd=True):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(n, 8))
    for k in range(0, n, 3):
        base[k] = base[rng.integers(0, n)] * rng.choice([1, 2]) + rng.normal(size=8) * rng.choice([0, 0.05, 0.2])
    rows = [(int(k), [float(np.float32(x)) for x in v], int(k % 2) if k % 50 else None) for k, v in enumerate(base, 1)]
    rows += [(10_000 + k * 50, v, 1) for k, v in enumerate(ODD)] if odd else []
    return rows, spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, rank int")


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    rows, vectors = made_up_vectors(spark)
    ok = {r[0]: np.floor(256 * np.array(r[1], float)) for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    expected = set()
    for q, v in ok.items():
        if q % 50 == 0:
            scores = sorted((-int(v @ w), i) for i, w in ok.items() if i != q and len(w) == len(v))[:5]
            expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in nearest(vectors.repartition(3), "vec_id % 50 = 0").collect()} == expected
    assert nearest(vectors.limit(0), "vec_id % 50 = 0").collect() == []


def test_near_duplicates_match_all_cosines(spark, monkeypatch):
    from partmend.llm import embedding_forest

    monkeypatch.setattr(embedding_forest, "LEAF", 200)
    rows, vectors = made_up_vectors(spark)
    good = [r for r in rows if r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    links = {r[0]: set() for r in rows}
    for label in (0, 1):
        part = [r for r in good if r[2] == label and len(r[1]) == 8]
        unit = np.array([r[1] for r in part])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for i, j in zip(*np.nonzero(unit @ unit.T >= 0.98)):
            if i != j:
                links[part[i][0]].add(part[j][0])
    label = {i: i for i in links}
    for _ in range(len(label)):
        new = {i: min([label[i], *(label[j] for j in near)]) for i, near in links.items()}
        if new == label:
            break
        label = new
    got = {r.vec_id: r for r in near_duplicate_vectors(vectors).collect()}
    assert len(got) == len(rows)
    found, there = sum(r.n_links for r in got.values()), sum(map(len, links.values()))
    assert all(r.n_links <= len(links[i]) for i, r in got.items()) and found >= 0.98 * there
    assert sum(got[i].component_id == label[i] for i in got) >= 0.98 * len(rows)
    assert near_duplicate_vectors(vectors.limit(0)).collect() == []


def test_large_group_of_near_vectors_keeps_its_links(spark, monkeypatch):
    from partmend.llm import embedding_forest

    monkeypatch.setattr(embedding_forest, "BLOCK", 700)
    monkeypatch.setattr(embedding_forest, "LEAF", 64)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(6000, 64))
    vectors[::3] = vectors[0] + rng.normal(size=(2000, 64)) * 0.14
    vectors = vectors.astype(np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    assert links.sum() > 100_000
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert all(r.n_links <= links[r.vec_id] for r in got)
    assert sum(r.n_links for r in got) >= 0.99 * links.sum()
