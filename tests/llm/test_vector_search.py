"""Nearest vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from playstar.llm import vector_search
from playstar.llm.vector_search import Forest, Nearest, nearest

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def all_pairs(keys: np.ndarray, vectors: np.ndarray, asked: np.ndarray, most: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for k in asked:
        score = (vectors[k].astype(float) * vectors).sum(axis=1)
        out[int(keys[k])] = [(int(keys[j]), float(score[j])) for j in np.lexsort((keys, -score)) if keys[j] != keys[k]][:most]
    return out


def clustered(rows: int, groups: int, size: int = 32) -> np.ndarray:
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((groups, size))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    out = centres[rnd.integers(0, groups, rows)] + 0.04 * rnd.standard_normal((rows, size))
    return (out * rnd.uniform(0.98, 1, (rows, 1))).astype(np.float32)


def test_rows_scores_and_ties(spark):
    vectors = np.vstack([clustered(700, 9), np.tile(clustered(1, 1), (60, 1)), np.random.default_rng(1).standard_normal((300, 32)).astype(np.float32)])
    keys = np.random.default_rng(2).permutation(len(vectors)) - 100
    odd = [(None, [1.0] * 32, 0), (5000, None, 0), (5020, [], 0), (5040, [0.0] * 32, 0), (5060, [1.0, None] * 16, 0), (5080, [float("nan")] * 32, 0), (5100, [float("inf")] * 32, 0)]
    other = [(6000 + 20 * k, [float(k), 1.0], 0) for k in range(3)]
    table = spark.createDataFrame([(int(k), v.tolist(), 1) for k, v in zip(keys, vectors)] + odd + other, SCHEMA).repartition(3)
    got: dict[int, list] = {}
    for r in nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    expected = all_pairs(keys, vectors, np.flatnonzero(keys % 20 == 0), 20)
    assert [got.pop(6000 + 20 * k) for k in range(3)] == [[(6020, 1.0), (6040, 1.0)], [(6040, 3.0), (6000, 1.0)], [(6020, 3.0), (6000, 1.0)]]
    assert got.keys() == expected.keys()
    hits = sum(len(set(got[k]) & set(expected[k])) for k in got)
    assert hits >= 0.95 * 20 * len(expected)
    assert nearest(table.limit(0), table).count() == nearest(table, table.limit(0)).count() == 0


def test_prefixes_find_neighbours_without_a_scan(monkeypatch):
    vectors = clustered(20_000, 400)
    keys, asked = np.arange(len(vectors)), np.arange(0, len(vectors), 50)
    scanned, compared = [], []
    scan, compare = Forest._scan, Forest.compare
    monkeypatch.setattr(Forest, "_scan", lambda self, found, v, some: (scanned.append(len(some)), scan(self, found, v, some)))
    monkeypatch.setattr(Forest, "compare", lambda self, found, v, q, p: (compared.append(len(q)), compare(self, found, v, q, p)))
    found = Nearest(keys[asked], 20)
    codes = vector_search._codes(np.column_stack((vectors[asked], np.zeros(len(asked), np.float32))))
    Forest(keys, vectors).search(found, vectors[asked], codes)
    expected = all_pairs(keys, vectors, asked, 20)
    pairs = {(int(keys[asked][q]), int(r)) for q, r in zip(found.query, found.row)}
    hits = sum((k, j) in pairs for k, best in expected.items() for j, _ in best)
    assert hits >= 0.95 * 20 * len(asked)
    assert sum(scanned) < 0.05 * len(asked) and sum(compared) < 0.1 * len(asked) * len(vectors)
