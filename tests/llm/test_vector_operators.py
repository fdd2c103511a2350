"""Vector searches against brute force, with odd vectors among the rows."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from candleworks.llm import neighbors, topk

SCHEMA = "vec_id long, embedding array<float>, score double"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(0, 0.2, 12).tolist(), 0.0) for i in range(1500)]
    rows += [(2000 + i, rows[0][1], 0.0) for i in range(40)]  # copies of one vector
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [0.0] * 12, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(3000 + i, v, 0.0) for i, v in enumerate(odd)], SCHEMA)


def usable(vectors, zero: bool):
    kept = {}
    for r in vectors.collect():
        v = r["embedding"]
        if v and len(v) == 12 and None not in v and np.isfinite(v).all() and (zero or any(v)):
            kept[r["vec_id"]] = np.array(v, dtype=np.float64)
    return kept


def best(scores: dict[int, float], k: int) -> list[int]:
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_top_products_are_exact(vectors):
    rows = {i: np.floor(v * 1024).astype(int) for i, v in usable(vectors, zero=True).items()}
    found: dict[int, list] = {}
    for r in topk.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == {i for i in rows if i % 100 == 0}
    for query, got in found.items():
        scores = {i: int(v @ rows[query]) for i, v in rows.items() if i != query}
        assert got == [(i, scores[i]) for i in best(scores, 7)]


def test_neighbors_reach_recall_and_exact_scores(vectors):
    rows = {i: v / np.linalg.norm(v) for i, v in usable(vectors, zero=False).items()}
    hits = total = 0
    found: dict[int, list] = {}
    for r in neighbors.nearest_neighbors(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert abs(r["score"] - rows[r["query_id"]] @ rows[r["vec_id"]]) < 1e-12
    assert set(found) - {3000} == {i for i in rows if i % 50 == 0}
    for query, got in found.items():
        want = best({i: round(float(v @ rows[query]), 12) for i, v in rows.items() if i != query}, 5)
        hits, total = hits + len(set(got) & set(want)), total + len(want)
    assert hits / total >= 0.9
    assert found[0] == [2000, 2001, 2002, 2003, 2004]


def test_neighbors_reach_recall_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "LIST_VECTORS", 64)
    monkeypatch.setattr(neighbors, "PART_QUERIES", 50)  # several parts of queries for each cell
    rows = np.random.default_rng(4).normal(size=(24_000, 64)).astype(np.float32).astype(np.float64)
    table = spark.createDataFrame([(i, v, 0.0) for i, v in enumerate(rows.tolist())], SCHEMA)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units[::200] @ units.T
    near[np.arange(len(near)), np.arange(0, len(rows), 200)] = -1
    want = {(200 * q, int(i)) for q, ids in enumerate(np.argsort(-near, axis=1)[:, :5]) for i in ids}
    found = neighbors.nearest_neighbors(table, table.where("vec_id % 200 = 0")).collect()
    assert len({(r["query_id"], r["vec_id"]) for r in found} & want) >= 0.9 * len(want)


def test_vectors_of_a_length_outside_the_sample_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "build_graphs", partial(neighbors.build_graphs, sample=3))
    rows = [(i, np.random.default_rng(i).normal(size=12).tolist(), 0.0) for i in range(300)]
    rare = spark.createDataFrame([(1000, [1.0, 2.0], 0.0), (1001, [1.0, 3.0], 0.0), (1002, [-1.0, 0.0], 0.0)], SCHEMA)
    found = neighbors.nearest_neighbors(spark.createDataFrame(rows, SCHEMA).union(rare), rare)
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()} == {
        (1000, 1, 1001), (1000, 2, 1002), (1001, 1, 1000), (1001, 2, 1002), (1002, 1, 1001), (1002, 2, 1000)
    }


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert topk.top_products(none, none).count() == 0
    assert neighbors.nearest_neighbors(none, none).count() == 0
