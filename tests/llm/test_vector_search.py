"""Recall against brute force, exact results on small input, and odd vectors."""

import os

import numpy as np
from pyspark.sql import functions as F

from starline.llm.vector_search import nearest, visit_cells


def brute(ids, vectors, query_ids, k=20):
    out = {}
    for q in query_ids:
        score = (vectors * vectors[ids == q][0]).sum(axis=1)
        score[ids == q] = -np.inf
        out[q] = [(int(ids[i]), float(score[i])) for i in np.lexsort((ids, -score))[:k] if score[i] > -np.inf]
    return out


def test_cells_come_in_order_of_summed_product():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=7), rng.normal(size=5)
    cells = visit_cells((a, b), np.ones(35, dtype=int), 35)
    sums = (a[:, None] + b).ravel()
    assert sorted(cells) == list(range(35)) and np.all(np.diff(sums[cells]) <= 0)


def test_recall(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = table.select("vec_id", F.col("embedding").cast("array<double>")).toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"])
    found = nearest(table, table.filter("vec_id % 20 = 0")).toPandas()
    want = brute(ids, vectors, ids[ids % 20 == 0])
    hits = sum(len({v for v, _ in want[q]} & set(own["vec_id"])) for q, own in found.groupby("query_id"))
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_ties_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)] if i % 3 else [1.0, 1.0, 0.0, 2.0]) for i in range(1, 90)]
    odd = [(100, None), (101, [0.0] * 4), (102, [1.0, None, 0.0, 0.0]), (103, [float("nan"), 1.0, 1.0, 1.0]), (104, [float("inf"), 0.0, 0.0, 0.0]), (105, [])]
    schema = "vec_id long, embedding array<double>, query long"
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:2]], schema)
    good = [(i, v) for i, v in rows if any(v)]
    want = brute(np.array([i for i, _ in good]), np.array([v for _, v in good]), [i for i, _ in good])
    got = {}
    for r in nearest(table, table, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got == want
    assert nearest(table.limit(0), table).count() == 0


def test_vectors_of_each_length_are_searched_apart(spark):
    rng = np.random.default_rng(3)
    rows = {i: [float(x) for x in rng.integers(1, 9, (4, 3, 1)[min(i, 2)] if i < 3 else 4)] for i in range(1, 40)}
    rows[50], rows[51] = [2.0, 1.0, 1.0], [5.0]
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(table, table, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {}
    for size in {len(v) for v in rows.values()}:
        same = {i: v for i, v in rows.items() if len(v) == size}
        want |= brute(np.array(list(same)), np.array(list(same.values())), list(same))
    assert got == {q: near for q, near in want.items() if near}
