from collections import defaultdict
from time import process_time

import numpy as np
from pyspark.sql import functions as F

from vintagelake.llm.neighbours import (ProjectionTree, chi_square_bound, index_vectors, near_blocks,
                                         nearest_neighbours)


def test_chi_square_bound():
    assert abs(chi_square_bound(0.95, 8) - 15.507) < 0.001


def test_recall_order_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    data = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 24))
    data[50:70] = data[0]
    rows = [(i, v.astype("float32").tolist(), 1) for i, v in enumerate(data)]
    rows += [(10000, None, 1), (10100, [0.0] * 24, 1), (10200, [float("nan")] * 24, 1), (10300, [1.0, None], 1),
             (10400, [1.0, 2.0], 1), (10500, [], 1), (None, [1.0, 2.0], 1), (7, rows[7][1], 1), (10401, [1.0, 4.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = defaultdict(list)
    for r in nearest_neighbours(df, every=100, k=10, block_rows=1000).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert got.pop(10400) == [(10401, 2.0)]
    assert set(got) == set(range(0, 3000, 100))
    exact, hits = np.array([r[1] for r in rows[:3000]]), 0
    for q, found in got.items():
        far = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        hits += len({i for i, _ in found} & set(order))
        assert len(found) == 10 and np.allclose([s for _, s in found], far[[i for i, _ in found]], rtol=1e-12)
        assert found == sorted(found, key=lambda x: (x[1], x[0]))
    assert [i for i, _ in got[0]] == list(range(50, 60))
    assert hits >= 0.95 * 10 * len(got)
    assert nearest_neighbours(df.limit(0)).collect() == []


def test_queries_visit_the_blocks_around_them(spark):
    rng = np.random.default_rng(2)
    visited = []
    for n in (4000, 16000):
        # The table grows by new clusters, so that a query's surroundings stay as dense as they are.
        centres = 5 * rng.normal(size=(n // 50, 16))
        data = centres[rng.integers(0, len(centres), n)] + 0.1 * rng.normal(size=(n, 16))
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
        indexed = index_vectors(df, block_rows=250, sample_rows=2000)
        assert indexed.count() == n and indexed.select("block").distinct().count() >= n // 500
        queries = indexed.where("vec_id % 100 = 0").withColumn("within", F.lit(0.5))
        visited.append(near_blocks(queries, indexed, chi_square_bound(0.99)).count() / (n // 100))
    # Of the four times as many blocks, a query visits about as many as before.
    assert visited[1] < 2 * max(visited[0], 1)


def test_many_queries_are_measured_against_a_leaf_at_once():
    rng = np.random.default_rng(3)
    data = rng.normal(size=(20000, 32))
    data[5000:5040] = data[0]
    ids, own = np.arange(20000), np.arange(0, 20000, 100)
    within = np.full(len(own), np.inf)
    tree = ProjectionTree(data)
    start = process_time()
    who, far, names = tree.search(data, ids, data[own], own, 10, chi_square_bound(0.99), within)
    # Vectors without clusters: hardly a leaf can be ruled out, so each query meets nearly all vectors.
    assert process_time() - start < 5
    hits = 0
    for i, query in enumerate(own):
        exact = np.sqrt(((data - data[query]) ** 2).sum(1))
        order = [x for x in np.lexsort((ids, exact)) if x != query][:10]
        found = names[who == i].tolist()
        assert len(found) == 10 and np.array_equal(far[who == i], exact[found])
        hits += len(set(found) & set(order))
    assert names[who == 0].tolist() == list(range(5000, 5010))
    assert hits >= 0.95 * 10 * len(own)
