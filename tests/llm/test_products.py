"""Largest inner products against comparing all vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordmill.llm import products


def expected(vectors: dict[int, list[int]], queries: list[int], k: int) -> set[tuple]:
    found = set()
    for q in queries:
        scores = sorted((-sum(x * y for x, y in zip(vectors[q], v)), i) for i, v in vectors.items()
                        if i != q and len(v) == len(vectors[q]))
        found |= {(q, rank, i, -less) for rank, (less, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("block", [8192, 40])
def test_products_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(products, "BLOCK", block)
    rng = np.random.default_rng(8)
    vectors = {i: v.tolist() for i, v in enumerate(rng.integers(-4, 5, (150, 6)))}
    vectors |= {i: vectors[3] for i in range(200, 260)} | {300: [0] * 6, 305: [], 310: [], 311: [7], 315: [3]}
    rows = [(i, v, 1) for i, v in vectors.items()]
    rows += [(400, None, 1), (405, [None] * 6, 1), (410, [1 << 40] * 6, 1), (None, [1] * 6, 1), (5, vectors[5], 2), (411, [1] * 7, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>, id int")
    got = products.largest_products(df, F.col("vec_id") % 5 == 0, 7).collect()
    vectors[411] = [1] * 7
    want = expected(vectors, [i for i in vectors if i % 5 == 0], 7)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert products.largest_products(df.limit(0), F.col("vec_id") > 0).count() == 0


def test_search_stops_at_the_bounds():
    rng = np.random.default_rng(2)
    centers = rng.integers(-100, 100, (20, 8)).astype(float)
    vectors = np.repeat(centers, 50, 0) + rng.integers(-2, 3, (1000, 8))
    pivots = products.choose_pivots(vectors[::7], 16)
    table = products.distances(vectors, pivots)

    class Counted(np.ndarray):
        rows = 0

        def __getitem__(self, key):
            Counted.rows += len(key)
            return np.asarray(self)[key]

        def __matmul__(self, other):
            Counted.rows += len(self)
            return np.asarray(self) @ other

    for q in vectors[::100]:
        places, scores = products.best_of_block(q, products.distances(q[None], pivots)[0], vectors.view(Counted), table.T,
                                                (vectors ** 2).sum(1), 5)
        want = np.lexsort((np.arange(1000), -(vectors @ q)))[:5]
        assert places.tolist() == want.tolist() and scores.tolist() == (vectors @ q)[want].tolist()
    assert Counted.rows < 5000  # of 10,000


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_embeddings_equal_all_pairs(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.exists(data_dir):
        pytest.skip(f"no {scale} tables")
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding").distinct().collect()
    vectors = {r[0]: np.floor(64 * np.array(r[1], float)).astype(int).tolist() for r in rows
               if r[0] is not None and r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()}
    want = expected(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert set(map(tuple, products.embedding_products(spark, data_dir).collect())) == want
