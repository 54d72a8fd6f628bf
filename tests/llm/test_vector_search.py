"""Bounds and exact scores of the top-k search, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rota.llm.vector_search import read_lists, search, top_k


def best(x, q, k):
    scores = [(-sum(int(a) * int(b) for a, b in zip(x[q], row)), i) for i, row in enumerate(x) if i != q]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_rows_drop_out_before_the_lists_end():
    rng = np.random.default_rng(1)
    rows = rng.integers(-40, 40, (2000, 8))
    rows[:20] = rng.integers(200, 250, (20, 8))  # far better than all others
    queries = rng.integers(1, 200, (30, 8))
    alive, depth = read_lists(queries, np.zeros((30, 2000), bool), rows, 5)
    assert depth.max() <= 1000 and (alive.sum(1) <= 20).all()
    scores = rows @ queries.T
    assert all(alive[q, np.argsort(-scores[:, q], kind="stable")[:5]].all() for q in range(30))


@pytest.mark.parametrize("n", [1, 3, 6, 400])
def test_search_is_exact_for_any_number_of_rows_with_ties(n):
    x = np.random.default_rng(n).integers(-3, 4, (n, 5))
    found = {q: [] for q in range(n)}
    for q, i, score in search(x, np.arange(n), x, np.arange(n), 5):
        found[q].append((int(i), score))
    assert found == {q: best(x, q, 5) for q in range(n)}


def test_large_components_have_exact_scores(spark):
    x = [[524288.0 + i / 256, 524287.0 - i / 128, 3.0] for i in range(60)]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    whole = [[int(np.floor(v * 256)) for v in row] for row in x]
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(rows, F.col("vec_id") % 50 == 0).collect()}
    assert got == {(q, r + 1, i, s) for q in (0, 50) for r, (i, s) in enumerate(best(whole, q, 5))}
