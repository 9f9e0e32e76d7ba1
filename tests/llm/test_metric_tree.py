"""Search for the highest inner products against a product of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexsite.llm import metric_tree


def expected(rows, k, scale):
    rows = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width, out = max(len(v) for _, v in rows), []
    scaled = [[int(np.floor(scale * x)) for x in v] + [0] * (width - len(v)) for _, v in rows]
    for at, (query, _) in enumerate(rows):
        if query % 5 == 0:
            found = sorted((-sum(x * y for x, y in zip(scaled[at], v)), i) for j, ((i, _), v) in enumerate(zip(rows, scaled)) if j != at)
            out += [(query, n + 1, i, -score) for n, (score, i) in enumerate(found[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors: clusters, many copies of one vector, ties, and rows that take no part."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 4)) * 3
    rows = [(k, (centres[k % 6] + rng.normal(size=4) * 0.1).tolist()) for k in range(600)]
    rows += [(1000 + k, [1.0, 2.0, 3.0, 4.0]) for k in range(300)]
    rows += [(2000, []), (2005, [1.0]), (2010, None), (2015, [1.0, None, 0.0, 0.0]), (2020, [float("nan"), 1.0, 1.0, 1.0]),
             (2025, [float("inf"), 1.0, 1.0, 1.0]), (None, [9.0, 9.0, 9.0, 9.0]), rows[0], rows[0]]
    return rows


@pytest.mark.parametrize("scale", [64, 1 << 26])
def test_highest_inner_products(spark, vectors, scale, monkeypatch):
    for name, value in (("PIVOTS", 30), ("PAGE_ROWS", 64), ("NODE_ROWS", 8), ("QUERIES_AT_ONCE", 50)):
        monkeypatch.setattr(metric_tree, name, value)
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, score string").repartition(4)
    found = metric_tree.highest_inner_products(table, F.col("vec_id") % 5 == 0, k=7, scale=scale)
    assert sorted(map(tuple, found.collect())) == expected(vectors, 7, scale)


def test_few_or_no_vectors(spark):
    shape = "vec_id long, embedding array<float>"
    search = lambda rows: [tuple(r) for r in metric_tree.highest_inner_products(spark.createDataFrame(rows, shape), F.lit(True)).collect()]
    assert search([]) == []
    assert search([(1, [1.0])]) == []
    assert sorted(search([(1, [1.0]), (2, [-0.01])])) == [(1, 1, 2, -64), (2, 1, 1, -64)]
    with pytest.raises(ValueError):
        search([(1, [1e30])])


def test_distant_nodes_are_not_opened(spark, vectors):
    """Where vectors lie in clusters, a query looks at few of them."""
    rng = np.random.default_rng(9)
    rows = np.round(rng.normal(size=(20, 6)) * 1000)[np.arange(4000) % 20] + rng.integers(-3, 4, size=(4000, 6))
    sphere = metric_tree.Sphere(float((rows**2).sum(axis=1).max()), 6)
    lifted = sphere.lift(rows)
    apart = sphere.distances(np.column_stack([rows[:1], [0.0]]), lifted)[0]
    best = np.sort(rows @ rows[0])[-20:]
    assert (apart <= sphere.reach((rows[:1] ** 2).sum(axis=1), best[:1])).sum() < 400
