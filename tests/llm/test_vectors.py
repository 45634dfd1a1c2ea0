"""Whitening and nearest vectors against numpy on small made-up tables."""

import numpy as np
import pytest

from staffline.llm import nearest, whitening

ODD = [(900, None), (901, []), (902, [1.0, None, 2.0]), (903, [float("nan"), 1.0, 2.0]), (904, [float("inf"), 1.0, 2.0]), (905, [1.0, 2.0])]


@pytest.fixture(scope="module")
def table(spark):
    """Embeddings from (id, vector) rows, with columns whose names the jobs use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, v, 7, "x") for i, v in rows], "vec_id bigint, embedding array<float>, n int, x string")
    return make


def rows_of(x):
    return [(i, [float(v) for v in row]) for i, row in enumerate(x)]


def nearest_of(rows, every, k):
    rows = sorted({(i, tuple(v)) for i, v in rows})
    return sorted((i, n + 1, j, s) for i, v in rows if i % every == 0 for n, (s, j) in enumerate(
        (-s, j) for s, j in sorted((-int(np.dot(v, w)), j) for j, w in rows if j != i)[:k]))


@pytest.mark.parametrize("numbers", [nearest.QUERY_NUMBERS, 100])
def test_nearest_equal_brute_force(spark, table, monkeypatch, numbers):
    monkeypatch.setattr(nearest, "QUERY_NUMBERS", numbers)
    rng = np.random.default_rng(4)
    clusters = rng.integers(-9, 9, (12, 3)).repeat(60, axis=0) + rng.integers(-1, 2, (720, 3))
    # Lengths differ widely, a quarter of all rows are copies of one vector, and many scores tie.
    x = np.r_[clusters, np.tile([[8, 8, 8]], (300, 1)), 40 * clusters[:5], [[0, 0, 0]]]
    points = whitening.on_grid(table(rows_of(x) + rows_of(x)[:50] + ODD), 1)
    found = nearest.most_similar(points, every=20, k=7, n_pivots=9).collect()
    assert sorted(map(tuple, found)) == nearest_of(rows_of(x), 20, 7)


def test_few_or_no_vectors(table):
    few = whitening.on_grid(table([(0, [1.0, 2.0]), (3, [2.0, 2.0])]), 2)
    assert [tuple(r) for r in nearest.most_similar(few, every=2).collect()] == [(0, 1, 3, 24)]
    for rows in ([], ODD[:5]):
        none = table(rows)
        assert nearest.most_similar(whitening.on_grid(none, 1), every=2).count() == 0
        assert whitening.whitened_embeddings(none).count() == 0
    assert whitening.whitened_embeddings(table([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


def test_large_inner_products_are_exact():
    a = np.array([[3_000_000_001, 1]])
    assert nearest.products(a, a, 9e18)[0, 0] == 3_000_000_001 ** 2 + 1


@pytest.mark.parametrize("dimensions", [5, 60])
def test_strongest_components_of_a_known_spectrum(dimensions):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    spectrum = np.r_[1e4, 50.0, np.linspace(12, 9, dimensions - 2)]
    operator = basis * spectrum @ basis.T
    passes = []
    values, q, image = whitening.strongest_components(lambda x: passes.append(1) or operator @ x, dimensions, 5)
    assert np.allclose(values, spectrum[:5], rtol=1e-12) and np.abs(np.abs(q.T @ basis[:, :5]) - np.eye(5)).max() < 1e-9
    assert len(passes) < 120


def test_whitened_vectors_are_uncorrelated(table):
    rng = np.random.default_rng(2)
    x = np.round(rng.standard_normal((400, 3)) @ [[9, 1, 0], [0, 4, 2], [0, 0, 1]] * 8)
    x = np.c_[x, x[:, 0] - x[:, 1]]  # one dimension adds nothing
    rows = rows_of(x)
    out = whitening.whitened_embeddings(table(rows + [(1000 + i, rows[0][1]) for i in range(200)] + ODD), 1, 1_000_000).toPandas()
    assert out.component.max() == 3 and len(out) == 3 * 600
    once = {tuple(v): i for i, v in rows}
    w = out[out.vec_id.isin(list(once.values()))].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(w.T @ w / len(w) - np.eye(3)).max() < 1e-9 and np.abs(w.mean(axis=0)).max() < 1e-9
    assert out.identity_error.max() < 1e-9
