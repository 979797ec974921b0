"""Whitening against a plain eigendecomposition, and its odd cases."""

import numpy as np
import pytest

from weft.llm.whitening import _three_diagonals, count_below, leading_eigenpairs, whiten


def symmetric(values, seed=0):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (basis * values) @ basis.T


def test_counts_equal_eigenvalues_below():
    matrix = symmetric(np.random.default_rng(1).normal(size=30))
    values = np.linalg.eigvalsh(matrix)
    diagonals = _three_diagonals(matrix)
    for shift in (-3, *(values[:-1] + values[1:]) / 2, 3):
        assert count_below(*diagonals, shift) == (values < shift).sum()


@pytest.mark.parametrize("values", [
    np.linspace(1, 40, 40), [1, 1 + 1e-9, 1 + 2e-9, 0.5], [3, 3, 3, 1, 1, 0.1], [5, 2, 0, 0, 0], [1e12, 1, 1e-3], [7]])
def test_eigenpairs(values):
    values = np.array(values, float)
    matrix = symmetric(values)
    found, axes = leading_eigenpairs(matrix, 8)
    expected = np.sort(values[values > values.max() * 1e-13])[::-1][:8]
    assert np.allclose(found, expected, rtol=0, atol=1e-13 * len(values) * values.max())
    assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-12)
    assert np.abs(axes @ matrix - found[:, None] * axes).max() < 1e-13 * len(values) * values.max()


def test_no_spread_has_no_components():
    assert len(leading_eigenpairs(np.zeros((4, 4)), 8)[0]) == len(leading_eigenpairs(np.zeros((0, 0)), 8)[0]) == 0


def whitened(df):
    rows = df.orderBy("vec_id", "component").collect()
    return rows, {(r["vec_id"], r["component"]): r["whitened"] for r in rows}


def test_equals_plain_whitening(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(200, 12)) * np.linspace(0.2, 2, 12) + draw.normal(size=12)).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1, 2), (901, [1.0, None] * 6, 1, 2), (902, [float("nan")] * 12, 1, 2), (903, [float("-inf")] * 12, 1, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, id int").repartition(5)
    got, by_key = whitened(whiten(table))
    x = np.floor(vectors * 1024).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 200 * 8 and max(r["identity_error"] for r in got) < 1e-10
    for k in range(1, 9):
        expected = (x - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        found = np.array([by_key[i, k] for i in range(200)])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-9
    deviation = ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r["deviation"] == deviation[r["vec_id"]] and r["n"] == 200 for r in got)
    assert all(abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12 for r in got)


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    short = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0]), (4, []), (5, [0.5, 8.0]), (6, [90.0, 0.0])]
    rows, _ = whitened(whiten(spark.createDataFrame(short, schema)))
    assert len(rows) == 12 and {r["component"] for r in rows} == {1, 2}
    # beside a huge entry, the other direction vanishes within the precision of doubles
    rows, _ = whitened(whiten(spark.createDataFrame([*short, (7, [1e9, 0.0])], schema)))
    assert len(rows) == 7 and rows[0]["deviation"] is None
    for same in ([], [(1, None)], [(1, [2.0]), (2, [2.0])]):
        assert whiten(spark.createDataFrame(same, schema)).count() == 0
