"""Whitening against numpy, with repeated, broken and flat vectors."""

from __future__ import annotations

import numpy as np
import pytest

from monthlens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def test_whitened_rows_equal_numpy(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 8)) * [5, 3, 3.001, 1, 1, 0.5, 0.2, 0.1]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, vectors[0].tolist(), None) for i in range(900, 1100)]
    broken = [(2000, None, "x"), (2001, [1.0] * 7 + [None], "x"), (2002, [1.0] * 7 + [float("nan")], "x"), (2003, [float("inf")] * 8, "x"), (2004, [], "x")]
    found = whitening.whiten(spark.createDataFrame(rows + broken, SCHEMA).repartition(4)).collect()
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {300}
    x = np.floor(256 * vectors)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes / np.sqrt(values)
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    by_row = {(r.vec_id, r.component): r for r in found}
    for c in range(4):
        got = np.array([by_row[i, c + 1].whitened for i in range(300)])
        assert np.allclose(got * np.sign(got[0] * expected[0, c]), expected[:, c], atol=1e-9)
        assert by_row[0, c + 1].explained == pytest.approx(values[c] / values.sum())
        assert by_row[950, c + 1].whitened == by_row[0, c + 1].whitened
    assert all(r.identity_error < 1e-9 for r in found)
    assert [by_row[i, 1].deviation for i in range(300)] == deviation.astype(int).tolist()


def test_eigenvectors_of_clustered_eigenvalues():
    draw = np.random.default_rng(2)
    basis = np.linalg.qr(draw.normal(size=(30, 30)))[0]
    exact = np.r_[[9, 9 - 1e-6, 9 - 3e-6, 5, 5 - 1e-9, 2, 2, 2], np.linspace(1, 0.01, 22)]
    matrix = basis * exact @ basis.T
    values, axes = whitening.refined_eigenvectors(matrix)
    assert np.allclose(values, exact, rtol=0, atol=1e-13)
    assert np.abs(axes.T @ axes - np.eye(30)).max() < 1e-13
    assert np.abs(matrix @ axes - axes * values).max() < 1e-13
    assert np.allclose(np.abs(axes[:, :3].T @ basis[:, :3]), np.eye(3), atol=1e-8)


def test_flat_tiny_huge_and_no_vectors(spark):
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], None)] * 2, SCHEMA)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in one] == [(1, 1, 0, None, None, None), (2, 1, 0, None, None, None)] * 2
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], None) for i in range(5)], SCHEMA)).collect()
    assert all((r.whitened is None) == (r.component == 2) for r in line) and line[0].identity_error < 1e-9
    huge = whitening.whiten(spark.createDataFrame([(1, [1e300, 0.0], None), (2, [0.0, 1.0], None), (3, [3.0], None)], SCHEMA)).collect()
    assert len(huge) == 5 and {r.deviation for r in huge if r.vec_id < 3} == {None}
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
