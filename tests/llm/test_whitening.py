"""Whitened vectors against numpy's eigenvectors and whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from eventflow.llm.whitening import refine, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, x string"


def vectors(spark, rows):
    """A table with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)


def test_whitening_equals_the_plain_computation(spark):
    r = np.random.default_rng(5)
    entries = (r.normal(size=(60, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32).tolist()
    entries[7] = entries[8] = entries[9]  # copies are fitted on once
    entries[10] = entries[10][:4]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    got = whiten(vectors(spark, [*enumerate(entries), *((100 + k, v) for k, v in enumerate(odd)), (0, entries[0])])).collect()

    x = [[int(np.floor(256 * float(c))) for c in v] + [0] * (6 - len(v)) for v in entries]
    distinct = sorted(set(map(tuple, x)))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    values, basis = np.linalg.eigh(np.cov(np.array(distinct).T, bias=True))
    assert sorted((g["vec_id"], g["component"]) for g in got) == sorted((i, k) for i in [0, *range(60)] for k in (1, 2, 3, 4))
    signs = {}
    for g in got:
        own, k = x[g["vec_id"]], g["component"]
        plain = (np.array(own) - np.array(sums) / n) @ basis[:, -k] / np.sqrt(values[-k])
        sign = signs.setdefault(k, np.sign(plain * g["whitened"]))
        assert g["whitened"] * sign == pytest.approx(plain, abs=1e-9)
        assert (g["n"], int(g["deviation"])) == (n, sum((n * c - s) ** 2 for c, s in zip(own, sums, strict=True)))
        assert g["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert g["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whiten(vectors(spark, rows)).collect() == []


def test_fewer_dimensions_than_components(spark):
    got = whiten(vectors(spark, [(1, [1e30, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 0.0])])).collect()
    assert sorted((g["vec_id"], g["component"]) for g in got) == [(1, 1), (2, 1), (3, 1)]


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40),
    np.concatenate([np.full(20, 5.0), np.linspace(1, 2, 20)]),  # equal
    5 + np.arange(40) * 1e-9,  # closer than single precision tells apart
    np.concatenate([5 + np.arange(20) * 1e-10, np.zeros(20)]),
])
def test_refined_eigenvectors_are_right_to_double_precision(values):
    basis = np.linalg.qr(np.random.default_rng(6).normal(size=(40, 40)))[0]
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refine(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert found == pytest.approx(np.sort(values)[::-1], abs=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14
