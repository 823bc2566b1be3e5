"""Whitening against NumPy's decomposition of the whole covariance; vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from grantlens.llm.queries import whitened_embeddings
from grantlens.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, steps int"


@pytest.mark.parametrize("size,gap", [(1, 1), (3, 0.5), (40, 0.99), (150, 0.97)])
def test_eigenvectors_to_double_precision(size, gap):
    rng = np.random.default_rng(size)
    turned = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = 5 * gap ** np.arange(size)
    matrix = (turned * values) @ turned.T
    found, vectors = leading_eigenvectors(lambda m: matrix @ m, size, 4)
    assert np.allclose(found, values[:4], rtol=1e-12)
    assert np.abs(np.abs((vectors * turned[:, :len(found)]).sum(axis=0)) - 1).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12


def test_repeated_and_no_variance():
    matrix = np.diag([3.0, 3.0, 3.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0])
    found, vectors = leading_eigenvectors(lambda m: matrix @ m, len(matrix), 4)
    assert np.allclose(found, [3, 3, 3, 1]) and np.allclose(vectors.T @ vectors, np.eye(4))
    assert leading_eigenvectors(lambda m: 0 * m, 20, 4)[0].tolist() == [0, 0, 0, 0]


def test_whitened_rows_match_the_whole_covariance(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(2, 0.3, 12)).astype(np.float32).tolist()
    rows = [(i, v, 7) for i, v in enumerate(vectors)] + [(i, vectors[0], 7) for i in (0, 400, 401)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(500 + i, v, 7) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 4 * len(rows)

    steps = np.floor(256 * np.array([v for _, v, _ in rows], dtype=float)).astype(int)
    fit = np.unique(steps, axis=0)
    sums, n = fit.sum(axis=0), len(fit)
    values, directions = np.linalg.eigh(np.cov(fit.T, ddof=0))
    want = {(i, c): ((x - sums / n) @ directions[:, -c] / np.sqrt(values[-c]), int(((n * x - sums) ** 2).sum()))
            for (i, *_), x in zip(rows, steps) for c in range(1, 5)}
    first = {c: next(r for r in got if r["component"] == c and r["vec_id"] == 1) for c in range(1, 5)}
    for r in got:
        whitened, deviation = want[r["vec_id"], r["component"]]
        sign = np.sign(first[r["component"]]["whitened"] * want[1, r["component"]][0])
        assert r["whitened"] == pytest.approx(sign * whitened, abs=1e-10)
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-10)
        assert r["identity_error"] < 1e-10


def test_few_rows_and_directions(spark):
    count = lambda rows: [len(r["whitened"]) for r in whiten(spark.createDataFrame(rows, SCHEMA))[0].collect()]
    assert count([]) == []
    assert count([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]) == [0, 0]
    assert count([(1, [1.0, 2.0, 0.0], 0), (None, [2.0, 4.0, 0.0], 0)]) == [1, 1]
    assert count([(1, None, 0)]) == []
