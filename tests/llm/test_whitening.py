"""Components against numpy's eigenvectors, exact sums, and odd rows."""

import numpy as np
import pytest

from eventide.llm.whitening import eigenvectors, fit_whitening, on_grid, polar_factor, squared_deviation


def spectra():
    rng = np.random.default_rng(5)
    yield rng.uniform(0, 9, 40)
    yield 10.0 ** -np.arange(30)
    yield np.repeat([4.0, 1.0, 0.0], [3, 1, 6])
    yield np.array([2.0, 1.0, 0.0])  # the mean is an eigenvalue
    yield np.ones(5)
    yield np.zeros(4)
    yield np.array([3.0])


@pytest.mark.parametrize("values", list(spectra()), ids=len)
def test_eigenvectors_of_known_spectra(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    a = q @ np.diag(values) @ q.T
    a = (a + a.T) / 2
    v = eigenvectors(a)
    scale = max(values.max(), 1)
    assert np.abs(v.T @ v - np.eye(len(v))).max() < 1e-13 * len(v)
    inner = v.T @ a @ v
    assert np.abs(inner - np.diag(np.diag(inner))).max() < 1e-13 * len(v) * scale
    assert np.allclose(np.sort(np.diag(inner)), np.sort(values), atol=1e-13 * len(v) * scale)


def test_polar_factor():
    a = np.random.default_rng(2).standard_normal((20, 20))
    left, _, right = np.linalg.svd(a)
    assert np.abs(polar_factor(a) - left @ right).max() < 1e-12


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    plain = (rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) * [1, 2, 5, 0.5, 3, 1] + 7).tolist()
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("-inf")], [1.0, 2.0], plain[0], plain[0]]
    rows = [(i, v, "made up", 0) for i, v in enumerate(plain + odd)] + [(None, plain[1], "made up", 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, grid string, whitened int").repartition(4)
    vectors = on_grid(df.select("vec_id", "embedding"), "embedding")
    model = fit_whitening(vectors, components=4)
    fit = [(i, np.floor(64 * np.array(v)).astype(int) + 1_000_000) for i, v, _, _ in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    x = np.array([v for _, v in fit])
    assert (model.n, model.sums) == (503, x.sum(axis=0).tolist())
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-10) and np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    expected = np.abs(centred @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    got = model.apply(vectors.withColumn("deviation", squared_deviation(vectors.grid, model))).collect()
    by_id = sorted(((r.vec_id is None, r.vec_id), r.deviation, r.whitened) for r in got)
    assert [k for k, *_ in by_id] == [(i is None, i) for i, _ in fit]
    assert np.allclose(np.abs([w for *_, w in by_id]), expected, atol=1e-8)
    assert [d for _, d, _ in by_id] == [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0), strict=True)) for _, v in fit]
    assert model.identity_error(vectors) < 1e-10


def test_nothing_to_whiten(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert fit_whitening(on_grid(df.limit(0), "embedding")) is None
    vectors = on_grid(df, "embedding")
    model = fit_whitening(vectors)
    assert len(model.variances) == 0 and model.apply(vectors).collect() == [] and model.identity_error(vectors) == 0
