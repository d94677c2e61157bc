"""Whitening of made-up vectors, compared with a dense eigendecomposition."""

import numpy as np
import pytest

from ridgeline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def fitted(spark, matrix, components=32, extra=()):
    rows = [(i, [float(x) for x in v], "extra") for i, v in enumerate(matrix)]
    vectors = whitening.usable_vectors(spark.createDataFrame([*rows, *extra], SCHEMA).repartition(3))
    return vectors, whitening.fit_whitening(vectors, components)


def dense(matrix):
    x = np.floor(64 * matrix.astype(np.float32).astype(float))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1], axes[:, ::-1].T


def test_components_equal_dense_eigenvectors(spark):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((400, 12)) @ np.diag(np.linspace(1, 3, 12)) + 5
    broken = [(900, None, "x"), (901, [1.0, None, *[0.0] * 10], "x"), (902, [float("nan")] * 12, "x"), (903, [float("-inf")] * 12, "x"), (904, [], "x"),
              (None, [float(v) for v in matrix[0]], "x")]
    vectors, model = fitted(spark, matrix, 5, broken)
    x, values, axes = dense(np.vstack([matrix, matrix[0]]))
    assert model.n == 401 and np.allclose(model.variances, values[:5], rtol=1e-12)
    assert model.total_variance == pytest.approx(values.sum(), rel=1e-12)
    assert np.allclose(np.abs(np.sum(model.components * axes[:5], axis=1)), 1, atol=1e-13)
    assert whitening.identity_error(vectors, model) < 1e-10
    found = {r.id: r for r in whitening.whiten(vectors, model).collect()}
    assert set(found) == {*range(400), None}
    signs = np.sign(np.sum(model.components * axes[:5], axis=1))
    expected = (x - x.mean(0)) @ axes[:5].T / np.sqrt(values[:5]) * signs
    sums = x.sum(0).astype(int).tolist()
    for i in range(400):
        assert np.allclose(found[i].whitened, expected[i], atol=1e-9)
        assert found[i].deviation == sum((401 * int(c) - s) ** 2 for c, s in zip(x[i], sums))


def test_equal_variances_and_empty_directions(spark):
    # Three directions of the same variance, one without any.
    matrix = np.array([[s * 2.0 if j == i else 0.0 for j in range(4)] for i in range(3) for s in (-1, 1)])
    vectors, model = fitted(spark, matrix)
    assert np.allclose(model.variances, [128 ** 2 / 3] * 3) and model.components.shape == (3, 4)
    assert np.allclose(model.components @ model.components.T, np.eye(3)) and whitening.identity_error(vectors, model) < 1e-12


def test_early_end_in_many_dimensions(spark):
    rng = np.random.default_rng(4)
    matrix = rng.standard_normal((300, 4)) * [400, 300, 200, 100] @ np.linalg.qr(rng.standard_normal((80, 4)))[0].T
    _, values, _ = dense(matrix)
    _, model = fitted(spark, matrix, 3)
    assert np.allclose(model.variances, values[:3], rtol=1e-10)


def test_few_or_equal_rows(spark):
    assert fitted(spark, np.zeros((0, 3)))[1] is None
    vectors, model = fitted(spark, np.ones((3, 4)))
    assert len(model.components) == 0 and [r.whitened for r in whitening.whiten(vectors, model).collect()] == [[]] * 3
    with pytest.raises(Exception, match="differ in length"):
        fitted(spark, np.ones((3, 4)), extra=[(7, [1.0], "x")] * 3)
