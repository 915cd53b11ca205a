"""Whitening against a dense eigendecomposition on made-up vectors with odd rows."""

import numpy as np
import pytest

from wardline.llm.whitening import fit, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "mine") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("size", [5, 60])
def test_matches_dense_eigenvectors(spark, size):
    rng = np.random.default_rng(size)
    made = (rng.standard_normal((300, size)) * np.linspace(3, 1, size)).astype(np.float32)
    odd = [None, [], [None] + [0.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, [1.0] * (size + 1)]
    vectors = [*made.tolist(), *[made[0].tolist()] * 200, *odd]
    model = fit(_frame(spark, vectors))
    x = np.unique(np.floor(made.astype(float) * 64).astype(np.int64) + 1_000_000, axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    k = min(size, 16)
    assert model.n == len(x) and (model.sums == x.sum(axis=0)).all()
    assert np.allclose(model.variances, values[::-1][:k], rtol=1e-10) and model.identity_error < 1e-9
    assert np.allclose(np.abs((model.directions * directions[:, ::-1][:, :k]).sum(axis=0)), 1, atol=1e-12)
    rows = {r.vec_id: r for r in whiten(_frame(spark, vectors), model).collect()}
    assert sorted(rows) == list(range(500))
    own = np.floor(made[7].astype(float) * 64).astype(np.int64) + 1_000_000
    assert rows[7].deviation == sum((model.n * int(a) - int(s)) ** 2 for a, s in zip(own, model.sums))
    assert np.allclose(np.abs(rows[7].whitened), np.abs((own - x.mean(axis=0)) @ directions[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])), atol=1e-8)


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 1.0]] * 3, [[0.0, 1.0], [1.0, 1.0]]])
def test_tables_without_variance(spark, vectors):
    model = fit(_frame(spark, vectors))
    rows = whiten(_frame(spark, vectors), model).collect()
    assert len(rows) == sum(v is not None for v in vectors)
    assert {len(r.whitened) for r in rows} <= {len({tuple(v) for v in vectors if v}) - 1}
