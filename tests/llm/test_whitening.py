"""Whitened vectors against numpy on whole tables."""

import numpy as np
import pytest

from stepwise.llm.whitening import whiten


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], "id long, v array<float>, component string, whitened string")


def expected(vectors, components):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return centred @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / len(x))


def test_equals_numpy(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(3000, 7)) @ np.diag([9, 7, 5, 4, 3, 2, 1])).tolist()
    good += good[:5]
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 7, [float("inf")] + [0.0] * 6, []]
    found = whiten(rows_of(spark, good[:1500] + odd + good[1500:]), "id", "v", 4).toPandas()
    assert len(found) == 4 * len(good)
    table = found.pivot(index="id", columns="component", values="whitened").sort_index().to_numpy()
    white, explained = expected(good, 4)
    signs = np.sign((table * white).sum(axis=0))
    assert np.abs(table * signs - white).max() < 1e-9
    assert np.allclose(found[found.id == 0].sort_values("component").explained, explained, rtol=1e-9)
    assert found.identity_error.max() < 1e-9
    x = [[int(np.floor(64 * np.float32(v))) + 1_000_000 for v in row] for row in good]
    sums = [sum(c) for c in zip(*x, strict=True)]
    exact = [sum((len(x) * v - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
    assert found[found.component == 1].sort_values("id").deviation.tolist() == exact
    assert set(found.n) == {len(good)}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    found = whiten(rows_of(spark, vectors), "id", "v")
    assert found.columns == ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.collect() == []


def test_each_length_is_a_fit_of_its_own(spark):
    found = whiten(rows_of(spark, [[0.0], [1.0], [1.0, 0.0], [3.0, 0.0]]), "id", "v").collect()
    assert sorted((r.id, r.component, r.n, round(abs(r.whitened), 6)) for r in found) == [(0, 1, 2, 1.0), (1, 1, 2, 1.0), (2, 1, 2, 1.0), (3, 1, 2, 1.0)]
