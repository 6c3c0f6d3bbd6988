"""Whitened coordinates against a direct numpy solution."""

from __future__ import annotations

import numpy as np
import pytest

from loadcurve.llm import embedding_whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def made_up_vectors():
    """Vectors of unequal spread per axis; one of them has many copies."""
    points = np.random.default_rng(3).normal(0, [4, 2, 1, 0.5, 0.2, 0.1], (60, 6)).astype(np.float32)
    return np.concatenate([points, np.repeat(points[:1], 40, axis=0)])


@pytest.mark.parametrize("by_count", [False, True])
def test_coordinates_match_a_direct_solution(spark, by_count):
    points = made_up_vectors()
    odd = [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, "")]
    rows = [(i, p.tolist(), "") for i, p in enumerate(points)]
    found = embedding_whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA), weigh_by_count=by_count).collect()

    x = np.floor(256 * points.astype(float)).astype(np.int64)
    fitted = x if by_count else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = np.abs((x - sums / n) @ axes[:, :4] / np.sqrt(values[:4]))
    assert len(found) == 4 * len(points)
    for r in found:
        assert abs(r.whitened) == pytest.approx(want[r.vec_id, r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert r.identity_error < 1e-9
    assert len({(r.component, r.whitened) for r in found if r.vec_id in (0, 60, 99)}) == 4


def test_vectors_without_variance_or_of_other_lengths(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert embedding_whitening.whiten(same).count() == 0
    assert embedding_whitening.whiten(same.where("vec_id = 3")).count() == 0
    mixed = spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 0.0], ""), (3, [], ""), (4, [3e38, 0.0], "")], SCHEMA)
    found = {r.vec_id: r for r in embedding_whitening.whiten(mixed).collect()}
    assert set(found) == {1, 2, 3, 4} and found[1].whitened == found[2].whitened
    assert found[4].deviation is None  # beyond a long
