"""Meters with a similar typical day, on built readings and against reference SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from loadcurve.operators import similar
from loadcurve.plans import load_curves as plans
from oracle import assert_same

FRIDAY = dt.datetime(2024, 3, 1)


def readings(spark, powers):
    """Readings made up for the test: the given 48 powers of each meter on a Friday and a Saturday."""
    rows = [(m, FRIDAY + dt.timedelta(hours=i), None if w is None else float(w)) for m, day in powers.items() for i, w in enumerate(day)]
    return spark.createDataFrame(rows, "meter_id string, ts timestamp, power_w double")


def nearest(shapes, n=5):
    names = sorted(shapes)
    values = np.array([np.array(shapes[m], float) / np.mean(shapes[m]) for m in names])
    apart = np.sqrt(((values[:, None] - values) ** 2).sum(2))
    return {m: sorted((d, o) for d, o in zip(apart[i], names) if o != m)[:n] for i, m in enumerate(names)}


def test_query_equals_sql(spark, sf0001, sf001):
    for folder in (sf0001, sf001):
        assert_same(plans.similar_meters(spark, folder), plans.SIMILAR_METERS_SQL, folder, key=["meter_id", "rank"])


def test_size_does_not_matter_and_ties_go_to_the_smaller_id(spark):
    rising, flat = list(range(1, 49)), [5] * 48
    powers = {f"flat{i}": [2.0**i] * 48 for i in range(8)} | {"up": rising, "up_twice": [2 * w for w in rising]}
    powers |= {"gap": [None] + flat[1:], "off": [0] * 48, "feeds_in": [-1] * 48}
    found = {}
    for r in similar.similar_meters(readings(spark, powers)).collect():
        found.setdefault(r.meter_id, {})[r.rank] = (r.neighbour_id, r.distance)
    assert set(found) == {f"flat{i}" for i in range(8)} | {"up", "up_twice"}
    assert found["flat2"] == {r + 1: (f"flat{i}", 0.0) for r, i in enumerate((0, 1, 3, 4, 5))}
    assert found["up"][1] == ("up_twice", 0.0)
    assert [found["up"][r][0] for r in range(2, 6)] == ["flat0", "flat1", "flat2", "flat3"]


def test_many_cells_find_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(similar, "CELL_SHAPES", 20)
    monkeypatch.setattr(similar, "PROBES", 8)
    draw = np.random.default_rng(2)
    kinds = draw.uniform(1, 9, (12, 48))
    powers = {f"m{i:03}": (kinds[i % 12] + draw.uniform(0, 1, 48)).tolist() for i in range(400)}
    want = nearest(powers)
    rows = similar.similar_meters(readings(spark, powers)).collect()
    assert len(rows) == 5 * len(powers)
    right = sum(r.neighbour_id in {o for _, o in want[r.meter_id]} for r in rows)
    assert right >= 0.95 * len(rows)


def test_no_meters(spark):
    assert similar.similar_meters(readings(spark, {"a": [1, 2]})).count() == 0


@pytest.mark.parametrize("n", [1, 3])
def test_fewer_neighbours(spark, n):
    draw = np.random.default_rng(4)
    powers = {f"m{i}": draw.uniform(1, 9, 48).tolist() for i in range(6)}
    rows = similar.similar_meters(readings(spark, powers), n).collect()
    got = sorted((r.meter_id, r.rank, r.neighbour_id) for r in rows)
    assert got == sorted((m, i + 1, o) for m, near in nearest(powers, n).items() for i, (_, o) in enumerate(near))
