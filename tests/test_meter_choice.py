"""Choosing meters: whole series, exact sizes, first-seen order, and the number of clusters."""

from __future__ import annotations

import datetime as dt

import pytest

from loadcurve.operators import explore, forecast, segment
from loadcurve.sources.tables import RAW_READINGS_SCHEMA

IDS = [f"{i:014d}" for i in range(30)]


@pytest.fixture(scope="module")
def raw(spark):
    """Three rows per meter; higher ids were received earlier, and one row has no id."""
    row = lambda i, k: (IDS[i], "2024-01-01T00:00:00Z", "1", dt.datetime(2024, 3, 1 + (29 - i) // 2, k), 1)
    rows = [row(i, k) for i in range(30) for k in range(3)] + [(None, "x", "1", dt.datetime(2023, 1, 1), 1)]
    return spark.createDataFrame(rows, RAW_READINGS_SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [(m, dt.datetime(2024, 1, 1, k), float(k), 8) for m in [*IDS, IDS[3] + "0"] for k in range(4)]
    return spark.createDataFrame(rows, "meter_id string, ts timestamp, power_w double, fiscal_week int")


def test_sample_has_its_exact_size_and_is_repeatable(raw, monkeypatch):
    sample = lambda n, seed=42: [r.meter_id for r in explore.sample_meters(raw, n, seed).collect()]
    assert len(set(sample(7))) == 7 and set(sample(7)) <= set(IDS)
    assert set(sample(7)) == set(sample(7)) < set(sample(12))
    assert set(sample(7)) != set(sample(7, seed=1))
    assert len(sample(100)) == 30 and sample(0) == []
    small = set(sample(7))
    monkeypatch.setattr(explore, "TOP_K_LIMIT", 0)  # as for samples too large for one task
    assert set(sample(7)) == small
    with pytest.raises(ValueError):
        explore.sample_meters(raw, -1)


def test_samples_are_uniform(raw):
    hits = dict.fromkeys(IDS, 0)
    for seed in range(60):
        for r in explore.sample_meters(raw, 10, seed).collect():
            hits[r.meter_id] += 1
    assert min(hits.values()) > 5 and max(hits.values()) < 40  # 20 expected, 5 deviations apart


def test_restriction_keeps_whole_series(spark, readings):
    chosen = spark.createDataFrame([(IDS[3],), (IDS[3],), ("unknown",)], "meter_id string")
    for bound in (None, 3):
        found = explore.restrict_to_meters(readings, chosen, bound).collect()
        assert sorted((r.meter_id, r.power_w) for r in found) == [(IDS[3], float(k)) for k in range(4)]


def test_meter_ids_are_exact_text(readings):
    assert explore.select_meter(readings, IDS[3]).count() == 4
    assert explore.select_meter(readings, str(int(IDS[3]))).count() == 0
    assert explore.select_meter(readings, IDS[3] + " ").count() == 0


def test_first_meters_follow_their_first_receipt(raw, readings):
    meters = explore.list_meters(raw)
    found = explore.first_meters(readings, meters, 3).collect()
    # Two meters share each first receipt; the smaller id goes first.
    assert {r.meter_id: r.seen_rank for r in found} == {IDS[28]: 1, IDS[29]: 2, IDS[26]: 3}
    assert len(found) == 12
    assert explore.first_meters(readings, meters, None).count() == 120
    assert explore.first_meters(readings, meters, 0).count() == 0


def test_best_k_prefers_the_smaller_of_equals_and_is_capped(spark):
    best = lambda *rows: tuple(segment.best_k(spark.createDataFrame(rows, "k int, inertia double, silhouette double")).first())
    assert best((2, 9.0, 0.5), (3, 5.0, 0.7), (4, 4.0, 0.7)) == (3, 0.7, min(3, segment.MAX_DEFAULT_K))
    assert best((2, 9.0, 0.5), (7, 1.0, 0.9)) == (7, 0.9, segment.MAX_DEFAULT_K)


def test_bands_are_one_error_wide_and_futures_stay_positive(spark):
    day = lambda d: dt.date(2024, 1, d)
    backtest = spark.createDataFrame([("a", day(1), 5.0)], "meter_id string, date date, predicted_w double")
    future = spark.createDataFrame([("a", day(2), 5.0), ("a", day(3), 50.0), ("b", day(2), 1.0)], "meter_id string, date date, forecast_w double")
    metrics = spark.createDataFrame([("a", 8.0)], "meter_id string, rmse double")
    found = sorted(map(tuple, forecast.forecast_bands(backtest, future, metrics).collect()))
    assert found == [
        ("a", "future", day(2), 5.0, 0.0, 13.0),
        ("a", "future", day(3), 50.0, 42.0, 58.0),
        ("a", "test", day(1), 5.0, -3.0, 13.0),
    ]
