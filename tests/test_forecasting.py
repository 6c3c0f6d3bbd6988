"""Daily series, regression frame, backtest and damped forecast."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from loadcurve.operators import forecast as fc
from loadcurve.operators import series
from loadcurve.plans import forecasting as q
from loadcurve.plans import forecasting_sql as sql
from oracle import assert_same, data_root

CASES = [
    (q.daily_series, sql.DAILY_SERIES_SQL, ["meter_id", "date"]),
    (q.day_index, sql.DAY_INDEX_SQL, ["meter_id", "date"]),
    (q.lag_features, sql.LAG_FEATURES_SQL, ["meter_id", "date"]),
    (q.trailing_mean, sql.TRAILING_MEAN_SQL, ["meter_id", "date"]),
    (q.forecast_frame, sql.FORECAST_FRAME_SQL, ["meter_id", "date"]),
    (q.chronological_split, sql.CHRONOLOGICAL_SPLIT_SQL, ["meter_id", "date"]),
    (q.baseline_forecast, sql.BASELINE_FORECAST_SQL, ["meter_id", "date"]),
    (q.recent_history, sql.RECENT_HISTORY_SQL, ["meter_id", "date"]),
    (q.meter_eligibility, sql.METER_ELIGIBILITY_SQL, ["meter_id"]),
]


@pytest.mark.parametrize("query,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, statement, key, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), statement, data_dir, key)


def _daily(spark, days, nulls=(), meter="ramp", start=dt.date(2024, 1, 1)):
    rows = [
        (meter, start + dt.timedelta(days=t), None if t in nulls else 100.0 + 10 * t, 48)
        for t in range(days)
    ]
    return spark.createDataFrame(rows, "meter_id string, date date, power_w double, n_readings long")


def test_ramp_frame_backtest_and_forecast(spark):
    frame = series.forecast_frame(_daily(spark, 40))
    rows = frame.orderBy("date").collect()
    assert len(rows) == 26
    first = rows[0]
    assert (first.t, first.power_w, first.lag_1, first.lag_7, first.lag_14, first.roll_7) == (
        14, 240.0, 230.0, 170.0, 100.0, 200.0
    )
    split = series.chronological_split(frame)
    assert split.filter("is_train").count() == 20
    runs = fc.run_forecasts(split, horizon=7).cache()
    metrics = fc.forecast_metrics(runs).collect()[0]
    assert metrics.mae == pytest.approx(0.0, abs=1e-8)
    assert metrics.r2 == pytest.approx(1.0)
    assert metrics.baseline_mae == pytest.approx(40.0)
    assert (metrics.n_train, metrics.n_test) == (20, 6)
    future = fc.forecast_future(runs, 7).orderBy("step").collect()
    assert future[0].date == dt.date(2024, 2, 10)
    expected = [490.3571, 487.3965, 482.5098, 476.0782, 468.2959, 459.3299, 449.3468]
    np.testing.assert_allclose([r.forecast_w for r in future], expected, atol=1e-4)


def test_short_and_gapped_meters(spark):
    assert series.forecast_frame(_daily(spark, 29)).count() == 0
    split = series.chronological_split(series.forecast_frame(_daily(spark, 30)))
    assert split.filter("is_train").count() == 12
    assert split.filter("not is_train").count() == 4
    gapped = series.forecast_frame(_daily(spark, 40, nulls={20}))
    ts = sorted(r.t for r in gapped.collect())
    assert len(ts) == 17
    assert not set(range(20, 28)) & set(ts) and 34 not in ts


def test_meters_are_independent(spark):
    alone = fc.run_forecasts(series.chronological_split(series.forecast_frame(_daily(spark, 40))), horizon=14)
    noisy = _daily(spark, 60, meter="other").selectExpr("meter_id", "date", "power_w * 3 + 7 AS power_w", "n_readings")
    both = _daily(spark, 40).unionByName(noisy).repartition(3)
    together = fc.run_forecasts(series.chronological_split(series.forecast_frame(both)), horizon=14)
    a = sorted((r.kind, r.step, r.predicted_w) for r in alone.collect())
    b = sorted((r.kind, r.step, r.predicted_w) for r in together.filter("meter_id = 'ramp'").collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and x[2] == pytest.approx(y[2])


def test_minimum_norm_fit_matches_numpy():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 6))
    x[:, 5] = 2.0
    x[:, 4] = x[:, 3] * 2 + 1
    y = x @ np.array([1.0, -2.0, 0.5, 1.0, 2.0, 0.0]) + 3
    mean, scale, intercept, slopes = fc.fit_scaled_lstsq(x, y)
    xs = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    ref = np.linalg.pinv(xs) @ (y - y.mean())
    np.testing.assert_allclose(slopes, ref, atol=1e-8)
    np.testing.assert_allclose(intercept + ((x - mean) / scale) @ slopes, y, atol=1e-8)


def test_fleet_forecast_summary_matches_pandas(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    metrics = q.forecast_metrics(spark, data_dir).toPandas()
    got = q.fleet_forecast_summary(spark, data_dir).collect()[0]
    assert got.n_meters == len(metrics)
    assert got.mean_mae == pytest.approx(metrics.mae.mean())
    assert got.mean_rmse == pytest.approx(metrics.rmse.mean())
    assert got.mean_r2 == pytest.approx(metrics.r2.mean())
    assert got.share_beating_baseline == pytest.approx((metrics.gain > 0).mean())
    assert got.mean_gain == pytest.approx(metrics.gain.mean())
    ordered = sorted(metrics.mae)
    assert got.median_mae in ordered
    assert abs(ordered.index(got.median_mae) - (len(ordered) - 1) / 2) <= 1
