"""Request handling: forecast answers, generation statuses, refresh resume,
and the sampled silhouette's accuracy."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import data_root
from loadcurve.operators import segment as sg
from loadcurve.operators import series
from loadcurve.plans import forecasting, refresh, synthesis


def _daily(spark, meter, days):
    start = dt.date(2024, 1, 1)
    rows = [(meter, start + dt.timedelta(days=t), 100.0 + 10 * t, 48) for t in range(days)]
    return spark.createDataFrame(rows, "meter_id string, date date, power_w double, n_readings long")


def test_forecast_request_statuses(spark):
    daily = _daily(spark, "long", 40).unionByName(_daily(spark, "short", 20))
    split = series.chronological_split(series.forecast_frame(daily))
    known = spark.createDataFrame([("long",), ("short",)], "meter_id string")
    requests = spark.createDataFrame(
        [
            (1, " long ", None),
            (2, "long", 7),
            (3, "long", 90),
            (4, "nobody", 14),
            (5, "short", 14),
            (6, "long", 7),
        ],
        "request_id long, meter_id string, horizon_days int",
    )
    rows = forecasting.answer_forecast_requests(requests, split, known).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r.request_id, []).append(r)
    assert {k: v[0].status for k, v in by_request.items()} == {
        1: "ok", 2: "ok", 3: "bad_horizon", 4: "unknown_meter", 5: "too_short", 6: "ok"
    }
    assert len(by_request[1]) == 14 and by_request[1][0].meter_id == "long"
    assert sorted(r.step for r in by_request[2]) == list(range(1, 8))
    seven = sorted((r.step, r.forecast_w) for r in by_request[2])
    expected = [490.3571, 487.3965, 482.5098, 476.0782, 468.2959, 459.3299, 449.3468]
    np.testing.assert_allclose([f for _, f in seven], expected, atol=1e-4)
    assert sorted((r.step, r.forecast_w) for r in by_request[6]) == seven
    for k in (3, 4, 5):
        assert [(r.step, r.date, r.forecast_w) for r in by_request[k]] == [(0, None, None)]


def test_generation_request_statuses(spark):
    typed = spark.createDataFrame(
        [(f"s{i}", "secondary") for i in range(5)] + [("p1", "primary"), ("p2", "primary")],
        "meter_id string, residence_type string",
    )
    # Made-up requests covering every status.
    requests = spark.createDataFrame(
        [
            (1, " rs ", 2, None, None, None, 1),
            (2, "RX", 2, 20.0, 7.0, 10, 1),
            (3, "RS", 2, -5.0, 7.0, 10, 1),
            (4, "RS", 2, 20.0, 7.0, 0, 1),
            (5, "RP", 2, 20.0, 7.0, 10, 1),
            (6, None, 1, 20.0, 7.0, 10, 1),
        ],
        "request_id long, residence_type string, n_profiles int, noise_pct double, "
        "spike_pct double, n_base int, seed long",
    )
    got = {r.request_id: r for r in synthesis.checked_requests(requests, typed).collect()}
    assert {k: r.status for k, r in got.items()} == {
        1: "ok", 2: "bad_type", 3: "bad_parameters", 4: "bad_parameters", 5: "small_pool", 6: "bad_type"
    }
    assert (got[1].residence_type, got[1].noise_pct, got[1].spike_pct, got[1].n_base) == ("secondary", 20.0, 7.0, 10)


def test_refresh_resumes_without_redoing_stages(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    first = {r.stage: (r.status, r.rows_written) for r in refresh.refresh(spark, data_dir, scratch_dir, "r1").collect()}
    assert list(first) == list(refresh.STAGES)
    marker_dir = os.path.join(scratch_dir, "runs", "r1")
    markers = sorted(os.listdir(marker_dir))
    assert len(markers) == len(refresh.STAGES)
    again = {r.stage: (r.status, r.rows_written) for r in refresh.refresh(spark, data_dir, scratch_dir, "r1").collect()}
    assert again == first
    assert sorted(os.listdir(marker_dir)) == markers
    assert first["ingest"][0] == "done" and first["upsert"][0] == "done"
    forecast = refresh.stage_tables(spark, scratch_dir, "r1", "forecast")
    assert spark.read.parquet(f"{forecast}/forecast_meters").count() == first["forecast"][1]


def test_sampled_silhouette_is_close_to_exact(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(0, 3, size=(3, 9))
    labels = rng.integers(0, 3, size=1800)
    x = centres[labels] + rng.normal(size=(1800, 9))
    schema = "meter_id string, cluster int, " + ", ".join(f"{z} double" for z in sg.Z_FEATURES)
    clusters = spark.createDataFrame(
        [(f"m{i:05d}", int(labels[i]), *map(float, x[i])) for i in range(len(x))], schema
    ).checkpoint()
    _, exact = sg.silhouette(clusters)
    n, m, approx = sg.sampled_silhouette(clusters, sample_size=600)
    assert (n, m) == (1800, 600)
    assert abs(approx - exact) < 0.05
