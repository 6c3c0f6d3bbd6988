"""Invariants of the model jobs on sf0.1, where both residence types exist.

The jobs run once per module; each test checks laws that hold whatever
clustering or fit the data leads to.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import data_root
from loadcurve.operators.features import FEATURES
from loadcurve.plans import classification, forecasting, segmentation, synthesis
from loadcurve.plans.inputs import readings
from loadcurve.sources.tables import read_table


@pytest.fixture(scope="module")
def jobs(spark, tmp_path_factory):
    data_dir = os.path.join(data_root(), "sf0.1")
    out = str(tmp_path_factory.mktemp("laws"))
    rd = readings(spark, data_dir)
    segmentation.build_segments(rd, f"{out}/segments")
    classification.build_classification(rd, f"{out}/classify")
    forecasting.build_forecasts(rd, f"{out}/forecast")
    synthesis.build_profiles(rd, read_table(spark, data_dir, "generation_requests"), f"{out}/profiles")
    forecasting.serve_forecast_requests(spark, data_dir, out_dir=f"{out}/requests")
    feats, points = segmentation.features_and_points(spark, data_dir)
    return {"out": out, "data_dir": data_dir, "features": feats.toPandas(), "points": points.toPandas()}


def _table(spark, jobs, path):
    return spark.read.parquet(f"{jobs['out']}/{path}").toPandas()


def test_segments_are_a_kmeans_fixed_point(spark, jobs):
    seg = _table(spark, jobs, "segments/segment_residences").merge(jobs["points"], on="meter_id")
    z = seg[[f"z_{f}" for f in FEATURES]].to_numpy()
    k = seg.cluster.nunique()
    assert sorted(seg.cluster.unique()) == list(range(k))
    means = np.array([z[seg.cluster == c].mean(0) for c in range(k)])
    dist = ((z[:, None, :] - means[None]) ** 2).sum(-1)
    own = dist[np.arange(len(z)), seg.cluster.to_numpy()]
    assert (own <= dist.min(1) + 1e-9).all()
    assert (seg.groupby("cluster").residence_type.nunique() == 1).all()
    assert (seg.drop_duplicates("cluster").residence_type == "secondary").sum() == 1
    firsts = seg.groupby("cluster").meter_id.min().sort_values()
    assert list(firsts.index) == list(range(k))


def test_pca_laws(spark, jobs):
    seg = _table(spark, jobs, "segments/segment_residences")
    assert abs(seg.pc1.mean()) < 1e-9 and abs(seg.pc2.mean()) < 1e-9
    assert abs(np.corrcoef(seg.pc1, seg.pc2)[0, 1]) < 1e-6
    var = _table(spark, jobs, "segments/pca_variance").sort_values("component")
    assert var.variance_pct.iloc[0] >= var.variance_pct.iloc[1] and var.variance_pct.sum() <= 100 + 1e-9
    top = _table(spark, jobs, "segments/top_loadings")
    assert len(top) == 6
    for _, grp in top.groupby("component"):
        assert list(grp.sort_values("rank").loading.abs()) == sorted(grp.loading.abs(), reverse=True)


def test_sweep_and_summary(spark, jobs):
    sweep = _table(spark, jobs, "segments/elbow_sweep")
    assert list(sweep.sort_values("k").k) == list(range(2, 8))
    assert ((sweep.silhouette >= -1) & (sweep.silhouette <= 1)).all()
    summary = _table(spark, jobs, "segments/cluster_summary")
    assert summary.n_meters.sum() == len(jobs["features"])


def test_classification_laws(spark, jobs):
    predictions = _table(spark, jobs, "classify/predict_residence")
    test = _table(spark, jobs, "classify/classify_residences")
    n_test = test.meter_id.nunique()
    held_out = predictions[predictions.in_test].groupby("model").meter_id.nunique()
    assert (held_out == n_test).all() and set(test.model) == {"logistic", "mlp"}
    assert (test.groupby("model").size() == n_test).all()
    confusion = _table(spark, jobs, "classify/confusion_matrix")
    assert (confusion.groupby("model").n.sum() == n_test).all() and len(confusion) == 8
    terms = _table(spark, jobs, "classify/train_logistic").set_index("term").coefficient
    logistic = predictions[predictions.model == "logistic"].merge(jobs["features"], on="meter_id")
    assert len(logistic) == len(jobs["features"])
    report = _table(spark, jobs, "classify/classification_report")
    accuracy = report[report.row == "accuracy"].set_index("model").f1
    for model, grp in test.groupby("model"):
        assert accuracy[model] == pytest.approx((grp.label == grp.prediction).mean())
    importance = _table(spark, jobs, "classify/feature_importance")
    for _, grp in importance.groupby("model"):
        assert sorted(grp["rank"]) == list(range(1, 10)) and (grp.importance >= 0).all()
        ordered = grp.sort_values("rank").importance.to_list()
        assert ordered == sorted(ordered)
    assert (terms.drop("intercept").abs().sort_values().index.tolist()
            == importance[importance.model == "logistic"].sort_values("rank").feature.tolist())


def test_logistic_probabilities_follow_coefficients(spark, jobs):
    predictions = _table(spark, jobs, "classify/predict_residence")
    terms = _table(spark, jobs, "classify/train_logistic").set_index("term").coefficient
    scaling = _table(spark, jobs, "classify/models/scaling").iloc[0]
    rows = predictions[predictions.model == "logistic"].merge(jobs["features"], on="meter_id")
    z = np.column_stack([
        (rows[f] - scaling[f"mean_{f}"]) / (scaling[f"std_{f}"] if scaling[f"std_{f}"] > 1e-10 * max(abs(scaling[f"mean_{f}"]), 1) else 1.0)
        for f in FEATURES
    ])
    p = 1 / (1 + np.exp(-(terms["intercept"] + z @ terms[list(FEATURES)].to_numpy())))
    np.testing.assert_allclose(rows.p_secondary, p, atol=1e-9)
    assert ((rows.p_secondary > 0.5).astype(int) == rows.prediction).all()


def test_profile_laws(spark, jobs):
    synth = _table(spark, jobs, "profiles/synthetic_profiles")
    checks = _table(spark, jobs, "profiles/generation_checks").set_index("request_id")
    for (request, _, _), grp in synth.groupby(["request_id", "residence_type", "profile_id"]):
        spikes = (grp.spike_w > 0).sum()
        assert spikes == math.floor(round(len(grp) * checks.spike_pct[request] / 100, 9))
        assert ((grp.spike_w == 0) | ((grp.spike_w >= 50) & (grp.spike_w <= 150))).all()
    result = _table(spark, jobs, "profiles/synthesize_profiles")
    ok = result[result.status == "ok"]
    scored = ok.dropna(subset=["mae"])
    assert ((scored.rmse >= scored.mae - 1e-12) & (scored.mae >= 0) & (scored.r2 <= 1 + 1e-12)).all()
    for request, grp in ok.groupby("request_id"):
        assert sorted(grp.profile_id) == list(range(1, checks.n_profiles[request] + 1))
    assert (result[result.status != "ok"].profile_id == 0).all()
    assert set(result.request_id) == set(checks.index)


def test_forecast_laws(spark, jobs):
    fc = _table(spark, jobs, "forecast/forecast_meters")
    metrics = _table(spark, jobs, "forecast/forecast_metrics").set_index("meter_id")
    assert (fc.groupby("meter_id").size() == 14).all()
    assert (fc.forecast_w >= 0).all() and (fc.lower_w >= 0).all()
    merged = fc.merge(metrics[["rmse"]], left_on="meter_id", right_index=True)
    np.testing.assert_allclose(merged.upper_w, merged.forecast_w + merged.rmse)
    for _, grp in fc.groupby("meter_id"):
        dates = grp.sort_values("date").date
        assert (np.diff(dates.to_numpy()).astype("timedelta64[D]").astype(int) == 1).all()
    hist = _table(spark, jobs, "forecast/residual_histogram")
    per_meter = hist.groupby("meter_id").n.sum()
    assert (per_meter == metrics.n_test.reindex(per_meter.index)).all()


def test_split_counts(spark, jobs):
    split = _table(spark, jobs, "classify/stratified_split")
    sizes = split.groupby("label").size()
    assert sizes[0] == sizes[1]
    m = len(split)
    assert split.is_test.sum() == math.ceil(round(0.3 * m, 9))
    tests = split[split.is_test].groupby("label").size()
    assert abs(tests[0] - tests[1]) <= 1 and tests[0] >= tests[1]


def test_served_requests_match_the_fleet_forecast(spark, jobs):
    answers = _table(spark, jobs, "requests/serve_forecast_requests")
    requests = read_table(spark, jobs["data_dir"], "forecast_requests").toPandas().set_index("request_id")
    fleet = _table(spark, jobs, "forecast/forecast_meters").set_index(["meter_id", "date"]).forecast_w
    ok = answers[answers.status == "ok"]
    for request, grp in ok.groupby("request_id"):
        horizon = requests.horizon_days[request]
        horizon = 14 if horizon is None or (isinstance(horizon, float) and math.isnan(horizon)) else int(horizon)
        assert sorted(grp.step) == list(range(1, horizon + 1))
        if horizon == 14:
            for row in grp.itertuples():
                assert row.forecast_w == pytest.approx(fleet[(row.meter_id, row.date)])
    assert (answers[answers.status != "ok"].step == 0).all()
    assert set(answers.request_id) == set(requests.index)
