"""Scaling, clustering, silhouette, PCA, labelling and classification pieces."""

from __future__ import annotations

import os

import numpy as np
import pytest

from loadcurve.operators import classify as cl
from loadcurve.operators import segment as sg
from loadcurve.operators.features import FEATURES
from loadcurve.plans import exploration_sql, ingestion
from loadcurve.plans import segmentation as q
from oracle import assert_same, data_root


def _points(spark, rows):
    cols = ", ".join(f"{z} double" for z in sg.Z_FEATURES)
    full = [(m, *v, *([0.0] * (9 - len(v)))) for m, v in rows]
    return spark.createDataFrame(full, f"meter_id string, {cols}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_standardize_and_upsert_match_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(q.standardize_features(spark, data_dir), exploration_sql.STANDARDIZE_FEATURES_SQL, data_dir, ["meter_id"], rtol=1e-7)
    assert_same(ingestion.upsert_readings(spark, data_dir), exploration_sql.UPSERT_READINGS_SQL, data_dir, ["meter_id", "ts"])


def test_standardize_small_case(spark):
    feats = spark.createDataFrame(
        [(str(i), float(i), 5.0, *[float(i)] * 7) for i in (1, 2, 3)],
        "meter_id string, " + ", ".join(f"{f} double" for f in FEATURES),
    )
    z = {r.meter_id: r for r in sg.standardize(feats).collect()}
    assert [round(z[m].z_mean_w, 6) for m in "123"] == [-1.224745, 0.0, 1.224745]
    assert all(z[m].z_std_w == 0.0 for m in "123")


def test_two_groups_inertia_and_silhouette(spark):
    pts = _points(spark, [("a", [0.0]), ("b", [1.0]), ("c", [10.0]), ("d", [11.0])])
    clusters, inertia = sg.kmeans(pts, 2, starts=3)
    assert inertia == pytest.approx(1.0)
    got = {r.meter_id: r.cluster for r in clusters.collect()}
    assert got["a"] == got["b"] == 0 and got["c"] == got["d"] == 1
    n, s = sg.silhouette(clusters)
    assert n == 4 and s == pytest.approx(0.899749, abs=1e-6)
    with pytest.raises(ValueError):
        sg.kmeans(pts, 5)


def test_silhouette_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(0, 1, (40, 9)), rng.normal(4, 1, (35, 9)), rng.normal(-4, 1, (5, 9))])
    labels = np.array([0] * 40 + [1] * 35 + [2] * 5)
    labels[0] = 2
    rows = [(f"m{i:03d}", int(labels[i]), *map(float, x[i])) for i in range(len(x))]
    schema = "meter_id string, cluster int, " + ", ".join(f"{z} double" for z in sg.Z_FEATURES)
    clusters = spark.createDataFrame(rows, schema)
    got = {r.meter_id: r.silhouette for r in sg.silhouette_scores(clusters, block=16).collect()}
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    for i in range(len(x)):
        own = labels == labels[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        assert got[f"m{i:03d}"] == pytest.approx((b - a) / max(a, b), rel=1e-9)


def test_label_only_the_top_weekend_cluster(spark):
    clusters = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "meter_id string, cluster int")
    feats = spark.createDataFrame([("a", 0.9), ("b", 2.0), ("c", 2.0)], "meter_id string, weekend_ratio double")
    types = {r.cluster: r.residence_type for r in sg.label_clusters(clusters, feats).collect()}
    assert types == {0: "primary", 1: "secondary", 2: "primary"}


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 9)) @ rng.normal(size=(9, 9))
    x = (x - x.mean(0)) / x.std(0)
    pts = _points(spark, [(f"m{i}", list(map(float, x[i]))) for i in range(30)])
    loadings, variance = sg.pca(pts)
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1][:2]
    np.testing.assert_allclose(variance, 100 * vals[order] / vals.sum(), rtol=1e-8)
    for j, k in enumerate(order):
        v = vecs[:, k] * np.sign(vecs[np.argmax(np.abs(vecs[:, k])), k])
        np.testing.assert_allclose(loadings[:, j], v, atol=1e-8)
    proj = {r.meter_id: (r.pc1, r.pc2) for r in sg.project(pts, loadings).collect()}
    np.testing.assert_allclose(proj["m3"], x[3] @ loadings, atol=1e-9)


def test_balance_and_split_counts(spark):
    rows = [(f"p{i:02d}", 0) for i in range(30)] + [(f"s{i:02d}", 1) for i in range(10)]
    labelled = spark.createDataFrame(rows, "meter_id string, label int").repartition(4)
    balanced = cl.balance_classes(labelled)
    counts = {r.label: r["count"] for r in balanced.groupBy("label").count().collect()}
    assert counts == {0: 10, 1: 10}
    again = cl.balance_classes(labelled.repartition(7))
    assert sorted(r.meter_id for r in balanced.collect()) == sorted(r.meter_id for r in again.collect())
    split = cl.stratified_split(balanced)
    tests = {r.label: r["count"] for r in split.filter("is_test").groupBy("label").count().collect()}
    assert tests == {0: 3, 1: 3}


def test_balance_guard(spark):
    three = [(f"p{i}", 0) for i in range(10)] + [(f"s{i}", 1) for i in range(3)]
    with pytest.raises(ValueError):
        cl.balance_classes(spark.createDataFrame(three, "meter_id string, label int"))
    four = three + [("s3", 1)]
    assert cl.balance_classes(spark.createDataFrame(four, "meter_id string, label int")).count() == 8


def test_report_case(spark):
    labels = [0, 0, 0, 0, 1, 1, 1, 1]
    preds = [0, 0, 0, 1, 0, 0, 1, 1]
    df = spark.createDataFrame(
        [("m", str(i), a, p) for i, (a, p) in enumerate(zip(labels, preds))],
        "model string, meter_id string, label int, prediction int",
    )
    cm = {(r.actual, r.predicted): r.n for r in cl.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 2}
    rep = {r.row: r for r in cl.classification_report(cl.confusion_matrix(df)).collect()}
    assert rep["accuracy"].f1 == pytest.approx(0.625)
    assert rep["secondary"].precision == pytest.approx(0.666667, abs=1e-6)
    assert rep["secondary"].recall == pytest.approx(0.5)
    assert rep["secondary"].f1 == pytest.approx(0.571429, abs=1e-6)
    assert rep["macro avg"].support == 8


def test_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 9))
    y = (x[:, 0] + 0.5 * x[:, 8] + rng.normal(scale=1.0, size=40) > 0).astype(float)
    schema = "meter_id string, label int, " + ", ".join(f"{z} double" for z in sg.Z_FEATURES)
    train = spark.createDataFrame([(str(i), int(y[i]), *map(float, x[i])) for i in range(40)], schema)
    model = cl.train_logistic(train)
    a = np.hstack([np.ones((40, 1)), x])
    w = np.zeros(10)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        reg = np.r_[0.0, w[1:]]
        grad = a.T @ (p - y) + reg
        hess = a.T @ (a * (p * (1 - p))[:, None]) + np.diag(np.r_[0.0, np.ones(9)])
        w -= np.linalg.solve(hess, grad)
    np.testing.assert_allclose(model.intercept, w[0], atol=1e-5)
    np.testing.assert_allclose(model.coefficients.toArray(), w[1:], atol=1e-5)


def test_two_cluster_kmeans_finds_the_exhaustive_optimum(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    _, points = q.features_and_points(spark, data_dir)
    rows = points.orderBy("meter_id").collect()
    x = np.array([[r[z] for z in sg.Z_FEATURES] for r in rows])
    n = len(x)
    best = min(
        sum(((x[lab == c] - x[lab == c].mean(0)) ** 2).sum() for c in (0, 1))
        for lab in (np.array([(m >> i) & 1 for i in range(n)]) for m in range(1, 2 ** (n - 1)))
    )
    clusters, inertia = sg.kmeans(points, 2)
    assert inertia == pytest.approx(best, rel=1e-9)
    # Every meter is nearest the mean of its own cluster.
    got = {r.meter_id: r.cluster for r in clusters.collect()}
    lab = np.array([got[r.meter_id] for r in rows])
    means = np.array([x[lab == c].mean(0) for c in (0, 1)])
    nearest = np.argmin(((x[:, None, :] - means[None]) ** 2).sum(-1), axis=1)
    assert (nearest == lab).all()
