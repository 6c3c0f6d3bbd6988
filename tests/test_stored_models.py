"""Scoring with stored models gives the scores of the run that stored them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import data_root
from loadcurve.plans import classification as plans


def test_scores_equal_those_of_the_fit(spark, scratch_dir, monkeypatch):
    data = os.path.join(data_root(), "sf0.1")
    plans.classify_residences(spark, data, f"{scratch_dir}/job")
    fitted = {(r.model, r.meter_id): r for r in spark.read.parquet(f"{scratch_dir}/job/predict_residence").collect()}
    monkeypatch.setattr(plans, "build_classification", None)  # nothing may be fitted again
    scored = plans.score_stored_models(spark, data).collect()
    assert {(r.model, r.meter_id) for r in scored} == set(fitted)
    for row in scored:
        assert row.p_secondary == pytest.approx(fitted[row.model, row.meter_id].p_secondary, abs=1e-9)
        assert row.prediction == fitted[row.model, row.meter_id].prediction


def test_classifiers_of_a_large_fleet_are_fitted_by_several_tasks(spark):
    points = spark.range(12_000).select(F.lit(False).alias("is_test")).coalesce(1)
    train, n = plans._training_meters(plans.Prepared(None, None, None, None, points))
    assert (train.rdd.getNumPartitions(), n) == (3, 12_000)
