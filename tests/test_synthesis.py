"""Synthetic profiles: base draws, noise, spikes and scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadcurve.operators import synthesize as sy


def _base(spark, weeks=49, value=100.0):
    rows = [(0, "secondary", 1, w, value + w) for w in range(weeks)]
    return spark.createDataFrame(
        rows, "request_id long, residence_type string, profile_id int, fiscal_week int, base_w double"
    )


def test_identity_without_noise_or_spikes(spark):
    noisy = sy.add_noise(_base(spark), F.lit(0.0), F.lit(3))
    out = sy.add_spikes(noisy, F.lit(0.0), F.lit(3)).collect()
    assert all(r.synth_w == r.base_w and r.noise_factor == 1.0 for r in out)


def test_exact_spike_count_and_size(spark):
    noisy = sy.add_noise(_base(spark), F.lit(0.0), F.lit(11))
    out = sy.add_spikes(noisy, F.lit(7.0), F.lit(11)).collect()
    spiked = [r for r in out if r.spike_w > 0]
    assert len(spiked) == 3
    assert all(50 <= r.spike_w <= 150 and r.synth_w == pytest.approx(r.base_w + r.spike_w) for r in spiked)


def test_noise_moments(spark):
    noisy = sy.add_noise(_base(spark, weeks=49).crossJoin(spark.range(200).withColumnRenamed("id", "rep"))
                         .withColumn("profile_id", F.col("rep").cast("int")).drop("rep"), F.lit(20.0), F.lit(5))
    stats = noisy.agg(F.avg("noise_factor"), F.stddev_pop("noise_factor")).collect()[0]
    assert stats[0] == pytest.approx(1.0, abs=0.01)
    assert stats[1] == pytest.approx(0.2, abs=0.01)


def test_floor_keeps_nulls(spark):
    rows = [(0, "primary", 1, 0, -50.0), (0, "primary", 1, 1, None)]
    base = spark.createDataFrame(rows, "request_id long, residence_type string, profile_id int, fiscal_week int, base_w double")
    out = {r.fiscal_week: r.synth_w for r in sy.add_spikes(sy.add_noise(base, F.lit(0.0), F.lit(1)), F.lit(0.0), F.lit(1)).collect()}
    assert out == {0: 0.0, 1: None}


def test_score_case(spark):
    rows = [(0, "primary", 1, w, s, r) for w, (s, r) in enumerate([(110.0, 100.0), (190.0, 200.0), (330.0, 300.0)])]
    aligned = spark.createDataFrame(rows, "request_id long, residence_type string, profile_id int, fiscal_week int, synth_w double, real_w double")
    got = sy.score_profiles(aligned).collect()[0]
    assert (got.n_weeks, round(got.mae, 6), round(got.rmse, 6), round(got.r2, 6)) == (3, 16.666667, 19.148542, 0.945)
    assert sy.score_profiles(aligned.limit(1)).count() == 0


def test_pool_guard_and_whole_small_pool(spark):
    typed = spark.createDataFrame(
        [("a1", "primary"), ("a2", "primary"), ("b1", "secondary"), ("b2", "secondary"), ("b3", "secondary")],
        "meter_id string, residence_type string",
    )
    specs = spark.createDataFrame(
        [(0, t, 1, 10, 4) for t in ("primary", "secondary")],
        "request_id long, residence_type string, profile_id int, n_base int, seed long",
    )
    chosen = sy.draw_base_meters(specs, sy.indexed_pool(typed)).collect()
    assert sorted(r.meter_id for r in chosen) == ["b1", "b2", "b3"]


def test_draws_are_distinct_and_sized(spark):
    typed = spark.createDataFrame([(f"m{i:04d}", "primary") for i in range(500)], "meter_id string, residence_type string")
    specs = spark.createDataFrame(
        [(r, "primary", p, 20, 100 + r) for r in range(3) for p in range(1, 21)],
        "request_id long, residence_type string, profile_id int, n_base int, seed long",
    )
    chosen = sy.draw_base_meters(specs, sy.indexed_pool(typed))
    per = chosen.groupBy("request_id", "profile_id").agg(F.count("*").alias("n"), F.countDistinct("meter_id").alias("d")).collect()
    assert len(per) == 60 and all(r.n == 20 and r.d == 20 for r in per)


def test_types_sharing_a_request_draw_independently(spark):
    typed = spark.createDataFrame(
        [(f"p{i:03d}", "primary") for i in range(40)] + [(f"s{i:03d}", "secondary") for i in range(30)],
        "meter_id string, residence_type string",
    )
    specs = spark.createDataFrame(
        [(0, t, p, 10, 0) for t in ("primary", "secondary") for p in (1, 2)],
        "request_id long, residence_type string, profile_id int, n_base int, seed long",
    )
    chosen = sy.draw_base_meters(specs, sy.indexed_pool(typed)).collect()
    groups = {}
    for r in chosen:
        groups.setdefault((r.residence_type, r.profile_id), []).append(r.meter_id)
    assert sorted(groups) == [("primary", 1), ("primary", 2), ("secondary", 1), ("secondary", 2)]
    for (rtype, _), meters in groups.items():
        assert len(meters) == len(set(meters)) == 10
        assert all(m.startswith(rtype[0]) for m in meters)


WEEKS = "meter_id string, fiscal_week int, sum_w double, n_power long, n_readings long"


def _weeks(spark):
    """Weekly sums of four meters; d has readings in week 1 but no power."""
    rows = [("a", 0, 100.0, 1, 1), ("b", 0, 900.0, 3, 4), ("c", 0, 50.0, 1, 1), ("a", 1, 70.0, 1, 1), ("d", 1, 0.0, 0, 2)]
    return spark.createDataFrame(rows, WEEKS)


def _typed(spark):
    rows = [("a", "primary"), ("b", "primary"), ("c", "secondary"), ("d", "secondary")]
    return spark.createDataFrame(rows, "meter_id string, residence_type string")


def test_type_profile_weighs_readings_not_meters(spark):
    profile = sy.type_weekly_profile(_weeks(spark), _typed(spark))
    assert sorted(map(tuple, profile.collect())) == [
        ("primary", 0, 250.0, 2), ("primary", 1, 70.0, 1), ("secondary", 0, 50.0, 1), ("secondary", 1, None, 1)
    ]
    both = sy.compare_type_profiles(profile.where("residence_type = 'primary' or fiscal_week = 0"))
    assert sorted(map(tuple, both.collect())) == [(0, 250.0, 50.0), (1, 70.0, None)]


def test_base_profile_pools_the_drawn_meters(spark):
    drawn = [(5, "primary", 1, "b"), (5, "primary", 1, "a"), (5, "primary", 2, "a"), (5, "secondary", 1, "d")]
    chosen = spark.createDataFrame(drawn, "request_id long, residence_type string, profile_id int, meter_id string")
    found = sorted(map(tuple, sy.base_profiles(chosen, _weeks(spark)).collect()))
    assert found == [
        (5, "primary", 1, 0, ["a", "b"], 250.0),
        (5, "primary", 1, 1, ["a", "b"], 70.0),
        (5, "primary", 2, 0, ["a"], 100.0),
        (5, "primary", 2, 1, ["a"], 70.0),
        (5, "secondary", 1, 1, ["d"], None),
    ]


def test_only_weeks_known_on_both_sides_are_aligned(spark):
    synth = spark.createDataFrame(
        [(t, w, v) for t, w, v in (("primary", 0, 1.0), ("primary", 1, None), ("primary", 2, 3.0), ("secondary", 0, 4.0), ("secondary", 1, 5.0))],
        "residence_type string, fiscal_week int, synth_w double",
    )
    real = sy.type_weekly_profile(_weeks(spark), _typed(spark))
    found = sy.align_profiles(synth, real).select("residence_type", "fiscal_week", "synth_w", "real_w")
    assert sorted(map(tuple, found.collect())) == [("primary", 0, 1.0, 250.0), ("secondary", 0, 4.0, 50.0)]
