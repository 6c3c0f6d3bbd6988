"""Profiles against last year, forecasts against hidden days, types against declarations."""

from __future__ import annotations

import datetime as dt

from loadcurve.functions.timeparts import calendar_columns
from loadcurve.operators import classify, drift, forecast, series
from loadcurve.plans import classification
from loadcurve.plans import drift as drift_plan
from oracle import assert_same


def test_drift_needs_the_same_week_one_year_earlier(spark):
    at = dt.datetime
    rows = [("a", at(2022, 11, 3), 100.0), ("a", at(2023, 11, 2), 150.0), ("a", at(2023, 11, 4), 250.0)]
    rows += [("a", at(2023, 11, 9), 1.0), ("b", at(2022, 12, 1), None), ("b", at(2023, 12, 1), 5.0)]
    rows += [("c", at(2021, 11, 1), 1.0), ("c", at(2023, 11, 1), 2.0)]
    readings = calendar_columns(spark.createDataFrame(rows, "meter_id string, ts timestamp, power_w double"))
    found = sorted(map(tuple, drift.profile_drift(readings).collect()))
    assert found == [("a", 2024, 0, 200.0, 100.0, 100.0), ("b", 2024, 4, 5.0, None, None)]


def test_drift_equals_sql(spark, sf0001):
    assert assert_same(drift_plan.profile_drift(spark, sf0001), drift_plan.PROFILE_DRIFT_SQL, sf0001) > 0


def test_hidden_days_never_reach_the_forecast(spark):
    first = dt.date(2024, 1, 1)
    day = lambda i: first + dt.timedelta(days=i)
    power = lambda i: 100.0 + 10 * (i % 7) + i % 5
    days = [i for i in range(80) if i not in (70, 71)]
    daily = lambda shift: spark.createDataFrame(
        [("a", day(i), power(i) + (shift if i > 65 else 0)) for i in days] + [("short", day(i), 1.0) for i in range(30)],
        "meter_id string, date date, power_w double",
    )
    rows, moved = (sorted(forecast.forecast_holdout(daily(s)).collect(), key=lambda r: r.step) for s in (0, 1000))
    # The last date is day 79, so days 66 to 79 are hidden; two of them are missing.
    assert [(r.step, r.date) for r in rows] == [(i - 65, day(i)) for i in days if i > 65]
    assert [(r.forecast_w, r.naive_w, r.actual_w + 1000) for r in rows] == [
        (r.forecast_w, r.naive_w, r.actual_w) for r in moved
    ]
    assert abs(rows[0].naive_w - sum(map(power, range(59, 66))) / 7) < 1e-9
    seen = daily(0).filter(f"date <= '{day(65)}'")
    runs = forecast.run_forecasts(series.chronological_split(series.forecast_frame(seen)), horizon=14)
    expected = {r.step: r.forecast_w for r in forecast.forecast_future(runs).filter("meter_id = 'a'").collect()}
    assert all(abs(r.forecast_w - expected[r.step]) < 1e-9 for r in rows)


def test_latest_valid_declaration_is_the_truth(spark):
    at = lambda d: dt.datetime(2024, 1, d)
    # Declarations made up for this test.
    labels = [(1, "a", " rs ", at(1)), (2, "a", "RX", at(5)), (3, "b", "RS", at(2)), (4, "b", "RP", at(2))]
    labels += [(5, "c", "RP", at(1)), (6, "d", None, at(1)), (7, "unknown", "RS", at(1))]
    declared = classify.declared_types(
        spark.createDataFrame(labels, "label_id long, meter_id string, residence_type string, declared_at timestamp")
    )
    guesses = [("x", "a", 1), ("x", "b", 1), ("x", "c", 0), ("x", "d", 1), ("y", "d", 1)]
    scores = classify.score_against_declared(
        spark.createDataFrame(guesses, "source string, meter_id string, label int"), declared
    )
    found = {r.source: tuple(r)[1:] for r in scores.collect()}
    assert found == {"x": (3, 1, 1, 0, 1, 2 / 3, 0.5, 1.0, 2 / 3), "y": (0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)}


def test_only_clusters_are_scored_without_enough_meters(spark, sf001):
    rows = classification.score_known_residences(spark, sf001).collect()
    assert [r.source for r in rows] == ["clusters"]
    assert rows[0].n_scored == rows[0].tp + rows[0].fp + rows[0].fn + rows[0].tn > 0
