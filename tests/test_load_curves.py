"""Outages, completed curves, restatements, anomalies and silences, on built readings and against reference SQL."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from loadcurve.operators import anomalies, load_curves, silence, statements
from loadcurve.operators.energy import step_power
from loadcurve.plans import load_curves as plans
from loadcurve.plans import streams
from loadcurve.sources.tables import RAW_READINGS_SCHEMA
from loadcurve.streaming import readings as feed
from oracle import assert_same, same_multiset

START = dt.datetime(2024, 1, 1)
CURRENT = "meter_id string, ts timestamp, power_w double"


def at(step: int) -> dt.datetime:
    return START + dt.timedelta(minutes=30 * step)


@pytest.mark.parametrize(
    "query, sql",
    [
        (plans.reading_outages, plans.READING_OUTAGES_SQL),
        (plans.load_duration_curves, plans.LOAD_DURATION_CURVES_SQL),
        (plans.complete_load_curves, plans.COMPLETE_LOAD_CURVES_SQL),
        (plans.unusual_readings, plans.UNUSUAL_READINGS_SQL),
        (plans.energy_statements, plans.ENERGY_STATEMENTS_SQL),
        (streams.stream_silent_meters, streams.SILENT_METERS_SQL),
    ],
)
def test_queries_equal_sql(spark, sf0001, query, sql):
    assert assert_same(query(spark, sf0001), sql, sf0001) > 0


def test_outages_start_after_the_first_power_and_may_stay_open(spark):
    rows = [("a", at(0), None), ("a", at(1), 5.0), ("a", at(2), None), ("a", at(4), 5.0), ("a", at(6), None)]
    rows += [("b", at(3), 1.0), ("b", at(7), 1.0), ("b", at(9), None), ("c", at(1), None)]
    found = load_curves.reading_outages(spark.createDataFrame(rows, CURRENT)).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("a", at(2), at(4), 2, 1),
        ("a", at(5), None, 3, 1),
        ("b", at(4), at(7), 3, 0),
    ]


def test_gaps_are_filled_by_length_and_never_from_estimates(spark):
    week = 336
    steps = {0: 10.0, 3: 40.0, 10: 7.0, week + 5: 100.0, week + 6: 1.0, week + 400: 3.0}
    found = load_curves.complete_load_curves(
        step_power(spark.createDataFrame([("a", at(i), w) for i, w in steps.items()], CURRENT))
    )
    rows = {r.step_start: (r.power_w, r.origin) for r in found.collect()}
    assert rows[at(1)] == (20.0, "interpolated") and rows[at(2)] == (30.0, "interpolated")
    assert rows[at(5)] == (100.0, "typical") and rows[at(6)] == (1.0, "typical")
    assert rows[at(4)] == (None, "unknown")
    assert rows[at(week)] == (10.0, "typical")
    assert at(week + 7) not in rows  # that gap is longer than a week
    assert len(rows) == week + 7 + 1


def test_duration_curve_of_few_and_equal_powers(spark):
    rows = [("a", at(i), w) for i, w in enumerate([5.0, 5.0, 1.0, 9.0])] + [("a", at(0) + dt.timedelta(minutes=5), 5.0)]
    found = load_curves.load_duration_curves(step_power(spark.createDataFrame(rows, CURRENT))).collect()
    assert {r.exceeded_pct: r.power_w for r in found} == {
        0: 9.0, 1: 9.0, 5: 9.0, 10: 9.0, 25: 5.0, 50: 5.0, 75: 1.0, 90: 1.0, 95: 1.0, 99: 1.0, 100: 1.0
    }
    assert {r.n_steps for r in found} == {4}


def test_an_overflow_is_unusual(spark):
    weeks = [("a", START + dt.timedelta(weeks=i), 100.0 + i) for i in range(6)]
    found = anomalies.unusual_readings(spark.createDataFrame([*weeks, ("a", START + dt.timedelta(minutes=9), 65535.0)], CURRENT))
    only = found.collect()
    assert [(r.power_w, r.median_w, r.mad_w) for r in only] == [(65535.0, 103.0, 2.0)]
    assert only[0].score == pytest.approx(0.6745 * (65535 - 103) / 2)


def test_cuts_match_every_possible_division():
    draw = np.random.default_rng(4)
    for n, jumps in ((13, 1), (24, 1), (30, 2), (29, 0)):
        x = draw.normal(0, 1, n) + np.repeat(np.arange(jumps + 1) * 9.0, math.ceil(n / (jumps + 1)))[:n]
        penalty = 2 * math.log(n) * np.mean(np.diff(x) ** 2) / 2
        options = []
        for k in range(n // 7):
            for cuts in itertools.combinations(range(7, n - 6), k):
                parts = np.split(x, cuts)
                if min(map(len, parts)) >= 7:
                    options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + k * penalty, k, cuts))
        assert anomalies.best_cuts(x) == min(options)[2]
        assert anomalies.best_cuts(1000 * x) == anomalies.best_cuts(x)
    assert anomalies.best_cuts(np.full(40, 3.3)) == ()


def test_usage_change_of_one_household(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    power = lambda i: (100.0 if i < 20 else 300.0) + i % 2
    rows = [("a", day(2 * i), power(i)) for i in range(40)] + [("a", day(1), None), ("b", day(1), 5.0)]
    found = anomalies.usage_changes(spark.createDataFrame(rows, "meter_id string, date date, power_w double"))
    assert list(map(tuple, found.collect())) == [("a", day(40), 100.5, 300.5, 200.0)]


def test_statements_keep_what_was_known(spark):
    first, second = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)
    received = [
        ("a", first, 1000.0, 1, dt.datetime(2024, 1, 6)),
        ("a", second, 1000.0, 2, dt.datetime(2024, 2, 1)),  # at the very start of February: known in March
        ("a", first, 3000.0, 3, dt.datetime(2024, 3, 9)),  # a correction
        ("a", second, None, 4, dt.datetime(2024, 4, 9)),  # a correction to an unknown power
        ("b", first, None, 1, dt.datetime(2024, 1, 6)),
    ]
    readings = spark.createDataFrame(received, f"{CURRENT}, batch_id long, received_at timestamp")
    found = sorted(statements.energy_statements(readings).collect(), key=lambda r: r.stated_on)
    assert [(r.meter_id, r.stated_on.month, r.kwh, r.n_steps, r.change_kwh) for r in found] == [
        ("a", 2, 0.5, 1, None), ("a", 3, 1.0, 2, 0.5), ("a", 4, 2.0, 2, 1.0), ("a", 5, 1.5, 1, -0.5)
    ]


def test_spans_merge_in_any_order(spark):
    hours = [0, 10, 60, 109, 300]
    rows = [("a", START + dt.timedelta(hours=h)) for h in hours] + [("b", START + dt.timedelta(hours=400))]
    receipts = spark.createDataFrame(rows, "meter_id string, received_at timestamp")
    whole = silence.received_spans(receipts)
    parts = [silence.received_spans(receipts.where(f"hash(received_at) % 2 {o} 0")) for o in ("=", "<>")]
    merged = silence.merge_spans(parts[1].unionByName(parts[0]).unionByName(parts[1]))
    assert same_multiset(whole, merged)
    hour = lambda t: t and (t - START).total_seconds() / 3600
    found = sorted((hour(r.last_received_at), hour(r.resumed_at)) for r in silence.silences(merged).where("resumed_at is not null").collect())
    assert found == [(10, 60), (60, 109), (109, 300)]
    lasting = silence.silences(merged).where("resumed_at is null").collect()
    assert [(r.meter_id, hour(r.alert_at)) for r in lasting] == [("a", 348)]


def test_silences_are_reported_while_they_last(spark, scratch_dir):
    def deliver(name, receipts):
        rows = [(m, "2024-01-01T00:00:00Z", "5", START + dt.timedelta(hours=h), 1) for m, h in receipts]
        spark.createDataFrame(rows, RAW_READINGS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/{name}")
        feed.stream_silence(spark, f"{scratch_dir}/in", scratch_dir, "*")

    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    deliver("first", [("a", 0), ("b", 0), ("b", 100)])
    assert [r.meter_id for r in feed.open_alerts(spark, scratch_dir).collect()] == ["a"]
    deliver("second", [("a", 120), ("b", 130), ("b", 0)])  # the stream starts again and meter a is back
    assert feed.open_alerts(spark, scratch_dir).count() == 0
    deliver("late", [("b", 50)])  # came in late and splits the silence of meter b
    hour = lambda t: t and (t - START).total_seconds() / 3600
    history = feed.silence_history(spark, scratch_dir).collect()
    assert sorted((r.meter_id, hour(r.last_received_at), hour(r.resumed_at)) for r in history) == [
        ("a", 0, 120), ("b", 0, 50), ("b", 50, 100)
    ]


@pytest.mark.parametrize("windows", [load_curves.complete_load_curves, load_curves.reading_outages])
def test_windows_over_meters_use_every_shuffle_partition(spark, windows):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    rows = [(str(m), at(s), 1.0) for m in range(200) for s in (0, 9)]
    current = spark.createDataFrame(rows, CURRENT)
    curves = windows(step_power(current) if windows is load_curves.complete_load_curves else current)
    assert curves.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
