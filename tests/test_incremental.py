"""Exactly-once loading, mergeable current readings and streams with restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loadcurve.operators import upsert as up
from loadcurve.operators.explore import fleet_kpis
from loadcurve.operators.series import daily_series
from loadcurve.plans import ingestion
from loadcurve.plans.inputs import raw_feed, readings
from loadcurve.sources.readings import READING_COLUMNS, ingest_readings, rejected_readings
from loadcurve.streaming import readings as st
from oracle import before_first_shuffle, data_root, same_multiset


def _dir(folder="sf0.001"):
    return os.path.join(data_root(), folder)


def test_batches_load_exactly_once_across_runs_and_a_crash(spark, scratch_dir):
    data_dir = _dir()
    batches = spark.read.parquet(os.path.join(data_dir, "feed_batches.parquet"))
    mid = batches.agg(F.percentile_approx("delivered_at", 0.5)).collect()[0][0]
    first = ingestion.load_new_batches(spark, data_dir, scratch_dir, cutoff=mid)
    n_first = first.count()
    assert n_first > 0
    store = ingestion.readings_store(spark, scratch_dir)
    # A run that stopped after writing rows but before its commit marker.
    store.write("readings", store.next_version(), "stopped", readings(spark, data_dir).limit(50))
    second = ingestion.load_new_batches(spark, data_dir, scratch_dir)
    assert n_first + second.count() == batches.count()
    assert ingestion.load_new_batches(spark, data_dir, scratch_dir).count() == 0
    assert same_multiset(ingestion.stored_readings(spark, scratch_dir), readings(spark, data_dir).select(*READING_COLUMNS))
    assert same_multiset(ingestion.stored_quarantine(spark, scratch_dir), rejected_readings(raw_feed(spark, data_dir)))
    log = second.agg(F.sum("rows_read"), F.sum("rows_kept"), F.sum("rows_rejected")).collect()[0]
    assert log[0] == log[1] + log[2]


def test_current_readings_merge_in_any_order_and_idempotently(spark, scratch_dir):
    rd = readings(spark, _dir("odd"))
    whole = up.current_readings(rd)
    parts = [rd.filter(F.col("batch_id") % 3 == k) for k in (2, 0, 1)]
    for part in parts:
        ingestion.merge_into_current(spark, part, scratch_dir)
    ingestion.merge_into_current(spark, parts[0], scratch_dir)
    assert same_multiset(ingestion.stored_current(spark, scratch_dir), whole)


def _deliveries(spark, data_dir):
    """The raw feed split in three, delivered one after another as files."""
    raw = raw_feed(spark, data_dir)
    return [raw.filter(F.col("batch_id") % 3 == k) for k in range(3)]


def test_streams_survive_restarts(spark, scratch_dir):
    data_dir = _dir()
    landing = os.path.join(scratch_dir, "landing")
    parts = _deliveries(spark, data_dir)
    root = os.path.join(scratch_dir, "state")
    for i, part in enumerate(parts):
        part.repartition(2).write.mode("append").parquet(landing)
        # Each pass is a restart of the same streams from their checkpoints.
        st.stream_ingest(spark, landing, root, files_per_trigger=1)
        st.stream_upsert(spark, landing, root, files_per_trigger=1)
        st.stream_daily(spark, landing, root, files_per_trigger=1)
        st.stream_kpis(spark, landing, root, files_per_trigger=1)
    raw = raw_feed(spark, data_dir)
    kept, quarantined = st.ingested(spark, root)
    assert same_multiset(kept, ingest_readings(raw).select(*READING_COLUMNS))
    assert same_multiset(quarantined, rejected_readings(raw))
    assert same_multiset(st.current(spark, root), up.current_readings(ingest_readings(raw)))
    got = {(r.meter_id, r.date): (r.power_w, r.n_readings) for r in st.daily(spark, root).collect()}
    want = {(r.meter_id, r.date): (r.power_w, r.n_readings) for r in daily_series(ingest_readings(raw)).collect()}
    assert got.keys() == want.keys()
    for k, (p, n) in want.items():
        assert got[k][1] == n and (p is None and got[k][0] is None or abs(got[k][0] - p) < 1e-6 * max(1, abs(p)))
    a = st.kpis(spark, root).collect()[0]
    b = fleet_kpis(raw).collect()[0]
    assert (a.n_meters, a.n_readings, a.n_work) == (b.n_meters, b.n_readings, b.n_work)
    assert abs(a.total_kwh - b.total_kwh) < 1e-6 * b.total_kwh


def test_current_reading_tie_rules(spark, scratch_dir):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, 12, 0)
    later = dt.datetime(2024, 1, 3)
    same = dt.datetime(2024, 1, 2)
    rows = [
        # A later receipt wins even with a smaller batch.
        ("a", t0, 100.0, later, 1),
        ("a", t0, 900.0, same, 9),
        # Same receipt: the larger batch wins.
        ("b", t0, 100.0, same, 1),
        ("b", t0, 200.0, same, 2),
        # Same receipt and batch: a value beats a null, then the larger value.
        ("c", t0, None, same, 3),
        ("c", t0, 50.0, same, 3),
        ("c", t0, 40.0, same, 3),
        # Identical rows are one version but each counts.
        ("d", t0, 7.0, same, 4),
        ("d", t0, 7.0, same, 4),
    ]
    rd = spark.createDataFrame(rows, "meter_id string, ts timestamp, power_w double, received_at timestamp, batch_id long")
    got = {r.meter_id: (r.power_w, r.batch_id, r.n_rows) for r in up.current_readings(rd).collect()}
    assert got == {"a": (100.0, 1, 2), "b": (200.0, 2, 2), "c": (50.0, 3, 3), "d": (7.0, 4, 2)}
    for batch in (9, 1, 2, 3, 4):
        ingestion.merge_into_current(spark, rd.filter(F.col("batch_id") == batch), scratch_dir)
    merged = {r.meter_id: (r.power_w, r.batch_id, r.n_rows) for r in ingestion.stored_current(spark, scratch_dir).collect()}
    assert merged == got


def test_first_load_matches_reference_sql(spark, scratch_dir):
    from loadcurve.plans import exploration_sql
    from oracle import assert_same

    data_dir = _dir("odd")
    loaded = ingestion.load_new_batches(spark, data_dir, scratch_dir)
    assert_same(loaded, exploration_sql.INGEST_NEW_BATCHES_SQL, data_dir, ["batch_id"])


def test_current_readings_are_not_grouped_before_they_are_dealt_out(spark):
    new = readings(spark, _dir())
    stored = new.withColumn("n_rows", F.lit(1).cast("long"))
    for current in (up.current_readings(new), up.merge_current(stored)):
        assert "Aggregate" not in before_first_shuffle(current)
