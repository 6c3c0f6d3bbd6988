"""Scheduled refreshes, folder feeds, written tables and clusterings at any size."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcurve.operators import segment as sg
from loadcurve.plans import exploration, forecasting, ingestion, refresh, segmentation, streams
from loadcurve.session import library_zip
from oracle import data_root, same_multiset


@pytest.fixture(scope="module")
def folder_feed(spark, tmp_path_factory):
    """The smallest feed as a folder of several part files, beside another table."""
    root = str(tmp_path_factory.mktemp("feed"))
    for name in ("meter_readings", "feed_batches"):
        table = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    "stream, batch",
    [
        (streams.stream_daily_series, forecasting.daily_series),
        (streams.stream_ingest_readings, exploration.ingest_readings),
        (streams.stream_upsert_readings, ingestion.upsert_readings),
        (streams.stream_fleet_kpis, exploration.fleet_kpis),
    ],
)
def test_streams_equal_batch_on_a_folder_feed(spark, folder_feed, stream, batch):
    rounded = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    found, want = rounded(stream(spark, folder_feed)), rounded(batch(spark, folder_feed))
    assert want.count() > 0
    assert same_multiset(want, found)


def test_daily_stream_reads_its_files_without_keeping_them(spark, folder_feed, scratch_dir, monkeypatch):
    def stop(*_):
        raise AssertionError("a batch that is used once was kept in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", stop)
    assert streams.stream_daily_series(spark, folder_feed, scratch_dir).count() > 0


def test_next_refresh_loads_new_files_and_retries_failures(spark, scratch_dir, monkeypatch):
    data_dir = os.path.join(data_root(), "sf0.001")
    monkeypatch.setattr(refresh, "STAGES", ("ingest", "upsert", "features"))
    early = dt.datetime(2024, 3, 1)
    refresh.refresh(spark, data_dir, scratch_dir, cutoff=early)
    before = ingestion.stored_readings(spark, scratch_dir).count()

    def stop(*_):
        raise RuntimeError("a node was lost")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "meter_features", stop)
        rows = {r.stage: r.status for r in refresh.refresh(spark, data_dir, scratch_dir).collect()}
    assert rows == {"ingest": "done", "upsert": "done", "features": "failed"}
    assert ingestion.stored_readings(spark, scratch_dir).count() > before
    assert {r.status for r in refresh.refresh(spark, data_dir, scratch_dir).collect()} == {"done"}
    assert sorted(os.listdir(f"{scratch_dir}/runs")) == ["run-1", "run-2"]


def test_later_stages_take_the_stored_features(spark, scratch_dir, monkeypatch):
    def stop(*_):
        raise AssertionError("the features were calculated again")

    def build(rd, out, feats):
        return {"segment_residences": segmentation.points_of(rd, feats)[1].count()}

    monkeypatch.setattr(refresh, "STAGES", ("ingest", "features", "segments"))
    monkeypatch.setattr(segmentation, "build_features", stop)
    monkeypatch.setattr(segmentation, "build_segments", build)
    _, features, segments = refresh.refresh(spark, os.path.join(data_root(), "sf0.001"), scratch_dir).collect()
    assert segments.status == "done" and segments.rows_written == features.rows_written > 0


def test_failed_ingest_stops_the_stages_after_it(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(refresh, "STAGES", ("ingest", "upsert"))
    rows = refresh.refresh(spark, f"{scratch_dir}/nothing", scratch_dir).collect()
    assert [(r.stage, r.status) for r in rows] == [("ingest", "failed"), ("upsert", "failed")]


def test_written_tables_equal_what_jobs_return(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    found = exploration.ingest_readings(spark, data_dir, f"{scratch_dir}/a")
    assert same_multiset(found, spark.read.parquet(f"{scratch_dir}/a/readings"))
    found = exploration.validate_feed_batches(spark, data_dir, f"{scratch_dir}/b")
    assert same_multiset(found, spark.read.parquet(f"{scratch_dir}/b/feed_batch_checks"))
    found = ingestion.upsert_readings(spark, data_dir, f"{scratch_dir}/c")
    assert same_multiset(found, ingestion.stored_current(spark, f"{scratch_dir}/c"))


def test_settled_clusters_are_a_fixed_point(spark):
    x = np.random.default_rng(3).normal(size=(3000, 9))
    schema = "meter_id string, _raw int, " + ", ".join(f"{z} double" for z in sg.Z_FEATURES)
    start = spark.createDataFrame([(f"m{i}", i % 5, *map(float, v)) for i, v in enumerate(x)], schema).repartition(6)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    found = sg.settle(start).toPandas()
    points, own = found[list(sg.Z_FEATURES)].to_numpy(), found["_raw"].to_numpy()
    means = np.array([points[own == c].mean(0) for c in range(5)])
    far = ((points[:, None] - means) ** 2).sum(2)
    assert (far[np.arange(len(own)), own] <= far.min(1) * (1 + 1e-9)).all()


def test_workers_can_import_the_shipped_zip():
    code = "import loadcurve.operators.forecast as f; print(f.__file__)"
    run = subprocess.run([sys.executable, "-c", code], env={**os.environ, "PYTHONPATH": library_zip()}, cwd="/", capture_output=True, text=True)
    assert "loadcurve.zip" in run.stdout, run.stderr


def test_stop_between_commit_and_marker_loses_no_row(spark, scratch_dir, monkeypatch):
    data_dir = os.path.join(data_root(), "sf0.001")
    monkeypatch.setattr(refresh, "STAGES", ("ingest",))

    def stop(*_):
        raise RuntimeError("a node was lost")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "write_table", stop)  # the store has committed by then
        assert refresh.refresh(spark, data_dir, scratch_dir).first().status == "failed"
    loaded = ingestion.stored_readings(spark, scratch_dir).count()
    ended = refresh.refresh(spark, data_dir, scratch_dir).first()
    files = spark.read.parquet(os.path.join(data_dir, "feed_batches.parquet")).count()
    table = spark.read.parquet(refresh.stage_tables(spark, scratch_dir, "run-1", "ingest"))
    assert (ended.status, ended.rows_written, table.count()) == ("done", files, files)
    assert ingestion.stored_readings(spark, scratch_dir).count() == loaded > 0


def test_only_too_few_meters_are_a_final_failure(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(refresh, "STAGES", ("ingest", "features"))
    data_dir = os.path.join(data_root(), "sf0.001")

    def fail(error):
        def build(*_):
            raise error

        return build

    for error, kept in ((ValueError("bad setting"), False), (sg.TooFewMeters("one meter"), True)):
        monkeypatch.setattr(refresh, "meter_features", fail(error))
        refresh.refresh(spark, data_dir, scratch_dir, run_id="run-1")
        assert (refresh._finished(spark, scratch_dir, "run-1", 2, "features") is not None) == kept


def test_exploring_an_empty_feed_gives_the_fleet_row(spark, scratch_dir):
    feed = spark.read.parquet(os.path.join(data_root(), "sf0.001", "meter_readings.parquet")).limit(0)
    feed.write.parquet(f"{scratch_dir}/meter_readings.parquet")
    found = exploration.explore_fleet(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert found == exploration.fleet_kpis(spark, scratch_dir).collect() and len(found) == 1
    assert spark.read.parquet(f"{scratch_dir}/out/load_heatmap").count() == 24
