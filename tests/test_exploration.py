"""Exploration, ingestion and feature queries against their reference SQL."""

from __future__ import annotations

import os

import pytest

from loadcurve.plans import exploration as q
from loadcurve.plans import exploration_sql as sql
from oracle import assert_same, data_root

CASES = [
    (q.ingest_readings, sql.INGEST_READINGS_SQL, None),
    (q.rejected_readings, sql.REJECTED_READINGS_SQL, None),
    (q.reading_duplicates, sql.READING_DUPLICATES_SQL, ["meter_id", "ts"]),
    (q.fleet_kpis, sql.FLEET_KPIS_SQL, None),
    (q.fleet_weekly_profile, sql.FLEET_WEEKLY_PROFILE_SQL, ["fiscal_week"]),
    (q.meter_weekly_profile, sql.METER_WEEKLY_PROFILE_SQL, ["meter_id", "fiscal_week"]),
    (q.load_heatmap, sql.LOAD_HEATMAP_SQL, ["hour"]),
    (q.power_histogram, sql.POWER_HISTOGRAM_SQL, ["bin"]),
    (q.preview_rows, sql.PREVIEW_ROWS_SQL, ["position"]),
    (q.list_meters, sql.LIST_METERS_SQL, ["meter_id"]),
    (q.first_meters, sql.FIRST_METERS_SQL, None),
    (q.level_features, sql.LEVEL_FEATURES_SQL, ["meter_id"]),
    (q.seasonal_features, sql.SEASONAL_FEATURES_SQL, ["meter_id"]),
    (q.daypart_features, sql.DAYPART_FEATURES_SQL, ["meter_id"]),
    (q.weekend_features, sql.WEEKEND_FEATURES_SQL, ["meter_id"]),
    (q.meter_features, sql.METER_FEATURES_SQL, ["meter_id"]),
    (q.validate_feed_batches, sql.VALIDATE_FEED_BATCHES_SQL, ["batch_id"]),
]


@pytest.mark.parametrize("query,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, statement, key, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), statement, data_dir, key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exploration_job_tables_equal_the_queries(spark, folder, scratch_dir):
    data_dir = os.path.join(data_root(), folder)
    q.explore_fleet(spark, data_dir, out_dir=scratch_dir)
    pairs = {
        "fleet_kpis": sql.FLEET_KPIS_SQL,
        "fleet_weekly_profile": sql.FLEET_WEEKLY_PROFILE_SQL,
        "meter_weekly_profile": sql.METER_WEEKLY_PROFILE_SQL,
        "load_heatmap": sql.LOAD_HEATMAP_SQL,
        "power_histogram": sql.POWER_HISTOGRAM_SQL,
        "preview_rows": sql.PREVIEW_ROWS_SQL,
    }
    for name, statement in pairs.items():
        assert_same(spark.read.parquet(os.path.join(scratch_dir, name)), statement, data_dir)
