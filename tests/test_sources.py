"""The CSV feed reader and the dirty-feed small case."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loadcurve.operators import explore
from loadcurve.sources import RAW_READINGS_SCHEMA, ingest_readings, read_feed_csv
from loadcurve.sources.readings import ISO_INSTANT_PATTERN

# Made-up feed rows for the test: a padded header, a UTC month crossing, a
# shared week bucket, a leap day, the repeated autumn hour, both kinds of
# missing power and a meter without any readable instant.
DIRTY_CSV = """id, horodate ,valeur
1,2023-11-01T00:00:00+01:00,1000
1,2023-11-01T01:00:00+01:00,2000
1,2023-11-29T12:00:00+01:00,
2,2023-12-02T00:30:00+01:00,500
2,2024-02-29T12:00:00+01:00,NaN
2,2024-10-27T02:30:00+02:00,300
2,2024-10-27T02:30:00+01:00,200
3,bad,9999
"""


def test_dirty_csv_case(spark, scratch_dir):
    path = os.path.join(scratch_dir, "feed.csv")
    with open(path, "w") as fh:
        fh.write(DIRTY_CSV)
    raw = read_feed_csv(spark, path)
    rd = ingest_readings(raw).orderBy("meter_id", "ts").collect()
    assert [r.fiscal_week for r in rd] == [48, 0, 4, 4, 16, 47, 47]
    assert [r.dow for r in rd] == [1, 2, 2, 4, 3, 6, 6]
    kpi = explore.fleet_kpis(raw).collect()[0]
    assert (kpi.n_meters, kpi.n_readings, kpi.avg_power, kpi.total_kwh) == (3, 7, 800.0, 2.0)
    weekly = {r.fiscal_week: r.avg_power for r in explore.fleet_weekly_profile(ingest_readings(raw)).collect()}
    assert weekly == {0: 2000.0, 4: 500.0, 16: None, 47: 250.0, 48: 1000.0}


def test_missing_csv_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        read_feed_csv(spark, os.path.join(scratch_dir, "absent.csv")).count()


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "power_w double")
    bins = explore.power_histogram(df, 5).collect()
    assert [b.n for b in bins] == [2, 2, 1, 0, 1]
    const = explore.power_histogram(spark.createDataFrame([(7.0,), (7.0,)], "power_w double"), 3).collect()
    assert [b.n for b in const] == [2, 0, 0]
    assert explore.power_histogram(df.filter(F.lit(False)), 3).count() == 0


def test_csv_columns_bind_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reordered.csv")
    with open(path, "w") as fh:
        fh.write(" valeur,horodate , id \n250,2024-01-01T00:00:00Z,7\n")
    row = read_feed_csv(spark, path).collect()[0]
    assert (row.id, row.horodate, row.valeur, row.batch_id) == ("7", "2024-01-01T00:00:00Z", "250", None)


def test_deep_preview_pages_agree_with_top_k(spark, monkeypatch):
    import loadcurve.operators.explore as ex

    from oracle import data_root
    from loadcurve.plans.inputs import raw_feed

    raw = raw_feed(spark, os.path.join(data_root(), "sf0.001"))
    shallow = [tuple(r) for r in ex.preview_rows(raw, 3000, 7).collect()]
    monkeypatch.setattr(ex, "TOP_K_LIMIT", 10)
    deep = [tuple(r) for r in ex.preview_rows(raw, 3000, 7).orderBy("position").collect()]
    assert [r[0] for r in deep] == list(range(3001, 3008))
    assert sorted(r[1:] for r in deep) == sorted(r[1:] for r in shallow)


def test_an_instant_is_parsed_once(spark):
    raw = spark.createDataFrame([("1", "2024-03-05T12:30:00Z", "500", None, 10)], RAW_READINGS_SCHEMA)
    plan = explore.load_heatmap(ingest_readings(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(ISO_INSTANT_PATTERN) == 1
