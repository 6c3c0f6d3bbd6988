"""Per-file checks and duplicate instants on small built feeds."""

from __future__ import annotations

import datetime as dt

from loadcurve.operators.quality import reading_duplicates, validate_feed_batches
from loadcurve.sources.readings import ingest_readings
from oracle import before_first_shuffle

RAW = "id string, horodate string, valeur string, received_at timestamp, batch_id long"
BATCHES = "batch_id long, file_name string, source string, delivered_at timestamp, declared_rows long"


def test_file_checks(spark):
    got_at = dt.datetime(2024, 3, 6, 2, 0)
    raw = spark.createDataFrame(
        [
            ("1", "2024-03-05T12:30:00+01:00", "500", got_at, 10),
            ("1", "2024-03-05T12:30:00+01:00", "500", got_at, 10),
            (None, "2024-03-05T13:00:00+01:00", "400", got_at, 10),
            ("2", "05/03/2024 13:00", "300", got_at, 10),
            ("2", "2024-03-01T00:00:00Z", "NaN", got_at, 11),
        ],
        RAW,
    )
    batches = spark.createDataFrame(
        [
            (10, "a.csv", "hes-nord", got_at, 4),
            (11, "b.csv", "hes-sud", got_at, None),
            (12, "c.csv", "hes-sud", got_at, 0),
        ],
        BATCHES,
    )
    got = {r.batch_id: r for r in validate_feed_batches(batches, raw).collect()}
    a, b, c = got[10], got[11], got[12]
    assert (a.actual_rows, a.count_matches, a.bad_id, a.bad_time, a.exact_repeats, a.null_power, a.late_rows) == (4, True, 1, 1, 1, 0, 0)
    assert (b.actual_rows, b.count_matches, b.null_power, b.late_rows) == (1, None, 1, 1)
    assert (c.actual_rows, c.count_matches, c.bad_id, c.exact_repeats) == (0, True, 0, 0)


def test_autumn_hour_is_two_instants(spark):
    got_at = dt.datetime(2024, 10, 28, 2, 0)
    raw = spark.createDataFrame(
        [
            ("9", "2024-10-27T02:30:00+02:00", "300", got_at, 1),
            ("9", "2024-10-27T02:30:00+01:00", "200", got_at, 1),
            ("9", "2024-10-27 01:30:00Z", "210", got_at, 2),
            ("9", "2024-10-27T01:30:00Z", "210", got_at, 3),
        ],
        RAW,
    )
    dups = reading_duplicates(ingest_readings(raw)).collect()
    assert len(dups) == 1
    only = dups[0]
    assert (only.ts, only.n_rows, only.n_values, only.kind) == (dt.datetime(2024, 10, 27, 1, 30), 3, 2, "conflict")


def test_scanning_tasks_of_the_file_checks_do_not_hold_their_rows(spark):
    raw = spark.createDataFrame([("1", "2024-03-05T12:30:00Z", "500", dt.datetime(2024, 3, 6), 10)], RAW)
    batches = spark.createDataFrame([(10, "a.csv", "hes-nord", dt.datetime(2024, 3, 6), 1)], BATCHES)
    assert "Aggregate" not in before_first_shuffle(validate_feed_batches(batches, raw))
