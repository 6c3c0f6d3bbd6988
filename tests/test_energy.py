"""Monthly energy and daily peaks, on built readings and against reference SQL."""

from __future__ import annotations

import datetime as dt

from loadcurve.operators.energy import daily_peaks, monthly_energy, step_power
from loadcurve.plans import energy
from oracle import assert_same


def test_frequent_readings_count_no_more(spark):
    at = lambda hour, minute: dt.datetime(2024, 2, 1, hour, minute)
    rows = [("a", at(0, 0), 100.0), ("a", at(0, 10), 300.0), ("a", at(0, 30), 200.0), ("b", at(0, 45), 400.0)]
    rows += [("b", at(2, 0), 300.0), ("c", at(5, 0), None)]
    steps = step_power(spark.createDataFrame(rows, "meter_id string, ts timestamp, power_w double"))
    months = {r.meter_id: r for r in monthly_energy(steps).collect()}
    assert set(months) == {"a", "b"}
    assert (months["a"].kwh, months["a"].n_steps, months["a"].coverage) == (0.2, 2, 2 / (29 * 48))
    day = daily_peaks(steps).collect()
    assert len(day) == 1
    # 00:30 and 02:00 both reach 300 W; the earlier one is the peak.
    assert (day[0].peak_start, day[0].peak_w, day[0].n_meters) == (at(0, 30), 300.0, 2)
    assert abs(day[0].mean_w - 800 / 3) < 1e-9


def test_energy_equals_sql(spark, sf0001):
    assert assert_same(energy.monthly_energy(spark, sf0001), energy.MONTHLY_ENERGY_SQL, sf0001) > 0
    assert assert_same(energy.daily_peaks(spark, sf0001), energy.DAILY_PEAKS_SQL, sf0001) > 0
