"""Energy and peak-load queries over a data folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import energy
from loadcurve.operators.upsert import current_readings
from loadcurve.plans.exploration_sql import UPSERT_READINGS_SQL
from loadcurve.plans.inputs import readings

STEP_CTES = f"""current_readings AS ({UPSERT_READINGS_SQL}),
steps AS (SELECT meter_id, time_bucket(INTERVAL 30 MINUTE, ts) AS step, avg(power_w) AS step_w
          FROM current_readings WHERE power_w IS NOT NULL GROUP BY ALL)"""

MONTHLY_ENERGY_SQL = f"""WITH {STEP_CTES}
SELECT meter_id, date_trunc('month', step)::DATE AS month, sum(step_w) * 0.5 / 1000 AS kwh, count(*) AS n_steps,
       count(*) / (48.0 * day(last_day(date_trunc('month', step)::DATE))) AS coverage
FROM steps GROUP BY meter_id, date_trunc('month', step)"""

DAILY_PEAKS_SQL = f"""WITH {STEP_CTES},
fleet AS (SELECT step, avg(step_w) AS fleet_w, count(*) AS n_meters FROM steps GROUP BY step),
ranked AS (SELECT *, step::DATE AS date, avg(fleet_w) OVER (PARTITION BY step::DATE) AS mean_w,
                  row_number() OVER (PARTITION BY step::DATE ORDER BY fleet_w DESC, step) AS place FROM fleet)
SELECT date, step AS peak_start, fleet_w AS peak_w, n_meters, mean_w FROM ranked WHERE place = 1"""


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.step_power(current_readings(readings(spark, data_dir)))


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy of each meter per month in kWh, with the share of the month it covers."""
    return energy.monthly_energy(_steps(spark, data_dir))


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half hour of each day in which the fleet draws the most power."""
    return energy.daily_peaks(_steps(spark, data_dir))
