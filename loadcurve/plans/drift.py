"""Change of weekly profiles against the archived year, with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.functions.timeparts import calendar_columns
from loadcurve.operators import drift
from loadcurve.plans.exploration_sql import FEED_CTES
from loadcurve.plans.inputs import raw_feed
from loadcurve.sources.readings import parsed_feed
from loadcurve.sources.tables import read_table

PROFILE_DRIFT_SQL = f"""WITH both_years AS (
  SELECT id, horodate, valeur, received_at, batch_id FROM meter_readings
  UNION ALL SELECT id, horodate, valeur, NULL, NULL FROM archived_readings),
{FEED_CTES.replace("FROM meter_readings", "FROM both_years")},
weeks AS (SELECT meter_id, CAST(year(ts + INTERVAL 2 MONTH) AS INTEGER) AS fiscal_year, fiscal_week,
                 avg(power_w) AS avg_power FROM readings GROUP BY ALL)
SELECT w.meter_id, w.fiscal_year, w.fiscal_week, w.avg_power, p.avg_power AS previous_power,
       w.avg_power - p.avg_power AS change_w
FROM weeks w JOIN weeks p
  ON p.meter_id = w.meter_id AND p.fiscal_week = w.fiscal_week AND p.fiscal_year = w.fiscal_year - 1"""


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's weekly mean power against the same week of the previous year."""
    columns = ("id", "horodate", "valeur")
    raw = raw_feed(spark, data_dir).select(*columns)
    raw = raw.unionByName(read_table(spark, data_dir, "archived_readings").select(*columns))
    kept = parsed_feed(raw).filter("reason is null").select("meter_id", "ts", "power_w")
    return drift.profile_drift(calendar_columns(kept))
