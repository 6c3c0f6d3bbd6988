"""Reference SQL (DuckDB dialect) for the daily-series queries.

The regression itself has no SQL statement; its tests compare with a
direct NumPy solution instead.
"""

from __future__ import annotations

from loadcurve.plans.exploration_sql import FEATURE_CTES, FEED_CTES

# daily: one row per meter and UTC date; frame: the regression rows.
SERIES_CTES = f"""{FEED_CTES},
daily AS (
  SELECT meter_id, CAST(ts AS DATE) AS date, avg(power_w) AS power_w, count(*) AS n_readings
  FROM readings GROUP BY meter_id, CAST(ts AS DATE)),
indexed AS (
  SELECT meter_id, date, power_w,
         CAST(row_number() OVER (PARTITION BY meter_id ORDER BY date) - 1 AS INTEGER) AS t,
         lag(power_w, 1) OVER (PARTITION BY meter_id ORDER BY date) AS lag_1,
         lag(power_w, 7) OVER (PARTITION BY meter_id ORDER BY date) AS lag_7,
         lag(power_w, 14) OVER (PARTITION BY meter_id ORDER BY date) AS lag_14,
         CASE WHEN count(power_w) OVER (PARTITION BY meter_id ORDER BY date
                                        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
              THEN avg(power_w) OVER (PARTITION BY meter_id ORDER BY date
                                      ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_7,
         CAST(month(date) AS INTEGER) AS month,
         count(*) OVER (PARTITION BY meter_id) AS n_dates
  FROM daily),
complete AS (
  SELECT meter_id, date, t, power_w, lag_1, lag_7, lag_14, roll_7, month
  FROM indexed
  WHERE n_dates >= 30 AND power_w IS NOT NULL AND lag_1 IS NOT NULL AND lag_7 IS NOT NULL
    AND lag_14 IS NOT NULL AND roll_7 IS NOT NULL),
frame AS (
  SELECT * EXCLUDE (n_rows) FROM (
    SELECT *, count(*) OVER (PARTITION BY meter_id) AS n_rows FROM complete) WHERE n_rows >= 14),
split AS (
  SELECT *,
         CAST(floor(count(*) OVER (PARTITION BY meter_id) * 0.8) AS INTEGER) AS n_train,
         CAST(count(*) OVER (PARTITION BY meter_id)
              - floor(count(*) OVER (PARTITION BY meter_id) * 0.8) AS INTEGER) AS n_test,
         row_number() OVER (PARTITION BY meter_id ORDER BY date)
           <= floor(count(*) OVER (PARTITION BY meter_id) * 0.8) AS is_train
  FROM frame)
"""

DAILY_SERIES_SQL = f"WITH {SERIES_CTES} SELECT * FROM daily"

DAY_INDEX_SQL = f"WITH {SERIES_CTES} SELECT meter_id, date, power_w, t FROM indexed"

LAG_FEATURES_SQL = f"WITH {SERIES_CTES} SELECT meter_id, date, lag_1, lag_7, lag_14 FROM indexed"

TRAILING_MEAN_SQL = f"WITH {SERIES_CTES} SELECT meter_id, date, roll_7 FROM indexed"

FORECAST_FRAME_SQL = f"WITH {SERIES_CTES} SELECT * FROM frame"

CHRONOLOGICAL_SPLIT_SQL = f"WITH {SERIES_CTES} SELECT meter_id, date, is_train, n_train, n_test FROM split"

BASELINE_FORECAST_SQL = f"""WITH {SERIES_CTES},
based AS (
  SELECT meter_id, date, is_train, power_w,
         CASE WHEN count(*) OVER (PARTITION BY meter_id ORDER BY date
                                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
              THEN avg(power_w) OVER (PARTITION BY meter_id ORDER BY date
                                      ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
              ELSE max_by(CASE WHEN is_train THEN power_w END,
                          CASE WHEN is_train THEN date END) OVER (PARTITION BY meter_id) END
           AS baseline_w
  FROM split)
SELECT meter_id, date, power_w AS actual_w, baseline_w FROM based WHERE NOT is_train"""

RECENT_HISTORY_SQL = f"""WITH {SERIES_CTES}
SELECT meter_id, date, power_w, back FROM (
  SELECT meter_id, date, power_w,
         CAST(row_number() OVER (PARTITION BY meter_id ORDER BY date DESC) AS INTEGER) AS back
  FROM frame) WHERE back <= 30"""

METER_ELIGIBILITY_SQL = f"""WITH {FEATURE_CTES},
{SERIES_CTES.split(FEED_CTES + ",", 1)[1]},
raw_counts AS (SELECT id AS meter_id, count(*) AS n_raw_rows FROM meter_readings
               WHERE id IS NOT NULL GROUP BY id),
dates AS (SELECT meter_id, count(*) AS n_dates FROM daily GROUP BY meter_id),
framed AS (SELECT DISTINCT meter_id FROM frame),
joined AS (
  SELECT r.meter_id, r.n_raw_rows, coalesce(f.n_readings, 0) AS n_readings,
         coalesce(d.n_dates, 0) AS n_dates,
         CASE WHEN coalesce(f.n_readings, 0) = 0 THEN 'no_readings'
              WHEN f.n_readings < 50 THEN 'few_readings'
              WHEN f.mean_w IS NULL OR f.std_w IS NULL OR f.winter_w IS NULL OR f.summer_w IS NULL
                OR f.season_ratio IS NULL OR f.morning_w IS NULL OR f.evening_w IS NULL
                OR f.night_w IS NULL OR f.weekend_ratio IS NULL THEN 'null_feature' END
           AS feature_reason,
         fr.meter_id IS NOT NULL AS forecast_ok
  FROM raw_counts r LEFT JOIN feat f USING (meter_id) LEFT JOIN dates d USING (meter_id)
       LEFT JOIN framed fr USING (meter_id))
SELECT meter_id, n_raw_rows, n_readings, n_dates, feature_reason IS NULL AS feature_ok,
       feature_reason, forecast_ok
FROM joined"""
