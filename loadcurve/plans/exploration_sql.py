"""Reference SQL (DuckDB dialect) stating what the exploration queries return.

Each constant is a complete statement over the head-end tables registered as
views under their own names. The test suite runs them and compares the
Spark results; timestamps are compared as naive UTC values.
"""

from __future__ import annotations

# Parsing rules of the feed, as CTEs: parsed (every raw row with meter_id,
# ts, power_w and reason) and readings (kept rows with calendar fields).
FEED_CTES = r"""
parsed AS (
  SELECT id, horodate, valeur, received_at AT TIME ZONE 'UTC' AS received_at, batch_id,
         id AS meter_id,
         CASE WHEN regexp_full_match(trim(horodate),
                   '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(trim(horodate) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CASE WHEN regexp_full_match(trim(valeur), '[+-]?(\d+(\.\d*)?|\.\d+)')
              THEN try_cast(trim(valeur) AS DOUBLE) END AS power_w
  FROM meter_readings),
tagged AS (
  SELECT *, CASE WHEN id IS NULL THEN 'null_id' WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM parsed),
readings AS (
  SELECT meter_id, ts, power_w,
         CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
         CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dow,
         CAST(((month(ts) - 11) % 12 + 12) % 12 AS INTEGER) AS fiscal_month,
         CAST(least(greatest(4 * (((month(ts) - 11) % 12 + 12) % 12)
                             + (day(ts) - 1) // 7, 0), 51) AS INTEGER) AS fiscal_week,
         batch_id, received_at
  FROM tagged WHERE reason IS NULL)
"""

INGEST_READINGS_SQL = f"WITH {FEED_CTES} SELECT * FROM readings"

REJECTED_READINGS_SQL = f"""WITH {FEED_CTES}
SELECT id, horodate, valeur, received_at, batch_id, reason FROM tagged WHERE reason IS NOT NULL"""

READING_DUPLICATES_SQL = f"""WITH {FEED_CTES}
SELECT meter_id, ts, count(*) AS n_rows,
       count(DISTINCT power_w) + max(CASE WHEN power_w IS NULL THEN 1 ELSE 0 END) AS n_values,
       CASE WHEN count(DISTINCT power_w) + max(CASE WHEN power_w IS NULL THEN 1 ELSE 0 END) = 1
            THEN 'same_value' ELSE 'conflict' END AS kind,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM readings GROUP BY meter_id, ts HAVING count(*) >= 2"""

FLEET_KPIS_SQL = f"""WITH {FEED_CTES}
SELECT (SELECT count(DISTINCT id) FROM meter_readings) AS n_meters,
       count(*) AS n_readings, avg(power_w) AS avg_power,
       coalesce(sum(power_w), 0) * 0.5 / 1000 AS total_kwh,
       least((SELECT count(DISTINCT id) FROM meter_readings), 50) AS n_work
FROM readings"""

FLEET_WEEKLY_PROFILE_SQL = f"""WITH {FEED_CTES}
SELECT fiscal_week, avg(power_w) AS avg_power, count(*) AS n_readings
FROM readings GROUP BY fiscal_week"""

METER_WEEKLY_PROFILE_SQL = f"""WITH {FEED_CTES}
SELECT meter_id, fiscal_week, avg(power_w) AS avg_power, count(*) AS n_readings
FROM readings GROUP BY meter_id, fiscal_week"""

LOAD_HEATMAP_SQL = f"""WITH {FEED_CTES}
SELECT CAST(h.hour AS INTEGER) AS hour,
       avg(CASE WHEN r.dow = 0 THEN r.power_w END) AS mon,
       avg(CASE WHEN r.dow = 1 THEN r.power_w END) AS tue,
       avg(CASE WHEN r.dow = 2 THEN r.power_w END) AS wed,
       avg(CASE WHEN r.dow = 3 THEN r.power_w END) AS thu,
       avg(CASE WHEN r.dow = 4 THEN r.power_w END) AS fri,
       avg(CASE WHEN r.dow = 5 THEN r.power_w END) AS sat,
       avg(CASE WHEN r.dow = 6 THEN r.power_w END) AS sun
FROM range(24) AS h(hour) LEFT JOIN readings r ON r.hour = h.hour
GROUP BY h.hour"""

POWER_HISTOGRAM_SQL = f"""WITH {FEED_CTES},
v AS (SELECT power_w AS x FROM readings WHERE power_w IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 80.0 AS w FROM v HAVING count(*) > 0),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper, lo, hi, w
      FROM s, range(1, 81) AS t(i))
SELECT b.bin, b.lower, b.upper,
       count(v.x) AS n
FROM b LEFT JOIN v
  ON (b.w = 0 AND b.bin = 1)
  OR (b.w > 0 AND v.x >= b.lower AND (v.x < b.upper OR (b.bin = 80 AND v.x <= b.hi)))
GROUP BY b.bin, b.lower, b.upper"""

PREVIEW_ROWS_SQL = """
SELECT position, id, horodate, valeur, received_at, batch_id FROM (
  SELECT row_number() OVER (ORDER BY batch_id NULLS FIRST, id NULLS FIRST, horodate NULLS FIRST,
                                     received_at NULLS FIRST, valeur NULLS FIRST) AS position,
         id, horodate, valeur, received_at AT TIME ZONE 'UTC' AS received_at, batch_id
  FROM meter_readings) WHERE position BETWEEN 1 AND 5"""

LIST_METERS_SQL = """
SELECT meter_id, first_received_at,
       row_number() OVER (ORDER BY first_received_at, meter_id) AS seen_rank, n_raw_rows
FROM (SELECT id AS meter_id, min(received_at) AT TIME ZONE 'UTC' AS first_received_at,
             count(*) AS n_raw_rows
      FROM meter_readings WHERE id IS NOT NULL GROUP BY id)"""

FIRST_METERS_SQL = f"""WITH {FEED_CTES},
m AS ({LIST_METERS_SQL})
SELECT r.meter_id, r.ts, r.power_w, r.fiscal_week, m.seen_rank
FROM readings r JOIN m ON r.meter_id = m.meter_id WHERE m.seen_rank <= 100"""

# Per-meter aggregates shared by the feature statements.
FEATURE_CTES = f"""{FEED_CTES},
agg AS (
  SELECT meter_id, count(*) AS n_readings,
         avg(power_w) AS mean_w, stddev_samp(power_w) AS std_w,
         avg(CASE WHEN month IN (11, 12, 1, 2, 3) THEN power_w END) AS winter_w,
         avg(CASE WHEN month IN (6, 7, 8) THEN power_w END) AS summer_w,
         avg(CASE WHEN hour BETWEEN 6 AND 9 THEN power_w END) AS morning_w,
         avg(CASE WHEN hour BETWEEN 18 AND 22 THEN power_w END) AS evening_w,
         avg(CASE WHEN hour BETWEEN 0 AND 5 THEN power_w END) AS night_w,
         avg(CASE WHEN dow >= 5 THEN power_w END) AS weekend_w,
         avg(CASE WHEN dow < 5 THEN power_w END) AS weekday_w
  FROM readings GROUP BY meter_id),
feat AS (
  SELECT meter_id, n_readings, mean_w, std_w, winter_w, summer_w,
         CASE WHEN summer_w > 0 THEN winter_w / summer_w END AS season_ratio,
         morning_w, evening_w, night_w,
         CASE WHEN weekday_w > 0 THEN weekend_w / weekday_w END AS weekend_ratio,
         weekend_w, weekday_w
  FROM agg)
"""

LEVEL_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT meter_id, n_readings, mean_w, std_w FROM feat"

SEASONAL_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT meter_id, winter_w, summer_w, season_ratio FROM feat"

DAYPART_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT meter_id, morning_w, evening_w, night_w FROM feat"

WEEKEND_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT meter_id, weekend_w, weekday_w, weekend_ratio FROM feat"

# Eligible meters: at least 50 readings and no null feature.
ELIGIBLE_CTE = """
elig AS (
  SELECT meter_id, mean_w, std_w, winter_w, summer_w, season_ratio,
         morning_w, evening_w, night_w, weekend_ratio
  FROM feat
  WHERE n_readings >= 50 AND mean_w IS NOT NULL AND std_w IS NOT NULL AND winter_w IS NOT NULL
    AND summer_w IS NOT NULL AND season_ratio IS NOT NULL AND morning_w IS NOT NULL
    AND evening_w IS NOT NULL AND night_w IS NOT NULL AND weekend_ratio IS NOT NULL)
"""

METER_FEATURES_SQL = f"WITH {FEATURE_CTES}, {ELIGIBLE_CTE} SELECT * FROM elig"

VALIDATE_FEED_BATCHES_SQL = f"""WITH {FEED_CTES},
per_file AS (
  SELECT batch_id, count(*) AS actual_rows,
         count(*) FILTER (WHERE id IS NULL) AS bad_id,
         count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
         count(*) FILTER (WHERE reason IS NULL AND power_w IS NULL) AS null_power,
         count(*) FILTER (WHERE reason IS NULL AND received_at > ts + INTERVAL 48 HOUR) AS late_rows
  FROM tagged GROUP BY batch_id),
copies AS (
  SELECT batch_id, sum(c - 1) AS exact_repeats
  FROM (SELECT batch_id, count(*) AS c FROM meter_readings
        GROUP BY id, horodate, valeur, received_at, batch_id)
  GROUP BY batch_id)
SELECT b.batch_id, b.source, b.delivered_at AT TIME ZONE 'UTC' AS delivered_at, b.declared_rows,
       coalesce(p.actual_rows, 0) AS actual_rows,
       b.declared_rows = coalesce(p.actual_rows, 0) AS count_matches,
       coalesce(p.bad_id, 0) AS bad_id, coalesce(p.bad_time, 0) AS bad_time,
       coalesce(p.null_power, 0) AS null_power, coalesce(c.exact_repeats, 0) AS exact_repeats,
       coalesce(p.late_rows, 0) AS late_rows
FROM feed_batches b LEFT JOIN per_file p USING (batch_id) LEFT JOIN copies c USING (batch_id)"""

UPSERT_READINGS_SQL = f"""WITH {FEED_CTES}
SELECT meter_id, ts,
       arg_max(struct_pack(v := power_w),
               struct_pack(r := received_at, b := batch_id, p := power_w IS NOT NULL, w := power_w)).v
         AS power_w,
       max(received_at) AS received_at,
       arg_max(batch_id, struct_pack(r := received_at, b := batch_id)) AS batch_id,
       count(*) AS n_rows
FROM readings GROUP BY meter_id, ts"""

STANDARDIZE_FEATURES_SQL = f"""WITH {FEATURE_CTES}, {ELIGIBLE_CTE},
s AS (SELECT avg(mean_w) AS m1, stddev_pop(mean_w) AS s1, avg(std_w) AS m2, stddev_pop(std_w) AS s2,
             avg(winter_w) AS m3, stddev_pop(winter_w) AS s3, avg(summer_w) AS m4, stddev_pop(summer_w) AS s4,
             avg(season_ratio) AS m5, stddev_pop(season_ratio) AS s5, avg(morning_w) AS m6,
             stddev_pop(morning_w) AS s6, avg(evening_w) AS m7, stddev_pop(evening_w) AS s7,
             avg(night_w) AS m8, stddev_pop(night_w) AS s8, avg(weekend_ratio) AS m9,
             stddev_pop(weekend_ratio) AS s9 FROM elig)
SELECT meter_id,
  (mean_w - m1) / CASE WHEN s1 <= 1e-10 * greatest(abs(m1), 1) THEN 1 ELSE s1 END AS z_mean_w,
  (std_w - m2) / CASE WHEN s2 <= 1e-10 * greatest(abs(m2), 1) THEN 1 ELSE s2 END AS z_std_w,
  (winter_w - m3) / CASE WHEN s3 <= 1e-10 * greatest(abs(m3), 1) THEN 1 ELSE s3 END AS z_winter_w,
  (summer_w - m4) / CASE WHEN s4 <= 1e-10 * greatest(abs(m4), 1) THEN 1 ELSE s4 END AS z_summer_w,
  (season_ratio - m5) / CASE WHEN s5 <= 1e-10 * greatest(abs(m5), 1) THEN 1 ELSE s5 END AS z_season_ratio,
  (morning_w - m6) / CASE WHEN s6 <= 1e-10 * greatest(abs(m6), 1) THEN 1 ELSE s6 END AS z_morning_w,
  (evening_w - m7) / CASE WHEN s7 <= 1e-10 * greatest(abs(m7), 1) THEN 1 ELSE s7 END AS z_evening_w,
  (night_w - m8) / CASE WHEN s8 <= 1e-10 * greatest(abs(m8), 1) THEN 1 ELSE s8 END AS z_night_w,
  (weekend_ratio - m9) / CASE WHEN s9 <= 1e-10 * greatest(abs(m9), 1) THEN 1 ELSE s9 END AS z_weekend_ratio
FROM elig, s"""

# A first load into an empty store takes every delivered file.
INGEST_NEW_BATCHES_SQL = f"""WITH {FEED_CTES},
per_file AS (
  SELECT batch_id, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_kept
  FROM tagged GROUP BY batch_id)
SELECT b.batch_id, b.delivered_at AT TIME ZONE 'UTC' AS delivered_at,
       coalesce(p.rows_read, 0) AS rows_read, coalesce(p.rows_kept, 0) AS rows_kept,
       coalesce(p.rows_read, 0) - coalesce(p.rows_kept, 0) AS rows_rejected
FROM feed_batches b LEFT JOIN per_file p USING (batch_id)"""
