"""Load-curve, outage, anomaly and restatement queries over a data folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import anomalies, load_curves, series, similar, statements
from loadcurve.operators.energy import step_power
from loadcurve.operators.upsert import current_readings
from loadcurve.plans.energy import STEP_CTES
from loadcurve.plans.exploration_sql import FEED_CTES
from loadcurve.plans.inputs import readings
from loadcurve.plans.storage import output_folder, write_table
from loadcurve.session import checkpoint_dir

READING_OUTAGES_SQL = f"""WITH {STEP_CTES},
ends AS (SELECT meter_id, step, lead(step) OVER (PARTITION BY meter_id ORDER BY step) AS outage_end FROM steps),
runs AS (SELECT meter_id, step + INTERVAL 30 MINUTE AS outage_start, outage_end,
                coalesce(outage_end, (SELECT max(step) FROM steps) + INTERVAL 30 MINUTE) AS until FROM ends)
SELECT meter_id, outage_start, outage_end, CAST(epoch(until - outage_start) / 1800 AS BIGINT) AS n_steps,
       (SELECT count(*) FROM current_readings c
        WHERE c.meter_id = runs.meter_id AND c.ts >= outage_start AND c.ts < until) AS n_empty
FROM runs WHERE until > outage_start"""

LOAD_DURATION_CURVES_SQL = f"""WITH {STEP_CTES},
ranked AS (SELECT meter_id, date_trunc('month', step)::DATE AS month, step_w,
                  rank() OVER (PARTITION BY meter_id, date_trunc('month', step) ORDER BY step_w DESC) - 1 AS n_above,
                  count(*) OVER (PARTITION BY meter_id, date_trunc('month', step)) AS n_steps FROM steps)
SELECT meter_id, month, exceeded_pct, min(step_w) AS power_w, n_steps
FROM ranked, (SELECT unnest({list(load_curves.EXCEEDED_PERCENTS)}) AS exceeded_pct)
WHERE 100 * n_above <= exceeded_pct * n_steps GROUP BY meter_id, month, exceeded_pct, n_steps"""

COMPLETE_LOAD_CURVES_SQL = f"""WITH {STEP_CTES},
ahead AS (SELECT *, lead(step) OVER w AS next_step, lead(step_w) OVER w AS next_w FROM steps
          WINDOW w AS (PARTITION BY meter_id ORDER BY step)),
gaps AS (SELECT *, epoch(next_step - step) / 1800 - 1 AS n FROM ahead),
missing AS (SELECT *, step + i * INTERVAL 30 MINUTE AS gap_step
            FROM (SELECT *, unnest(range(1, CAST(n + 1 AS BIGINT))) AS i FROM gaps WHERE n BETWEEN 1 AND 336)),
offsets AS (SELECT k, k * sign AS weeks FROM range(1, 5) a(k), (VALUES (-1), (1)) b(sign)),
means AS (SELECT m.meter_id, m.gap_step, k, avg(s.step_w) AS w
          FROM missing m CROSS JOIN offsets JOIN steps s ON s.meter_id = m.meter_id AND s.step = m.gap_step + weeks * INTERVAL 7 DAY
          GROUP BY m.meter_id, m.gap_step, k),
typical AS (SELECT meter_id, gap_step, arg_min(w, k) AS w FROM means GROUP BY meter_id, gap_step)
SELECT meter_id, step AS step_start, step_w AS power_w, 'measured' AS origin FROM steps
UNION ALL
SELECT m.meter_id, m.gap_step, CASE WHEN n <= 4 THEN step_w + (next_w - step_w) * i / (n + 1) ELSE t.w END,
       CASE WHEN n <= 4 THEN 'interpolated' WHEN t.w IS NULL THEN 'unknown' ELSE 'typical' END
FROM missing m LEFT JOIN typical t ON t.meter_id = m.meter_id AND t.gap_step = m.gap_step"""

UNUSUAL_READINGS_SQL = f"""WITH {STEP_CTES},
keyed AS (SELECT meter_id, ts, power_w, isodow(ts) AS weekday, hour(ts) AS hour,
                 CASE WHEN month(ts) IN {anomalies.WINTER} THEN 1 WHEN month(ts) IN {anomalies.SUMMER} THEN 2 ELSE 3 END AS season
          FROM current_readings WHERE power_w IS NOT NULL),
middles AS (SELECT *, median(power_w) OVER (PARTITION BY meter_id, season, weekday, hour) AS median_w FROM keyed),
spreads AS (SELECT *, median(abs(power_w - median_w)) OVER (PARTITION BY meter_id, season, weekday, hour) AS mad_w FROM middles),
scores AS (SELECT *, 0.6745 * (power_w - median_w) / greatest(mad_w, 1) AS score FROM spreads)
SELECT meter_id, ts, power_w, median_w, mad_w, score FROM scores WHERE abs(score) > {anomalies.THRESHOLD}"""

ENERGY_STATEMENTS_SQL = f"""WITH {FEED_CTES},
entered AS (SELECT *, date_trunc('month', ts)::DATE AS energy_month,
                   greatest(date_trunc('month', ts), date_trunc('month', received_at)) + INTERVAL 1 MONTH AS enters
            FROM readings),
due AS (SELECT DISTINCT meter_id, energy_month, enters AS stated_on FROM entered),
ranked AS (SELECT d.stated_on, e.*, row_number() OVER (PARTITION BY d.stated_on, e.meter_id, e.ts
                  ORDER BY e.received_at DESC, e.batch_id DESC, e.power_w IS NOT NULL DESC, e.power_w DESC) AS place
           FROM due d JOIN entered e USING (meter_id, energy_month) WHERE e.received_at < d.stated_on),
steps AS (SELECT meter_id, energy_month, stated_on, time_bucket(INTERVAL 30 MINUTE, ts) AS step, avg(power_w) AS step_w
          FROM ranked WHERE place = 1 AND power_w IS NOT NULL GROUP BY ALL),
stated AS (SELECT meter_id, energy_month AS month, stated_on::DATE AS stated_on, sum(step_w) * 0.5 / 1000 AS kwh,
                  count(*) AS n_steps FROM steps GROUP BY ALL)
SELECT *, kwh - lag(kwh) OVER (PARTITION BY meter_id, month ORDER BY stated_on) AS change_kwh FROM stated"""

SIMILAR_METERS_SQL = f"""WITH {STEP_CTES},
hours AS (SELECT meter_id, hour(ts) + CASE WHEN isodow(ts) > 5 THEN 24 ELSE 0 END AS slot, avg(power_w) AS w
          FROM current_readings WHERE power_w IS NOT NULL GROUP BY ALL),
days AS (SELECT meter_id, list(w ORDER BY slot) AS day, avg(w) AS mean_w FROM hours
         GROUP BY meter_id HAVING count(*) = {similar.SLOTS} AND avg(w) > 0),
shapes AS (SELECT meter_id, list_transform(day, lambda w: w / mean_w) AS shape FROM days),
pairs AS (SELECT a.meter_id, b.meter_id AS neighbour_id, list_distance(a.shape, b.shape) AS distance
          FROM shapes a JOIN shapes b ON a.meter_id <> b.meter_id)
SELECT meter_id, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY distance, neighbour_id) AS INTEGER) AS rank,
       neighbour_id, distance
FROM pairs QUALIFY rank <= {similar.NEIGHBOURS}"""


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return current_readings(readings(spark, data_dir))


def reading_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each meter's readings broke off, for how long, and which have not come back."""
    return load_curves.reading_outages(_current(spark, data_dir))


def load_duration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The power that each meter exceeds for a given share of a month."""
    return load_curves.load_duration_curves(step_power(_current(spark, data_dir)))


def complete_load_curves(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each meter's half-hourly load curve with its gaps filled and marked."""
    curves = load_curves.complete_load_curves(step_power(_current(spark, data_dir)))
    return write_table(curves, f"{out_dir or output_folder(spark, 'load-curves')}/complete_load_curves")


def unusual_readings(spark: SparkSession, data_dir: str, threshold: float = anomalies.THRESHOLD) -> DataFrame:
    """Readings far from what their meter usually draws at that time."""
    return anomalies.unusual_readings(_current(spark, data_dir), threshold)


def usage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a meter's consumption moved to a lasting new level."""
    return anomalies.usage_changes(series.daily_series(readings(spark, data_dir)))


def similar_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other meters with the most similar typical day, for every meter."""
    return similar.similar_meters(_current(spark, data_dir))


def energy_statements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each meter's monthly energy as it stood at the start of every later month."""
    stated = statements.energy_statements(readings(spark, data_dir))
    return write_table(stated, f"{out_dir or output_folder(spark, 'statements')}/energy_statements")
