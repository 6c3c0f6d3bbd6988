"""Streaming queries: run each stream over the feed to its end and return
the maintained table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators.silence import QUIET_HOURS
from loadcurve.plans.exploration_sql import FEED_CTES
from loadcurve.plans.storage import output_folder
from loadcurve.session import checkpoint_dir
from loadcurve.streaming import readings as st

# The feed's files in a folder that also holds other tables.
FEED_PATTERN = "meter_readings*.parquet"

SILENT_METERS_SQL = f"""WITH {FEED_CTES},
receipts AS (SELECT DISTINCT meter_id, received_at FROM readings),
ahead AS (SELECT meter_id, received_at AS last_received_at, received_at + INTERVAL {QUIET_HOURS} HOURS AS alert_at,
                 lead(received_at) OVER (PARTITION BY meter_id ORDER BY received_at) AS resumed_at FROM receipts)
SELECT * FROM ahead
WHERE resumed_at > alert_at OR (resumed_at IS NULL AND alert_at < (SELECT max(received_at) FROM receipts))"""


def stream_ingest_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Readings table built by streaming ingestion of the feed."""
    root = root or output_folder(spark, "stream-ingest")
    st.stream_ingest(spark, data_dir, root, FEED_PATTERN)
    return st.ingested(spark, root)[0]


def stream_upsert_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current-readings table maintained from the stream."""
    root = root or output_folder(spark, "stream-upsert")
    st.stream_upsert(spark, data_dir, root, FEED_PATTERN)
    return st.current(spark, root)


def stream_daily_series(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily mean power maintained from the stream."""
    root = root or output_folder(spark, "stream-daily")
    st.stream_daily(spark, data_dir, root, FEED_PATTERN)
    return st.daily(spark, root)


def stream_fleet_kpis(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fleet figures maintained from the stream."""
    root = root or output_folder(spark, "stream-kpis")
    st.stream_kpis(spark, data_dir, root, FEED_PATTERN)
    return st.kpis(spark, root)


def stream_silent_meters(spark: SparkSession, data_dir: str, root: str | None = None, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Every silence of a meter, reported by the stream while it lasted."""
    checkpoint_dir(spark)
    root = root or output_folder(spark, "stream-silence")
    st.stream_silence(spark, data_dir, root, FEED_PATTERN, quiet_hours=quiet_hours)
    return st.silence_history(spark, root, quiet_hours)
