"""Incremental loading of delivered files and the current-readings table.

State lives with the data: the readings store records which files it holds
in the same commit as their rows, so a rerun loads only new files, and a
run stopped before its commit is invisible and simply redone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import upsert as up
from loadcurve.plans.inputs import raw_feed, readings
from loadcurve.plans.storage import IncrementalTable, merge_step, new_attempt, output_folder
from loadcurve.sources.readings import READING_COLUMNS, ingest_readings, parsed_feed, rejected_readings
from loadcurve.sources.tables import read_table

READINGS_SCHEMA = (
    "meter_id string, ts timestamp, power_w double, month int, day int, hour int, dow int, "
    "fiscal_month int, fiscal_week int, batch_id long, received_at timestamp"
)
QUARANTINE_SCHEMA = (
    "id string, horodate string, valeur string, received_at timestamp, batch_id long, reason string"
)
LOADED_SCHEMA = (
    "batch_id long, delivered_at timestamp, rows_read long, rows_kept long, rows_rejected long"
)
#: The stored log also names the run that loaded each file.
LOG_SCHEMA = LOADED_SCHEMA + ", run_id string"
BATCH_SET_SCHEMA = "batch_id long"
# Merge the current table's increments into one snapshot after this many.
SNAPSHOT_EVERY = 8


def readings_store(spark: SparkSession, root: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{root.rstrip('/')}/readings_store")


def stored_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table of a store: every committed file's kept rows."""
    return readings_store(spark, root).read("readings", READINGS_SCHEMA)


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return readings_store(spark, root).read("quarantine", QUARANTINE_SCHEMA)


def load_new_batches(
    spark: SparkSession, data_dir: str, root: str, cutoff: dt.datetime | None = None, run_id: str | None = None
) -> DataFrame:
    """Load files delivered at or before ``cutoff`` that the store lacks.

    Returns one row per file loaded by this run (none when nothing is new),
    also those of an earlier attempt at the same ``run_id`` that was stopped
    after its commit. Rows, quarantine and the per-file log are written under one version and
    become visible together with its commit marker.
    """
    store, run_id = readings_store(spark, root), run_id or new_attempt()

    def loaded_by_this_run() -> DataFrame:
        return store.read("loaded", LOG_SCHEMA).where(F.col("run_id") == run_id).drop("run_id")

    batches = read_table(spark, data_dir, "feed_batches")
    if cutoff is not None:
        batches = batches.filter(F.col("delivered_at") <= F.lit(cutoff))
    loaded = store.read("loaded", LOADED_SCHEMA).select("batch_id")
    new = batches.join(loaded, "batch_id", "left_anti").select("batch_id", "delivered_at")
    new = new.checkpoint()
    if new.limit(1).count() == 0:
        return loaded_by_this_run()
    raw = raw_feed(spark, data_dir).join(new.select("batch_id"), "batch_id", "left_semi")
    version, attempt = store.next_version(), new_attempt()
    store.write("readings", version, attempt, ingest_readings(raw).select(*READING_COLUMNS))
    store.write("quarantine", version, attempt, rejected_readings(raw))
    per_file = parsed_feed(raw).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("rows_kept"),
    )
    log = new.join(per_file, "batch_id", "left").select(
        "batch_id",
        "delivered_at",
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.col("rows_kept"), F.lit(0)).cast("long").alias("rows_kept"),
        (F.coalesce(F.col("rows_read"), F.lit(0)) - F.coalesce(F.col("rows_kept"), F.lit(0)))
        .cast("long")
        .alias("rows_rejected"),
        F.lit(run_id).alias("run_id"),
    )
    store.write("loaded", version, attempt, log)
    store.commit(version, attempt)
    return loaded_by_this_run()


def ingest_new_batches(spark: SparkSession, data_dir: str, root: str | None = None, cutoff: dt.datetime | None = None) -> DataFrame:
    """Load every not-yet-loaded file into the store at ``root`` (a fresh one by default)."""
    return load_new_batches(spark, data_dir, root or output_folder(spark, "ingest"), cutoff)


def upsert_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One current reading per meter and instant, merged into the store at ``root`` (a fresh one by default)."""
    return merge_into_current(spark, readings(spark, data_dir), root or output_folder(spark, "upsert"))


def current_store(spark: SparkSession, root: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{root.rstrip('/')}/current_store")


def stored_current(spark: SparkSession, root: str) -> DataFrame:
    """The merged current-readings table of a store."""
    return up.merge_current(current_store(spark, root).read("current", up.CURRENT_SCHEMA))


def merge_into_current(spark: SparkSession, new_readings: DataFrame, root: str) -> DataFrame:
    """Merge readings of files not merged before into the stored current table.

    Files already merged are skipped, so merging the same readings twice
    changes nothing. Every ``SNAPSHOT_EVERY`` increments the table is
    rewritten as one snapshot.
    """
    store = current_store(spark, root)
    merged = store.read("batches", BATCH_SET_SCHEMA)
    fresh = new_readings.join(merged, "batch_id", "left_anti")
    batch_ids = fresh.select("batch_id").distinct().checkpoint()
    if batch_ids.limit(1).count() > 0:
        merge_step(
            store,
            store.next_version(),
            {"current": up.current_readings(fresh), "batches": batch_ids},
            {"current": up.merge_current, "batches": lambda df: df.distinct()},
            {"current": up.CURRENT_SCHEMA, "batches": BATCH_SET_SCHEMA},
            SNAPSHOT_EVERY,
        )
    return stored_current(spark, root)
