"""The scheduled end-to-end refresh, resumable stage by stage.

Stages run in a fixed order over the readings loaded so far. An attempt at
a stage writes its tables under ``root/tables/<run_id>/<stage>/<attempt>``
and then records a marker ``root/runs/<run_id>/<position>-<stage>-<attempt>``
holding its status, row count and table folder. A restarted run with the
same id skips every stage that has a marker, so a stop costs only the
unfinished stage, and an interrupted attempt's files are simply never
referenced. A stage that the data rule out (for example too few meters per
class to classify) is recorded as failed and later stages still run. Any other
failure is not recorded, so a restart tries the stage again. Without new
readings no other stage can be right, so a failed ingest stops them all.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators.features import meter_features
from loadcurve.operators.segment import TooFewMeters
from loadcurve.plans import classification, exploration, forecasting, ingestion, segmentation, synthesis
from loadcurve.plans.inputs import raw_feed
from loadcurve.plans.storage import new_attempt, output_folder, path_exists, write_table
from loadcurve.sources.tables import read_table

STAGES = (
    "ingest",
    "upsert",
    "explore",
    "features",
    "segments",
    "classify",
    "forecast",
    "requests",
    "profiles",
)
STAGE_SCHEMA = "stage string, position int, status string, rows_written long"
MARKER_SCHEMA = STAGE_SCHEMA + ", tables string"
LOG = logging.getLogger(__name__)


def _finished(spark: SparkSession, root: str, run_id: str, position: int, stage: str):
    """The recorded outcome of a finished stage of a run, or None."""
    folder = f"{root}/runs/{run_id}"
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{position}-{stage}-"
    for status in sorted(fs.listStatus(path), key=lambda st: st.getPath().getName()):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            return spark.read.schema(MARKER_SCHEMA).parquet(status.getPath().toString()).collect()[0]
    return None


def stage_tables(spark: SparkSession, root: str, run_id: str, stage: str) -> str | None:
    """Folder holding the tables a finished stage of a run wrote."""
    position = STAGES.index(stage) + 1
    done = _finished(spark, root.rstrip("/"), run_id, position, stage)
    return None if done is None else done["tables"]


def next_run(spark: SparkSession, root: str) -> str:
    """The id of the last run if it is unfinished, else of a new one."""
    number = 1
    while path_exists(spark, f"{root}/runs/run-{number + 1}"):
        number += 1
    last = f"run-{number}"
    finished = all(_finished(spark, root, last, i, stage) for i, stage in enumerate(STAGES, start=1))
    return f"run-{number + 1}" if finished else last


def refresh(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_id: str | None = None,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Run (or resume) refresh ``run_id`` against the store at ``root``.

    Without an id, an unfinished last run is resumed, or else a new one starts.
    """
    root = root.rstrip("/")
    run_id = run_id or next_run(spark, root)

    def loaded_raw():
        loaded = ingestion.readings_store(spark, root).read("loaded", ingestion.LOADED_SCHEMA).select("batch_id")
        return raw_feed(spark, data_dir).join(loaded, "batch_id", "left_semi")

    def stored():
        return ingestion.stored_readings(spark, root).drop("v")

    def features() -> DataFrame | None:
        """The feature table this run has stored, which spares later stages a pass over all readings."""
        done = _finished(spark, root, run_id, STAGES.index("features") + 1, "features")
        return spark.read.parquet(done["tables"]) if done is not None and done["status"] == "done" else None

    def run_stage(stage: str, out: str) -> int:
        if stage == "ingest":
            return write_table(ingestion.load_new_batches(spark, data_dir, root, cutoff, run_id), out).count()
        if stage == "upsert":
            current = ingestion.merge_into_current(spark, stored(), root)
            return write_table(current, out).count()
        if stage == "explore":
            return exploration.build_exploration(loaded_raw(), stored(), out)["fleet_kpis"]
        if stage == "features":
            return write_table(meter_features(stored()), out).count()
        if stage == "segments":
            return segmentation.build_segments(stored(), out, feats=features())["segment_residences"]
        if stage == "classify":
            written = classification.build_classification(stored(), out, feats=features())["classify_residences"]
            classification.remember_models(spark, f"{out}/models")
            return written
        if stage == "forecast":
            return forecasting.build_forecasts(stored(), out)["forecast_meters"]
        if stage == "requests":
            answers = forecasting.requests_answered(stored(), read_table(spark, data_dir, "forecast_requests"))
            return write_table(answers, out).count()
        if stage == "profiles":
            requests = read_table(spark, data_dir, "generation_requests")
            return synthesis.build_profiles(stored(), requests, out, features())["synthesize_profiles"]
        raise ValueError(stage)

    rows = []
    for position, stage in enumerate(STAGES, start=1):
        prior = _finished(spark, root, run_id, position, stage)
        if prior is not None:
            rows.append((stage, position, prior["status"], prior["rows_written"]))
            continue
        if rows and rows[0][2] == "failed":
            rows.append((stage, position, "failed", 0))
            continue
        attempt = new_attempt()
        out = f"{root}/tables/{run_id}/{stage}/{attempt}"
        try:
            written, status = run_stage(stage, out), "done"
        except TooFewMeters:
            LOG.exception("refresh %s: the data rule out stage %s", run_id, stage)
            written, status = 0, "failed"
        except Exception:
            LOG.exception("refresh %s: stage %s failed and will be tried again", run_id, stage)
            rows.append((stage, position, "failed", 0))
            continue
        record = spark.createDataFrame([(stage, position, status, int(written), out)], MARKER_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(
            f"{root}/runs/{run_id}/{position}-{stage}-{attempt}"
        )
        rows.append((stage, position, status, int(written)))
    return spark.createDataFrame(rows, STAGE_SCHEMA).orderBy(F.col("position"))


def refresh_fleet_analysis(spark: SparkSession, data_dir: str, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """The scheduled refresh against a store (a fresh one by default)."""
    return refresh(spark, data_dir, root or output_folder(spark, "refresh"), run_id)
