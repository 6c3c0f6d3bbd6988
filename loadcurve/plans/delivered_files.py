"""Loading of delivered CSV files into the readings table, each exactly once.

The store keeps the paths of its files beside their rows, in one commit: a
rerun loads only new files, and what a stopped run wrote stays invisible.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from loadcurve.plans.ingestion import QUARANTINE_SCHEMA, READINGS_SCHEMA
from loadcurve.plans.storage import IncrementalTable, new_attempt
from loadcurve.sources.readings import ingest_readings, rejected_readings
from loadcurve.sources.tables import read_feed_csv

FILES_SCHEMA = "path string"


def files_store(spark: SparkSession, root: str) -> IncrementalTable:
    """The store of readings, quarantine and loaded file paths under ``root``."""
    return IncrementalTable(spark, f"{root.rstrip('/')}/csv_store")


def csv_headers(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path and first line of every CSV file in ``folder``, on any storage Spark reads.

    Hidden and empty files are left out, as Spark's own readers do.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.endswith(".csv") and name[0] not in "._" and status.getLen():
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(status.getPath()), "UTF-8"))
            found[status.getPath().toString()] = lines.readLine()
            lines.close()
    return found


def load_csv_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the CSV files of ``folder`` that the store at ``root`` lacks; returns all its readings.

    Files with the same header are read together, so the plan grows with the
    number of layouts and not of files. Rows whose meter or instant cannot be
    read go to the store's quarantine.
    """
    store = files_store(spark, root)
    known = {row.path for row in store.read("files", FILES_SCHEMA).collect()}
    layouts = defaultdict(list)
    for path, header in csv_headers(spark, folder).items():
        if path not in known:
            layouts[header].append(path)
    if layouts:
        raw = None
        for paths in layouts.values():
            part = read_feed_csv(spark, paths)
            raw = part if raw is None else raw.unionByName(part)
        version, attempt = store.next_version(), new_attempt()
        store.write("readings", version, attempt, ingest_readings(raw))
        store.write("quarantine", version, attempt, rejected_readings(raw))
        new = [(path,) for paths in layouts.values() for path in paths]
        store.write("files", version, attempt, spark.createDataFrame(new, FILES_SCHEMA))
        store.commit(version, attempt)
    return store.read("readings", READINGS_SCHEMA)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of loaded files that were rejected, with the reason."""
    return files_store(spark, root).read("quarantine", QUARANTINE_SCHEMA)
