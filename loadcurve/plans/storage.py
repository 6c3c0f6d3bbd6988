"""Writing job tables and incremental stores.

A job writes each table once as Parquet and reads it back, so later stages
start from stored data instead of recomputing a long lineage, and a lost
executor costs only the stage it was running.

Nothing here deletes or overwrites data: job tables go to folders that must
not exist yet, and every attempt at an increment writes to a folder of its
own, which becomes visible only through its commit marker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loadcurve.session import scratch_path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the stored table.

    Fails if ``path`` already exists: every run of a job writes to a folder
    of its own.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job run under the session's shared checkpoint folder."""
    return scratch_path(spark, name)


def new_attempt() -> str:
    """A unique name for one attempt at writing something."""
    return uuid.uuid4().hex


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class IncrementalTable:
    """Append-only tables with atomic commits, for jobs that resume after a stop.

    Each run (or stream micro-batch) is a version. An attempt at a version
    writes its rows under ``root/<name>/v=<version>/<attempt>`` and then a
    commit marker ``root/_commits/<version>-<kind>-<attempt>``. Readers take,
    for every committed version, one committed attempt (attempts of the same
    version hold the same rows), so a run stopped before its marker leaves
    nothing visible and a redone version adds no copies. A ``snapshot``
    commit replaces everything before it, which bounds how many increments a
    reader merges.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def commits(self) -> dict[int, tuple[str, str]]:
        """Committed versions: {version: (kind, attempt)}, first attempt by name."""
        fs, p = self._fs(f"{self.root}/_commits")
        if not fs.exists(p):
            return {}
        out: dict[int, tuple[str, str]] = {}
        for status in fs.listStatus(p):
            parts = status.getPath().getName().split("-")
            if len(parts) != 3 or not parts[0].isdigit():
                continue
            success = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not fs.exists(success):
                continue
            version, kind, attempt = int(parts[0]), parts[1], parts[2]
            if version not in out or attempt < out[version][1]:
                out[version] = (kind, attempt)
        return out

    def visible(self, before: int | None = None) -> list[tuple[int, str]]:
        """(version, attempt) a reader merges: the latest snapshot and every
        later delta, optionally only versions below ``before``."""
        commits = {v: c for v, c in self.commits().items() if before is None or v < before}
        start = max((v for v, (k, _) in commits.items() if k == "snapshot"), default=-1)
        return [(v, commits[v][1]) for v in sorted(commits) if v >= start]

    def visible_versions(self, before: int | None = None) -> list[int]:
        return [v for v, _ in self.visible(before)]

    def next_version(self) -> int:
        return max(self.commits(), default=-1) + 1

    def write(self, name: str, version: int, attempt: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/v={version}/{attempt}")

    def commit(self, version: int, attempt: str, kind: str = "delta") -> None:
        marker = self.spark.createDataFrame([(version, kind, attempt)], "version long, kind string, attempt string")
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/_commits/{version}-{kind}-{attempt}"
        )

    def read(self, name: str, schema, before: int | None = None) -> DataFrame:
        """Rows of ``name`` over the visible versions (empty with ``schema`` if none)."""
        visible = self.visible(before)
        if not visible:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{name}/v={v}/{a}" for v, a in visible]
        return self.spark.read.schema(schema).parquet(*paths)

    def read_version(self, name: str, version: int, schema) -> DataFrame:
        """Rows of ``name`` in one committed version."""
        kind_attempt = self.commits().get(version)
        if kind_attempt is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/v={version}/{kind_attempt[1]}")


def merge_step(
    table: IncrementalTable,
    version: int,
    parts: dict[str, DataFrame],
    merge: dict,
    schemas: dict[str, str],
    snapshot_every: int,
) -> None:
    """Write one increment of several named tables at ``version`` and commit it.

    ``merge[name]`` folds rows of ``name`` into their merged form. When the
    increments below ``version`` reach ``snapshot_every``, the increment is
    written already merged with them and committed as a snapshot. Only
    versions below ``version`` are read, so redoing a version writes the
    same rows in a new attempt.
    """
    attempt = new_attempt()
    earlier = table.visible_versions(before=version)
    snapshot = len(earlier) >= snapshot_every
    for name, df in parts.items():
        if snapshot:
            df = merge[name](table.read(name, schemas[name], before=version).unionByName(df))
        table.write(name, version, attempt, df)
    table.commit(version, attempt, "snapshot" if snapshot else "delta")
