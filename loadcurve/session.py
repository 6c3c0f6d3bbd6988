"""Session settings the library relies on.

All calendar fields (month, hour, weekday, fiscal week, daily dates) are
defined in UTC, so every entry point pins the session time zone to UTC.
Intermediate results that must survive executor loss or cut a long lineage
go to the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar fields are UTC by definition."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the session configuration. Where neither is set, a folder inside the
    session's table warehouse is used, since that is the storage a cluster
    shares for its tables; no machine-local temporary folder is ever chosen.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_loadcurve_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/loadcurve-{name}-{uuid.uuid4().hex}"


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let Spark delete shuffle files after each query that ``job(rows, ...)`` runs.

    For jobs that store every step and read it again: nobody needs the files of
    a finished step, yet Spark keeps them until its driver collects garbage.
    The session's own setting holds again afterwards.
    """

    @wraps(job)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        conf = rows.sparkSession.conf
        before = conf.get(_SHUFFLE_CLEANUP, "false")
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return job(rows, *args, **kwargs)
        finally:
            conf.set(_SHUFFLE_CLEANUP, before)

    return run


_SHIPPED: set = set()
_SHIPPING = threading.Lock()


def library_zip() -> str:
    """Pack the package's modules into a fresh zip file and return its path."""
    package = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="loadcurve-zip-"), "loadcurve.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    out.write(file, os.path.relpath(file, os.path.dirname(package)))
    return path


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Grouped functions of the library run in Python workers, which import this
    package. Its zip file is served to every executor, as ``--py-files`` would.
    Done once per context, also when several threads ask at the same time.
    """
    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId not in _SHIPPED:
            sc.addPyFile(library_zip())
            _SHIPPED.add(sc.applicationId)
