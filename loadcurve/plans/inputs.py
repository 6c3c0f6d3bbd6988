"""Loading the head-end tables of a data folder into typed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.sources.readings import ingest_readings
from loadcurve.sources.tables import read_table


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw reading feed, every column as delivered."""
    return read_table(spark, data_dir, "meter_readings")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings with UTC calendar fields (rows ingestion keeps)."""
    return ingest_readings(raw_feed(spark, data_dir))
