"""Typed readers for the metering head-end's tables and the raw-feed parser."""

from loadcurve.sources.readings import (
    RAW_READINGS_SCHEMA,
    ingest_readings,
    parse_instant,
    parse_power,
    parsed_feed,
    rejected_readings,
)
from loadcurve.sources.tables import (
    FEED_BATCHES_SCHEMA,
    FORECAST_REQUESTS_SCHEMA,
    GENERATION_REQUESTS_SCHEMA,
    read_feed_csv,
    read_table,
    table_path,
)

__all__ = [
    "FEED_BATCHES_SCHEMA",
    "FORECAST_REQUESTS_SCHEMA",
    "GENERATION_REQUESTS_SCHEMA",
    "RAW_READINGS_SCHEMA",
    "ingest_readings",
    "parse_instant",
    "parse_power",
    "parsed_feed",
    "read_feed_csv",
    "read_table",
    "rejected_readings",
    "table_path",
]
