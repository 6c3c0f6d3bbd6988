"""Parsing of the raw reading feed into typed readings.

The head-end delivers every column as text. A row is kept when its meter id
is present and its instant is an ISO 8601 date-time with seconds and an
explicit offset; anything else (day/month/year, no offset, impossible dates,
blanks) is rejected with a reason. Power that is not a plain decimal number
becomes null but the row stays, because a missing value is still a reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.timeparts import calendar_columns
from loadcurve.sources.tables import RAW_READINGS_SCHEMA

# Accepted instant form: date, 'T' or one space, time with seconds, optional
# fraction, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# Accepted power form: an optional sign and decimal digits with an optional
# fractional part; no exponent, no thousands separator, no decimal comma.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

REJECT_NULL_ID = "null_id"
REJECT_BAD_TIME = "bad_time"

READING_COLUMNS = (
    "meter_id",
    "ts",
    "power_w",
    "month",
    "day",
    "hour",
    "dow",
    "fiscal_month",
    "fiscal_week",
    "batch_id",
    "received_at",
)


def parse_instant(text: Column) -> Column:
    """UTC timestamp of an ISO 8601 instant with offset, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(ISO_INSTANT_PATTERN), trimmed.try_cast("timestamp"))


def parse_power(text: Column) -> Column:
    """Watts as a double when the trimmed text is a decimal number, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def parsed_feed(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``meter_id``, ``ts``, ``power_w`` and a rejection ``reason``.

    ``reason`` is null for rows ingestion keeps. Both ingestion and its
    quarantine are filters of this one projection, so every raw row lands in
    exactly one of them. The instant is exploded from an array of one, because a
    plain column would be parsed again by the filter on ``reason`` and by every
    calendar field that is taken from it.
    """
    ts = parse_instant(F.col("horodate"))
    return (
        raw.withColumn("meter_id", F.col("id"))
        .withColumn("ts", F.explode(F.array(ts)))
        .withColumn("power_w", parse_power(F.col("valeur")))
        .withColumn(
            "reason",
            F.when(F.col("id").isNull(), F.lit(REJECT_NULL_ID)).when(
                F.col("ts").isNull(), F.lit(REJECT_BAD_TIME)
            ),
        )
    )


def ingest_readings(raw: DataFrame) -> DataFrame:
    """Typed readings with UTC calendar fields; repeated rows stay repeated."""
    kept = parsed_feed(raw).filter(F.col("reason").isNull())
    return calendar_columns(kept).select(*READING_COLUMNS)


def rejected_readings(raw: DataFrame) -> DataFrame:
    """The quarantine: raw rows ingestion drops, unchanged, with their reason."""
    raw_cols = [f.name for f in RAW_READINGS_SCHEMA.fields]
    return (
        parsed_feed(raw)
        .filter(F.col("reason").isNotNull())
        .select(*raw_cols, "reason")
    )
