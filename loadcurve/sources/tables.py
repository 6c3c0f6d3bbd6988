"""Explicit schemas and a reader for the head-end tables.

Tables are read with a declared schema, never inferred, so a column that
changes type upstream fails loudly instead of silently shifting meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.session import use_utc

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("horodate", T.StringType()),
        T.StructField("valeur", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

FEED_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

FORECAST_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("horizon_days", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

GENERATION_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("residence_type", T.StringType()),
        T.StructField("n_profiles", T.IntegerType()),
        T.StructField("noise_pct", T.DoubleType()),
        T.StructField("spike_pct", T.DoubleType()),
        T.StructField("n_base", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

ARCHIVED_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("horodate", T.StringType()),
        T.StructField("valeur", T.StringType()),
        T.StructField("archive_id", T.LongType()),
    ]
)

METER_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("residence_type", T.StringType()),
        T.StructField("declared_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "meter_readings": RAW_READINGS_SCHEMA,
    "feed_batches": FEED_BATCHES_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "generation_requests": GENERATION_REQUESTS_SCHEMA,
    "archived_readings": ARCHIVED_READINGS_SCHEMA,
    "meter_labels": METER_LABELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one head-end table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A delivered CSV feed file, or several with one header, as the raw reading table.

    Every column is read as text and bound by its header name with
    surrounding spaces removed, so a padded or reordered header still lands
    in the right column. Quoted text may hold commas, line breaks and doubled
    quotes; an empty field is null and a quoted empty one is empty text.
    Columns the file lacks (receipt time, file key) are null. A missing file
    raises an error.
    """
    use_utc(spark)
    # With its default null marker, the empty text, Spark reads quoted empty fields as null too.
    options = {"header": True, "inferSchema": False, "multiLine": True, "escape": '"', "nullValue": "\0"}
    raw = spark.read.options(**options).csv(path)
    renamed = raw.toDF(*[c.strip() for c in raw.columns])
    cols = []
    for field in RAW_READINGS_SCHEMA.fields:
        if field.name in renamed.columns:
            cols.append(renamed[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return renamed.select(*cols)
