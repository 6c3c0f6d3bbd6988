"""Feed quality: repeated readings and per-file checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.partitions import dealt_out
from loadcurve.sources.readings import REJECT_BAD_TIME, parsed_feed
from loadcurve.sources.tables import RAW_READINGS_SCHEMA

# A reading received more than this long after its instant is late.
LATE_AFTER_HOURS = 48


def reading_duplicates(readings: DataFrame) -> DataFrame:
    """(meter, instant) keys read at least twice: plain repeats or conflicts.

    Two partial aggregates: copies of the same (meter, instant, value)
    collapse on the map side before any shuffle, so even a reading repeated
    millions of times never lands whole in one task. A null power counts as
    one value.
    """
    by_value = (
        readings.groupBy("meter_id", "ts", "power_w")
        .agg(
            F.count(F.lit(1)).alias("_c"),
            F.min("received_at").alias("_first"),
            F.max("received_at").alias("_last"),
        )
    )
    per_key = by_value.groupBy("meter_id", "ts").agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_values"),
        F.min("_first").alias("first_received_at"),
        F.max("_last").alias("last_received_at"),
    )
    return per_key.filter(F.col("n_rows") >= 2).select(
        "meter_id",
        "ts",
        "n_rows",
        "n_values",
        F.when(F.col("n_values") == 1, F.lit("same_value")).otherwise(F.lit("conflict")).alias("kind"),
        "first_received_at",
        "last_received_at",
    )


def validate_feed_batches(batches: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per delivered file with announced and actual counts and dirt.

    Identical raw rows are first collapsed to (row, copies); every per-file
    count is then a sum over those groups, so exact repeats come from the same
    aggregate as the other counts, and no file's rows meet in one task. Few rows
    have copies, so they are dealt out first instead of filling the scanning tasks.
    """
    raw_cols = [f.name for f in RAW_READINGS_SCHEMA.fields]
    copies = dealt_out(raw, *raw_cols).groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("_c"))
    parsed = parsed_feed(copies)
    c = F.col("_c")
    kept = F.col("reason").isNull()
    late = kept & (F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS"))
    per_file = parsed.groupBy("batch_id").agg(
        F.sum(c).alias("actual_rows"),
        F.sum(F.when(F.col("id").isNull(), c).otherwise(0)).alias("bad_id"),
        F.sum(F.when(F.col("reason") == REJECT_BAD_TIME, c).otherwise(0)).alias("bad_time"),
        F.sum(F.when(kept & F.col("power_w").isNull(), c).otherwise(0)).alias("null_power"),
        F.sum(c - 1).alias("exact_repeats"),
        F.sum(F.when(late, c).otherwise(0)).alias("late_rows"),
    )
    counts = ["actual_rows", "bad_id", "bad_time", "null_power", "exact_repeats", "late_rows"]
    out = batches.join(per_file, "batch_id", "left")
    return out.select(
        "batch_id",
        "source",
        "delivered_at",
        "declared_rows",
        F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long").alias("actual_rows"),
        (F.col("declared_rows") == F.coalesce(F.col("actual_rows"), F.lit(0))).alias("count_matches"),
        *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in counts[1:]],
    )
