"""Current readings: one version per (meter, instant), and mergeable partials.

Every summary here is an associative, commutative merge of partial rows
(a maximum of a version struct, sums of counts), so merging increments in
any order or grouping gives the same table as one pass over all readings.
Current readings are dealt out by meter and instant, so no hot meter lands
in one task; the other merges are partial hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_SCHEMA = (
    "meter_id string, ts timestamp, power_w double, received_at timestamp, batch_id long, n_rows long"
)
DAILY_PARTIAL_SCHEMA = "meter_id string, date date, sum_w double, n_power long, n_readings long"
KPI_PARTIAL_SCHEMA = "n_readings long, sum_w double, n_power long"
METER_SET_SCHEMA = "meter_id string"


def version_order() -> F.Column:
    """Ordering of competing rows: later receipt, then larger batch, then
    non-null power, then larger power."""
    return F.struct(
        F.col("received_at"),
        F.col("batch_id"),
        F.col("power_w").isNotNull().alias("has_power"),
        F.col("power_w"),
    )


def _by_instant(rows: DataFrame) -> DataFrame:
    """Rows dealt out by meter and instant before they are grouped by both.

    Hardly any instant has two rows, so grouping in the scanning tasks first
    would merge nothing and hold all rows of a task in memory.
    """
    return rows.repartition("meter_id", "ts")


def current_readings(readings: DataFrame) -> DataFrame:
    """One row per (meter, instant): the winning version and the reading count."""
    agg = _by_instant(readings.select("meter_id", "ts", "power_w", "received_at", "batch_id")).groupBy("meter_id", "ts").agg(
        F.max(version_order()).alias("_v"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select(
        "meter_id",
        "ts",
        F.col("_v.power_w").alias("power_w"),
        F.col("_v.received_at").alias("received_at"),
        F.col("_v.batch_id").alias("batch_id"),
        F.col("n_rows").cast("long"),
    )


def merge_current(*parts: DataFrame) -> DataFrame:
    """Merge current-reading tables (or increments of one) into one."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = _by_instant(rows).groupBy("meter_id", "ts").agg(
        F.max(version_order()).alias("_v"), F.sum("n_rows").alias("n_rows")
    )
    return agg.select(
        "meter_id",
        "ts",
        F.col("_v.power_w").alias("power_w"),
        F.col("_v.received_at").alias("received_at"),
        F.col("_v.batch_id").alias("batch_id"),
        F.col("n_rows").cast("long"),
    )


def daily_partials(readings: DataFrame) -> DataFrame:
    """Per (meter, date): power sum, non-null count and reading count."""
    return readings.groupBy("meter_id", F.to_date("ts").alias("date")).agg(
        F.sum("power_w").alias("sum_w"),
        F.count("power_w").alias("n_power"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def merge_daily(partials: DataFrame) -> DataFrame:
    """Daily mean power and reading count from any set of partials."""
    agg = partials.groupBy("meter_id", "date").agg(
        F.sum("sum_w").alias("sum_w"), F.sum("n_power").alias("n_power"), F.sum("n_readings").alias("n_readings")
    )
    return agg.select(
        "meter_id",
        "date",
        F.when(F.col("n_power") > 0, F.col("sum_w") / F.col("n_power")).alias("power_w"),
        F.col("n_readings").cast("long"),
    )


def kpi_partials(readings: DataFrame) -> DataFrame:
    """One row: reading count, power sum and non-null power count."""
    return readings.agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("power_w").alias("sum_w"),
        F.count("power_w").alias("n_power"),
    )


def merge_kpis(partials: DataFrame, meters: DataFrame, work_sample: int = 50, step_hours: float = 0.5) -> DataFrame:
    """Fleet figures from reading partials and the set of raw meter ids.

    Both inputs are stacked into one table so a single aggregate (with one
    distinct count) produces the row.
    """
    stacked = partials.select(
        F.lit(None).cast("string").alias("meter_id"), "n_readings", "sum_w", "n_power"
    ).unionByName(
        meters.select(
            "meter_id",
            F.lit(None).cast("long").alias("n_readings"),
            F.lit(None).cast("double").alias("sum_w"),
            F.lit(None).cast("long").alias("n_power"),
        )
    )
    both = stacked.agg(
        F.countDistinct("meter_id").alias("n_meters"),
        F.coalesce(F.sum("n_readings"), F.lit(0)).alias("n_readings"),
        F.sum("sum_w").alias("sum_w"),
        F.coalesce(F.sum("n_power"), F.lit(0)).alias("n_power"),
    )
    return both.select(
        F.col("n_meters").cast("long"),
        F.col("n_readings").cast("long"),
        F.when(F.col("n_power") > 0, F.col("sum_w") / F.col("n_power")).alias("avg_power"),
        (F.coalesce(F.col("sum_w"), F.lit(0.0)) * step_hours / 1000).alias("total_kwh"),
        F.least(F.col("n_meters"), F.lit(work_sample)).cast("long").alias("n_work"),
    )
