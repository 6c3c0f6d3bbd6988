"""Monthly energy as it was known at the start of every later month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.operators.energy import STEP_SECONDS, half_hour
from loadcurve.operators.upsert import version_order


def _next_month(instant: str | Column) -> Column:
    return F.add_months(F.trunc(instant, "month"), 1).cast("date")


def energy_statements(readings: DataFrame) -> DataFrame:
    """How each meter's monthly energy was restated as readings came in.

    A reading enters the first statement drawn up after both its own month and
    its receipt. Only half hours that got new readings are worked out again; what
    they add to or take from the month is summed up from statement to statement.
    """
    step = ["meter_id", "step"]
    own = readings.select(
        "meter_id",
        "ts",
        half_hour("ts").alias("step"),
        F.greatest(_next_month("ts"), _next_month("received_at")).alias("enters"),
        version_order().alias("version"),
    )
    # A half hour is worked out for each statement that brought it a reading.
    dues = own.withColumn("dues", F.collect_set("enters").over(Window.partitionBy(*step)))
    known = dues.withColumn("stated_on", F.explode("dues")).where("stated_on >= enters")
    winner = known.groupBy(*step, "stated_on", "ts").agg(F.max("version").alias("version"))
    half_hours = winner.groupBy(*step, "stated_on").agg(F.avg("version.power_w").alias("step_w"))
    before = F.lag("step_w").over(Window.partitionBy(*step).orderBy("stated_on"))
    value = lambda c: F.coalesce(c, F.lit(0.0))
    changed = half_hours.withColumn("before", before)
    month = ["meter_id", "month"]
    statements = changed.groupBy("meter_id", F.trunc("step", "month").alias("month"), "stated_on").agg(
        F.sum(value(F.col("step_w")) - value(F.col("before"))).alias("more_w"),
        F.sum(F.col("step_w").isNotNull().cast("long") - F.col("before").isNotNull().cast("long")).alias("more_steps"),
    )
    in_order = Window.partitionBy(*month).orderBy("stated_on")
    return (
        statements.withColumn("kwh", F.sum("more_w").over(in_order) * STEP_SECONDS / 3600 / 1000)
        .withColumn("n_steps", F.sum("more_steps").over(in_order))
        .where("n_steps > 0")
        .withColumn("change_kwh", F.col("kwh") - F.lag("kwh").over(in_order))
        .select(*month, "stated_on", "kwh", "n_steps", "change_kwh")
    )
