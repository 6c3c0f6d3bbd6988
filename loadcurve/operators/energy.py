"""Energy per month and load peaks per day, both from half-hourly mean power.

A meter may read more or less often than every half hour, so readings are
first averaged per meter and half hour; after that every half hour weighs the
same. Half hours without power are missing and are not estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.partitions import dealt_out

STEP_SECONDS = 1800
STEPS_PER_DAY = 86400 // STEP_SECONDS


def half_hour(instant: str) -> Column:
    """Start of the half hour that holds ``instant``."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(STEP_SECONDS)))


def step_power(current: DataFrame) -> DataFrame:
    """meter_id, step (its start) and step_w, the mean power of each half hour.

    ``current`` holds one reading per meter and instant.
    """
    known = current.where(F.col("power_w").isNotNull()).select("meter_id", half_hour("ts").alias("step"), "power_w")
    return dealt_out(known, "meter_id", "step").groupBy("meter_id", "step").agg(F.avg("power_w").alias("step_w"))


def monthly_energy(steps: DataFrame) -> DataFrame:
    """kWh per meter and calendar month, with the share of its half hours that have power."""
    month = F.trunc("step", "month")
    n_steps = F.count(F.lit(1))
    sums = steps.groupBy("meter_id", month.alias("month")).agg(
        (F.sum("step_w") * STEP_SECONDS / 3600 / 1000).alias("kwh"), n_steps.alias("n_steps")
    )
    return sums.withColumn("coverage", F.col("n_steps") / (F.dayofmonth(F.last_day("month")) * STEPS_PER_DAY))


def daily_peaks(steps: DataFrame) -> DataFrame:
    """Per date, the half hour of the highest mean fleet power; the earliest one wins a tie."""
    fleet = steps.groupBy("step").agg(F.avg("step_w").alias("fleet_w"), F.count(F.lit(1)).alias("n_meters"))
    peak = F.max(F.struct("fleet_w", (-F.unix_seconds("step")).alias("earliness"), "step", "n_meters"))
    days = fleet.groupBy(F.to_date("step").alias("date")).agg(peak.alias("peak"), F.avg("fleet_w").alias("mean_w"))
    return days.select(
        "date",
        F.col("peak.step").alias("peak_start"),
        F.col("peak.fleet_w").alias("peak_w"),
        F.col("peak.n_meters").alias("n_meters"),
        # Rounding in the mean of equal powers must not lift it above the peak.
        F.least("mean_w", "peak.fleet_w").alias("mean_w"),
    )
