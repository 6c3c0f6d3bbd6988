"""Half-hourly load curves: where they break off, how they are completed, how long a power is exceeded.

All of it works on half hours, of which a meter has at most 48 a day, so
windows per meter stay small even for meters that read every few seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.partitions import dealt_out
from loadcurve.operators.energy import STEP_SECONDS, half_hour

WEEK_SECONDS = 7 * 86400
#: Longest gaps, in half hours, that are drawn as a line and that are filled at all.
LINE_STEPS = 4
FILL_STEPS = 336
TYPICAL_WEEKS = 4
EXCEEDED_PERCENTS = (0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100)


def _steps_between(start: Column, end: Column) -> Column:
    return F.floor((F.unix_seconds(end) - F.unix_seconds(start)) / STEP_SECONDS)


def _later(step: Column, n) -> Column:
    return F.timestamp_seconds(F.unix_seconds(step) + F.lit(STEP_SECONDS) * n)


def reading_outages(current: DataFrame) -> DataFrame:
    """One row per meter and unbroken run of half hours without power, after its first power.

    ``current`` holds one reading per meter and instant. A run that lasts to the
    end has no outage_end and is counted up to the last half hour in which any
    meter has power. n_empty counts the readings without power in the run.
    """
    power = F.col("power_w").isNotNull()
    steps = (
        dealt_out(current.withColumn("step", half_hour("ts")), "meter_id", "step")
        .groupBy("meter_id", "step")
        .agg(F.count_if(power).alias("n_power"), F.count("*").alias("n_rows"))
        .checkpoint()
    )
    last = steps.where("n_power > 0").agg(F.max("step")).first()[0]
    powered = F.when(F.col("n_power") > 0, F.col("step"))
    so_far = Window.partitionBy("meter_id").orderBy("step")
    empty = F.when((F.col("n_power") == 0) & (F.col("step") <= F.lit(last)), F.col("n_rows"))
    runs = (
        dealt_out(steps, "meter_id").withColumn("since", F.last(powered, ignorenulls=True).over(so_far))
        .where("since is not null")
        .groupBy("meter_id", "since")
        .agg(F.coalesce(F.sum(empty), F.lit(0)).alias("n_empty"))
        .withColumn("outage_end", F.lead("since").over(Window.partitionBy("meter_id").orderBy("since")))
    )
    until = F.coalesce("outage_end", _later(F.lit(last), 1))
    return runs.withColumn("n_steps", _steps_between(F.col("since"), until) - 1).where("n_steps > 0").select(
        "meter_id", _later(F.col("since"), 1).alias("outage_start"), "outage_end", "n_steps", "n_empty"
    )


def complete_load_curves(steps: DataFrame) -> DataFrame:
    """Every measured half hour, and an estimate for those in gaps of up to a week.

    Short gaps follow the line between their neighbours. Others take the mean of
    what was measured at the same time of the week, in the nearest week before or
    after that has it, up to four weeks away. Estimates never feed estimates.
    """
    order = Window.partitionBy("meter_id").orderBy("step")
    ahead = dealt_out(steps, "meter_id").withColumn("next_step", F.lead("step").over(order)).withColumn("next_w", F.lead("step_w").over(order))
    missing = F.coalesce(_steps_between(F.col("step"), F.col("next_step")) - 1, F.lit(0))
    fill = F.when(missing <= FILL_STEPS, missing).otherwise(0)
    rows = ahead.withColumn("gap", missing).select(
        "meter_id", "step", "step_w", "next_w", "gap", F.explode(F.sequence(F.lit(0).cast("long"), fill)).alias("i")
    )
    measured = F.col("i") == 0
    at = rows.withColumn("second", F.unix_seconds("step") + F.col("i") * STEP_SECONDS)
    same_time = Window.partitionBy("meter_id").orderBy("second")
    known = F.when(measured, F.col("step_w"))
    for k in range(1, TYPICAL_WEEKS + 1):
        for name, away in ((f"before{k}", -k * WEEK_SECONDS), (f"after{k}", k * WEEK_SECONDS)):
            at = at.withColumn(name, F.max(known).over(same_time.rangeBetween(away, away)))
    line = F.col("step_w") + (F.col("next_w") - F.col("step_w")) * F.col("i") / (F.col("gap") + 1)
    means = []
    for k in range(1, TYPICAL_WEEKS + 1):
        before, after = F.col(f"before{k}"), F.col(f"after{k}")
        means.append(F.coalesce((before + after) / 2, before, after))
    typical = F.coalesce(*means)
    short = F.col("gap") <= LINE_STEPS
    return at.select(
        "meter_id",
        F.timestamp_seconds("second").alias("step_start"),
        F.when(measured, F.col("step_w")).when(short, line).otherwise(typical).alias("power_w"),
        F.when(measured, "measured")
        .when(short, "interpolated")
        .when(typical.isNotNull(), "typical")
        .otherwise("unknown")
        .alias("origin"),
    )


def load_duration_curves(steps: DataFrame) -> DataFrame:
    """Per meter and month, the power that is exceeded in at most a given percentage of its half hours."""
    highest_first = F.sort_array(F.collect_list("step_w"), asc=False)
    months = steps.groupBy("meter_id", F.trunc("step", "month").alias("month")).agg(
        highest_first.alias("powers"), F.count("*").alias("n_steps")
    )
    percents = F.array(*[F.lit(p) for p in EXCEEDED_PERCENTS])
    place = F.least(F.floor(F.col("exceeded_pct") * F.col("n_steps") / 100), F.col("n_steps") - 1).cast("int")
    return months.withColumn("exceeded_pct", F.explode(percents)).select(
        "meter_id", "month", "exceeded_pct", F.get("powers", place).alias("power_w"), "n_steps"
    )
