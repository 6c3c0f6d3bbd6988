"""Year-on-year change of each meter's weekly profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.timeparts import FISCAL_YEAR_START_MONTH


def profile_drift(readings: DataFrame) -> DataFrame:
    """Mean power per meter, fiscal year and week beside that of the year before.

    A week appears only if the meter also has a reading in the same week of the
    previous fiscal year, which is named after the year in which it ends. A week
    without any known power has a null mean and so a null change.
    """
    year = F.year("ts") + F.when(F.month("ts") >= FISCAL_YEAR_START_MONTH, 1).otherwise(0)
    weeks = readings.groupBy("meter_id", year.cast("int").alias("fiscal_year"), "fiscal_week").agg(
        F.avg("power_w").alias("avg_power")
    )
    year_before = Window.partitionBy("meter_id", "fiscal_week").orderBy("fiscal_year").rangeBetween(-1, -1)
    return (
        weeks.withColumn("_known", F.count(F.lit(1)).over(year_before))
        .withColumn("previous_power", F.max("avg_power").over(year_before))
        .filter(F.col("_known") > 0)
        .select(
            "meter_id",
            "fiscal_year",
            "fiscal_week",
            "avg_power",
            "previous_power",
            (F.col("avg_power") - F.col("previous_power")).alias("change_w"),
        )
    )
