"""Calendar fields of a reading instant, all in UTC.

The fiscal year starts in November. Fiscal weeks are pseudo-weeks of seven
days counted from the first of each fiscal month, so days 29-31 share a
bucket with the next seven-day block; in practice they run 0 to 48.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First month of the fiscal year (November) and the clip range of fiscal weeks.
FISCAL_YEAR_START_MONTH = 11
MAX_FISCAL_WEEK = 51

CALENDAR_COLUMNS = ("month", "day", "hour", "dow", "fiscal_month", "fiscal_week")


def fiscal_month(month: Column) -> Column:
    """November is 0 ... October is 11 (floored modulo, so January is 2)."""
    return F.pmod(month - F.lit(FISCAL_YEAR_START_MONTH), F.lit(12)).cast("int")


def fiscal_week(month: Column, day: Column) -> Column:
    """4 * fiscal month + floor((day - 1) / 7), clipped to 0-51."""
    raw = fiscal_month(month) * 4 + F.floor((day - 1) / 7).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(MAX_FISCAL_WEEK)).cast("int")


def calendar_columns(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add month, day, hour, dow (Monday 0), fiscal_month and fiscal_week from ``ts``.

    Expects a UTC session time zone (see ``loadcurve.session.use_utc``).
    """
    t = F.col(ts)
    return (
        df.withColumn("month", F.month(t).cast("int"))
        .withColumn("day", F.dayofmonth(t).cast("int"))
        .withColumn("hour", F.hour(t).cast("int"))
        .withColumn("dow", F.weekday(t).cast("int"))
        .withColumn("fiscal_month", fiscal_month(F.col("month")))
        .withColumn("fiscal_week", fiscal_week(F.col("month"), F.col("day")))
    )
