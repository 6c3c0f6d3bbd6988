"""Daily series and the per-meter regression frame.

Readings are first reduced to one row per (meter, UTC date) by a partial
hash aggregate, which absorbs any meter that reads far more often than
every half hour. Windows then run over daily rows only: a meter contributes
at most one row per calendar day, so no window partition grows with the
reading rate. Offsets count rows, not calendar days: a missing date is
simply not a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAGS = (1, 7, 14)
TRAILING_DAYS = 7
MIN_DATES = 30
MIN_FRAME_ROWS = 14
TRAIN_SHARE = 0.8
HISTORY_DAYS = 30
REGRESSORS = ("t", "lag_1", "lag_7", "lag_14", "roll_7", "month")


def _by_date() -> Window:
    return Window.partitionBy("meter_id").orderBy("date")


def _whole_meter() -> Window:
    return Window.partitionBy("meter_id")


def daily_series(readings: DataFrame) -> DataFrame:
    """Mean non-null power and reading count per meter and UTC date; gaps stay gaps."""
    return readings.groupBy("meter_id", F.to_date("ts").alias("date")).agg(
        F.avg("power_w").alias("power_w"), F.count(F.lit(1)).alias("n_readings")
    )


def day_index(daily: DataFrame) -> DataFrame:
    """``t`` = number of earlier daily rows of the same meter."""
    return daily.withColumn("t", (F.row_number().over(_by_date()) - 1).cast("int"))


def lag_features(daily: DataFrame, lags=LAGS) -> DataFrame:
    """Power of the daily row 1, 7 and 14 rows earlier in the same meter."""
    out = daily
    for n in lags:
        out = out.withColumn(f"lag_{n}", F.lag("power_w", n).over(_by_date()))
    return out


def trailing_mean(daily: DataFrame, days: int = TRAILING_DAYS, name: str = "roll_7") -> DataFrame:
    """Mean of the ``days`` rows before each row; null unless all exist and are non-null."""
    frame = _by_date().rowsBetween(-days, -1)
    return daily.withColumn(
        name,
        F.when(
            F.count("power_w").over(frame) == days, F.avg("power_w").over(frame)
        ),
    )


def forecast_frame(
    daily: DataFrame, min_dates: int = MIN_DATES, min_rows: int = MIN_FRAME_ROWS
) -> DataFrame:
    """Regression rows: index, lags, trailing mean and month, then nulls dropped.

    Only meters with ``min_dates`` daily rows (null days counted) qualify,
    and a meter left with fewer than ``min_rows`` complete rows gets none.
    """
    counted = daily.withColumn("_n_dates", F.count(F.lit(1)).over(_whole_meter()))
    eligible = counted.filter(F.col("_n_dates") >= min_dates).drop("_n_dates")
    featured = trailing_mean(lag_features(day_index(eligible)))
    featured = featured.withColumn("month", F.month("date").cast("int"))
    complete = featured.na.drop(subset=["power_w", "lag_1", "lag_7", "lag_14", "roll_7"])
    kept = complete.withColumn("_n_rows", F.count(F.lit(1)).over(_whole_meter())).filter(
        F.col("_n_rows") >= min_rows
    )
    return kept.select(
        "meter_id", "date", "t", "power_w", "lag_1", "lag_7", "lag_14", "roll_7", "month"
    )


def chronological_split(frame: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Earliest floor(share * n) frame rows train, the rest test; counts repeated."""
    n = F.count(F.lit(1)).over(_whole_meter())
    return (
        frame.withColumn("_pos", F.row_number().over(_by_date()))
        .withColumn("n_train", F.floor(n * F.lit(train_share)).cast("int"))
        .withColumn("n_test", (n - F.col("n_train")).cast("int"))
        .withColumn("is_train", F.col("_pos") <= F.col("n_train"))
        .drop("_pos")
    )


def with_baseline(split: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Add ``baseline_w``: the mean of the ``days`` frame rows before each row.

    Dropped daily rows do not count. With fewer than ``days`` frame rows
    before it, a row falls back to the power of the meter's last training row.
    """
    frame = _by_date().rowsBetween(-days, -1)
    last_train = F.max(F.when(F.col("is_train"), F.struct("date", "power_w"))).over(
        _whole_meter()
    )["power_w"]
    return split.withColumn(
        "baseline_w",
        F.when(F.count("power_w").over(frame) == days, F.avg("power_w").over(frame)).otherwise(
            last_train
        ),
    )


def baseline_forecast(split: DataFrame) -> DataFrame:
    """Naive forecast of every test row: the trailing mean of frame rows."""
    return (
        with_baseline(split)
        .filter(~F.col("is_train"))
        .select("meter_id", "date", F.col("power_w").alias("actual_w"), "baseline_w")
    )


def recent_history(frame: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """The last min(days, n) frame rows per meter; ``back`` is 1 for the latest."""
    latest_first = Window.partitionBy("meter_id").orderBy(F.col("date").desc())
    return (
        frame.withColumn("back", F.row_number().over(latest_first).cast("int"))
        .filter(F.col("back") <= days)
        .select("meter_id", "date", "power_w", "back")
    )
