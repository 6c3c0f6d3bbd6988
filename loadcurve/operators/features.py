"""Per-meter behaviour features.

All nine features come out of one ``groupBy("meter_id")`` with conditional
averages, so the readings are scanned once and shuffled once, after a
map-side partial aggregate that also absorbs a meter holding a large share
of the rows. Means skip null power and weigh every reading equally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.scores import guarded_ratio

# Months counted as winter and summer, and the inclusive UTC hour bands.
WINTER_MONTHS = (11, 12, 1, 2, 3)
SUMMER_MONTHS = (6, 7, 8)
MORNING_HOURS = (6, 9)
EVENING_HOURS = (18, 22)
NIGHT_HOURS = (0, 5)
WEEKEND_DOWS = (5, 6)
MIN_READINGS = 50

# Feature order: it indexes loadings, coefficients and importances.
FEATURES = (
    "mean_w",
    "std_w",
    "winter_w",
    "summer_w",
    "season_ratio",
    "morning_w",
    "evening_w",
    "night_w",
    "weekend_ratio",
)


def _power():
    return F.col("power_w")


def _mean_where(cond: Column) -> Column:
    return F.avg(F.when(cond, _power()))


def _level() -> list[Column]:
    return [F.avg(_power()).alias("mean_w"), F.stddev_samp(_power()).alias("std_w")]


def _seasons() -> list[Column]:
    return [
        _mean_where(F.col("month").isin(*WINTER_MONTHS)).alias("winter_w"),
        _mean_where(F.col("month").isin(*SUMMER_MONTHS)).alias("summer_w"),
    ]


def _dayparts() -> list[Column]:
    return [
        _mean_where(F.col("hour").between(*MORNING_HOURS)).alias("morning_w"),
        _mean_where(F.col("hour").between(*EVENING_HOURS)).alias("evening_w"),
        _mean_where(F.col("hour").between(*NIGHT_HOURS)).alias("night_w"),
    ]


def _week() -> list[Column]:
    weekend = F.col("dow").isin(*WEEKEND_DOWS)
    return [
        _mean_where(weekend).alias("weekend_w"),
        _mean_where(~weekend).alias("weekday_w"),
    ]


def level_features(readings: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of power, with the reading count."""
    return readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_readings"), *_level()
    )


def seasonal_features(readings: DataFrame) -> DataFrame:
    """Winter and summer means and their ratio, null unless summer is positive."""
    return (
        readings.groupBy("meter_id")
        .agg(*_seasons())
        .withColumn("season_ratio", guarded_ratio(F.col("winter_w"), F.col("summer_w")))
    )


def daypart_features(readings: DataFrame) -> DataFrame:
    """Morning (6-9), evening (18-22) and night (0-5) means, UTC hours."""
    return readings.groupBy("meter_id").agg(*_dayparts())


def weekend_features(readings: DataFrame) -> DataFrame:
    """Weekend and weekday means and their ratio, null unless weekdays are positive."""
    return (
        readings.groupBy("meter_id")
        .agg(*_week())
        .withColumn("weekend_ratio", guarded_ratio(F.col("weekend_w"), F.col("weekday_w")))
    )


def feature_aggregates() -> list[Column]:
    """Aggregate expressions of the raw feature means, over ``power_w``."""
    return [*_level(), *_seasons(), *_dayparts(), *_week()]


def finish_features(agg: DataFrame) -> DataFrame:
    """The nine features (and counts) from the output of ``feature_aggregates``."""
    extra = [c for c in ("n_raw_rows",) if c in agg.columns]
    return agg.select(
        "meter_id",
        *extra,
        "n_readings",
        "mean_w",
        "std_w",
        "winter_w",
        "summer_w",
        guarded_ratio(F.col("winter_w"), F.col("summer_w")).alias("season_ratio"),
        "morning_w",
        "evening_w",
        "night_w",
        guarded_ratio(F.col("weekend_w"), F.col("weekday_w")).alias("weekend_ratio"),
    )


def all_features(readings: DataFrame) -> DataFrame:
    """Every meter with a reading: its count and the nine features, nulls kept."""
    agg = readings.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_readings"), *feature_aggregates())
    return finish_features(agg)


def raw_meter_features(parsed: DataFrame) -> DataFrame:
    """Per raw meter id: raw rows, kept readings and the nine features.

    ``parsed`` is the parsed feed with calendar columns; rejected rows count
    as raw rows only, since their power is masked out of every mean.
    """
    kept = F.col("reason").isNull()
    masked = parsed.withColumn("power_w", F.when(kept, F.col("power_w")))
    agg = masked.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_raw_rows"),
        F.count(F.when(kept, F.lit(1))).alias("n_readings"),
        *feature_aggregates(),
    )
    return finish_features(agg)


def eligible(features: DataFrame, min_readings: int = MIN_READINGS) -> DataFrame:
    """Meters with enough readings and no null feature."""
    return features.filter(F.col("n_readings") >= min_readings).na.drop(subset=list(FEATURES))


def meter_features(readings: DataFrame, min_readings: int = MIN_READINGS) -> DataFrame:
    """The nine-feature table of every eligible meter, in feature order."""
    return eligible(all_features(readings), min_readings).select("meter_id", *FEATURES)
