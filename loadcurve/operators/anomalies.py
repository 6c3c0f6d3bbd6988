"""Readings that are unusual for their meter, and days on which its level changed for good."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.session import ship_library

THRESHOLD = 3.5
#: Makes the score of normally distributed readings about a standard score.
NORMAL_MAD = 0.6745
MIN_SEGMENT = 7
WINTER, SUMMER = (11, 12, 1, 2, 3), (6, 7, 8)
CHANGES = "meter_id string, change_date date, before_w double, after_w double, change_w double"


def unusual_readings(current: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Readings whose robust score within the meter's season, weekday and hour exceeds ``threshold``.

    The median and the median absolute deviation are exact and follow one
    shuffle, by those keys, so a meter with very many readings is spread out.
    """
    month = F.month("ts")
    season = F.when(month.isin(*WINTER), "winter").when(month.isin(*SUMMER), "summer").otherwise("between")
    same = Window.partitionBy("meter_id", "season", "weekday", "hour")
    scored = (
        current.where("power_w is not null")
        .select("meter_id", "ts", "power_w", season.alias("season"), F.weekday("ts").alias("weekday"), F.hour("ts").alias("hour"))
        .withColumn("median_w", F.median("power_w").over(same))
        .withColumn("mad_w", F.median(F.abs(F.col("power_w") - F.col("median_w"))).over(same))
        .withColumn("score", NORMAL_MAD * (F.col("power_w") - F.col("median_w")) / F.greatest("mad_w", F.lit(1.0)))
    )
    return scored.where(F.abs("score") > threshold).select("meter_id", "ts", "power_w", "median_w", "mad_w", "score")


def best_cuts(values: np.ndarray, least: int = MIN_SEGMENT) -> tuple[int, ...]:
    """Starts of the segments after the first in the cheapest division of ``values``.

    The cost is the squared distance to segment means plus a penalty per cut that
    grows with the noise between neighbours. Equal costs go to fewer, then earlier cuts.
    """
    n = len(values)
    if n < 2 * least:
        return ()
    x = values - values.mean()
    penalty = 2 * math.log(n) * float(np.mean(np.diff(x) ** 2)) / 2
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    near = 1e-12 * (squares[-1] + penalty)  # costs closer than this differ by rounding only
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -penalty
    for end in range(least, n + 1):
        start = np.arange(0, end - least + 1)
        inner = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(inner, 0) + penalty
        cost[end] = total.min()
        ties = np.flatnonzero(total <= cost[end] + near)
        cuts[end] = min((cuts[i] + ((int(i),) if i else ()) for i in ties), key=lambda c: (len(c), c))
    return cuts[n]


def _changes(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date")
    values, days = series["power_w"].to_numpy(float), series["date"].to_numpy()
    starts = best_cuts(values)
    means = [part.mean() for part in np.split(values, starts)]
    rows = [
        (series["meter_id"].iloc[0], days[at], before, after, after - before)
        for at, before, after in zip(starts, means[:-1], means[1:])
    ]
    return pd.DataFrame(rows, columns=["meter_id", "change_date", "before_w", "after_w", "change_w"])


def usage_changes(daily: DataFrame) -> DataFrame:
    """The days on which a meter's daily mean power moved to a lasting new level.

    ``daily`` has meter_id, date and power_w; days without power are skipped. A
    meter's days are one small group, which a task searches for the best division.
    """
    ship_library(daily.sparkSession)
    known = daily.where("power_w is not null").select("meter_id", "date", "power_w")
    return known.groupBy("meter_id").applyInPandas(_changes, CHANGES)
