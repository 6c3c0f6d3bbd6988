"""Per-meter daily regression: backtest, damped recursive forecast, scores.

Every meter gets its own least-squares model. The fit is a small dense
problem over one meter's frame rows (at most one per day), so it runs as a
grouped pandas function: Spark shuffles the frame by meter and each task
solves its meters with NumPy. The recursion feeds each damped prediction
back as the next lag, which is inherently sequential within a meter and
trivially parallel across meters.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.operators.explore import histogram
from loadcurve.operators.series import (
    REGRESSORS,
    TRAILING_DAYS,
    chronological_split,
    forecast_frame,
    recent_history,
    with_baseline,
)
from loadcurve.session import checkpoint_dir, ship_library

DEFAULT_HORIZON = 14
MIN_HORIZON = 7
MAX_HORIZON = 60
# Singular values below this share of the largest are treated as zero.
RCOND = 1e-10
# Damping toward the historical mean reaches this weight at the last step.
FINAL_DAMPING = 0.5

OUTPUT_SCHEMA = (
    "meter_id string, kind string, horizon int, step int, date date, t int, "
    "actual_w double, predicted_w double, baseline_w double, n_train int"
)


def fit_scaled_lstsq(x: np.ndarray, y: np.ndarray):
    """Standardise by training mean and population spread, then least squares.

    Returns (mean, scale, intercept, slopes). Among equally good fits the
    minimum-norm slopes are taken, so constant or collinear regressors give
    a unique, stable answer.
    """
    mean = x.mean(axis=0)
    std = x.std(axis=0)
    scale = np.where(std > 0, std, 1.0)
    xs = (x - mean) / scale
    x_centre = xs.mean(axis=0)
    y_centre = y.mean()
    slopes, *_ = np.linalg.lstsq(xs - x_centre, y - y_centre, rcond=RCOND)
    intercept = y_centre - x_centre @ slopes
    return mean, scale, intercept, slopes


def damped_path(values, last_date, last_t, model, horizon: int, hist_mean: float):
    """The damped recursive forecast of ``horizon`` days after the last frame day."""
    mean, scale, intercept, slopes = model
    seq = list(values)
    out = []
    for i in range(1, horizon + 1):
        date = last_date + dt.timedelta(days=i)
        x = np.array(
            [last_t + i, seq[-1], seq[-7], seq[-14], float(np.mean(seq[-7:])), date.month],
            dtype=float,
        )
        p = float(intercept + ((x - mean) / scale) @ slopes)
        d = FINAL_DAMPING * i / horizon
        value = max((1 - d) * p + d * hist_mean, 0.0)
        seq.append(value)
        out.append((i, date, last_t + i, value))
    return out


def _forecast_meter(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    meter = pdf["meter_id"].iloc[0]
    train = pdf[pdf["is_train"]]
    test = pdf[~pdf["is_train"]]
    x_train = train[list(REGRESSORS)].to_numpy(dtype=float)
    model = fit_scaled_lstsq(x_train, train["power_w"].to_numpy(dtype=float))
    mean, scale, intercept, slopes = model
    n_train = len(train)
    rows = []
    if len(test):
        xs = (test[list(REGRESSORS)].to_numpy(dtype=float) - mean) / scale
        pred = intercept + xs @ slopes
        for k, (date, t, actual, base, p) in enumerate(
            zip(test["date"], test["t"], test["power_w"], test["baseline_w"], pred), start=1
        ):
            rows.append((meter, "test", None, k, date, int(t), float(actual), float(p), float(base), n_train))
    horizons = pdf["horizons"].iloc[0]
    if horizons is not None and len(horizons):
        values = pdf["power_w"].to_numpy(dtype=float)
        last_date = pdf["date"].iloc[-1]
        last_t = int(pdf["t"].iloc[-1])
        hist_mean = float(values.mean())
        for h in sorted({int(h) for h in horizons}):
            for step, date, t, value in damped_path(values, last_date, last_t, model, h, hist_mean):
                rows.append((meter, "future", h, step, date, t, None, value, None, n_train))
    cols = ["meter_id", "kind", "horizon", "step", "date", "t", "actual_w", "predicted_w", "baseline_w", "n_train"]
    out = pd.DataFrame(rows, columns=cols)
    out["horizon"] = out["horizon"].astype("Int32")
    return out


def run_forecasts(split: DataFrame, horizons: DataFrame | None = None, horizon: int | None = None) -> DataFrame:
    """Backtest rows (kind 'test') and forecast rows (kind 'future') per meter.

    ``split`` is the chronologically split frame. Forecast horizons come
    either from one ``horizon`` for every meter or from ``horizons``, a table
    of (meter_id, horizon) pairs; each meter is fitted once for all of them.
    """
    ship_library(split.sparkSession)
    framed = with_baseline(split)
    if horizons is not None:
        wanted = horizons.groupBy("meter_id").agg(F.collect_set("horizon").alias("horizons"))
        framed = framed.join(wanted, "meter_id", "left")
    elif horizon is not None:
        framed = framed.withColumn("horizons", F.array(F.lit(int(horizon))))
    else:
        framed = framed.withColumn("horizons", F.array().cast("array<int>"))
    cols = ["meter_id", "date", "is_train", "baseline_w", "horizons", *REGRESSORS, "power_w"]
    return framed.select(*dict.fromkeys(cols)).groupBy("meter_id").applyInPandas(
        _forecast_meter, OUTPUT_SCHEMA
    )


def forecast_backtest(forecasts: DataFrame) -> DataFrame:
    """One-step-ahead predictions of every test day from its actual lags."""
    return forecasts.filter(F.col("kind") == "test").select(
        "meter_id",
        "date",
        "actual_w",
        "predicted_w",
        "baseline_w",
        (F.col("actual_w") - F.col("predicted_w")).alias("residual_w"),
    )


def forecast_future(forecasts: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The damped forecast of ``horizon`` days per meter."""
    return forecasts.filter((F.col("kind") == "future") & (F.col("horizon") == horizon)).select(
        "meter_id", "step", "date", "t", F.col("predicted_w").alias("forecast_w")
    )


def forecast_holdout(daily: DataFrame, days: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecasts of each meter's last ``days`` calendar days, made without them.

    One row per forecast day that has a known power, beside the naive forecast:
    the mean of the last seven frame rows left. Where a gap precedes the hidden
    days, the forecast starts after the last frame row and reaches fewer of them.
    """
    checkpoint_dir(daily.sparkSession)
    last = F.max("date").over(Window.partitionBy("meter_id"))
    marked = daily.withColumn("_hidden", F.col("date") > F.date_sub(last, days)).checkpoint()
    split = chronological_split(forecast_frame(marked.filter(~F.col("_hidden")).drop("_hidden"))).checkpoint()
    naive = recent_history(split, TRAILING_DAYS).groupBy("meter_id").agg(F.avg("power_w").alias("naive_w"))
    actual = marked.filter(F.col("_hidden") & F.col("power_w").isNotNull()).select(
        "meter_id", "date", F.col("power_w").alias("actual_w")
    )
    ahead = forecast_future(run_forecasts(split, horizon=days), days)
    return (
        ahead.join(actual, ["meter_id", "date"])
        .join(naive, "meter_id")
        .select(
            "meter_id",
            "date",
            "step",
            "actual_w",
            "forecast_w",
            "naive_w",
            (F.col("actual_w") - F.col("forecast_w")).alias("error_w"),
        )
    )


def forecast_metrics(forecasts: DataFrame) -> DataFrame:
    """Per-meter test MAE, RMSE and R², baseline MAE and the model's gain.

    One aggregate over the test rows; R² is 1 - SSE / SST, and for constant
    actuals 1 when every error is 0, else 0.
    """
    test = forecasts.filter(F.col("kind") == "test")
    e = F.col("actual_w") - F.col("predicted_w")
    agg = test.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.max("n_train").alias("n_train"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"),
        F.var_pop("actual_w").alias("_var"),
        F.avg(F.abs(F.col("actual_w") - F.col("baseline_w"))).alias("baseline_mae"),
    )
    r2 = (
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n_test")))
        .when(F.col("_sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(
        "meter_id",
        F.col("n_train").cast("int"),
        F.col("n_test").cast("int"),
        "mae",
        F.sqrt(F.col("_mse")).alias("rmse"),
        r2.alias("r2"),
        "baseline_mae",
        (F.col("baseline_mae") - F.col("mae")).alias("gain"),
    )


def residual_histogram(backtest: DataFrame, bins: int = 30) -> DataFrame:
    """Each meter's residuals in ``bins`` equal-width bins between its extremes."""
    return histogram(backtest, "residual_w", bins, by=("meter_id",))


def forecast_bands(backtest: DataFrame, future: DataFrame, metrics: DataFrame) -> DataFrame:
    """± test RMSE around test predictions and future forecasts; future floored at 0."""
    rmse = metrics.select("meter_id", "rmse")
    test = backtest.select("meter_id", F.lit("test").alias("kind"), "date", "predicted_w")
    ahead = future.select(
        "meter_id", F.lit("future").alias("kind"), "date", F.col("forecast_w").alias("predicted_w")
    )
    rows = test.unionByName(ahead).join(rmse, "meter_id")
    lower = F.col("predicted_w") - F.col("rmse")
    return rows.select(
        "meter_id",
        "kind",
        "date",
        "predicted_w",
        F.when(F.col("kind") == "future", F.greatest(lower, F.lit(0.0))).otherwise(lower).alias("lower_w"),
        (F.col("predicted_w") + F.col("rmse")).alias("upper_w"),
    )


def banded_forecast(future: DataFrame, metrics: DataFrame) -> DataFrame:
    """Future days with the band max(f - rmse, 0) .. f + rmse."""
    rows = future.join(metrics.select("meter_id", "rmse"), "meter_id")
    return rows.select(
        "meter_id",
        "date",
        "t",
        "forecast_w",
        F.greatest(F.col("forecast_w") - F.col("rmse"), F.lit(0.0)).alias("lower_w"),
        (F.col("forecast_w") + F.col("rmse")).alias("upper_w"),
    )


# Relative rank accuracy of the approximate median across meters.
MEDIAN_ACCURACY = 10_000


def fleet_forecast_summary(metrics: DataFrame) -> DataFrame:
    """One row: how the per-meter models do across the fleet.

    Meters scored, mean and median test MAE, mean RMSE and R², the share of
    meters whose model beats the trailing-mean baseline, and the mean gain.
    The median is approximate (rank error at most 1/MEDIAN_ACCURACY of the
    meters) so it stays a partial aggregate instead of gathering every
    meter's score in one task.
    """
    return metrics.agg(
        F.count(F.lit(1)).cast("long").alias("n_meters"),
        F.avg("mae").alias("mean_mae"),
        F.percentile_approx("mae", 0.5, MEDIAN_ACCURACY).alias("median_mae"),
        F.avg("rmse").alias("mean_rmse"),
        F.avg("r2").alias("mean_r2"),
        F.avg(F.when(F.col("gain") > 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("share_beating_baseline"),
        F.avg("gain").alias("mean_gain"),
    )
