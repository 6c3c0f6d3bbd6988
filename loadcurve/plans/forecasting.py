"""Daily-series, forecasting and eligibility queries, and the forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import forecast as fc
from loadcurve.operators import series
from loadcurve.functions.timeparts import calendar_columns
from loadcurve.operators.features import FEATURES, MIN_READINGS, raw_meter_features
from loadcurve.plans.inputs import raw_feed, readings
from loadcurve.plans.storage import output_folder, write_table
from loadcurve.session import checkpoint_dir
from loadcurve.sources.readings import ingest_readings, parsed_feed
from loadcurve.sources.tables import read_table


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_series(readings(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.chronological_split(series.forecast_frame(_daily(spark, data_dir)))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean power per meter and UTC date."""
    return _daily(spark, data_dir)


def day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows numbered 0, 1, 2 ... per meter."""
    return series.day_index(_daily(spark, data_dir)).select("meter_id", "date", "power_w", "t")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values 1, 7 and 14 daily rows earlier."""
    return series.lag_features(_daily(spark, data_dir)).select(
        "meter_id", "date", "lag_1", "lag_7", "lag_14"
    )


def trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the seven daily rows before each row."""
    return series.trailing_mean(_daily(spark, data_dir)).select("meter_id", "date", "roll_7")


def forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-meter regression frame."""
    return series.forecast_frame(_daily(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of each meter's frame in time."""
    return _split(spark, data_dir).select("meter_id", "date", "is_train", "n_train", "n_test")


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-mean forecast of every test day."""
    return series.baseline_forecast(_split(spark, data_dir))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 30 frame days of each meter."""
    return series.recent_history(series.forecast_frame(_daily(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter regression predictions of the test days."""
    return fc.forecast_backtest(fc.run_forecasts(_split(spark, data_dir)))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter backtest scores of the model and the baseline."""
    return fc.forecast_metrics(fc.run_forecasts(_split(spark, data_dir)))


def fleet_forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide quality of the per-meter forecasts against the naive baseline."""
    return fc.fleet_forecast_summary(fc.forecast_metrics(_stored_runs(spark, data_dir)))


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Per-meter histograms of backtest residuals."""
    return fc.residual_histogram(fc.forecast_backtest(_stored_runs(spark, data_dir)), bins)


def forecast_future(spark: SparkSession, data_dir: str, horizon: int = fc.DEFAULT_HORIZON) -> DataFrame:
    """Damped recursive forecast of every meter."""
    return fc.forecast_future(fc.run_forecasts(_split(spark, data_dir), horizon=horizon), horizon)


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-day forecast of every meter against its last two weeks, which are hidden from the fit."""
    return fc.forecast_holdout(_daily(spark, data_dir))


def _stored_runs(spark: SparkSession, data_dir: str, horizon: int | None = None) -> DataFrame:
    """Per-meter fits checkpointed, for queries that read them more than once."""
    checkpoint_dir(spark)
    return fc.run_forecasts(_split(spark, data_dir), horizon=horizon).checkpoint()


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error bands around test predictions and the 14-day forecast."""
    runs = _stored_runs(spark, data_dir, fc.DEFAULT_HORIZON)
    return fc.forecast_bands(
        fc.forecast_backtest(runs), fc.forecast_future(runs), fc.forecast_metrics(runs)
    )


def build_forecasts(rd: DataFrame, out_dir: str) -> dict[str, int]:
    """Fit every meter of readings ``rd`` once, then write backtest, metrics,
    history, residual histograms and the banded 14-day forecast under ``out_dir``."""
    split = series.chronological_split(series.forecast_frame(series.daily_series(rd)))
    runs = write_table(
        fc.run_forecasts(split, horizon=fc.DEFAULT_HORIZON), f"{out_dir}/forecast_runs"
    )
    backtest = fc.forecast_backtest(runs)
    metrics = fc.forecast_metrics(runs)
    tables = {
        "forecast_backtest": backtest,
        "forecast_metrics": metrics,
        "recent_history": series.recent_history(split),
        "residual_histogram": fc.residual_histogram(backtest),
        "forecast_meters": fc.banded_forecast(fc.forecast_future(runs), metrics),
    }
    counts = {}
    for name, df in tables.items():
        counts[name] = write_table(df, f"{out_dir}/{name}").count()
    return counts


def forecast_meters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scheduled forecast job; returns the banded 14-day forecast table."""
    out_dir = out_dir or output_folder(spark, "forecast-meters")
    build_forecasts(readings(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/forecast_meters")


def answer_forecast_requests(requests: DataFrame, split: DataFrame, known: DataFrame) -> DataFrame:
    """A status and, when 'ok', a damped forecast per request and step.

    Checks in order: horizon within 7-60 (null means 14), meter known to the
    readings, meter with a regression frame. Each meter is fitted once for
    all horizons asked of it.
    """
    req = requests.select(
        "request_id",
        F.trim(F.col("meter_id")).alias("meter_id"),
        F.coalesce(F.col("horizon_days"), F.lit(fc.DEFAULT_HORIZON)).alias("horizon"),
    )
    framed = split.select("meter_id").distinct().withColumn("_framed", F.lit(True))
    checked = (
        req.join(known.withColumn("_known", F.lit(True)), "meter_id", "left")
        .join(framed, "meter_id", "left")
        .withColumn(
            "status",
            F.when(~F.col("horizon").between(fc.MIN_HORIZON, fc.MAX_HORIZON), F.lit("bad_horizon"))
            .when(F.col("_known").isNull(), F.lit("unknown_meter"))
            .when(F.col("_framed").isNull(), F.lit("too_short"))
            .otherwise(F.lit("ok")),
        )
    )
    ok = checked.filter(F.col("status") == "ok")
    wanted = ok.select("meter_id", "horizon").distinct()
    runs = fc.run_forecasts(split.join(wanted.select("meter_id").distinct(), "meter_id", "left_semi"), horizons=wanted)
    future = runs.filter(F.col("kind") == "future").select(
        "meter_id", "horizon", "step", "date", F.col("predicted_w").alias("forecast_w")
    )
    answered = ok.join(future, ["meter_id", "horizon"]).select(
        "request_id", "step", "meter_id", "status", "date", "forecast_w"
    )
    refused = checked.filter(F.col("status") != "ok").select(
        "request_id",
        F.lit(0).alias("step"),
        "meter_id",
        "status",
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("forecast_w"),
    )
    return answered.unionByName(refused)


def requests_answered(rd: DataFrame, requests: DataFrame) -> DataFrame:
    """Answers to ``requests`` from readings ``rd``, which are read once, for the requested meters only."""
    checkpoint_dir(rd.sparkSession)
    asked = requests.select(F.trim("meter_id").alias("meter_id")).distinct()
    daily = series.daily_series(rd.join(asked, "meter_id", "left_semi")).checkpoint()
    split = series.chronological_split(series.forecast_frame(daily))
    return answer_forecast_requests(requests, split, daily.select("meter_id").distinct())


def serve_forecast_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every forecast request and write the answers (to a fresh folder by default)."""
    answers = requests_answered(readings(spark, data_dir), read_table(spark, data_dir, "forecast_requests"))
    return write_table(answers, f"{out_dir or output_folder(spark, 'requests')}/serve_forecast_requests")


def meter_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw meter: counts and whether it qualifies for features and forecasting.

    Raw row counts and the nine features come from one aggregate over the
    parsed feed; dates and the forecast frame from the daily series.
    """
    raw = raw_feed(spark, data_dir)
    parsed = calendar_columns(parsed_feed(raw)).filter(F.col("meter_id").isNotNull())
    feats = raw_meter_features(parsed)
    checkpoint_dir(spark)
    daily = series.daily_series(ingest_readings(raw)).checkpoint()
    dates = daily.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_dates"))
    framed = series.forecast_frame(daily).select("meter_id").distinct().withColumn("_framed", F.lit(True))
    any_null = F.lit(False)
    for f in FEATURES:
        any_null = any_null | F.col(f).isNull()
    n_read = F.col("n_readings")
    reason = (
        F.when(n_read == 0, F.lit("no_readings"))
        .when(n_read < MIN_READINGS, F.lit("few_readings"))
        .when(any_null, F.lit("null_feature"))
    )
    out = feats.join(dates, "meter_id", "left").join(framed, "meter_id", "left")
    return out.select(
        "meter_id",
        F.col("n_raw_rows").cast("long"),
        n_read.cast("long").alias("n_readings"),
        F.coalesce(F.col("n_dates"), F.lit(0)).cast("long").alias("n_dates"),
        reason.isNull().alias("feature_ok"),
        reason.alias("feature_reason"),
        F.col("_framed").isNotNull().alias("forecast_ok"),
    )
