"""Exploration, ingestion and feature queries over a data folder.

Each function takes a session and the folder holding the head-end tables
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import explore, features, quality
from loadcurve.plans.inputs import raw_feed, readings
from loadcurve.plans.storage import output_folder, write_table
from loadcurve.sources import readings as feed
from loadcurve.sources.tables import read_table


def ingest_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings with UTC calendar fields; writes them and the quarantined rows."""
    out_dir = out_dir or output_folder(spark, "ingest-readings")
    write_table(rejected_readings(spark, data_dir), f"{out_dir}/quarantine")
    return write_table(readings(spark, data_dir), f"{out_dir}/readings")


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows ingestion rejects, with the reason."""
    return feed.rejected_readings(raw_feed(spark, data_dir))


def reading_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter instants read more than once: plain repeats or conflicts."""
    return quality.reading_duplicates(readings(spark, data_dir))


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline fleet figures."""
    return explore.fleet_kpis(raw_feed(spark, data_dir))


def fleet_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fleet power per fiscal week."""
    return explore.fleet_weekly_profile(readings(spark, data_dir))


def meter_weekly_profile(spark: SparkSession, data_dir: str, meter_id: str | None = None) -> DataFrame:
    """Mean power per meter and fiscal week."""
    return explore.meter_weekly_profile(readings(spark, data_dir), meter_id)


def load_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 x 7 hour-by-weekday grid of mean fleet power."""
    return explore.load_heatmap(readings(spark, data_dir))


def power_histogram(spark: SparkSession, data_dir: str, bins: int = 80) -> DataFrame:
    """Equal-width histogram of reading power."""
    return explore.power_histogram(readings(spark, data_dir), bins)


def preview_rows(spark: SparkSession, data_dir: str, skip: int = 0, n: int = 5) -> DataFrame:
    """A few raw rows in file order after ``skip`` rows."""
    return explore.preview_rows(raw_feed(spark, data_dir), skip, n)


def list_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw meter in first-seen order."""
    return explore.list_meters(raw_feed(spark, data_dir))


def first_meters(spark: SparkSession, data_dir: str, n: int | None = 100) -> DataFrame:
    """Whole series of the first n meters in first-seen order."""
    raw = raw_feed(spark, data_dir)
    return explore.first_meters(feed.ingest_readings(raw), explore.list_meters(raw), n)


def sample_meters(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """The work sample of whole meters."""
    return explore.sample_meters(raw_feed(spark, data_dir), n, seed)


def work_sample_readings(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """Every reading of the work-sample meters, whole series."""
    raw = raw_feed(spark, data_dir)
    sample = explore.sample_meters(raw, n, seed)
    kept = explore.restrict_to_meters(feed.ingest_readings(raw), sample, size_bound=n)
    return kept.drop("batch_id", "received_at")


def level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter mean and sample standard deviation."""
    return features.level_features(readings(spark, data_dir)).select(
        "meter_id", "n_readings", "mean_w", "std_w"
    )


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter winter and summer means and their ratio."""
    return features.seasonal_features(readings(spark, data_dir))


def daypart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter morning, evening and night means."""
    return features.daypart_features(readings(spark, data_dir))


def weekend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter weekend and weekday means and their ratio."""
    return features.weekend_features(readings(spark, data_dir))


def meter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-feature table of every eligible meter."""
    return features.meter_features(readings(spark, data_dir))


def validate_feed_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per delivered file: counts announced and found, and dirty-row counts, as a written table."""
    checks = quality.validate_feed_batches(
        read_table(spark, data_dir, "feed_batches"), raw_feed(spark, data_dir)
    )
    return write_table(checks, f"{out_dir or output_folder(spark, 'file-checks')}/feed_batch_checks")


def build_exploration(raw: DataFrame, rd: DataFrame, out_dir: str) -> dict[str, int]:
    """Write fleet figures, weekly profiles, heatmap, 80-bin histogram and preview.

    The feed is scanned three times in all: once for every aggregate (one
    grouping-sets pass, stored), once to bin power between the now known
    extremes, and once for the bounded top-k of the preview.
    """
    overview = write_table(explore.fleet_overview(raw), f"{out_dir}/_overview")
    tables = explore.overview_tables(overview)
    lo, hi = tables.pop("range")
    if lo is None:
        tables["power_histogram"] = explore.power_histogram(rd.limit(0), 80)
    else:
        tables["power_histogram"] = explore.power_histogram(rd, 80, bounds=(lo, hi))
    tables["preview_rows"] = explore.preview_rows(raw, 0)
    return {name: write_table(df, f"{out_dir}/{name}").count() for name, df in tables.items()}


def explore_fleet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exploration job; returns the fleet figures row."""
    out_dir = out_dir or output_folder(spark, "explore")
    raw = raw_feed(spark, data_dir)
    build_exploration(raw, feed.ingest_readings(raw), out_dir)
    return spark.read.parquet(f"{out_dir}/fleet_kpis")
