"""Synthetic-profile queries and the synthesize_profiles job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import synthesize as sy
from loadcurve.plans.inputs import readings
from loadcurve.plans.segmentation import points_of, typed_meters
from loadcurve.plans.storage import output_folder, write_table
from loadcurve.sources.tables import read_table

# Requested codes: RS is a secondary residence, RP a primary one.
TYPE_CODES = {"RS": "secondary", "RP": "primary"}
NOISE_RANGE = (5.0, 40.0)
SPIKE_RANGE = (0.0, 20.0)
N_BASE_RANGE = (5, 20)


def typed_and_weeks_of(rd: DataFrame, feats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Two-cluster residence types and per-(meter, week) sums, checkpointed."""
    feats, points = points_of(rd, feats)
    typed = typed_meters(feats, points, 2).checkpoint()
    weeks = sy.meter_weeks(rd).checkpoint()
    return typed, weeks


def typed_and_weeks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Residence types and weekly sums of the readings in ``data_dir``."""
    return typed_and_weeks_of(readings(spark, data_dir))


def type_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real weekly profile of each residence type."""
    typed, weeks = typed_and_weeks(spark, data_dir)
    return sy.type_weekly_profile(weeks, typed)


def compare_type_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and secondary weekly profiles side by side."""
    return sy.compare_type_profiles(type_weekly_profile(spark, data_dir))


def _specs(spark: SparkSession, n_profiles: int, n_base: int, seed: int) -> DataFrame:
    rows = [
        (0, t, p, n_base, seed, sy.DEFAULT_NOISE_PCT, sy.DEFAULT_SPIKE_PCT)
        for t in ("primary", "secondary")
        for p in range(1, n_profiles + 1)
    ]
    return spark.createDataFrame(
        rows,
        "request_id long, residence_type string, profile_id int, n_base int, seed long, "
        "noise_pct double, spike_pct double",
    )


def synthetic_weeks(typed: DataFrame, weeks: DataFrame, specs: DataFrame) -> DataFrame:
    """Base, noisy and spiked weekly curves of every requested profile."""
    chosen = sy.draw_base_meters(specs, sy.indexed_pool(typed))
    base = sy.base_profiles(chosen, weeks)
    params = specs.select("request_id", "residence_type", "profile_id", "seed", "noise_pct", "spike_pct")
    with_params = base.join(params, ["request_id", "residence_type", "profile_id"])
    noisy = sy.add_noise(with_params, F.col("noise_pct"), F.col("seed"))
    return sy.add_spikes(noisy, F.col("spike_pct"), F.col("seed"))


def _defaults(spark, data_dir, n_profiles=1, n_base=sy.DEFAULT_N_BASE, seed=0, noise_pct=None, spike_pct=None):
    typed, weeks = typed_and_weeks(spark, data_dir)
    specs = _specs(spark, n_profiles, n_base, seed)
    if noise_pct is not None:
        specs = specs.withColumn("noise_pct", F.lit(float(noise_pct)))
    if spike_pct is not None:
        specs = specs.withColumn("spike_pct", F.lit(float(spike_pct)))
    return typed, weeks, synthetic_weeks(typed, weeks, specs)


def base_profiles(spark: SparkSession, data_dir: str, n_profiles: int = 1, n_base: int = sy.DEFAULT_N_BASE, seed: int = 0) -> DataFrame:
    """Weekly mean of a random handful of meters per type and profile."""
    typed, weeks = typed_and_weeks(spark, data_dir)
    chosen = sy.draw_base_meters(_specs(spark, n_profiles, n_base, seed), sy.indexed_pool(typed))
    return sy.base_profiles(chosen, weeks).drop("request_id")


def add_noise(spark: SparkSession, data_dir: str, noise_pct: float = sy.DEFAULT_NOISE_PCT, seed: int = 0) -> DataFrame:
    """Base profiles times independent Normal(1, noise) draws."""
    _, _, synth = _defaults(spark, data_dir, seed=seed, noise_pct=noise_pct)
    return synth.select(
        "residence_type", "profile_id", "fiscal_week", "base_w", "noise_factor", F.col("noisy_w").alias("synth_w")
    )


def add_spikes(spark: SparkSession, data_dir: str, spike_pct: float = sy.DEFAULT_SPIKE_PCT, seed: int = 0) -> DataFrame:
    """Noisy profiles with spikes on a fixed share of weeks, floored at 0."""
    _, _, synth = _defaults(spark, data_dir, seed=seed, spike_pct=spike_pct)
    return synth.select("residence_type", "profile_id", "fiscal_week", "base_w", "noisy_w", "spike_w", "synth_w")


def align_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic weeks beside the real weekly profile of their type."""
    typed, weeks, synth = _defaults(spark, data_dir)
    aligned = sy.align_profiles(synth, sy.type_weekly_profile(weeks, typed))
    return aligned.select("residence_type", "profile_id", "fiscal_week", "synth_w", "real_w")


def score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R² of each synthetic profile against its real profile."""
    typed, weeks, synth = _defaults(spark, data_dir)
    aligned = sy.align_profiles(synth, sy.type_weekly_profile(weeks, typed))
    return sy.score_profiles(aligned).drop("request_id")


def checked_requests(requests: DataFrame, typed: DataFrame) -> DataFrame:
    """Requests with cleaned parameters and a status, checked in order."""
    code = F.upper(F.trim(F.col("residence_type")))
    rtype = F.when(code == "RS", F.lit(TYPE_CODES["RS"])).when(code == "RP", F.lit(TYPE_CODES["RP"]))
    pools = typed.groupBy("residence_type").agg(F.count(F.lit(1)).alias("_pool"))
    cleaned = requests.select(
        "request_id",
        F.coalesce(rtype, code).alias("residence_type"),
        rtype.isNotNull().alias("_known_type"),
        "n_profiles",
        F.coalesce(F.col("noise_pct"), F.lit(sy.DEFAULT_NOISE_PCT)).alias("noise_pct"),
        F.coalesce(F.col("spike_pct"), F.lit(sy.DEFAULT_SPIKE_PCT)).alias("spike_pct"),
        F.coalesce(F.col("n_base"), F.lit(sy.DEFAULT_N_BASE)).alias("n_base"),
        "seed",
    ).join(F.broadcast(pools), "residence_type", "left")
    params_ok = (
        F.col("noise_pct").between(*NOISE_RANGE)
        & F.col("spike_pct").between(*SPIKE_RANGE)
        & F.col("n_base").between(*N_BASE_RANGE)
    )
    status = (
        F.when(~F.col("_known_type"), F.lit("bad_type"))
        .when(~params_ok, F.lit("bad_parameters"))
        .when(F.coalesce(F.col("_pool"), F.lit(0)) < sy.MIN_POOL, F.lit("small_pool"))
        .otherwise(F.lit("ok"))
    )
    return cleaned.withColumn("status", status).drop("_known_type", "_pool")


def build_profiles(rd: DataFrame, requests: DataFrame, out_dir: str, feats: DataFrame | None = None) -> dict[str, int]:
    """Validate requests, draw and score their profiles; write profiles and scores."""
    typed, weeks = typed_and_weeks_of(rd, feats)
    checked = write_table(checked_requests(requests, typed), f"{out_dir}/generation_checks")
    ok = checked.filter(F.col("status") == "ok")
    specs = ok.select(
        "request_id",
        "residence_type",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("n_profiles"), F.lit(1)))).alias("profile_id"),
        "n_base",
        "seed",
        "noise_pct",
        "spike_pct",
    ).filter(F.col("profile_id") <= F.col("n_profiles"))
    synth = write_table(synthetic_weeks(typed, weeks, specs), f"{out_dir}/synthetic_profiles")
    scores = sy.score_profiles(sy.align_profiles(synth, sy.type_weekly_profile(weeks, typed)))
    answered = specs.select("request_id", "residence_type", "profile_id").join(
        scores, ["request_id", "residence_type", "profile_id"], "left"
    ).withColumn("status", F.lit("ok"))
    refused = checked.filter(F.col("status") != "ok").select(
        "request_id",
        "residence_type",
        F.lit(0).alias("profile_id"),
        F.lit(None).cast("int").alias("n_weeks"),
        F.lit(None).cast("double").alias("mae"),
        F.lit(None).cast("double").alias("rmse"),
        F.lit(None).cast("double").alias("r2"),
        "status",
    )
    result = answered.unionByName(refused).select(
        "request_id",
        F.col("profile_id").cast("int"),
        "residence_type",
        "status",
        "n_weeks",
        "mae",
        "rmse",
        "r2",
    )
    stored = write_table(result, f"{out_dir}/synthesize_profiles")
    return {"synthetic_profiles": synth.count(), "synthesize_profiles": stored.count()}


def synthesize_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The generation job; returns one scored row per requested profile."""
    out_dir = out_dir or output_folder(spark, "profiles")
    build_profiles(readings(spark, data_dir), read_table(spark, data_dir, "generation_requests"), out_dir)
    return spark.read.parquet(f"{out_dir}/synthesize_profiles")
