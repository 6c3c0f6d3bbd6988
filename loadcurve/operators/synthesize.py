"""Synthetic weekly profiles per residence type, scored against real ones.

Readings are reduced once to per-(meter, fiscal week) sums and counts; the
real profile of a type and every synthetic base curve are sums over those
rows, so no step rescans readings per profile.

Base meters are drawn without scanning the pool once per profile: pool
meters get exact dense indices per type, each profile hashes a bounded list
of candidate indices and keeps the first ``n_base`` distinct ones (which is
uniform sampling without replacement). A profile short of distinct indices
is drawn again with more candidates, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.hashing import normal, uniform
from loadcurve.functions.ranking import rank_rows
from loadcurve.functions.scores import error_scores

MIN_POOL = 3
DEFAULT_N_BASE = 10
DEFAULT_NOISE_PCT = 20.0
DEFAULT_SPIKE_PCT = 7.0
# Spike sizes are uniform between these bounds, in watts.
SPIKE_LOW_W = 50.0
SPIKE_HIGH_W = 150.0
MIN_ALIGNED_WEEKS = 2
# A synthetic profile is identified by its request, residence type and number.
PROFILE_KEY = ("request_id", "residence_type", "profile_id")


def meter_weeks(readings: DataFrame) -> DataFrame:
    """Per meter and fiscal week: power sum, non-null count and reading count."""
    return readings.groupBy("meter_id", "fiscal_week").agg(
        F.sum("power_w").alias("sum_w"),
        F.count("power_w").alias("n_power"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _pooled_mean() -> F.Column:
    return F.when(F.sum("n_power") > 0, F.sum("sum_w") / F.sum("n_power"))


def type_weekly_profile(weeks: DataFrame, typed: DataFrame) -> DataFrame:
    """Mean power per (type, fiscal week) over all readings of the type's meters."""
    joined = weeks.join(typed.select("meter_id", "residence_type"), "meter_id")
    return joined.groupBy("residence_type", "fiscal_week").agg(
        _pooled_mean().alias("avg_power"), F.count(F.lit(1)).cast("long").alias("n_meters")
    )


def compare_type_profiles(profiles: DataFrame) -> DataFrame:
    """Primary and secondary weekly means side by side."""
    wide = profiles.groupBy("fiscal_week").pivot("residence_type", ["primary", "secondary"]).agg(
        F.first("avg_power")
    )
    return wide.select(
        "fiscal_week", F.col("primary").alias("primary_w"), F.col("secondary").alias("secondary_w")
    )


def indexed_pool(typed: DataFrame) -> DataFrame:
    """Pool meters with ``pool_index`` 1 .. pool size within each type, and the size."""
    ranked = rank_rows(typed.select("meter_id", "residence_type"), ["meter_id"], by=["residence_type"], name="pool_index")
    sizes = ranked.groupBy("residence_type").agg(F.count(F.lit(1)).alias("pool"))
    return ranked.join(F.broadcast(sizes), "residence_type")


def _draw(specs: DataFrame, candidates: int) -> DataFrame:
    """First ``n_pick`` distinct hashed indices among ``candidates`` draws per profile."""
    k = F.explode(F.sequence(F.lit(1), F.lit(candidates))).alias("_k")
    drawn = specs.select("*", k).withColumn(
        "pool_index",
        (
            F.floor(uniform(F.col("seed"), "base", "request_id", "residence_type", "profile_id", "_k") * F.col("pool"))
            + 1
        ).cast("long"),
    )
    first = drawn.groupBy("request_id", "residence_type", "profile_id", "n_pick", "pool_index").agg(
        F.min("_k").alias("_k")
    )
    order = Window.partitionBy(*PROFILE_KEY).orderBy("_k")
    return first.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= F.col("n_pick")).drop("_r", "_k")


def draw_base_meters(specs: DataFrame, pool: DataFrame) -> DataFrame:
    """(request_id, residence_type, profile_id, meter_id) of every drawn base meter.

    ``specs`` has one row per (request_id, residence_type, profile_id) with
    n_base and seed; types whose pool is under MIN_POOL are skipped.
    """
    sizes = pool.select("residence_type", "pool").distinct()
    todo = (
        specs.join(F.broadcast(sizes), "residence_type")
        .filter(F.col("pool") >= MIN_POOL)
        .withColumn("n_pick", F.least(F.col("n_base"), F.col("pool")))
    )
    picked = None
    candidates = 4 * DEFAULT_N_BASE + 40
    while True:
        draws = _draw(todo, candidates).cache()
        got = draws.groupBy(*PROFILE_KEY).agg(F.count(F.lit(1)).alias("_got"))
        short = todo.join(got, list(PROFILE_KEY), "left").filter(
            F.coalesce(F.col("_got"), F.lit(0)) < F.col("n_pick")
        ).drop("_got")
        done = draws.join(short.select(*PROFILE_KEY), list(PROFILE_KEY), "left_anti")
        picked = done if picked is None else picked.unionByName(done)
        if short.limit(1).count() == 0:
            break
        todo = short.checkpoint()
        candidates *= 4
    chosen = picked.join(pool.select("residence_type", "pool_index", "meter_id"), ["residence_type", "pool_index"])
    return chosen.select("request_id", "residence_type", "profile_id", "meter_id")


def base_profiles(chosen: DataFrame, weeks: DataFrame) -> DataFrame:
    """Pooled weekly mean of each profile's base meters, with the sorted meter list."""
    lists = chosen.groupBy("request_id", "residence_type", "profile_id").agg(
        F.array_sort(F.collect_list("meter_id")).alias("base_meters")
    )
    curves = (
        chosen.join(weeks, "meter_id")
        .groupBy("request_id", "residence_type", "profile_id", "fiscal_week")
        .agg(_pooled_mean().alias("base_w"))
    )
    return curves.join(lists, ["request_id", "residence_type", "profile_id"]).select(
        "request_id",
        "residence_type",
        F.col("profile_id").cast("int"),
        "fiscal_week",
        "base_meters",
        "base_w",
    )


def add_noise(profiles: DataFrame, noise_pct: F.Column, seed: F.Column) -> DataFrame:
    """Multiply each week by an independent Normal(1, noise_pct / 100) draw."""
    z = normal(seed, "noise", "request_id", "residence_type", "profile_id", "fiscal_week")
    return profiles.withColumn("noise_factor", F.lit(1.0) + noise_pct / 100.0 * z).withColumn(
        "noisy_w", F.col("base_w") * F.col("noise_factor")
    )


def add_spikes(noisy: DataFrame, spike_pct: F.Column, seed: F.Column) -> DataFrame:
    """Spike exactly floor(W * spike_pct / 100) weeks of each profile, then floor at 0."""
    profile = ["request_id", "residence_type", "profile_id"]
    u = uniform(seed, "spike-week", *profile, "fiscal_week")
    n_weeks = F.count(F.lit(1)).over(Window.partitionBy(*profile))
    n_spikes = F.floor(F.round(n_weeks * spike_pct / 100.0, 9))
    ranked = noisy.withColumn("_u", u).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*profile).orderBy("_u", "fiscal_week"))
    )
    size = F.lit(SPIKE_LOW_W) + F.lit(SPIKE_HIGH_W - SPIKE_LOW_W) * uniform(seed, "spike-size", *profile, "fiscal_week")
    spiked = ranked.withColumn("spike_w", F.when(F.col("_r") <= n_spikes, size).otherwise(F.lit(0.0)))
    return spiked.withColumn(
        "synth_w",
        F.when(F.col("noisy_w").isNull(), F.lit(None).cast("double")).otherwise(
            F.greatest(F.col("noisy_w") + F.col("spike_w"), F.lit(0.0))
        ),
    ).drop("_u", "_r")


def align_profiles(synth: DataFrame, real: DataFrame) -> DataFrame:
    """Synthetic weeks paired with the type's real weekly mean, both non-null.

    The real means are one row per type and fiscal week, so they are broadcast.
    """
    truth = real.select("residence_type", "fiscal_week", F.col("avg_power").alias("real_w"))
    return (
        synth.join(F.broadcast(truth), ["residence_type", "fiscal_week"])
        .filter(F.col("synth_w").isNotNull() & F.col("real_w").isNotNull())
    )


def score_profiles(aligned: DataFrame, keys=("request_id", "residence_type", "profile_id")) -> DataFrame:
    """MAE, RMSE and R² of each profile against the real profile (2+ weeks)."""
    scores = error_scores(aligned, list(keys), "real_w", "synth_w")
    return scores.filter(F.col("n") >= MIN_ALIGNED_WEEKS).select(
        *keys, F.col("n").cast("int").alias("n_weeks"), "mae", "rmse", "r2"
    )
