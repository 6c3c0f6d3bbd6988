"""Segmentation of meters into primary and secondary residences.

Points are the standardised nine features, one row per meter. Clustering
is MLlib K-Means (distributed Lloyd iterations), restarted from several
seeds with the fits submitted concurrently; PCA is MLlib's covariance-based
PCA. Only model-sized values (centres, loadings, a handful of scores) ever
reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions.hashing import uniform
from loadcurve.functions.scores import round2, safe_scale, sized_for_fit
from loadcurve.operators.features import FEATURES
from loadcurve.session import ship_library

Z_FEATURES = tuple(f"z_{f}" for f in FEATURES)
DEFAULT_STARTS = 10
DEFAULT_SEED = 42
MAX_ITER = 300
MAX_SETTLE_PASSES = 1000
SWEEP_KS = tuple(range(2, 8))
MAX_DEFAULT_K = 6
# The sampled silhouette is exact up to this many meters; above it, it draws so many.
SILHOUETTE_SAMPLE = 5000
# Meters per block of the blockwise pairwise-distance computation.
SILHOUETTE_BLOCK = 512
CONCURRENT_FITS = 16


def scaling(df: DataFrame, cols=FEATURES) -> DataFrame:
    """One row: mean and population spread of each column (the stored scaling)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"std_{c}")]
    return df.agg(*aggs)


def apply_scaling(df: DataFrame, stats: DataFrame, cols=FEATURES, keep=("meter_id",)) -> DataFrame:
    """z = (x - mean) / spread, a zero or rounding-noise spread dividing by 1.

    The scaling is one row of model-sized numbers; it is read once and
    applied as literals, so the projection stays a narrow, codegen'd map.
    """
    row = stats.first()
    zs = []
    for c in cols:
        mean = F.lit(row[f"mean_{c}"]).cast("double")
        std = F.lit(row[f"std_{c}"]).cast("double")
        zs.append(((F.col(c) - mean) / safe_scale(std, mean)).alias(f"z_{c}"))
    return df.select(*keep, *zs)


class TooFewMeters(ValueError):
    """The data hold too few meters for what was asked."""


def standardize(features: DataFrame, fit_on: DataFrame | None = None, keep=("meter_id",)) -> DataFrame:
    """Standardise the nine features, fitted on ``fit_on`` (default: the input)."""
    return apply_scaling(features, scaling(fit_on if fit_on is not None else features), keep=keep)


def _vectors(points: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(Z_FEATURES), outputCol="features").transform(points)


def _fit_once(vectors: DataFrame, k: int, seed: int):
    model = KMeans(k=k, seed=seed, maxIter=MAX_ITER, tol=0.0, initMode="k-means||").fit(vectors)
    if len(model.clusterCenters()) != k:
        return None
    return model.summary.trainingCost, model


def settle(assigned: DataFrame, column: str = "_raw") -> DataFrame:
    """Move meters to the nearest cluster mean until none moves.

    A fit may stop before that on a large fleet. Each pass reads k means and
    maps the meters once; a meter moves only to a mean that is truly nearer.
    """
    for _ in range(MAX_SETTLE_PASSES):
        means = {r[0]: r[1:] for r in assigned.groupBy(column).agg(*[F.avg(z) for z in Z_FEATURES]).collect()}
        far = {c: sum((F.col(z) - F.lit(m)) ** 2 for z, m in zip(Z_FEATURES, mean)) for c, mean in means.items()}
        own = F.coalesce(*[F.when(F.col(column) == c, d) for c, d in far.items()])
        best = F.least(*[F.struct(d.alias("d"), F.lit(c).alias("c")) for c, d in far.items()]) if len(far) > 1 else None
        if best is None:
            return assigned
        nearer = best["d"] < own * (1 - 1e-12)
        moved = assigned.withColumn("_to", F.when(nearer, best["c"]).otherwise(F.col(column)))
        if moved.where(F.col("_to") != F.col(column)).isEmpty():
            return assigned
        assigned = moved.drop(column).withColumnRenamed("_to", column).checkpoint()
    raise RuntimeError(f"clusters still changed after {MAX_SETTLE_PASSES} passes")


def _renumbered(model, vectors: DataFrame) -> DataFrame:
    raw = settle(model.transform(vectors).select("meter_id", F.col("prediction").alias("_raw"), *Z_FEATURES))
    order = raw.groupBy("_raw").agg(F.min("meter_id").alias("_first"))
    renumber = order.withColumn(
        "cluster", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int")
    ).drop("_first")
    return raw.join(F.broadcast(renumber), "_raw").drop("_raw")


def kmeans_many(points: DataFrame, ks, starts: int = DEFAULT_STARTS, seed: int = DEFAULT_SEED) -> dict:
    """Best of ``starts`` K-Means fits for every k in ``ks``: {k: (clusters, inertia)}.

    Every (k, start) fit is submitted at once from a pool of driver threads,
    so the many short MLlib jobs overlap instead of queueing. ``clusters``
    has meter_id, cluster (0 .. k-1, numbered by each cluster's smallest
    meter_id) and the z columns. Raises TooFewMeters when a k exceeds the
    number of meters or no start yields k non-empty clusters.
    """
    ks = list(ks)
    if not ks:
        return {}
    n = points.count()
    for k in ks:
        if k < 1 or k > n:
            raise TooFewMeters(f"k={k} needs at least {k} meters, found {n}")
    vectors = sized_for_fit(_vectors(points), n).cache()
    try:
        jobs = [(k, seed + i) for k in ks for i in range(starts)]
        with ThreadPoolExecutor(max_workers=min(CONCURRENT_FITS, len(jobs))) as pool:
            fits = list(pool.map(lambda job: (job[0], _fit_once(vectors, *job)), jobs))

            def finish(k):
                ranked = sorted((f for kk, f in fits if kk == k and f is not None), key=lambda f: f[0])
                for _, model in ranked:
                    clusters = _renumbered(model, vectors).checkpoint()
                    if clusters.select("cluster").distinct().count() == k:
                        return clusters, cluster_inertia(clusters)
                raise ValueError(f"no start gave {k} non-empty clusters")

            return dict(zip(ks, pool.map(finish, ks)))
    finally:
        vectors.unpersist()


def kmeans(points: DataFrame, k: int, starts: int = DEFAULT_STARTS, seed: int = DEFAULT_SEED):
    """Best of ``starts`` K-Means fits; returns (clusters, inertia)."""
    return kmeans_many(points, [k], starts, seed)[k]


def cluster_inertia(clusters: DataFrame) -> float:
    """Sum of squared distances of meters to the mean of their own cluster."""
    means = clusters.groupBy("cluster").agg(*[F.avg(z).alias(f"m_{z}") for z in Z_FEATURES])
    sq = sum((F.col(z) - F.col(f"m_{z}")) ** 2 for z in Z_FEATURES)
    total = clusters.join(F.broadcast(means), "cluster").agg(F.sum(sq)).collect()[0][0]
    return float(total or 0.0)


def _sums_to_clusters(points: pd.DataFrame, peers: pd.DataFrame, dist: np.ndarray) -> pd.DataFrame:
    """Per point (rows of ``dist``), the distance sum and count of the peers of each cluster."""
    found = [
        points[["meter_id", "cluster"]].assign(other=int(c), dist_sum=dist[:, peers["cluster"] == c].sum(1), n=int(m))
        for c, m in peers["cluster"].value_counts().items()
    ]
    return pd.concat(found, ignore_index=True)


def _block_distances(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    if left.empty or right.empty:
        return pd.DataFrame(columns=["meter_id", "cluster", "other", "dist_sum", "n"])
    a, b = np.stack(left["vec"].to_numpy()), np.stack(right["vec"].to_numpy())
    dist = np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))
    dist[left["meter_id"].to_numpy()[:, None] == right["meter_id"].to_numpy()] = 0.0
    found = _sums_to_clusters(left, right, dist)
    if key[0] == key[1]:
        return found
    return pd.concat([found, _sums_to_clusters(right, left, dist.T)], ignore_index=True)


def silhouette_scores(clusters: DataFrame, block: int = SILHOUETTE_BLOCK) -> DataFrame:
    """Per-meter silhouette with plain Euclidean distances, computed exactly.

    Meters are hashed into blocks; each unordered pair of blocks is one task
    that computes a dense distance matrix with NumPy once and emits, for the
    meters of both blocks, only sums and counts by cluster. No pair of meters
    becomes a row.
    """
    ship_library(clusters.sparkSession)
    n = clusters.count()
    n_blocks = max(1, math.ceil(n / block))
    pts = clusters.select(
        "meter_id",
        "cluster",
        F.array(*[F.col(z).cast("double") for z in Z_FEATURES]).alias("vec"),
        F.pmod(F.xxhash64("meter_id"), F.lit(n_blocks)).alias("_blk"),
    )
    own, last = F.col("_blk"), F.lit(n_blocks - 1).cast("long")
    left = pts.withColumn("_i", own).withColumn("_j", F.explode(F.sequence(own, last)))
    right = pts.withColumn("_j", own).withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), own)))
    sums = (
        left.drop("_blk")
        .groupBy("_i", "_j")
        .cogroup(right.drop("_blk").groupBy("_i", "_j"))
        .applyInPandas(
            _block_distances,
            "meter_id string, cluster int, other int, dist_sum double, n long",
        )
    )
    per_cluster = sums.groupBy("meter_id", "cluster", "other").agg(
        F.sum("dist_sum").alias("d"), F.sum("n").alias("m")
    )
    own = F.col("other") == F.col("cluster")
    per_meter = per_cluster.groupBy("meter_id", "cluster").agg(
        F.max(F.when(own, F.col("m"))).alias("n_own"),
        F.max(F.when(own & (F.col("m") > 1), F.col("d") / (F.col("m") - 1))).alias("a"),
        F.min(F.when(~own, F.col("d") / F.col("m"))).alias("b"),
    )
    denom = F.greatest(F.col("a"), F.col("b"))
    score = (
        F.when((F.col("n_own") <= 1) | F.col("b").isNull(), F.lit(0.0))
        .when(denom > 0, (F.col("b") - F.col("a")) / denom)
        .otherwise(F.lit(0.0))
    )
    return per_meter.select("meter_id", "cluster", score.alias("silhouette"))


def silhouette(clusters: DataFrame) -> tuple[int, float]:
    """(meters, mean silhouette) of a clustering, exact."""
    row = silhouette_scores(clusters).agg(F.count(F.lit(1)), F.avg("silhouette")).collect()[0]
    return int(row[0]), float(row[1]) if row[1] is not None else 0.0


def sampled_silhouette(
    clusters: DataFrame, sample_size: int = SILHOUETTE_SAMPLE, seed: int = DEFAULT_SEED
) -> tuple[int, int, float]:
    """(meters, sampled, silhouette): exact up to ``sample_size`` meters, else
    the exact silhouette within a uniform hash sample of that many meters."""
    n = clusters.count()
    if n <= sample_size:
        _, s = silhouette(clusters)
        return n, n, s
    drawn = clusters.withColumn("_u", uniform(seed, "silhouette-sample", "meter_id"))
    sample = drawn.orderBy("_u", "meter_id").limit(sample_size).drop("_u")
    m, s = silhouette(sample)
    return n, m, s


def elbow_sweep(
    points: DataFrame,
    ks=SWEEP_KS,
    starts: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> list[tuple[int, float, float]]:
    """(k, inertia, exact silhouette) for every k below the number of meters."""
    n = points.count()
    usable = [k for k in ks if k < n]
    if n < 3 or not usable:
        return []
    return sweep_with_clusters(points, usable, starts, seed)[0]


def sweep_with_clusters(points: DataFrame, ks, starts: int, seed: int):
    """The sweep rows and the fitted clusterings {k: (clusters, inertia)}."""
    fitted = kmeans_many(points, ks, starts, seed)
    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        scores = list(pool.map(lambda k: silhouette(fitted[k][0])[1], ks))
    return [(int(k), fitted[k][1], s) for k, s in zip(ks, scores)], fitted


def best_k(sweep: DataFrame, max_k: int = MAX_DEFAULT_K) -> DataFrame:
    """The k with the highest silhouette (ties to the smaller k), capped for use."""
    top = sweep.orderBy(F.col("silhouette").desc(), F.col("k")).limit(1)
    return top.select(
        F.col("k").cast("int").alias("best_k"),
        "silhouette",
        F.least(F.col("k"), F.lit(max_k)).cast("int").alias("chosen_k"),
    )


def label_clusters(clusters: DataFrame, features: DataFrame) -> DataFrame:
    """Per cluster: size, mean unscaled weekend ratio and residence type.

    Exactly one cluster, the one with the highest mean weekend ratio (ties to
    the lower number), is secondary; every other cluster is primary.
    """
    stats = (
        clusters.select("meter_id", "cluster")
        .join(features.select("meter_id", "weekend_ratio"), "meter_id")
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n_meters"), F.avg("weekend_ratio").alias("mean_weekend_ratio"))
    )
    top = Window.orderBy(F.col("mean_weekend_ratio").desc(), F.col("cluster"))
    return stats.select(
        F.col("cluster").cast("int"),
        F.col("n_meters").cast("long"),
        "mean_weekend_ratio",
        F.when(F.row_number().over(top) == 1, F.lit("secondary"))
        .otherwise(F.lit("primary"))
        .alias("residence_type"),
    )


def typed_meters(clusters: DataFrame, labels: DataFrame) -> DataFrame:
    """meter_id, cluster, cluster_label, residence_type and label (1 secondary)."""
    out = clusters.select("meter_id", "cluster").join(
        F.broadcast(labels.select("cluster", "residence_type")), "cluster"
    )
    return out.select(
        "meter_id",
        "cluster",
        F.concat(F.lit("Group "), (F.col("cluster") + 1).cast("string")).alias("cluster_label"),
        "residence_type",
        F.when(F.col("residence_type") == "secondary", F.lit(1)).otherwise(F.lit(0)).alias("label"),
    )


def pca(points: DataFrame, k: int = 2):
    """Principal components of the standardised points.

    Returns (loadings, variance_pct): a 9 x k array whose columns are unit
    eigenvectors of the covariance, each signed so its largest-magnitude
    loading is positive, and each component's share of total variance in %.
    """
    vectors = sized_for_fit(_vectors(points), points.count())
    model = PCA(k=k, inputCol="features", outputCol="_pca").fit(vectors)
    loadings = model.pc.toArray().copy()
    for j in range(loadings.shape[1]):
        col = loadings[:, j]
        if col[int(np.argmax(np.abs(col)))] < 0:
            loadings[:, j] = -col
    return loadings, [float(v) * 100 for v in model.explainedVariance.toArray()]


def project(points: DataFrame, loadings: np.ndarray) -> DataFrame:
    """pc1, pc2 ... as dot products of each point with the components."""
    comps = []
    for j in range(loadings.shape[1]):
        expr = sum(F.col(z) * F.lit(float(loadings[i, j])) for i, z in enumerate(Z_FEATURES))
        comps.append(expr.alias(f"pc{j + 1}"))
    return points.select("meter_id", *comps)


def top_loadings(loadings: np.ndarray, n: int = 3) -> list[tuple[int, int, str, float]]:
    """(component, rank, feature, loading) for the n largest |loading| per component."""
    rows = []
    for j in range(loadings.shape[1]):
        order = sorted(range(len(FEATURES)), key=lambda i: (-abs(loadings[i, j]), i))
        for r, i in enumerate(order[:n], start=1):
            rows.append((j + 1, r, FEATURES[i], float(loadings[i, j])))
    return rows


def cluster_summary(segments: DataFrame, features: DataFrame) -> DataFrame:
    """Per (cluster label, type): size and rounded means of level and ratios."""
    joined = segments.select("meter_id", "cluster_label", "residence_type").join(features, "meter_id")
    return joined.groupBy("cluster_label", "residence_type").agg(
        F.count(F.lit(1)).cast("long").alias("n_meters"),
        round2(F.avg("mean_w")).alias("mean_w"),
        round2(F.avg("season_ratio")).alias("season_ratio"),
        round2(F.avg("weekend_ratio")).alias("weekend_ratio"),
    )
