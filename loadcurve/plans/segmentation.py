"""Segmentation queries and the segment_residences job.

The meter-feature table (one row per meter) is checkpointed once per query
so the iterative K-Means and PCA fits read a short, stored lineage instead
of rescanning and re-aggregating the readings on every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.operators import segment as sg
from loadcurve.operators.features import meter_features as build_features
from loadcurve.plans.inputs import readings
from loadcurve.plans.storage import output_folder, write_table
from loadcurve.session import checkpoint_dir

SWEEP_SCHEMA = "k int, inertia double, silhouette double"


def points_of(rd: DataFrame, feats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Eligible meters' features and their standardised points, checkpointed.

    ``feats`` are the features of readings ``rd`` where a job has stored them already.
    """
    checkpoint_dir(rd.sparkSession)
    feats = (build_features(rd) if feats is None else feats).checkpoint()
    points = sg.standardize(feats).checkpoint()
    return feats, points


def features_and_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Features and standardised points of the readings in ``data_dir``."""
    return points_of(readings(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the nine features over all eligible meters."""
    return features_and_points(spark, data_dir)[1]


def cluster_meters(spark: SparkSession, data_dir: str, k: int = 2, starts: int = sg.DEFAULT_STARTS, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """K-Means clusters of the meters, best of ``starts`` fits."""
    _, points = features_and_points(spark, data_dir)
    clusters, inertia = sg.kmeans(points, k, starts, seed)
    return clusters.select(
        "meter_id",
        "cluster",
        F.concat(F.lit("Group "), (F.col("cluster") + 1).cast("string")).alias("cluster_label"),
        F.lit(inertia).alias("inertia"),
    )


def silhouette(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Exact mean silhouette of the k-cluster partition."""
    _, points = features_and_points(spark, data_dir)
    clusters, _ = sg.kmeans(points, k)
    n, score = sg.silhouette(clusters.checkpoint())
    return spark.createDataFrame([(k, n, score)], "k int, n_meters long, silhouette double")


def approx_silhouette(spark: SparkSession, data_dir: str, k: int = 2, sample_size: int = sg.SILHOUETTE_SAMPLE, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Silhouette on a uniform sample of meters when the fleet is large."""
    _, points = features_and_points(spark, data_dir)
    clusters, _ = sg.kmeans(points, k)
    n, m, score = sg.sampled_silhouette(clusters.checkpoint(), sample_size, seed)
    return spark.createDataFrame(
        [(k, n, m, score)], "k int, n_meters long, n_sampled long, silhouette double"
    )


def _sweep(spark: SparkSession, points: DataFrame) -> DataFrame:
    return spark.createDataFrame(sg.elbow_sweep(points), SWEEP_SCHEMA)


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette for k = 2 .. 7."""
    _, points = features_and_points(spark, data_dir)
    return _sweep(spark, points)


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k with the highest silhouette, and the k used by default."""
    return sg.best_k(elbow_sweep(spark, data_dir))


def label_residences(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Per cluster: size, mean weekend ratio and residence type."""
    feats, points = features_and_points(spark, data_dir)
    clusters, _ = sg.kmeans(points, k)
    return sg.label_clusters(clusters, feats)


def typed_meters(feats: DataFrame, points: DataFrame, k: int = 2) -> DataFrame:
    """Cluster, label and residence type of every eligible meter."""
    clusters, _ = sg.kmeans(points, k)
    clusters = clusters.checkpoint()
    return sg.typed_meters(clusters, sg.label_clusters(clusters, feats))


def residence_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary or secondary residence of every eligible meter (two clusters)."""
    feats, points = features_and_points(spark, data_dir)
    return typed_meters(feats, points, 2).select("meter_id", "residence_type", "label")


def _pca(spark: SparkSession, data_dir: str):
    _, points = features_and_points(spark, data_dir)
    loadings, variance = sg.pca(points)
    return points, loadings, variance


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's coordinates on the first two principal components."""
    points, loadings, _ = _pca(spark, data_dir)
    return sg.project(points, loadings)


def pca_variance_table(spark: SparkSession, variance: list[float]) -> DataFrame:
    rows = [(i + 1, v) for i, v in enumerate(variance)]
    return spark.createDataFrame(rows, "component int, variance_pct double")


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of variance on each of the first two components."""
    _, _, variance = _pca(spark, data_dir)
    return pca_variance_table(spark, variance)


def top_loadings_table(spark: SparkSession, loadings) -> DataFrame:
    return spark.createDataFrame(
        sg.top_loadings(loadings), "component int, rank int, feature string, loading double"
    )


def top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most heavily loaded features of each component."""
    _, loadings, _ = _pca(spark, data_dir)
    return top_loadings_table(spark, loadings)


def build_segments(rd: DataFrame, out_dir: str, k: int | None = None, feats: DataFrame | None = None) -> dict[str, int]:
    """Sweep k, cluster, label, project; write every table under ``out_dir``."""
    spark = rd.sparkSession
    feats, points = points_of(rd, feats)
    n = points.count()
    usable = [kk for kk in sg.SWEEP_KS if kk < n] if n >= 3 else []
    rows, fitted = sg.sweep_with_clusters(points, usable, sg.DEFAULT_STARTS, sg.DEFAULT_SEED) if usable else ([], {})
    sweep = write_table(spark.createDataFrame(rows, SWEEP_SCHEMA), f"{out_dir}/elbow_sweep")
    if k is None:
        chosen = sg.best_k(sweep).collect()
        if not chosen:
            raise sg.TooFewMeters("too few eligible meters to choose a number of clusters")
        k = int(chosen[0]["chosen_k"])
    clusters = fitted[k][0] if k in fitted else sg.kmeans(points, k)[0]
    typed = sg.typed_meters(clusters, sg.label_clusters(clusters, feats))
    loadings, variance = sg.pca(points)
    segments = typed.join(sg.project(points, loadings), "meter_id").select(
        "meter_id", "cluster", "cluster_label", "residence_type", "pc1", "pc2"
    )
    segments = write_table(segments, f"{out_dir}/segment_residences")
    tables = {
        "cluster_summary": sg.cluster_summary(segments, feats),
        "pca_variance": pca_variance_table(spark, variance),
        "top_loadings": top_loadings_table(spark, loadings),
    }
    counts = {"elbow_sweep": sweep.count(), "segment_residences": segments.count()}
    for name, df in tables.items():
        counts[name] = write_table(df, f"{out_dir}/{name}").count()
    return counts


def segment_residences(spark: SparkSession, data_dir: str, k: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The segmentation job; returns the segments table."""
    out_dir = out_dir or output_folder(spark, "segments")
    build_segments(readings(spark, data_dir), out_dir, k)
    return spark.read.parquet(f"{out_dir}/segment_residences")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and rounded means of each segment of segment_residences."""
    out_dir = output_folder(spark, "segments")
    build_segments(readings(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/cluster_summary")
