"""Small numeric expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A spread at or below this share of the value's magnitude is rounding noise
# and the feature is treated as constant.
NOISE_SPREAD = 1e-10


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator when the denominator is positive, else null."""
    return F.when(denominator > 0, numerator / denominator)


def round2(x: Column) -> Column:
    """Round to two decimals, halves to even on 100 * x (1.015 gives 1.01)."""
    return F.rint(x * 100) / 100


def safe_scale(std: Column, mean: Column) -> Column:
    """Divisor for standardising: the spread, or 1 when it is zero or noise."""
    noise = F.lit(NOISE_SPREAD) * F.greatest(F.abs(mean), F.lit(1.0))
    return F.when(std.isNull() | (std <= noise), F.lit(1.0)).otherwise(std)


def error_scores(
    df: DataFrame, group: list[str], actual: str, predicted: str, prefix: str = ""
) -> DataFrame:
    """MAE, RMSE and R² of ``predicted`` against ``actual`` per group.

    R² is 1 - SSE / SST; for a constant actual it is 1 when every error is 0
    and 0 otherwise. Sums of squared deviations use sum(y²) - n·mean² in one
    pass, so one partial aggregate serves all three scores.
    """
    e = F.col(actual) - F.col(predicted)
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.abs(e)).alias(prefix + "mae"),
        F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(F.col(actual)).alias("_var"),
    )
    sst = F.col("_var") * F.col("_n")
    r2 = (
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_sse") / sst)
        .when(F.col("_sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(
        *group,
        F.col("_n").alias(prefix + "n"),
        F.col(prefix + "mae"),
        F.sqrt(F.col("_mse")).alias(prefix + "rmse"),
        r2.alias(prefix + "r2"),
    )


# Rows per partition of the one-row-per-meter tables that iterative model
# fits scan once per iteration.
FIT_ROWS_PER_PARTITION = 100_000
# The same for classifiers: a perceptron calculates so much for every meter
# that one task would hold up each iteration on a large fleet.
CLASSIFIER_ROWS_PER_PARTITION = 5_000


def sized_for_fit(df: DataFrame, n_rows: int, rows_per_partition: int = FIT_ROWS_PER_PARTITION) -> DataFrame:
    """Match a small table's partitions to its size before an iterative fit.

    Each iteration of an MLlib fit runs one task per partition; a few
    thousand meters spread over hundreds of partitions spend their time on
    task overhead, while a large fleet still gets one partition per
    ``rows_per_partition`` meters.
    """
    target = max(1, -(-n_rows // rows_per_partition))
    current = df.rdd.getNumPartitions()
    if target < current:
        return df.coalesce(target)
    if target > current:
        return df.repartition(target)
    return df
