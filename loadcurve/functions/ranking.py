"""Exact row numbers over a total order without a single-partition window.

``row_number()`` over a window with no partition, or partitioned by a
low-cardinality key such as a class label, sends every row of the group to
one task. Here rows are range-partitioned on the order, checkpointed so the
partition contents are fixed, numbered locally, and shifted by the row counts
of the partitions before them. Only one small row per (partition, group)
reaches the driver side of a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.session import checkpoint_dir

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _as_cols(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_rows(
    df: DataFrame,
    order: Sequence,
    by: Sequence[str] = (),
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... by ``order`` within each group of ``by``.

    ``order`` must be a total order inside each group (end it with a unique
    key). Ranks have no gaps and do not depend on input partitioning. The
    checkpoint pins the sorted partitions, so a recomputation after a lost
    executor gives the same numbers.
    """
    checkpoint_dir(df.sparkSession)
    by_cols = list(by)
    keys = _as_cols(by_cols) + _as_cols(order)
    # Without an explicit count, adaptive execution may merge adjacent
    # ranges into fewer partitions, which keeps them in order.
    spread = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ordered = spread.sortWithinPartitions(*keys)
    pinned = ordered.checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    located = (
        pinned.withColumn("_rk_mid", mid)
        .withColumn("_rk_pid", F.shiftright(F.col("_rk_mid"), _POS_BITS))
        .withColumn("_rk_pos", F.col("_rk_mid").bitwiseAND(F.lit(_POS_MASK)))
    )
    blocks = located.groupBy("_rk_pid", *by_cols).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_pos").alias("_rk_first")
    )
    before = Window.partitionBy(*by_cols).orderBy("_rk_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.withColumn(
        "_rk_offset", F.coalesce(F.sum("_rk_n").over(before), F.lit(0))
    ).drop("_rk_n")
    # One row per (partition, group): at most partitions + groups - 1 rows,
    # since rows are sorted by group before order.
    ranked = located.join(F.broadcast(offsets), ["_rk_pid", *by_cols])
    return ranked.withColumn(
        name, (F.col("_rk_offset") + F.col("_rk_pos") - F.col("_rk_first") + 1).cast("long")
    ).drop("_rk_mid", "_rk_pid", "_rk_pos", "_rk_first", "_rk_offset")
