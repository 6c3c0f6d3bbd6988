"""How rows are dealt out over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def dealt_out(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows dealt out by ``keys`` over all of the session's shuffle partitions.

    A number of partitions that is asked for stays as it is. Otherwise adaptive
    execution joins partitions by their compressed size, of which readings take
    many times as much memory once they are sorted or grouped.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
