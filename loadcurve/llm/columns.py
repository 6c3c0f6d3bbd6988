"""Keeping the columns of a table that an operator does not use out of its way."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REST = "_other_columns"


def set_aside(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with its ``used`` columns and all others in one, and the way back.

    However the other columns are named, they cannot clash with those that an
    operator adds. The way back drops added columns and restores names and order.
    """
    others = [c for c in docs.columns if c not in used]
    quoted = [F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(others)]
    packed = docs.select(*[c for c in docs.columns if c in used], F.struct(F.lit(0).alias("none"), *quoted).alias(_REST))

    def restore(rows: DataFrame) -> DataFrame:
        at = {c: F.col(_REST).getField(str(i)).alias(c) for i, c in enumerate(others)}
        return rows.select(*[at.get(c, c) for c in docs.columns])

    return packed, restore
