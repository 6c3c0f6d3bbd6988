"""Connected components of a link table by repeated star contraction.

Each pass connects the neighbours of a node to the smallest one among them.
Passes use only grouped minima (combined before the shuffle) and joins, so no
component, however large, is gathered in one task. The number of passes grows
with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.session import checkpoint_dir


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (all larger ones, or all smaller ones and itself) to its minimum."""
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(low, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        low.select("a", F.col("m").alias("b"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two integer columns, any order).

    The component is its smallest node. Links from a node to itself and links
    with a null end are ignored; nodes that have no other link are absent.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    now = (
        links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
        .where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        mark = now.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if mark == state:
            break
        state = mark
        near = _toward_smallest(now, larger_only=True)
        now = _toward_smallest(near, larger_only=False).where("a <> b").distinct().checkpoint()
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
