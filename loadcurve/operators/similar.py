"""Meters with the most similar typical day.

A meter's shape is its mean power by hour, for weekdays and for weekends,
relative to its overall mean, so households of any size compare. Equal shapes
are compared once. Large fleets are spread over cells of similar shapes, and a
shape is compared with the PROBES cells closest to it; every distance is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.session import checkpoint_dir, ship_library

SLOTS = 48
NEIGHBOURS = 5
CELL_SHAPES = 4_000
#: Upper bound of cells, and so of the centres that every task receives.
MAX_CELLS = 8_192
SAMPLE_PER_CELL = 50
PROBES = 12
_QUERIES = 256


def daily_shapes(current: DataFrame) -> DataFrame:
    """meter_id and shape of every meter with power in all 48 hours and a positive mean."""
    slot = F.hour("ts") + F.when(F.weekday("ts") >= 5, 24).otherwise(0)
    means = current.where("power_w is not null").groupBy("meter_id", slot.alias("slot")).agg(F.avg("power_w").alias("w"))
    days = means.groupBy("meter_id").agg(F.array_sort(F.collect_list(F.struct("slot", "w")))["w"].alias("day"))
    mean = F.aggregate("day", F.lit(0.0), lambda total, w: total + w) / SLOTS
    return (
        days.where(F.size("day") == SLOTS)
        .withColumn("mean_w", mean)
        .where("mean_w > 0")
        .select("meter_id", F.transform("day", lambda w: w / F.col("mean_w")).alias("shape"))
    )


def cell_centres(shapes: DataFrame, n_shapes: int) -> np.ndarray:
    """Centres of cells of about CELL_SHAPES shapes, fitted on SAMPLE_PER_CELL shapes for each."""
    cells = min(MAX_CELLS, math.ceil(n_shapes / CELL_SHAPES))
    if cells <= 1:
        return np.zeros((1, SLOTS))
    share = cells * SAMPLE_PER_CELL / n_shapes
    sample = shapes.where(F.pmod(F.xxhash64("shape_id"), F.lit(1_000_000)) < share * 1_000_000)
    model = KMeans(k=cells, maxIter=8, seed=7).fit(sample.select(array_to_vector("shape").alias("features")))
    return np.array(model.clusterCenters())


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def nearest_shapes(task: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` members of a task nearest to each asking shape, with exact distances."""
    asking, members = task[task["asks"]], task[~task["asks"]]
    if asking.empty or members.empty:
        return pd.DataFrame({"shape_id": [], "ids": [], "distance": []}).astype({"shape_id": object, "ids": object})
    shapes, ids = np.stack(members["shape"].to_list()), members["ids"].to_numpy()
    first, parts = np.array([x[0] for x in ids], object), []
    # Rounding may swap close calls, so some more are measured exactly.
    wide = min(2 * n + 4, len(shapes))
    for at in range(0, len(asking), _QUERIES):
        own = asking.iloc[at : at + _QUERIES]
        queries = np.stack(own["shape"].to_list())
        near = np.argpartition(_squared_distances(queries, shapes), wide - 1, axis=1)[:, :wide]
        exact = np.sqrt(((queries[:, None] - shapes[near]) ** 2).sum(2))
        found = pd.DataFrame(
            {
                "shape_id": np.repeat(own["shape_id"].to_numpy(), wide),
                "ids": ids[near.ravel()],
                "first": first[near.ravel()],
                "distance": exact.ravel(),
            }
        )
        parts.append(found.sort_values(["distance", "first"]).groupby("shape_id").head(n))
    return pd.concat(parts)[["shape_id", "ids", "distance"]]


def comparison_tasks(placed: DataFrame) -> DataFrame:
    """Each part of a cell's shapes with each part of the shapes that probe the cell."""
    probing = placed.withColumn("cell", F.explode("cells"))
    members = placed.withColumn("cell", F.col("cells")[0])
    parts = lambda name: F.ceil(F.count("*") / (2 * CELL_SHAPES)).cast("int").alias(name)
    cuts = members.groupBy("cell").agg(parts("shards")).join(probing.groupBy("cell").agg(parts("blocks")), "cell")
    part = lambda count: F.pmod(F.xxhash64("shape_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["cell", "shard", "block", "shape_id", "shape", "ids", "asks"]
    members = members.join(cuts, "cell").withColumn("shard", part("shards")).withColumn("block", every("blocks"))
    probing = probing.join(cuts, "cell").withColumn("block", part("blocks")).withColumn("shard", every("shards"))
    return members.withColumn("asks", F.lit(False)).select(*columns).unionByName(
        probing.withColumn("asks", F.lit(True)).select(*columns)
    )


def similar_meters(current: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """meter_id, rank, neighbour_id and distance of the ``n`` meters with the most similar shape.

    Ties go to the smaller neighbour_id. Up to PROBES cells of shapes the result
    is exact; in larger fleets a neighbour in a cell farther away can be missed.
    """
    spark = current.sparkSession
    checkpoint_dir(spark)
    ship_library(spark)
    meters = daily_shapes(current).checkpoint()
    # A list of n neighbours names at most n + 1 meters of one shape, the asking one included.
    place = F.row_number().over(Window.partitionBy("shape").orderBy("meter_id"))
    shapes = (
        meters.withColumn("place", place)
        .where(F.col("place") <= n + 1)
        .groupBy("shape")
        .agg(F.min("meter_id").alias("shape_id"), F.array_sort(F.collect_list("meter_id")).alias("ids"))
        .checkpoint()
    )
    centres = spark.sparkContext.broadcast(cell_centres(shapes, shapes.count()))

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                apart = _squared_distances(np.stack(part["shape"].to_list()), centres.value)
                part["cells"] = list(np.argsort(apart, axis=1, kind="stable")[:, :PROBES])
                yield part

    placed = shapes.mapInPandas(
        assign, "shape array<double>, shape_id string, ids array<string>, cells array<int>"
    ).checkpoint()
    by_shape = Window.partitionBy("shape_id").orderBy("distance", "neighbour_id")
    nearest = (
        comparison_tasks(placed)
        .groupBy("cell", "shard", "block")
        .applyInPandas(lambda task: nearest_shapes(task, n + 1), "shape_id string, ids array<string>, distance double")
        .select("shape_id", F.explode("ids").alias("neighbour_id"), "distance")
        .withColumn("place", F.row_number().over(by_shape))
        .where(F.col("place") <= n + 1)
    )
    by_meter = Window.partitionBy("meter_id").orderBy("distance", "neighbour_id")
    return (
        meters.join(shapes.select("shape", "shape_id"), "shape")
        .join(nearest, "shape_id")
        .where("neighbour_id <> meter_id")
        .withColumn("rank", F.row_number().over(by_meter))
        .where(F.col("rank") <= n)
        .select("meter_id", "rank", "neighbour_id", "distance")
    )
