"""Whitened coordinates of embedding vectors on their strongest components.

Vectors are turned into whole numbers, and equal ones are grouped first, so the
covariance is fitted and every projection computed once per distinct vector,
however many copies it has. A fit weighs each distinct vector by one or by its
count. Tasks centre their vectors before they multiply and return one small matrix
each; only the sum of these, of the size of the dimensions squared, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.session import checkpoint_dir

SCALE = 256
COMPONENTS = 4
#: Vectors with more copies than this share of all rows are joined back by a
#: broadcast; there are at most 1,000 of them.
COMMON_SHARE = 1 / 1000
#: Variances below this share of the total are rounding errors, not components.
LEAST_SHARE = 1e-12

_LONG = 2**63


def whole_vectors(embeddings: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """vec_id and ``x``, the entries times ``scale`` rounded down; null and non-finite vectors are dropped."""
    entry = F.col(column)
    bad = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform(entry, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")))
    return embeddings.where(entry.isNotNull() & ~bad).select("vec_id", x.alias("x"))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The ``x`` of a batch as rows of ``width`` numbers, short vectors filled with zeros."""
    lists = batch.column("x")
    values, sizes = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum of (n*x - S)^2 per row; null if it exceeds a long."""
    largest = n * int(np.abs(x).max(initial=0).astype(np.uint64)) + max(map(abs, sums), default=0)
    if largest**2 * max(1, len(sums)) < _LONG:
        apart = n * x - np.array(sums, np.int64)
        return (apart * apart).sum(axis=1).tolist()
    exact = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    return [v if v < _LONG else None for v in exact]


def _covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance of ``x`` with weights ``w``, summed over the matrices of all tasks."""
    width, mean = len(sums), np.array([s / n for s in sums])
    row, column = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch, width) - mean
            total += (centred * batch.column("w").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["i", "j", "v"])

    parts = vectors.select("x", "w").mapInArrow(products, "i long, j long, v double")
    out = np.zeros((width, width))
    for i, j, v in parts.groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = out[j, i] = v / n
    return out


def _identity_error(placed: DataFrame, n: int, count: int) -> float | None:
    """Largest entry of |covariance - identity| over the first ``count`` coordinates."""
    if not count:
        return None
    at = [F.col("coordinates")[i] for i in range(count)]
    means = placed.agg(*[F.sum(F.col("w") * c) / n for c in at]).first()
    entries = [
        F.abs(F.sum(F.col("w") * (at[i] - means[i]) * (at[j] - means[j])) / n - float(i == j))
        for i in range(count)
        for j in range(i, count)
    ]
    return placed.agg(F.array_max(F.array(*entries))).first()[0]


def whiten(embeddings: DataFrame, components: int = COMPONENTS, weigh_by_count: bool = False) -> DataFrame:
    """Coordinates of every vector on the strongest ``components``, each with variance one.

    ``embeddings`` needs vec_id and embedding; other columns are ignored. Rows
    whose vector is null or holds null or non-finite entries are dropped. Returns
    one row per remaining row and component, numbered from 1 by falling variance:
    vec_id, component, n (fitted vectors), deviation (exact squared distance from
    the mean, times n squared; null beyond a long), whitened, explained (share of
    the total variance) and identity_error (how far the covariance of the
    coordinates is from the identity). By default a vector counts once in the fit,
    however often it occurs; ``weigh_by_count`` counts every copy. Short vectors
    are filled with zeros. Components without variance are left out, so a table
    whose vectors are all equal gives no rows, as an empty one does.
    """
    checkpoint_dir(embeddings.sparkSession)
    rows = whole_vectors(embeddings)
    weight = F.count("*") if weigh_by_count else F.lit(1).cast("long")
    vectors = rows.groupBy("x").agg(F.count("*").alias("copies"), weight.alias("w")).checkpoint()
    n, total = vectors.agg(F.sum("w"), F.sum("copies")).first()
    entry = F.col("v").cast("decimal(19,0)") * F.col("w").cast("decimal(12,0)")
    sums = {
        r.i: int(r.s)
        for r in vectors.select("w", F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(entry).alias("s")).collect()
    }  # one row per dimension
    sums = [sums[i] for i in range(len(sums))]
    values, axes = np.linalg.eigh(_covariance(vectors, n, sums)) if sums else (np.zeros(0), np.zeros((0, 0)))
    values, axes = values[::-1], axes[:, ::-1]
    trace = float(values.sum())
    kept = int((values[:components] > LEAST_SHARE * trace).sum())
    project, mean = axes[:, :kept] / np.sqrt(values[:kept]), np.array([s / n for s in sums])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, len(sums))
            coordinates = list((x - mean) @ project)
            columns = [pa.array(_deviations(x, n, sums), pa.int64()), pa.array(coordinates, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), batch.column("w"), *columns],
                ["x", "copies", "w", "deviation", "coordinates"],
            )

    schema = "x array<long>, copies long, w long, deviation long, coordinates array<double>"
    placed = vectors.mapInArrow(place, schema).checkpoint()
    error = _identity_error(placed, n, kept)

    often = F.col("copies") > (total or 0) * COMMON_SHARE
    common = F.broadcast(placed.where(often))
    back = rows.join(common, "x").unionByName(
        rows.join(common.select("x"), "x", "left_anti").join(placed.where(~often), "x")
    )
    shares = F.array(*[F.lit(float(v / trace)) for v in values[:kept]]).cast("array<double>")
    return back.select("vec_id", "deviation", F.posexplode("coordinates").alias("_i", "whitened")).select(
        "vec_id",
        (F.col("_i") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("_i")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
