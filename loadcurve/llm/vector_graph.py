"""Near-duplicate vectors by range search on a pruned neighbour graph.

Vectors of one label are spread over cells around centres fitted on a bounded
sample. Each vector belongs to its nearest cell and also takes part in the next
one, so cells overlap. Within a shard of a cell, robust pruning links every
vector to near neighbours that lie in different directions; the lists that a
vector gets from its cells are united.

A vector searches every cell that can hold a partner. Which cells can follows
from the planes halfway between centres: a partner in another cell lies beyond
such a plane, and no farther from the vector than the limit allows. A search
starts at the closest medoid of a shard, walks toward the vector, and then widens
until it has passed everything in range. Links are confirmed in double precision.

Vectors whose id is divisible by AUDIT_EVERY are also compared with all vectors
in reach, which measures the recall of the search. Where the audit finds that a
search lost a link, that task's vectors are all compared exactly instead.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.components import connected_components
from loadcurve.session import checkpoint_dir, ship_library

MIN_COSINE = 0.98
CELL_VECTORS = 2_000
#: Upper bound of cells over all labels, and so of what is broadcast (twice this many vectors).
MAX_CELLS = 4_096
SAMPLE_PER_CELL = 32
SHARD_VECTORS = 4_000
#: Links that pruning keeps per vector and shard, chosen among the nearest and some far vectors.
DEGREE = 24
NEAR_CANDIDATES, FAR_CANDIDATES = 96, 32
#: A candidate is pruned if a kept neighbour is closer to it by this factor than the vector is.
SPREAD = 1.2
#: Vectors that a search keeps in view while it has found nothing in range.
BEAM = 8
AUDIT_EVERY = 100
_QUERIES = 256
_PAIRS = 200_000
_CELL = ["label", "dim", "cell"]


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label, dim, unit (doubles in one binary) and class key; unit is null if unusable."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            units = []
            for value in batch.column("embedding").to_pylist():
                v = np.array([np.nan if x is None else x for x in value or ()], np.float64)
                top = np.abs(v).max() if len(v) else 0.0
                if np.isfinite(top) and top > 0:
                    v = v / top
                    units.append((v / np.sqrt(v @ v)).tobytes())
                else:
                    units.append(None)
            digest = lambda u: int.from_bytes(hashlib.blake2b(u, digest_size=8).digest(), "little", signed=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.array([u and len(u) // 8 for u in units], pa.int32()),
                    pa.array(units, pa.binary()),
                    pa.array([None if u is None else digest(u) for u in units], pa.int64()),
                ],
                ["vec_id", "label", "dim", "unit", "same"],
            )

    types = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return vectors.select("vec_id", "embedding", "label").mapInArrow(
        run, f"vec_id {types['vec_id']}, label {types['label']}, dim int, unit binary, same long"
    )


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means centres of a sample."""
    centres = sample[:: max(1, len(sample) // cells)][:cells].copy()
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(1)
        for c in range(len(centres)):
            total = sample[own == c].sum(0)
            if total.any():
                centres[c] = total / np.sqrt(total @ total)
    return centres


def cells_in_reach(units: np.ndarray, centres: np.ndarray, limit: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """The nearest and next nearest cell of every vector, and all cells that can hold a partner.

    A partner has a cosine of at least ``limit``.
    """
    reach = math.sqrt(1 - limit**2) if 0 < limit < 1 else float(limit <= 0)
    own, cells = [], []
    for at in range(0, len(units), _QUERIES):
        close = units[at : at + _QUERIES] @ centres.T
        home = close.argmax(1)
        apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
        # The distance to the plane between two centres, times the distance of the centres.
        beyond = close[np.arange(len(home)), home][:, None] - close
        own.append(np.argsort(-close, axis=1, kind="stable")[:, :2])
        cells += [np.flatnonzero(row) for row in beyond <= reach * apart + 1e-6]
    return np.concatenate(own), cells


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after the groups of the roots ``a`` and ``b`` are joined pair by pair."""
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def pruned_neighbours(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of the links of a robust-pruned graph, each link in both directions."""
    n = len(units)
    nearest = min(NEAR_CANDIDATES, n - 1)
    starts, ends = [], []
    for at in range(0, n if n > 1 else 0, _QUERIES):
        own = np.arange(at, min(at + _QUERIES, n))
        close = units[own] @ units.T
        close[np.arange(len(own)), own] = -np.inf
        near = np.argpartition(close, n - nearest, axis=1)[:, n - nearest :]
        # Far vectors, different ones for each row, keep the graph in one piece.
        far = (own[:, None] * 7919 + np.arange(1, FAR_CANDIDATES + 1) * (n // FAR_CANDIDATES + 1)) % n
        candidates = np.concatenate([near, far], axis=1)
        left = np.take_along_axis(close, candidates, axis=1)
        among = units[candidates]
        among = among @ among.transpose(0, 2, 1)
        apart, rows = 1 - left, np.arange(len(own))
        for _ in range(DEGREE):
            pick = left.argmax(1)
            open_rows = left[rows, pick] > -np.inf
            if not open_rows.any():
                break
            starts.append(own[open_rows])
            ends.append(candidates[rows, pick][open_rows])
            left[SPREAD**2 * (1 - among[rows, pick]) <= apart] = -np.inf
            left[rows, pick] = -np.inf
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = np.concatenate(starts), np.concatenate(ends)
    links = np.unique(np.concatenate([a * n + b, b * n + a]))
    return links // n, links % n


def build_graph(shard: pd.DataFrame) -> pd.DataFrame:
    """node and its neighbours, for the vectors of a shard that have any."""
    ids = shard["node"].to_numpy()
    a, b = pruned_neighbours(_matrix(shard["unit"]))
    nodes, first = np.unique(a, return_index=True)
    lists = np.split(ids[b], first[1:]) if len(nodes) else []
    return pd.DataFrame({"node": ids[nodes], "neighbours": pd.Series(lists, dtype=object)})


def _adjacency(ids: np.ndarray, neighbours: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and places of each vector's neighbours, without those that lie in other shards."""
    lists = [() if x is None else x for x in neighbours]
    owner = np.repeat(np.arange(len(ids)), [len(x) for x in lists])
    place = pd.Index(ids).get_indexer(np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64))
    owner, place = owner[place >= 0], place[place >= 0]
    return np.append(0, np.cumsum(np.bincount(owner, minlength=len(ids)))), place


def medoids(units: np.ndarray) -> np.ndarray:
    """Places of vectors in the middle of the groups that a table of vectors falls into."""
    centres = fit_centres(units, math.ceil(math.sqrt(len(units))), rounds=2)
    return np.unique((units @ centres.T).argmax(0))


def _new_pairs(keys: np.ndarray, seen: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """The distinct ``keys`` not seen before, in their order; they count as seen from now on."""
    keys = keys[~seen[keys]]
    order = np.arange(len(keys), dtype=mark.dtype)
    mark[keys] = order
    keys = keys[mark[keys] == order]
    seen[keys] = True
    return keys


def range_search(
    queries: np.ndarray, units: np.ndarray, graph: tuple[np.ndarray, np.ndarray], entries: np.ndarray, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector with a cosine of at least ``limit`` that the searches met.

    A search starts at the entry closest to its query. It follows the neighbours
    of the BEAM closest vectors met so far and of all vectors within twice the
    range, until none of these is left. Links are confirmed in double precision.
    """
    offsets, places = graph
    n = len(units)
    rough, asked = units.astype(np.float32), queries.astype(np.float32)
    seen, mark = np.zeros(len(queries) * n, bool), np.empty(len(queries) * n, np.int32)
    best = np.full((len(queries), BEAM), -np.inf, np.float32)
    keys = _new_pairs(np.arange(len(queries)) * n + entries[(asked @ rough[entries].T).argmax(1)], seen, mark)
    found = []
    while len(keys):
        q, m = np.divmod(keys, n)
        close = np.empty(len(keys), np.float32)
        for at in range(0, len(keys), _PAIRS):
            part = slice(at, at + _PAIRS)
            close[part] = np.einsum("ij,ij->i", asked[q[part]], rough[m[part]])
        # Pairs come ordered by query, so each query's new cosines fill one row.
        many = np.bincount(q, minlength=len(queries))
        table = np.full((len(queries), BEAM + many.max()), -np.inf, np.float32)
        table[:, :BEAM] = best
        table[q, BEAM + np.arange(len(q)) - (np.cumsum(many) - many)[q]] = close
        best = np.partition(table, table.shape[1] - BEAM, axis=1)[:, table.shape[1] - BEAM :]
        found.append(keys[close >= limit - 1e-5])
        follow = close >= np.minimum(best.min(1), 2 * limit - 1)[q]
        q, m, step, fresh = q[follow], m[follow], max(1, _PAIRS // DEGREE), []
        for at in range(0, len(q), step):
            a, b = q[at : at + step], m[at : at + step]
            many = offsets[b + 1] - offsets[b]
            skip = np.repeat(offsets[b] - np.cumsum(many) + many, many)
            fresh.append(_new_pairs(np.repeat(a * n, many) + places[skip + np.arange(len(skip))], seen, mark))
        keys = np.concatenate(fresh) if fresh else keys[:0]
    q, m = np.divmod(np.concatenate(found), n)
    real = np.zeros(len(q), bool)
    for at in range(0, len(q), _PAIRS):
        part = slice(at, at + _PAIRS)
        real[part] = np.einsum("ij,ij->i", queries[q[part]], units[m[part]]) >= limit
    return q[real], m[real]


def _fold(blocks: Iterator[np.ndarray], own: np.ndarray, members: pd.DataFrame) -> pd.DataFrame:
    """node, links and near from a table of who is close to whom, folded into counts and groups block by block."""
    ids, copies, at_home = members["node"].to_numpy(), members["copies"].to_numpy(np.float64), members["home"].to_numpy()
    links, near, root, at = np.zeros(len(own), np.int64), own.copy(), np.arange(len(ids)), 0
    for close in blocks:
        block = slice(at, at + len(close))
        # A vector that takes part in two cells counts in its own one.
        close = close & at_home & (own[block, None] != ids)
        links[block] = close @ copies
        linked = np.flatnonzero(close.any(1))
        to = close[linked].argmax(1)
        near[at + linked] = ids[to]
        # Of the other links, only those between groups not joined yet matter.
        q, other = np.nonzero(close[linked] & (root != root[to][:, None]))
        root = _join(root, root[to[q]], root[other])
        at += len(close)
    return pd.DataFrame(
        {"node": np.append(own, ids), "links": np.append(links, np.zeros_like(ids)), "near": np.append(near, ids[root])}
    )


def find_links(task: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Links of the asking vectors to the members of a task, and one vector near each of both.

    ``audited`` is how many links an audited vector has by comparison with all
    members, and ``held`` how many of them the search found.
    """
    asks = task["asks"].to_numpy()
    asking, members = task[asks], task[~asks]
    if asking.empty or members.empty:
        return pd.DataFrame({c: [] for c in ("node", "links", "near", "audited", "held")}, dtype=np.int64)
    queries, units = _matrix(asking["unit"]), _matrix(members["unit"])
    own, audit = asking["node"].to_numpy(), np.flatnonzero(asking["audit"])
    blocks = [queries[at : at + _QUERIES] for at in range(0, len(own), _QUERIES)]
    graph = _adjacency(members["node"].to_numpy(), members["neighbours"])
    entries = medoids(units)

    def searched(block: np.ndarray) -> np.ndarray:
        close = np.zeros((len(block), len(units)), bool)
        close[range_search(block, units, graph, entries, limit)] = True
        return close

    found = _fold(map(searched, blocks), own, members)
    found["audited"] = found["held"] = 0
    if len(audit):
        exact = _fold((queries[a : a + 1] @ units.T >= limit for a in audit), own[audit], members)["links"]
        real, held = exact.to_numpy()[: len(audit)], found["links"].to_numpy()[audit]
        if (held < real).any():
            found = _fold((b @ units.T >= limit for b in blocks), own, members).assign(audited=0, held=0)
        found.loc[audit, "audited"], found.loc[audit, "held"] = real, np.minimum(real, held)
    return found[(found["node"] != found["near"]) | (found["audited"] > 0)]


def _parts(name: str) -> Column:
    return F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias(name)


def _part(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")


def cell_members(placed: DataFrame) -> DataFrame:
    """The vectors of each cell, cut into shards of about SHARD_VECTORS; ``home`` marks a vector's own cell."""
    members = placed.select("*", F.posexplode("cells").alias("place", "cell")).withColumn("home", F.col("place") == 0)
    cuts = members.groupBy(*_CELL).agg(_parts("shards"))
    return members.join(cuts, _CELL).withColumn("shard", _part("shards"))


def search_tasks(placed: DataFrame, graph: DataFrame) -> DataFrame:
    """Each shard of a cell's vectors with each block of the vectors that have the cell in reach.

    Both sides are cut into parts of about SHARD_VECTORS, so a task stays small
    however many vectors a cell holds or attracts.
    """
    members, asking = cell_members(placed), placed.withColumn("cell", F.explode("reach"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    blocks = asking.groupBy(*_CELL).agg(_parts("blocks"))
    # Every cell that holds a vector is in that vector's own reach, or in that of the vectors at home there.
    shards = members.groupBy(*_CELL).agg(F.first("shards").alias("shards"))
    columns = [*_CELL, "shard", "block", "node", "copies", "unit", "audit", "home", "neighbours", "asks"]
    members = members.join(blocks, _CELL).withColumn("block", every("blocks")).join(graph, "node", "left")
    asking = asking.join(blocks.join(shards, _CELL), _CELL).withColumn("block", _part("blocks"))
    asking = asking.withColumn("shard", every("shards")).withColumn("home", F.lit(False))
    asking = asking.withColumn("neighbours", F.lit(None).cast("array<bigint>"))
    return members.withColumn("asks", F.lit(False)).select(*columns).unionByName(
        asking.withColumn("asks", F.lit(True)).select(*columns)
    )


def near_duplicate_vectors(vectors: DataFrame, limit: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id, kept and recall of every row of ``vectors``.

    Vectors link when their labels are equal and their cosine is at least
    ``limit``; component_id is the smallest vec_id reachable. Vectors with a null
    label, and vectors that are null, empty, zero or hold a null or non-finite
    component, link with nothing, as do vectors of different lengths. Repeated
    rows count as different vectors. ``recall`` is one value for the table: the
    share of the audited vectors' links that the graph search found by itself,
    null if they have none.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_library(spark)
    rows = _unit_vectors(vectors).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    usable = rows.where("unit is not null and label is not null")
    # Equal vectors are one node that carries their number.
    nodes = usable.groupBy("label", "dim", "same").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.first("unit").alias("unit"),
        F.coalesce(F.max(F.pmod("vec_id", F.lit(AUDIT_EVERY)) == 0), F.lit(False)).alias("audit"),
    ).checkpoint()

    total = nodes.count()
    per_cell = max(CELL_VECTORS, -(-total // MAX_CELLS))
    large = nodes.groupBy("label", "dim").count().where(F.col("count") > per_cell)
    # A label takes part here only with more than one cell's vectors, which bounds the sample.
    share = F.lit(SAMPLE_PER_CELL / per_cell)
    picked = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share * 1_000_000
    sample = nodes.where(picked).join(large, ["label", "dim"]).select("label", "dim", "count", "unit").toPandas()
    centres = {}
    for (label, dim, count), own in sample.groupby(["label", "dim", "count"]):
        centres[label, dim] = fit_centres(_matrix(own["unit"]), -(-int(count) // per_cell))
    shared = spark.sparkContext.broadcast(centres)

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["cells"], part["reach"] = [[0]] * len(part), [[0]] * len(part)
            for key, own in part.groupby(["label", "dim"]):
                known = shared.value.get(key)
                if known is not None and len(known) > 1:
                    home, reach = cells_in_reach(_matrix(own["unit"]), known, limit)
                    part.loc[own.index, "cells"] = pd.Series(list(home), own.index)
                    part.loc[own.index, "reach"] = pd.Series(reach, own.index)
            yield part

    label_type = rows.schema["label"].dataType.simpleString()
    key = f"label {label_type}, dim int, node long, copies long, unit binary, audit boolean"
    placed = (
        nodes.select("label", "dim", "node", "copies", "unit", "audit")
        .mapInPandas(assign, f"{key}, cells array<int>, reach array<int>")
        .checkpoint()
    )
    graph = (
        cell_members(placed).select(*_CELL, "shard", "node", "unit")
        .groupBy(*_CELL, "shard")
        .applyInPandas(build_graph, "node long, neighbours array<long>")
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    )
    found = (
        search_tasks(placed, graph)
        .groupBy(*_CELL, "shard", "block")
        .applyInPandas(lambda task: find_links(task, limit), "node long, links long, near long, audited long, held long")
        .checkpoint()
    )
    recall = found.agg((F.sum("held") / F.nullif(F.sum("audited"), F.lit(0))).alias("recall")).first()["recall"]
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "near"))
    answer = (
        rows.join(nodes.select("label", "dim", "same", "node", "copies"), ["label", "dim", "same"], "left")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
    )
    lowest = answer.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("lowest"))
    return answer.join(lowest, "group", "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("group").isNull(), F.col("vec_id")).otherwise(F.col("lowest")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))).withColumn(
        "recall", F.lit(recall).cast("double")
    )
