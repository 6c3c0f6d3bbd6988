"""Near-duplicate documents by fast similarity sketching and exact verification.

A document is its set of distinct five-word shingles. The sketch fills ``bins``
coordinates in rounds: in each of the first ``bins`` rounds every shingle falls
into a hashed bin, and later rounds give one bin each to all shingles, so every
coordinate is filled and two sets agree in each with the probability of their
Jaccard similarity, with the concentration of independent samples. Bands of
coordinates find candidates. Candidates are then verified on their full sets,
in blocks of documents, so that no pair of documents ever becomes a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.columns import set_aside
from loadcurve.llm.components import connected_components
from loadcurve.llm.words import batches, encode, key_without_id, mix, shingle_sets
from loadcurve.session import checkpoint_dir, ship_library

MIN_PERCENT = 75
#: A pair at the limit is missed by all bands with probability (1 - 0.75**5)**45, about 5 in a million.
BANDS, ROWS = 45, 5
BLOCK_SHINGLES = 1_500_000

_EMPTY = np.uint64(2**64 - 1)


def sketch(sets: Sequence[np.ndarray], bins: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``bins`` values per non-empty set."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    out = np.full(len(sets) * bins, _EMPTY)
    for step in range(2 * bins):
        if not len(values):
            break
        h = mix(values + np.uint64((0x9E3779B97F4A7C15 * (step + 1)) % 2**64))
        # The upper bits rank by round, the lower ones order shingles inside it.
        rank = (h >> np.uint64(12)) | np.uint64(step << 52)
        place = (h & np.uint64(0xFFFFFFFF)) * np.uint64(bins) >> np.uint64(32) if step < bins else step - bins
        np.minimum.at(out, owner * bins + np.asarray(place).astype(np.int64), rank)
        open_sets = (out.reshape(len(sets), bins) == _EMPTY).any(axis=1)
        use = open_sets[owner]
        values, owner = values[use], owner[use]
    return out.reshape(len(sets), bins)


def band_hashes(sketches: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit value per set and band; the band's number is part of it."""
    parts = sketches.reshape(len(sketches), bands, -1)
    h = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        h = mix(h * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, i])
    return h.view(np.int64)


def set_key(shingles: np.ndarray) -> int:
    """64-bit identity of a shingle set; equal sets are one class from here on."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, key and bands of every row; key and bands are null without words."""
    ship_library(docs.sparkSession)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [encode(t, lower=True) for t in batch.column("text").to_pylist()]
            for part in batches([len(t) for t in texts]):
                sets = shingle_sets(texts[part])
                full = [s for s in sets if len(s)]
                bands = iter(band_hashes(sketch(full)).tolist() if full else ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.start, part.stop - part.start),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "key", "bands"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, key long, bands array<long>"
    )


def shingles_by_key(docs: DataFrame) -> DataFrame:
    """(key, shingles) of every row with words; shingles are 64-bit values in one binary."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [encode(t, lower=True) for t in batch.column("text").to_pylist()]
            for part in batches([len(t) for t in texts]):
                sets = [s for s in shingle_sets(texts[part]) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_key, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["key", "shingles"],
                )

    return docs.select("text").mapInArrow(run, "key long, shingles binary")


def links_between(left: Sequence[np.ndarray], right: Sequence[np.ndarray], percent: int = MIN_PERCENT) -> np.ndarray:
    """Index pairs (i in left, j in right) with a Jaccard similarity of at least ``percent``.

    Only shingles found on both sides count toward intersections; they become
    the columns of two 0/1 matrices, multiplied in slices of bounded size.
    """
    sides = [np.concatenate(s) if len(s) else np.empty(0, np.uint64) for s in (left, right)]
    shared = np.intersect1d(*sides)
    sizes = [np.fromiter(map(len, s), np.int64, len(s)) for s in (left, right)]
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
    columns = []
    for side, row in zip(sides, rows):
        at = np.minimum(np.searchsorted(shared, side), max(0, len(shared) - 1))
        hit = shared[at] == side if len(shared) else np.zeros(len(side), bool)
        columns.append((row[hit], at[hit]))
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(256, 8_000_000 // max(1, len(left) + len(right)))
    for start in range(0, len(shared), width):
        stop = min(start + width, len(shared))
        dense = []
        for (row, column), n in zip(columns, sizes):
            use = (column >= start) & (column < stop)
            matrix = np.zeros((len(n), stop - start), np.float32)
            matrix[row[use], column[use] - start] = 1
            dense.append(matrix)
        common += dense[0] @ dense[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - common
    return np.argwhere((common > 0) & (100 * common.astype(np.int64) >= percent * union.astype(np.int64)))


def spanning_links(keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The links of a forest that connects the same keys as ``pairs`` (indices into ``keys``)."""
    parent = np.arange(len(keys))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for i, j in pairs.tolist():
        a, b = root(i), root(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append((i, j))
    return keys[np.array(kept, np.int64).reshape(-1, 2)]


def _verify(tasks: DataFrame) -> DataFrame:
    """Links (a, b) of each task: its 'left' documents against all of its documents.

    Rows: task columns group, left_block, right_block; is_left, key, shingles.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["is_left", "key"], ascending=[False, True]).drop_duplicates("key")
        keys, sets = rows["key"].to_numpy(np.int64), [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        n_left = int(rows["is_left"].sum())
        found = []
        step = max(1, 4_000_000 // max(1, len(sets)))
        for at in range(0, n_left, step):
            pairs = links_between(sets[at : min(at + step, n_left)], sets)
            pairs[:, 0] += at
            found.append(pairs[pairs[:, 0] != pairs[:, 1]])
        links = spanning_links(keys, np.concatenate(found)) if found else np.empty((0, 2), np.int64)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    return tasks.groupBy("group", "left_block", "right_block").applyInPandas(run, "a long, b long")


def _tasks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left block of a group with every right block of the same group."""
    lefts = left.select("group", F.col("block").alias("left_block")).distinct()
    rights = right.select("group", F.col("block").alias("right_block")).distinct()
    pairs = lefts.join(rights, "group")  # one row per pair of blocks
    columns = ["group", "left_block", "right_block", "is_left", "key", "shingles"]
    a = left.withColumnRenamed("block", "left_block").join(pairs, ["group", "left_block"])
    b = right.withColumnRenamed("block", "right_block").join(pairs, ["group", "right_block"])
    return a.withColumn("is_left", F.lit(True)).select(*columns).unionByName(
        b.withColumn("is_left", F.lit(False)).select(*columns)
    )


def verified_links(members: DataFrame) -> DataFrame:
    """Links that connect all similar documents of each candidate group.

    ``members``: group, key, shingles. A group of up to one block is compared
    whole. In a larger one its first block meets all blocks, and each block
    itself, which joins most copies; only documents left outside the group's
    largest component then meet every block. No link between two components
    can be missed, since one of them lies outside the largest.
    """
    total = members.groupBy("group").agg(F.sum(F.octet_length("shingles") / 8).alias("_size"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_size") / BLOCK_SHINGLES)).cast("int")
    dealt = (
        members.join(total, "group")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
        .drop("_size")
        .checkpoint()
    )
    one_self = dealt.withColumn("left_block", F.col("block")).withColumn("right_block", F.col("block"))
    columns = ["group", "left_block", "right_block", "is_left", "key", "shingles"]
    links = _verify(one_self.withColumn("is_left", F.lit(True)).select(*columns))
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    first = links.unionByName(_verify(_tasks(large.where("block = 0"), large.where("block > 0")))).checkpoint()
    component = connected_components(first)
    placed = large.join(component.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    sizes = placed.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = placed.join(largest, "group").where("component <> main").select(*large.columns)
    return first.unionByName(_verify(_tasks(outside, large)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least 0.75; component_id is the smallest doc_id reachable over links and
    kept marks it. Texts without words are linked with nothing. Repeated rows
    give repeated results; a null doc_id never represents a component that has
    another id, and is kept only where its component has none.
    """
    checkpoint_dir(docs.sparkSession)
    rows = sketch_documents(docs).checkpoint()
    # Documents with equal sets are one class; only classes are compared.
    classes = rows.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
    )
    hits = classes.select("key", F.explode("bands").alias("band"))
    centres = hits.groupBy("band").agg(F.min("key").alias("centre"), F.max("key").alias("_last")).where("centre <> _last")
    candidates = connected_components(
        hits.join(centres, "band").where("key <> centre").select("key", "centre").distinct()
    )
    groups = candidates.select(F.col("node").alias("key"), F.col("component").alias("group"))
    wanted = classes.join(groups, "key").select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(
        wanted.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi"
    )
    members = shingles_by_key(texts).dropDuplicates(["key"]).join(groups, "key").select("group", "key", "shingles")
    linked = connected_components(verified_links(members))
    ids = (
        classes.select("key", "doc_id")
        .join(linked.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    lowest = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = ids.join(lowest, "component").select("key", "component_id")
    own = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        rows.drop("bands")
        .join(found, "key", "left")
        .withColumn("component_id", own)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that represent their component, unchanged.

    Rows without a doc_id are told apart by their text, and represent a component
    only where no row has an id.
    """
    packed, restore = set_aside(docs, ("doc_id", "text"))
    keyed = packed.withColumn("_row", key_without_id("text"))
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    dropped = near_duplicates(keyed.select(own.alias("doc_id"), "text")).where("not kept").select(
        F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.row").alias("_dropped")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_row").eqNullSafe(F.col("_dropped"))
    left = keyed.join(dropped.distinct(), same, "left_anti")
    # Equal texts without an id are copies of each other, unless they hold no word.
    copies = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    return restore(left.where(~copies).unionByName(left.where(copies).dropDuplicates(["_row"])))
