"""Hash-tree manifest of a document table, and the check of every document against it.

Every row is a leaf: the SHA-256 of its fields. The leaves of a source ascend by
doc_id and are hashed in runs of ``FAN_OUT`` until one subroot is left; the
subroots, ordered by source, are hashed in the same way to the root. Built levels
are stored as one row per run with a link to the run above it, so a recursive
query can climb from every leaf to the root, collecting the siblings on its way
and folding the leaf that was presented into a root of its own.

Runs that cover many leaves are few, and are broadcast; all others are joined by a
shuffle in which no key has many rows. Thus no source is too large, nor are there
too many of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.functions.ranking import rank_rows
from loadcurve.session import checkpoint_dir, scratch_path

FAN_OUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Runs are broadcast if they cover more leaves than an even share of this many runs
#: would; so a level has fewer of them than this, and all levels about half as many again.
WIDE_RUNS = 40_000

_ROW_BITS = 33
_LEVEL = 1 << 54  # a run's key is its level times this, plus its place among all leaves
_TOP = 64  # levels of the tree over the sources start here

# One step up: the node at ``place`` among ``digests`` is ``folded`` into its run.
_FOLD = "unhex(sha2(lower(hex(overlay(digests PLACING folded FROM 32 * place + 1 FOR 32))), 256))"
_SIBLINGS = "concat(substring(digests, 1, 32 * place), substring(digests, 32 * place + 33))"

CLIMB_SQL = f"""
WITH RECURSIVE climb(leaf, level, run, place, folded, siblings, subroot) AS (
    SELECT leaf, level, run, place, folded, siblings, subroot FROM {{start}}
    UNION ALL
    SELECT leaf, level + 1, above, above_place, {_FOLD}, {_SIBLINGS}, run_subroot
    FROM climb JOIN {{runs}} USING (run))
SELECT * FROM climb
"""


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each ``-`` if null, else its byte count, a colon and its value."""
    values = [changed.get(c, F.col(c)).cast("string") for c in FIELDS]
    return _digest(
        F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])
    )


def _place_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``leaf`` (place among all), ``first`` and ``n`` (range of its source) and ``tree`` (number of its source).

    The order is source (null first), doc_id (null first), digest. Counts per
    range partition and source give every row its place, so a source may span
    any number of partitions.
    """
    order = ["_named", "_source", "doc_id", "digest", "_row"]
    located = (
        leaves.withColumn("_named", F.col("source").isNotNull())
        .withColumn("_source", F.coalesce("source", F.lit("")))
        .drop("source")
        .withColumn("_row", F.monotonically_increasing_id())  # tells repeated rows apart
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("_row")
        .checkpoint()
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", _ROW_BITS))
    )
    source = ["_named", "_source"]
    counts = located.groupBy("_part", *source).agg(F.count("*").alias("_n"), F.min("_at").alias("_start"))
    sizes = rank_rows(counts.groupBy(*source).agg(F.sum("_n").alias("n")), source, name="tree")
    before = Window.partitionBy(*source).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = located.groupBy("_part").agg(F.count("*").alias("_rows"))  # one row per partition
    so_far = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", F.coalesce(F.sum("_rows").over(so_far), F.lit(0)).alias("_base"))
    blocks = (
        counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .join(sizes, source)
        .join(F.broadcast(starts), "_part")
        .select("_part", *source, "_earlier", "_base", "_start", "n", F.col("tree") - 1)
        .toDF("_part", *source, "_earlier", "_base", "_start", "n", "tree")
    )
    in_part = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        located.join(blocks, ["_part", *source])
        .withColumn("leaf", F.col("_base") + in_part)
        .withColumn("first", F.col("leaf") - F.col("_earlier") - F.col("_at") + F.col("_start"))
        .select("doc_id", "digest", "presented", "leaf", "first", "n", "tree")
    )


def _link(level: int, above: str, above_place: str) -> list[Column]:
    """(run, place) of the run that holds node ``i`` of ``n``; the only node of a tree hangs from the next tree."""
    run = F.lit(level * _LEVEL) + F.col("first") + F.floor(F.col("i") / FAN_OUT)
    return [
        F.when(F.col("n") > 1, run).otherwise(F.col(above)),
        F.when(F.col("n") > 1, F.col("i") % FAN_OUT).otherwise(F.col(above_place)).cast("int"),
    ]


def _in_order(nodes: Column) -> Column:
    """The digests of a run in one piece, from structs of place and digest."""
    return F.aggregate(F.sort_array(nodes), F.lit(b""), lambda a, c: F.concat(a, c["digest"]))


def _start(nodes: DataFrame) -> DataFrame:
    """Every leaf after its first step, which a window over its run gives without a join.

    The only leaf of a source takes no step: it is the subroot.
    """
    run = Window.partitionBy("first", F.floor(F.col("i") / FAN_OUT))
    first_run = nodes.select(
        "*",
        _in_order(F.collect_list(F.struct("i", "digest")).over(run)).alias("digests"),
        (F.col("i") % FAN_OUT).cast("int").alias("place"),
        F.col("presented").alias("folded"),
    )
    stepped = first_run.select(
        "leaf",
        (F.col("n") > 1).cast("int").alias("level"),
        F.when(F.col("n") > 1, F.expr(_FOLD)).otherwise(F.col("folded")).alias("folded"),
        F.expr(_SIBLINGS).alias("siblings"),
        F.when(F.col("n") <= FAN_OUT, F.when(F.col("n") > 1, _digest(_hex(F.col("digests")))).otherwise(F.col("digest"))).alias("subroot"),
        "first",
        F.floor(F.col("i") / FAN_OUT).alias("i"),
        F.ceil(F.col("n") / FAN_OUT).alias("n"),
        "up",
        "up_place",
    )
    above, above_place = _link(2, "up", "up_place")
    return stepped.select("leaf", "level", above.alias("run"), above_place.alias("place"), "folded", "siblings", "subroot")


def _build(nodes: DataFrame, level: int, within_source: bool) -> tuple[list[DataFrame], DataFrame]:
    """Runs of every level above ``nodes``, and the last node of each tree.

    ``nodes`` has first, i, n (place and number in its tree), digest, leaves (how
    many lie below), and up, up_place (where the last node of its tree belongs).
    """
    runs, last = [], []
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        level, largest = level + 1, -(-largest // FAN_OUT)
        last.append(nodes.where("n = 1"))
        built = (
            nodes.where("n > 1")
            .groupBy("first", F.floor(F.col("i") / FAN_OUT).alias("i"), F.ceil(F.col("n") / FAN_OUT).alias("n"), "up", "up_place")
            .agg(_in_order(F.collect_list(F.struct("i", "digest"))).alias("digests"), F.sum("leaves").alias("leaves"))
            .withColumn("digest", _digest(_hex(F.col("digests"))))
            .checkpoint()
        )
        above, above_place = _link(level + 1, "up", "up_place")
        runs.append(
            built.select(
                (F.lit(level * _LEVEL) + F.col("first") + F.col("i")).alias("run"),
                "digests",
                above.alias("above"),
                above_place.alias("above_place"),
                (F.when(F.col("n") == 1, F.col("digest")) if within_source else F.lit(None).cast("binary")).alias("run_subroot"),
                "leaves",
            )
        )
        nodes = built.drop("digests")
    return runs, reduce(DataFrame.unionByName, [*last, nodes])


@contextmanager
def _every_row_climbs(spark: SparkSession) -> Iterator[None]:
    """Lift the limit on the rows of a recursive query, which would stop large tables."""
    name = "spark.sql.cteRecursionRowLimit"
    limit = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.unset(name) if limit is None else spark.conf.set(name, limit)


def _climb(spark: SparkSession, start: DataFrame, runs: DataFrame) -> DataFrame:
    """Where each leaf of ``start`` ends when it climbs through ``runs``, with all siblings met so far."""
    steps = F.array_sort(F.collect_list(F.struct("level", "siblings")))
    siblings = F.aggregate(steps, F.lit(b""), lambda a, s: F.concat(a, s["siblings"]))
    end = F.max_by(F.struct("level", "run", "place", "folded"), "level").alias("end")
    return (
        spark.sql(CLIMB_SQL, start=start, runs=runs)
        .groupBy("leaf")
        .agg(end, siblings.alias("siblings"), F.max("subroot").alias("subroot"))
        .select("leaf", "end.*", "siblings", "subroot")
    )


def verify_documents(docs: DataFrame, presented: Column | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check every row's text as ``presented`` against it.

    ``docs`` needs doc_id, source, lang, n_chars and text; other columns are
    ignored. ``presented`` is the text that a reader got, by default the stored
    one. Returns one row per document, with hexadecimal digests: doc_id, leaf,
    subroot, root, proof_sha256 (digest of all siblings from the leaf to the root),
    folded_root (root that follows from the presented text and these siblings) and
    verified. Nulls in any field are hashed as such and null sources form one
    source, which comes first. Repeated rows are leaves of their own. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    shown = leaf_digest() if presented is None else leaf_digest(text=presented)
    hashed = docs.select("doc_id", "source", leaf_digest().alias("digest"), shown.alias("presented")).checkpoint()
    leaves = _place_leaves(hashed).withColumn("i", F.col("leaf") - F.col("first")).checkpoint()
    total, sources = leaves.agg(F.count("*"), F.max("tree") + 1).first()

    above = F.lit((_TOP + 1) * _LEVEL) + F.floor(F.col("tree") / FAN_OUT)
    nodes = (
        leaves.withColumn("leaves", F.lit(1).cast("long"))
        .withColumn("up", above if (sources or 0) > 1 else F.lit(None).cast("long"))
        .withColumn("up_place", F.col("tree") % FAN_OUT)
    )
    tree = ["first", "i", "n", "digest", "leaves", "up", "up_place"]
    lower, subroots = _build(nodes.select(*tree), 0, within_source=True)
    number = (F.col("up") - F.lit((_TOP + 1) * _LEVEL)) * FAN_OUT + F.col("up_place")
    none = F.lit(None).cast("long")
    tops = subroots.select(
        F.lit(0).cast("long").alias("first"),
        F.coalesce(number, F.lit(0)).alias("i"),
        F.lit(sources or 0).cast("long").alias("n"),
        "digest",
        "leaves",
        none.alias("up"),
        none.alias("up_place"),
    )
    upper, root = _build(tops, _TOP, within_source=False)
    root = root.select(_hex(F.col("digest"))).first()

    start, runs = _start(nodes), lower[1:] + upper  # every leaf has taken its first step
    with _every_row_climbs(spark):
        if runs:
            table = scratch_path(spark, "hash-tree-runs")
            reduce(DataFrame.unionByName, runs).write.parquet(table)
            runs, least = spark.read.parquet(table), total / WIDE_RUNS
            if least > FAN_OUT**2:  # what the lowest runs here cover
                start = _climb(spark, start, runs.where(F.col("leaves") <= least)).checkpoint()
                runs = runs.where(F.col("leaves") > least)
            start = _climb(spark, start, F.broadcast(runs))
        proofs = start.select(
            "leaf",
            _hex(F.col("folded")).alias("folded_root"),
            _hex(F.col("subroot")).alias("subroot"),
            F.sha2(_hex(F.col("siblings")), 256).alias("proof_sha256"),
        ).checkpoint()
    known = F.lit(root[0] if root else None)
    return leaves.join(proofs, "leaf").select(
        "doc_id",
        _hex(F.col("digest")).alias("leaf"),
        "subroot",
        known.alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == known).alias("verified"),
    )
