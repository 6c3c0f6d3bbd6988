"""Contiguous shards of equal size, cut from global prefix sums of text bytes.

Rows are ordered by range partitions. Each partition contributes one total, the
running totals of those give every partition its starting position, and a
running sum inside the partition does the rest. Only one row per partition is
ever brought together, and the text itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.session import checkpoint_dir

_ROW_BITS = 33


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` contiguous ranges of doc_id.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, shard (0 to
    ``shards`` - 1) and slot (position in the shard, from 0). A document goes
    where the middle of its bytes falls, so a shard differs from the equal
    share by at most the size of one document at either end. A null text has
    size one and the checksum of an empty text; null ids come first; repeated
    rows keep one slot each.
    """
    checkpoint_dir(docs.sparkSession)
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    slim = docs.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    ).checkpoint()
    # Rows with equal ids are told apart by an arbitrary number, so that many
    # repeats of one id still spread over partitions; it is pinned below.
    order = ["doc_id", "text_crc32", "_row"]
    ordered = (
        slim.withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("_row")
        .checkpoint()
    )
    placed = ordered.withColumn("_at", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_at", _ROW_BITS)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("_part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in ("bytes", "n")])
    )  # one row per partition
    total = slim.agg(F.sum("size")).first()[0] or 1
    so_far = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_bytes") + F.sum("size").over(so_far)
    middle = 2 * F.col("_end") - F.col("size")  # twice the middle of the document's bytes
    cut = (
        placed.join(F.broadcast(starts), "_part")
        .withColumn("_end", end)
        .withColumn("_rank", F.col("_n") + F.row_number().over(Window.partitionBy("_part").orderBy("_at")) - 1)
        .withColumn(
            "shard",
            F.least(F.lit(shards - 1), F.floor(middle * F.lit(shards) / F.lit(2 * total))).cast("int"),
        )
        .select("doc_id", "size", "text_crc32", "shard", "_rank")
        .checkpoint()
    )
    first = cut.groupBy("shard").agg(F.min("_rank").alias("_first"))  # one row per shard
    return cut.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_rank") - F.col("_first")).cast("long").alias("slot")
    )
