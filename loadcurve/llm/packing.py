"""Packing of tokenised documents into fixed-length training sequences.

A document is tokenised once and cut there into pieces of at most one sequence;
only lengths and checksums travel further. Whole-sequence pieces need no
packing. The others are dealt at random into groups, and each group packs its
pieces longest first into the first sequence with room, found through a
tournament tree of free space in a logarithmic number of steps.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.byte_bpe import SPLIT_PATTERN
from loadcurve.llm.memo import Memo, byte_level_pieces
from loadcurve.session import checkpoint_dir, ship_library

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
GROUP_PIECES = 20_000
SEED = 11

#: The pre-tokeniser that SPLIT_PATTERN describes.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}

_PIECES = "start long, length long, ids_crc32 long, doc_tokens long"
_LOCAL_BITS = 24


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece by first fit, in the order given.

    The tree's leaves hold the free space of every bin, its inner nodes the
    larger one of their children; going down to the leftmost leaf with enough
    room finds the first bin that fits.
    """
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.empty(n, np.int64), np.empty(n, np.int64)
    for i, length in enumerate(lengths):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def load_tokenizer(spark, path: str):
    """Read a tokeniser file once and share its text, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def same_vocabulary(model: dict):
    """A faster encoder with the ids of a byte-level BPE tokeniser file, or None.

    It merges by id, which is right only where the file lists its merges in the
    order of the ids they make; any other file keeps its own library.
    """
    import tiktoken

    vocabulary = model["model"]["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
    made = [vocabulary["".join(pair)] for pair in pairs]
    plain = model["normalizer"] is None and model["pre_tokenizer"] == BYTE_LEVEL
    if not plain or made != sorted(set(made)) or len(made) + 256 != len(vocabulary) or (made and made[0] < 256):
        return None
    # Printable bytes stand for themselves in the file, the others from U+0100 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = (b for b in range(256) if b not in printable)
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
    return tiktoken.Encoding("same", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id with one row per piece: start, length, ids_crc32, doc_tokens.

    Every document ends with the end token; a null or empty text is that token
    alone. Cuts fall at multiples of ``capacity``.
    """
    ship_library(docs.sparkSession)
    model = load_tokenizer(docs.sparkSession, tokenizer_path)

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model.value)
        fast = same_vocabulary(json.loads(model.value))

        def ids_of(words: list[str]) -> Iterator[bytes]:
            for word in words:  # special strings are the tokeniser's own matter
                special = fast is None or "<|" in word
                ids = tokenizer.encode(word, add_special_tokens=False).ids if special else fast.encode_ordinary(word)
                yield np.array(ids, "<u4").tobytes()

        memo, end = Memo(ids_of), np.array([END_TOKEN], "<u4").tobytes()
        for batch in rows:
            where, out = [], []
            for row, text in enumerate(batch.column("text")):
                ids = b"".join(memo.get(byte_level_pieces(text.as_py() or ""))) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    where.append(row)
                    out.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = np.array(out, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(where, pa.int64())), *map(pa.array, columns)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, {_PIECES}")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Every piece of ``docs`` with its sequence_id and offset there.

    A sequence holds at most ``capacity`` tokens without gaps between its
    pieces. Repeated rows are packed like other rows. Needs doc_id and text.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = tokenized_pieces(docs, tokenizer_path, capacity).checkpoint()
    groups = max(1, -(-pieces.where(F.col("length") < capacity).count() // group_pieces))
    # The row number keeps repeated rows apart and spreads them over groups.
    keyed = pieces.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "group", F.pmod(F.xxhash64("row", F.lit(SEED)), F.lit(groups))
    )

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row"], ascending=[False, True])
        bins, offsets = first_fit(group["length"].tolist(), capacity)
        return group.assign(sequence_id=group["group"] * 2**_LOCAL_BITS + bins, offset=offsets)[out]

    out = [*pieces.columns, "sequence_id", "offset"]
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {_PIECES}, sequence_id long, offset long"
    packed = keyed.where(F.col("length") < capacity).groupBy("group").applyInPandas(pack, schema)
    full = keyed.where(F.col("length") == capacity).select(
        *pieces.columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.unionByName(full)
