"""Byte-level BPE encoding and decoding by recursive SQL inside Spark tasks.

Each Python worker opens an in-memory DuckDB database that holds the merges of
the vocabulary. Words that the worker has not met yet become rows with their
tokens and the ranks at which neighbours merge. A recursive query contracts each
word's leftmost pair of smallest rank, until no pair of the word merges.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadcurve.llm.memo import Memo, byte_level_pieces
from loadcurve.session import ship_library

#: How the published vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DATABASE_MEMORY = "300MB"
#: Pieces that a worker remembers, some 300 bytes each.
KNOWN_PIECES = 800_000
TEXTS_AT_ONCE = 1000
WORDS_AT_ONCE = 20_000
STATE_ROWS = 4_000_000

# ``ranks`` holds, for each token, the rank at which it merges with the next one.
# A merge changes two of them only, so a step looks up two pairs per word. Each
# list of tokens starts and ends with -1, which merges with nothing.
CONTRACT_SQL = """
WITH RECURSIVE state(step, word, ids, ranks, best) AS (
    SELECT 0, word, ids, ranks, list_min(ranks) FROM symbols
    UNION ALL
    SELECT step + 1, word, ids, ranks, list_min(ranks) FROM (
        SELECT s.step, s.word,
            s.ids[:s.pos - 1] || [s.best] || s.ids[s.pos + 2:] AS ids,
            s.ranks[:s.pos - 2] || [l.merged, r.merged] || s.ranks[s.pos + 2:] AS ranks
        FROM (
            SELECT *, list_position(ranks, best) AS pos FROM state WHERE best IS NOT NULL AND step < $steps
        ) s
        LEFT JOIN merges l ON l.pair = s.ids[s.pos - 1]::BIGINT * 4294967296 + s.best
        LEFT JOIN merges r ON r.pair = s.best::BIGINT * 4294967296 + s.ids[s.pos + 2]
    )
)
SELECT word, ids, ranks, best IS NULL AS done FROM state WHERE best IS NULL OR step = $steps
"""


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class BytePairCodec:
    """Encodes and decodes batches of words with one DuckDB database."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": DATABASE_MEMORY})
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pair, merged = zip(*pairs) if pairs else ((), ())
        self.db.register("incoming", pa.table({"pair": pa.array(pair, pa.int64()), "merged": pa.array(merged, pa.int32())}))
        self.db.execute("CREATE TEMP TABLE merges AS SELECT * FROM incoming")
        # The tokens of single bytes, and the ranks of two bytes in a row.
        single = [bytes([i]) for i in range(256)]
        self.of_byte = np.array([ranks.get(x, -1) for x in single], np.int32)
        self.of_two = np.array([[ranks.get(x + y, -1) for y in single] for x in single], np.int32)

    def _symbols(self, words: Sequence[bytes], numbers: Sequence[int]) -> pa.Table:
        """One row per word: its number, the tokens of its bytes and the ranks of neighbours."""
        data = np.frombuffer(b"".join([b"\0" + w + b"\0" for w in words]), np.uint8)
        ends = np.cumsum([len(w) + 2 for w in words], dtype=np.int64)
        starts = np.r_[0, ends[:-1]]
        ids, ranks = self.of_byte[data], np.full(len(data), -1, np.int32)
        ids[starts] = ids[ends - 1] = -1
        ranks[:-1] = self.of_two[data[:-1], data[1:]]
        ranks[starts] = ranks[ends - 1] = ranks[ends - 2] = -1
        offsets = pa.array(np.r_[0, ends], pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, x) for x in (pa.array(ids), pa.array(ranks, mask=ranks < 0))]
        return pa.table([pa.array(numbers, pa.int64()), *lists], ["word", "ids", "ranks"])

    def encode(self, words: Sequence[bytes]) -> list[list[int]]:
        """Token ids of each word."""
        # A word that is a token itself is that token, as the format defines.
        found = [[self.ranks[w]] if w in self.ranks else [] for w in words]
        numbers = [i for i, ids in enumerate(found) if not ids and words[i]]
        symbols = self._symbols([words[i] for i in numbers], numbers) if numbers else ()
        while len(symbols):
            # All steps of a recursion are kept, so a very long word takes several.
            steps = max(8, STATE_ROWS // len(symbols["ids"].combine_chunks().flatten()))
            self.db.register("symbols", symbols)
            rows = self.db.sql(CONTRACT_SQL, params={"steps": steps}).to_arrow_table()
            done = rows.filter(rows["done"])
            ids = done["ids"].combine_chunks()
            flat, ends = ids.flatten().to_numpy().tolist(), np.cumsum(ids.value_lengths().to_numpy()).tolist()
            for word, start, end in zip(done["word"].to_pylist(), [0, *ends], ends):
                found[word] = flat[start + 1 : end - 1]
            symbols = rows.filter(pc.invert(rows["done"])).select(["word", "ids", "ranks"])
        return found

    def decode(self, ids: Sequence[Sequence[int]]) -> list[bytes]:
        """Bytes of each token sequence."""
        return [b"".join([self.tokens[i] for i in own]) for own in ids]


class TextCodec:
    """Whole texts through a codec and a bounded memory of space-separated pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex

        self.codec, self.split = BytePairCodec(ranks), regex.compile(pattern)
        self.memo = Memo(self._encode_pieces, KNOWN_PIECES)

    def _encode_words(self, words: list[str]) -> Iterator[tuple[bytes, bytes]]:
        for at in range(0, len(words), WORDS_AT_ONCE):
            ids = self.codec.encode([w.encode("utf-8", "surrogatepass") for w in words[at : at + WORDS_AT_ONCE]])
            flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            ends = [4 * n for n in accumulate(map(len, ids))]
            for start, end, data in zip([0, *ends], ends, self.codec.decode(ids)):
                yield flat[start:end], data

    def _encode_pieces(self, pieces: list[str]) -> Iterator[tuple[bytes, bytes]]:
        parts = [self.split.findall(p) for p in pieces]
        words = list({w for part in parts for w in part})
        found = dict(zip(words, self._encode_words(words), strict=True))
        for part in parts:
            yield found[part[0]] if len(part) == 1 else tuple(map(b"".join, zip(*[found[w] for w in part])))

    def convert(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """(ids as little-endian 32-bit integers, bytes decoded from them) of each text."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            parts = [byte_level_pieces(t) for t in texts[at : at + TEXTS_AT_ONCE]]
            # New words of many texts meet the database together.
            self.memo.learn(p for part in parts for p in part)
            for part in parts:
                found = self.memo.get(part)
                yield b"".join([f[0] for f in found]), b"".join([f[1] for f in found])


#: The codec of this Python worker, with the digest of its vocabulary. Tasks that
#: follow each other in a worker share its database and its memory of words.
_CODEC: dict[bytes, TextCodec] = {}


def worker_codec(ranks: bytes) -> TextCodec:
    """The codec for a vocabulary file, built once per Python worker."""
    key = hashlib.sha256(ranks).digest()
    if key not in _CODEC:
        _CODEC.clear()
        _CODEC[key] = TextCodec(read_ranks(ranks))
    return _CODEC[key]


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every row of ``docs``.

    Special strings are ordinary text. A null or empty text has no tokens and
    the digests of no bytes.
    """
    ship_library(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def convert(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(model.value)
        for batch in rows:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            out = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(data).hexdigest())
                for ids, data in codec.convert(texts)
            ]
            n, ids, data = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(data, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        convert, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
