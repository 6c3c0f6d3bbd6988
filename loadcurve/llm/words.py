"""Vectorised word and shingle hashing of whole texts inside Spark tasks.

A word is a run of bytes without ASCII white space (0x20, 0x09-0x0D). Texts of
a batch are joined into one buffer and hashed together: prefix sums of
``byte * R**position`` modulo 2**64 give the hash of any span in two lookups,
so the cost is a few array passes instead of a Python call per word. Hashes
depend only on the word's bytes, never on the batch that held it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_R = 0x9E3779B97F4A7C15 | 1
_R_INV = pow(_R, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table is kept per worker."""
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        table = _POWERS[base] = np.cumprod(steps)
    return table


def key_without_id(*columns: str) -> Column:
    """Digest of ``columns`` that tells rows without a doc_id apart; null in rows that have one."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.when(F.col("doc_id").isNull(), F.sha2(F.concat_ws("\0", *values), 256))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def encode(text: str | None, lower: bool = False) -> bytes:
    """UTF-8 bytes of a text; null gives none. ``lower`` changes A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.lower() if lower else data


class Words:
    """Words of a batch of texts, in order: spans, text number and 64-bit hash."""

    def __init__(self, texts: Sequence[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.data = np.frombuffer(b"\n".join(texts), np.uint8)
        ends = np.cumsum(lengths + 1)
        self.text_start, self.text_end = ends - lengths - 1, ends - 1
        solid = np.zeros(len(self.data) + 2, np.int8)
        solid[1:-1] = ~_SPACE[self.data]
        edges = np.flatnonzero(np.diff(solid))
        self.start, self.end = edges[::2], edges[1::2]
        first = np.searchsorted(self.start, self.text_start)
        self.first = np.append(first, len(self.start))
        self.count = np.diff(self.first)
        self._hash: np.ndarray | None = None

    @property
    def hash(self) -> np.ndarray:
        if self._hash is None:
            self._hash = np.empty(len(self.start), np.uint64)
            at = 0
            while at < len(self.start):  # blocks end between words, which bounds the tables
                base = self.start[at]
                stop = max(at + 1, int(np.searchsorted(self.end, base + BLOCK_BYTES, "right")))
                self._hash[at:stop] = self._span_hashes(
                    base, self.start[at:stop] - base, self.end[at:stop] - base
                )
                at = stop
        return self._hash

    def _span_hashes(self, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        n = int(end[-1])
        sums = np.zeros(n + 1, np.uint64)
        values = self.data[base : base + n].astype(np.uint64) + np.uint64(1)
        np.cumsum(values * _powers(_R, n)[:n], out=sums[1:])
        return mix((sums[end] - sums[start]) * _powers(_R_INV, n)[start])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.count)), self.count)

    def windows(self, size: int = SHINGLE_WORDS, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(hash, first word) of every window of ``size`` words inside one text.

        With ``whole_if_short`` a text with fewer words, but at least one, gives
        its whole word sequence as a single window.
        """
        h, n = self.hash, len(self.start)
        room = np.repeat(self.first[1:], self.count) - np.arange(n)
        at = np.flatnonzero(room >= size)
        rolled = np.zeros(len(at), np.uint64)
        for i in range(size):
            rolled = (rolled + h[at + i]) * _STEP
        if whole_if_short:
            few = np.flatnonzero((self.count > 0) & (self.count < size))
            start, value = self.first[few], np.zeros(len(few), np.uint64)
            for i in range(size - 1):
                use = i < self.count[few]
                value = np.where(use, (value + h[np.minimum(start + i, n - 1)]) * _STEP, value)
            order = np.argsort(np.append(at, start), kind="stable")
            at, rolled = np.append(at, start)[order], np.append(rolled, value)[order]
        return mix(rolled), at


def shingle_sets(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Sorted distinct word-shingle hashes of each text; empty without words."""
    words = Words(texts)
    hashes, at = words.windows(whole_if_short=True)
    cuts = np.searchsorted(at, words.first)
    return [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def batches(sizes: Sequence[int], limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut rows into runs of about ``limit`` bytes, so that arrays stay small."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size + 1
    if start < len(sizes):
        yield slice(start, len(sizes))
