"""Quality scores from word vectors that the corpus itself teaches.

Random indexing gives every word slot a fixed sparse index vector and sums, over
the whole corpus, the index vectors of the words around each occurrence. Words of
alike surroundings get alike vectors, so words that no labelled document holds
still tell something. A document is the mean of its word vectors beside their mean
absolute change from word to word, which falls when a text repeats itself. A
network with one hidden layer learns from labelled documents, and a temperature
fitted on documents it has not seen turns its outputs into calibrated chances.

The word table has a fixed number of slots, to which words are hashed, so it keeps
its size on any corpus. Labels are taken from a bounded sample; all else covers
every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.words import Words, batches, encode
from loadcurve.session import checkpoint_dir, ship_library

SLOTS = 1 << 15
DIMENSIONS = 64
INDEX_ENTRIES = 8
REACH = 2
#: Labelled documents that the network is fitted on at most, drawn by a hash of doc_id.
TRAINING_ROWS = 20_000
HIDDEN = 32
EPOCHS = 40
THRESHOLD = 0.7

_BATCH_BYTES = 1 << 20
_CLASS = np.full(256, 1, np.int8)  # letters, digits and all bytes beyond ASCII
_CLASS[:128] = [0 if chr(b).isspace() or b < 32 else 1 if chr(b).isalnum() else 2 for b in range(128)]


class Tokens(Words):
    """Words with runs of ASCII punctuation told apart from letters and digits."""

    def __init__(self, texts: Sequence[bytes]):
        super().__init__(texts)
        kinds = np.zeros(len(self.data) + 2, np.int8)
        kinds[1:-1] = _CLASS[self.data]
        edges = np.flatnonzero(np.diff(kinds))
        solid = kinds[edges + 1] > 0
        self.start, self.end = edges[solid], np.append(edges, 0)[1:][solid]
        self.first = np.append(np.searchsorted(self.start, self.text_start), len(self.start))
        self.count = np.diff(self.first)

    def slots(self) -> np.ndarray:
        return (self.hash & np.uint64(SLOTS - 1)).astype(np.int32)


def index_vectors(seed: int = 7) -> np.ndarray:
    """The fixed index vector of every slot: a few entries of 1 or -1; the slot after the last has none."""
    draw = np.random.default_rng(seed)
    places = draw.random((SLOTS, DIMENSIONS)).argpartition(INDEX_ENTRIES, axis=1)[:, :INDEX_ENTRIES]
    out = np.zeros((SLOTS + 1, DIMENSIONS), np.int8)
    np.put_along_axis(out[:-1], places, draw.choice(np.array([-1, 1], np.int8), places.shape), axis=1)
    return out


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[bytes]]]:
    texts = [encode(t) for t in batch.column("text").to_pylist()]
    for part in batches([len(t) for t in texts], _BATCH_BYTES):
        yield part, texts[part]


def add_contexts(total: np.ndarray, texts: Sequence[bytes], index: np.ndarray) -> None:
    """Add to each word's row the index vectors of the words up to ``REACH`` places away in its text."""
    tokens = Tokens(texts)
    if not len(tokens.start):
        return
    apart = REACH * tokens.text_of_word() + REACH  # empty places keep texts apart
    slots = np.full(len(apart) + REACH * (len(texts) + 1), SLOTS, np.int32)
    at = np.arange(len(apart)) + apart
    slots[at] = own = tokens.slots()
    near = index[slots]
    around = sum(near[at + step] for step in range(-REACH, REACH + 1) if step)
    order = np.argsort(own, kind="stable")
    starts = np.flatnonzero(np.diff(own[order], prepend=-1))
    total[own[order][starts]] += np.add.reduceat(around[order], starts, axis=0, dtype=np.int32)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of all slots, of length one, from every text of ``docs``.

    The average vector, which all words share, is taken out; words never seen get zeros.
    """
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def contexts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, index = np.zeros((SLOTS, DIMENSIONS), np.int32), index_vectors()
        for batch in rows:
            for _, texts in _texts(batch):
                add_contexts(total, texts, index)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, total[used].T)], ["slot", *names])

    parts = docs.select("text").mapInArrow(contexts, ", ".join(["slot int", *[f"{n} int" for n in names]]))
    sums = parts.groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toArrow()  # at most one row per slot
    vectors = np.zeros((SLOTS + 1, DIMENSIONS), np.float32)
    if sums.num_rows:
        found = np.stack([sums[n].to_numpy() for n in names], axis=1).astype(float)
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        found -= found.mean(axis=0)
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        vectors[sums["slot"].to_numpy()] = found
    return vectors


def pool_texts(texts: Sequence[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean absolute change between neighbouring words; zeros without words."""
    tokens = Tokens(texts)
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    some = np.flatnonzero(tokens.count)
    if len(some):
        words, first, count = vectors[tokens.slots()], tokens.first[some], tokens.count[some, None]
        out[some, :DIMENSIONS] = np.add.reduceat(words, first, axis=0) / count
        change = np.zeros_like(words)
        np.abs(np.subtract(words[1:], words[:-1], out=change[1:]), out=change[1:])
        change[first] = 0
        out[some, DIMENSIONS:] = np.add.reduceat(change, first, axis=0) / np.maximum(count - 1, 1)
    return out


@dataclass
class Network:
    """Two layers of weights and the temperature that calibrates their output."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.spread @ w1 + b1) @ w2 + b2

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 1, epochs: int = EPOCHS, decay: float = 1e-4) -> Network:
    """Fit on four fifths of the rows by Adam, and the temperature on the rest.

    Without rows, or with one class only, every text gets about that class's share.
    """
    draw, n = np.random.default_rng(seed), len(x)
    spread = x.std(axis=0) + 1e-3 if n else np.ones(x.shape[1])
    shapes = [(x.shape[1], HIDDEN), (HIDDEN,), (HIDDEN,), ()]
    weights = [draw.normal(0, 1 / np.sqrt(s[0]), s) if len(s) == 2 else np.zeros(s) for s in shapes]
    share = (y.sum() + 1) / (n + 2)
    weights[3] = np.array(np.log(share / (1 - share)))
    net = Network(x.mean(axis=0) if n else np.zeros(x.shape[1]), spread, weights)
    if not 0 < y.sum() < n:
        return net
    weights[2] = draw.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN)
    order = draw.permutation(n)
    kept, rest = order[n // 5 :], order[: n // 5]
    inputs = (x - net.mean) / net.spread
    first, second, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for _ in range(epochs):
        order = draw.permutation(kept)
        for at in range(0, len(order), 128):
            rows = order[at : at + 128]
            w1, b1, w2, b2 = net.weights
            hidden = np.tanh(inputs[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -500, 500))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden**2)
            slopes = [inputs[rows].T @ back + decay * w1, back.sum(axis=0), hidden.T @ error + decay * w2, error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                net.weights[i] = net.weights[i] - 0.003 * move
    if len(rest):
        logits, truth = net.logits(x[rest]), 2 * y[rest] - 1
        grid = np.exp(np.linspace(np.log(0.25), np.log(20), 200))
        net.temperature = float(min(grid, key=lambda t: np.logaddexp(0, -truth * logits / t).mean()))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The chance that each document is good, learned from labelled ones.

    ``docs`` needs doc_id, text and held_out (labels of such rows are never
    used); ``labels`` needs doc_id and quality (1 is good). Returns doc_id,
    held_out, score (0 to 1) and predicted (1 from ``threshold`` on). Null texts
    count as empty, and empty texts get a score like all others. Repeated rows
    keep a row each; a doc_id with contradicting labels counts as poor. Without
    labels every document scores one half.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_library(spark)
    vectors = spark.sparkContext.broadcast(learn_word_vectors(docs))  # SLOTS x DIMENSIONS numbers

    def pool(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part, texts in _texts(batch):
                own = batch.slice(part.start, part.stop - part.start)
                pooled = pa.FixedSizeListArray.from_arrays(pool_texts(texts, vectors.value).ravel(), 2 * DIMENSIONS)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("held_out"), pooled.cast(pa.list_(pa.float32()))],
                    ["doc_id", "held_out", "pooled"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    pooled = (
        docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
        .mapInArrow(pool, f"doc_id {kind}, held_out boolean, pooled array<float>")
        .checkpoint()
    )
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = (
        pooled.where("not held_out")
        .select("doc_id")
        .distinct()
        .join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_ROWS)
    )
    sample = pooled.where("not held_out").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).toArrow()
    sample = sample.sort_by("doc_id")
    x = np.array(sample["pooled"].to_pylist(), float).reshape(-1, 2 * DIMENSIONS)
    net = fit_network(x, sample["quality"].to_numpy().astype(float))

    def judge(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            x = batch.column("pooled").flatten().to_numpy().reshape(-1, 2 * DIMENSIONS)
            score = net.chances(x.astype(float))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    return pooled.mapInArrow(judge, f"doc_id {kind}, held_out boolean, score double, predicted int")
