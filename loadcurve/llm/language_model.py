"""Katz backoff language model over a whole corpus, and the scores it gives.

The corpus becomes blocks of numbered words. For each order of n-gram, every
block asks for the corpus-wide counts of its distinct n-grams: the questions
are dealt to buckets by history, each bucket merges the counts of all blocks
and answers each block in the order it asked. The answers are stored as one
table per order, so the model is never held in one place. A token is then
evaluated from the longest n-gram down: its Good-Turing discounted estimate if
training text has the n-gram, else the backoff weight of its history times the
estimate after the history without its first word. Backoff weights are exact, so
the probabilities after any history sum to one.

Words after a history are told apart by 48 bits of their hash, histories and
words by 64.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.words import Words, batches, encode, mix
from loadcurve.session import checkpoint_dir, scratch_path, ship_library

BLOCK_TOKENS = 1_500_000
BUCKET_TOKENS = 2_000_000
#: Words of the longest n-gram.
ORDER = 3
#: Counts above this one are reliable and stay undiscounted.
DISCOUNTED = 5

_END, _BEGIN = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x632BE59BD9B4E019)
_W48 = np.uint64((1 << 48) - 1)


def _pack(*arrays: np.ndarray) -> bytes:
    """Compressed bytes of several arrays, byte planes apart, since most high bytes are zero."""
    parts = []
    for a in arrays:
        planes = np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T).tobytes()
        data = pa.compress(planes, codec="zstd", asbytes=True)
        parts += [np.array([len(a), len(data)], np.int64).tobytes() + a.dtype.str[1:].encode().ljust(4), data]
    return b"".join(parts)


def _unpack(data: bytes) -> list[np.ndarray]:
    out, at = [], 0
    while at < len(data):
        n, size = np.frombuffer(data, np.int64, 2, at).tolist()
        kind = np.dtype(data[at + 16 : at + 20].decode().strip())
        at += 20
        planes = pa.decompress(data[at : at + size], n * kind.itemsize, codec="zstd", asbytes=True) if n else b""
        rows = np.frombuffer(planes, np.uint8).reshape(kind.itemsize, n).T
        out.append(np.ascontiguousarray(rows).reshape(-1).view(kind))
        at += size
    return out


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts: the share of each count 1 .. DISCOUNTED that seen events keep."""

    keep: tuple[float, ...]

    @classmethod
    def from_counts(cls, n: list[int]) -> Discounts:
        """``n[r - 1]``: how many n-grams occur r times, up to DISCOUNTED + 1.

        Where the counts are too few or too uneven for discounts between zero
        and one, every count gives up half an occurrence instead.
        """
        k = DISCOUNTED
        if all(n[: k + 1]):
            common = (k + 1) * n[k] / n[0]
            keep = [((r + 1) * n[r] / n[r - 1] / r - common) / (1 - common) if common != 1 else 0 for r in range(1, k + 1)]
            if all(0 < d < 1 for d in keep):
                return cls(tuple(keep))
        return cls(tuple((r - 0.5) / r for r in range(1, k + 1)))

    def table(self) -> np.ndarray:
        """Share kept by count, for counts 0 .. DISCOUNTED + 1; larger ones use the last."""
        return np.array([0.0, *self.keep, 1.0])

    def share(self, counts: np.ndarray) -> np.ndarray:
        return self.table()[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]

    def freed(self, few: np.ndarray) -> np.ndarray:
        """Occurrences given up by n-grams of which ``few[..., r - 1]`` occur r times."""
        r = np.arange(1, DISCOUNTED + 1)
        return few[..., :DISCOUNTED] @ ((1 - np.array(self.keep)) * r)


@dataclass(frozen=True)
class WordModel:
    """Estimates of single words. Unseen words share the freed probability.

    Their number is the lower bound that singletons and pairs suggest (Chao),
    so an unseen word is never likelier than a rare one.
    """

    tokens: int
    words: int
    discounts: Discounts
    unseen: float
    scale: float

    @classmethod
    def from_counts(cls, tokens: int, words: int, n: list[int]) -> WordModel:
        found = Discounts.from_counts(n)
        freed = float(found.freed(np.array(n, np.float64)))
        types = max(1.0, n[0] ** 2 / (2 * n[1]) if n[1] else n[0] * (n[0] - 1) / 2)
        # Without rare words to free anything, one more occurrence is set aside.
        total = tokens if freed > 0 else tokens + 1
        return cls(tokens, words, found, (freed or 1.0) / total / types, 1 / total)

    def chance(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounts.share(counts) * counts * self.scale, self.unseen)


def _make_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of whole documents: their words' keys by frequency, training counts and numbered tokens."""

    def block(number: int, ids: list, held: list, hashes: list, counts: list) -> pd.DataFrame:
        n_words = np.concatenate(counts)
        ends = np.cumsum(n_words + 1) - 1
        tokens = np.empty(int(n_words.sum()) + len(n_words), np.uint64)
        is_word = np.ones(len(tokens), bool)
        is_word[ends] = False
        tokens[is_word], tokens[ends] = np.concatenate(hashes), _END
        keys, own, seen = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-seen, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        own = place[own]
        train = np.repeat(~np.array(held, bool), n_words + 1)
        trained = np.bincount(own[train], minlength=len(keys))
        data = _pack(keys[order], trained.astype(np.uint32), own.astype(np.uint32))
        return pd.DataFrame(
            {"block": [number], "doc_ids": [ids], "held_out": [held], "lengths": [(n_words + 1).tolist()], "data": [data]}
        )

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        now, size = ([], [], [], []), 0
        as_batch = lambda frame: pa.RecordBatch.from_pandas(frame, schema, preserve_index=False)
        for batch in rows:
            texts = [encode(t, lower=True) for t in batch.column("text").to_pylist()]
            ids, held = batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist()
            for part in batches([len(t) for t in texts]):
                words = Words(texts[part])
                for old, new in zip(now, (ids[part], held[part])):
                    old.extend(new)
                now[2].append(words.hash)
                now[3].append(words.count)
                size += len(words.start) + len(words.count)
                if size >= BLOCK_TOKENS:
                    yield as_batch(block(number, *now))
                    number, now, size = number + 1, ([], [], [], []), 0
        if now[0]:
            yield as_batch(block(number, *now))

    id_type = docs.schema["doc_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema(
        [
            ("block", pa.int64()),
            ("doc_ids", pa.list_(to_arrow_type(id_type))),
            ("held_out", pa.list_(pa.bool_())),
            ("lengths", pa.list_(pa.int64())),
            ("data", pa.binary()),
        ]
    )
    return docs.select("doc_id", "text", "held_out").mapInArrow(
        run,
        f"block long, doc_ids array<{id_type.simpleString()}>, held_out array<boolean>, lengths array<long>, data binary",
    )


def _dealt(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, positions in it) for every bucket in use, in order."""
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    yield from zip(names.tolist(), np.split(order, starts[1:]))


_ANSWERS = "block long, bucket int, data binary, tokens long, words long, n array<long>, heavy array<struct<key:long,seen:double,few:array<long>>>"


def _answer_rows(asked: pd.DataFrame, answers: list[bytes], **totals) -> pd.DataFrame:
    """One row per asking block, and one with the bucket's totals."""
    rows = asked[["block", "bucket"]].assign(data=answers, tokens=None, words=None, n=None, heavy=None)
    last = {"block": None, "bucket": int(asked["bucket"].iloc[0]), "data": None, "tokens": None, "words": None, "heavy": None}
    return pd.concat([rows.astype(object), pd.DataFrame([last | totals], dtype=object)], ignore_index=True)


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2].tolist()


def _ask_words(buckets: int):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for block, data in zip(part["block"], part["data"]):
                keys, trained, _ = _unpack(data)
                dealt = list(_dealt((keys % np.uint64(buckets)).astype(np.int64)))
                yield pd.DataFrame(
                    {"block": block, "bucket": [b for b, _ in dealt], "data": [_pack(keys[i], trained[i]) for _, i in dealt]}
                )

    return run


def _merge_words(asked: pd.DataFrame) -> pd.DataFrame:
    asked = asked.sort_values("block")
    parts = [_unpack(d) for d in asked["data"]]
    keys, own = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    total = np.bincount(own, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.uint64)
    cuts = np.cumsum([len(p[0]) for p in parts])[:-1]
    return _answer_rows(
        asked,
        [_pack(x) for x in np.split(total[own], cuts)],
        tokens=int(total.sum()),
        words=int((total > 0).sum()),
        n=_count_of_counts(total),
    )


@dataclass
class _Grams:
    """Distinct n-grams of a block as (history, word), and where they are asked for.

    ``of_token`` is -1 for tokens with too few words before them. ``lower`` is
    the word's count for pairs, else its estimate after the shorter history.
    """

    keys: np.ndarray
    counts: np.ndarray
    history: np.ndarray
    word: np.ndarray
    lower: np.ndarray
    of_token: np.ndarray
    trained: np.ndarray
    spread: np.ndarray
    dealt: list[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class _Model:
    """What evaluating a block needs besides the answers it got."""

    buckets: int
    docs: int
    words: WordModel
    #: Per size from pairs on: discounts, and a broadcast of what frequent histories have seen and free.
    sizes: tuple


def _make_grams(keys, counts, history, words, tokens, lower, train, buckets: int) -> _Grams:
    """N-grams of every token's ``history`` (a position in ``keys``, or -1) and its word."""
    has = history >= 0
    codes, own = np.unique(history[has] * len(words) + tokens[has], return_inverse=True)
    of_token = np.full(len(tokens), -1)
    of_token[has] = own
    trained = np.bincount(own[train[has]], minlength=len(codes))
    of_gram = np.empty(len(codes), lower.dtype)
    of_gram[own] = lower[has]
    h, w = codes // len(words), codes % len(words)
    # A frequent history is split over as many buckets as its share needs.
    spread = 1 + counts * np.uint64(4) // np.uint64(BUCKET_TOKENS)
    bucket = (mix(keys)[h] + mix(words + np.uint64(1))[w] % spread[h]) % np.uint64(buckets)
    return _Grams(keys, counts, h, words[w], of_gram, of_token, trained, spread, list(_dealt(bucket.astype(np.int64))))


def _estimates(grams: _Grams, answers: pd.DataFrame, lower: np.ndarray, discounts: Discounts, heavy) -> tuple[np.ndarray, np.ndarray]:
    """Training count and probability of every n-gram, given the estimates after shorter histories."""
    total = np.empty(len(grams.history), np.float64)
    mass = np.zeros(len(grams.keys))
    few = np.zeros((len(grams.keys), DISCOUNTED))
    for (_, i), data in zip(grams.dealt, answers.sort_values("bucket")["data"], strict=True):
        counts, seen, rare = _unpack(data)
        total[i] = counts
        h = grams.history[i][_runs(grams.history[i])[0]]
        mass[h], few[h] = seen, rare.reshape(-1, DISCOUNTED)
    for h in np.flatnonzero(grams.spread > 1):
        mass[h], few[h] = heavy.value.get(int(grams.keys[h].view(np.int64)), (0.0, [0] * DISCOUNTED))
    # The backoff weight spreads what rare successors give up over all words
    # that never followed; without rare ones, one more occurrence is set aside.
    seen_times = grams.counts.astype(np.float64)
    freed = discounts.freed(few)
    spare = (freed == 0) & (seen_times > 0)
    base = np.maximum(seen_times + spare, 1)
    backoff = np.where(seen_times > 0, (freed + spare) / base / np.maximum(1 - mass, 1e-12), 1.0)
    chance = np.where(total > 0, discounts.share(total) * total / base[grams.history], backoff[grams.history] * lower)
    return total, chance


def _block_grams(
    block: pd.Series, answers: pd.DataFrame, model: _Model, longer: bool
) -> tuple[_Grams | None, np.ndarray, np.ndarray]:
    """Every token's word count and estimate by ``model``, after the n-grams one size longer if wanted."""
    words, _, tokens = _unpack(block["data"])
    counts = np.empty(len(words) + 1, np.uint64)
    own = answers[answers["size"] == 1].sort_values("bucket")["data"]
    for (_, where), data in zip(_dealt((words % np.uint64(model.buckets)).astype(np.int64)), own, strict=True):
        counts[where] = _unpack(data)[0]
    # A text's start is one more history, seen once per training document.
    words, counts[-1] = np.append(words, _BEGIN), model.docs
    lengths = np.asarray(block["lengths"], np.int64)
    starts = np.cumsum(lengths) - lengths
    train = np.repeat(~np.asarray(block["held_out"], bool), lengths)
    tokens = tokens.astype(np.int64)
    known = counts[tokens]
    before = lambda own, first: np.where(np.isin(np.arange(len(own)), starts), first, np.roll(own, 1))
    best = model.words.chance(known.astype(np.float64))
    grams = None
    if model.sizes or longer:
        grams = _make_grams(words, counts, before(tokens, len(words) - 1), words, tokens, known, train, model.buckets)
    for size, (discounts, heavy) in enumerate(model.sizes, 2):
        lower = model.words.chance(grams.lower.astype(np.float64)) if size == 2 else grams.lower
        total, chance = _estimates(grams, answers[answers["size"] == size], lower, discounts, heavy)
        has = grams.of_token >= 0
        best[has] = chance[grams.of_token[has]]
        if size > len(model.sizes) and not longer:
            break
        keys = mix(mix(grams.keys)[grams.history] + grams.word * np.uint64(0x9E3779B97F4A7C15))
        history = before(grams.of_token, -1)
        grams = _make_grams(keys, total.astype(np.uint64), history, words, tokens, best, train, model.buckets)
    return grams, known, best


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return starts, np.diff(np.append(starts, len(values)))


def _ask_grams(model: _Model):
    def run(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        grams, _, _ = _block_grams(blocks.iloc[0], answers, model, longer=True)
        # Only n-grams seen in training need the estimate, and a block that has seen them tells it.
        lower = np.where(grams.trained > 0, grams.lower, grams.lower.dtype.type(0))
        rows = []
        for _, i in grams.dealt:
            h, w = grams.history[i], grams.word[i] & _W48
            starts, sizes = _runs(h)
            rows.append(
                _pack(
                    grams.keys[h[starts]],
                    sizes.astype(np.uint32),
                    (grams.spread[h[starts]] > 1).astype(np.uint8),
                    (w >> np.uint64(32)).astype(np.uint16),
                    w.astype(np.uint32),
                    grams.trained[i].astype(np.uint32),
                    lower[i],
                )
            )
        return pd.DataFrame({"block": blocks["block"].iloc[0], "bucket": [b for b, _ in grams.dealt], "data": rows})

    return run


def _merge_grams(words: WordModel, size: int):
    """Count n-grams over all blocks; per history, sum what its seen words have and free."""

    def run(asked: pd.DataFrame) -> pd.DataFrame:
        asked = asked.sort_values("block")
        parts = [_unpack(d) for d in asked["data"]]
        column = lambda i: np.concatenate([p[i] for p in parts])
        run_keys, sizes, heavy = column(0), column(1).astype(np.int64), column(2)
        histories, run_history = np.unique(run_keys, return_inverse=True)
        of_pair = np.repeat(run_history, sizes)
        word = (column(3).astype(np.uint64) << np.uint64(32)) | column(4)
        code = mix(histories)[of_pair] + word * np.uint64(0x9E3779B97F4A7C15)
        codes, first, own = np.unique(code, return_index=True, return_inverse=True)
        total = np.bincount(own, column(5), len(codes)).astype(np.uint64)
        seen = total > 0
        owner = of_pair[first][seen]
        lower = np.zeros(len(codes), parts[0][6].dtype)
        np.maximum.at(lower, own, column(6))
        chance = words.chance(lower[seen]) if size == 2 else lower[seen]
        mass = np.bincount(owner, chance, len(histories))
        few = np.zeros((len(histories), DISCOUNTED + 1), np.uint32)
        np.add.at(few, (owner, np.minimum(total[seen], DISCOUNTED + 1).astype(np.int64) - 1), 1)
        rows, pair_at, run_at = [], 0, 0
        for part in parts:
            n, r = len(part[4]), run_history[run_at : run_at + len(part[0])]
            rows.append(_pack(total[own[pair_at : pair_at + n]].astype(np.uint32), mass[r], few[r, :DISCOUNTED].reshape(-1)))
            pair_at, run_at = pair_at + n, run_at + len(part[0])
        shared = np.unique(run_history[heavy > 0])
        partial = [
            {"key": int(histories[h].view(np.int64)), "seen": float(mass[h]), "few": few[h, :DISCOUNTED].tolist()} for h in shared
        ]
        return _answer_rows(asked, rows, tokens=int(total.sum()), words=int(seen.sum()), n=_count_of_counts(total), heavy=partial)

    return run


def _evaluate(model: _Model):
    def run(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = blocks.iloc[0]
        _, counts, chance = _block_grams(block, answers, model, longer=False)
        lengths = np.asarray(block["lengths"], np.int64)
        starts = np.cumsum(lengths) - lengths
        base_logs = np.log10(counts.astype(np.float64) + 1) - math.log10(model.words.tokens + model.words.words + 1)
        sums = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame(
            {
                "doc_id": list(block["doc_ids"]),
                "held_out": list(block["held_out"]),
                "n_tokens": lengths,
                "n_known": sums((counts > 0).astype(np.int64)),
                "train_tokens": model.words.tokens,
                "base_score": sums(base_logs),
                "score": sums(np.log10(chance)),
            }
        )

    return run


def _totals(answers: DataFrame) -> tuple[int, int, list[int]]:
    """Tokens, distinct n-grams and counts of counts over all buckets."""
    row = answers.where("block is null").agg(
        F.sum("tokens"), F.sum("words"), *[F.sum(F.get("n", F.lit(r))) for r in range(DISCOUNTED + 1)]
    ).first()
    tokens, words, *n = [int(x or 0) for x in row]
    return tokens, words, n


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows not held out.

    ``docs`` needs doc_id, text and held_out (null: not held out). Tokens are
    words in lower case (A-Z only) and one end per text; a null or empty text
    is its end alone. Returns doc_id, held_out, n_tokens, n_known (tokens that
    occur in training), train_tokens, base_score (add-one estimate of single
    words) and score. Repeated rows are learnt and scored as often as they
    occur. The counts are those of the whole corpus, whatever its size. ``order``
    is the number of words in the longest n-gram.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_library(spark)
    path = scratch_path(spark, "ngrams")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    blocks = stored(_make_blocks(docs.withColumn("held_out", F.coalesce("held_out", F.lit(False)))), "blocks")
    size = blocks.agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)),
        F.sum(F.size(F.filter("held_out", lambda h: ~h))),
    ).first()
    tokens, train_docs = int(size[0] or 0), int(size[1] or 0)
    buckets = max(1, -(-tokens // BUCKET_TOKENS))
    asked = "block long, bucket int, data binary"

    questions = blocks.select("block", "data").mapInPandas(_ask_words(buckets), asked)
    words = stored(questions.groupBy("bucket").applyInPandas(_merge_words, _ANSWERS), "size=1")
    model = _Model(buckets, train_docs, WordModel.from_counts(*_totals(words)), ())

    by_block = lambda table: table.groupBy("block")
    answered = lambda table, size: table.where("block is not null").select(
        "block", "bucket", "data", F.lit(size).alias("size")
    )
    answers = answered(words, 1)
    for size in range(2, order + 1):
        questions = by_block(blocks).cogroup(by_block(answers)).applyInPandas(_ask_grams(model), asked)
        merged = questions.groupBy("bucket").applyInPandas(_merge_grams(model.words, size), _ANSWERS)
        grams = stored(merged, f"size={size}")
        # Frequent histories lie in several buckets; there are at most four per bucket.
        partial = grams.select(F.explode("heavy").alias("h")).groupBy("h.key").agg(
            F.sum("h.seen"), *[F.sum(F.get("h.few", F.lit(r))) for r in range(DISCOUNTED)]
        )
        heavy = spark.sparkContext.broadcast({key: (seen, few) for key, seen, *few in partial.collect()})
        discounts = Discounts.from_counts(_totals(grams)[2])
        model = replace(model, sizes=(*model.sizes, (discounts, heavy)))
        answers = answers.unionByName(answered(grams, size))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return by_block(blocks).cogroup(by_block(answers)).applyInPandas(
        _evaluate(model),
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
