"""Quality rules whose cutoffs carry a guarantee on rejected good documents.

Every rule compares one measured rate of a document with a cutoff. Cutoffs are
not guessed: labelled documents that the rules have never seen serve as a
holdout, and a cutoff is used only where an exact binomial bound shows, for one
stratum (language), that all rules together reject at most
``max_false_rejection`` of the good documents. Each stratum tightens the cutoffs
one by one in a fixed order and stops at the first step that fails, which needs
no correction inside the sequence; the strata share the error probability by
Bonferroni's correction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.columns import set_aside
from loadcurve.llm.words import SHINGLE_WORDS, Words, batches, encode, key_without_id, mix
from loadcurve.session import checkpoint_dir, ship_library

#: Rates per document, each with the cutoffs tried, from lenient to strict.
RULES: dict[str, tuple[float, ...]] = {
    "symbol_share": (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05),
    "mean_word_chars": (40.0, 30.0, 20.0, 16.0, 13.0),
    "repeated_word_share": (0.19, 0.18, 0.17, 0.16, 0.15),
    "duplicate_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
}
#: The order in which cutoffs are tightened: the lenient half of every rule, then
#: the strict halves, so that no rule stops before the others have a cutoff. Rules
#: on repetition come last, as ordinary text repeats itself too.
STEPS: tuple[tuple[str, float], ...] = (
    *((rule, cut) for rule, cuts in RULES.items() for cut in cuts[: len(cuts) // 2]),
    *((rule, cut) for rule, cuts in RULES.items() for cut in cuts[len(cuts) // 2 :]),
)
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_FALSE_REJECTION = 0.02
ERROR_PROBABILITY = 0.05

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_CHAR = np.ones(256, np.int64)
_CHAR[0x80:0xC0] = 0  # continuation bytes belong to the code point before them
_CHAR[[9, 10, 11, 12, 13, 32]] = 0


def _line_counts(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and those of them equal to an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines), len(lines) - len(set(lines))


def measure_texts(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Counts of each text that the rules are made of; zero for a text without words."""
    words = Words(texts)
    n = len(texts)
    sums = lambda table: np.diff(
        np.concatenate([[0], np.cumsum(table[words.data])])[np.append(words.text_start, len(words.data))]
    )
    out = {"n_words": words.count, "word_chars": sums(_CHAR), "n_symbols": sums(_SYMBOL)}
    lines = np.array([_line_counts(t) for t in texts], np.int64).reshape(n, 2)
    out["n_dup_lines"], out["n_lines"] = lines[:, 1], lines[:, 0]

    hashes, first = words.windows()
    text = words.text_of_word()
    own = mix(hashes ^ mix(text[first].astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(own)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    hit = first[np.isin(own, twice)] if len(twice) else first[:0]
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + SHINGLE_WORDS, -1)
    covered = np.cumsum(cover)[:-1] > 0
    out["n_repeat_words"] = np.bincount(text[covered], minlength=n)
    return out


def measure_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, plus the counts of every whole text.

    Needs a ``text`` column; a null text counts as empty. Columns of ``docs``
    with the name of a count are replaced.
    """
    ship_library(docs.sparkSession)
    names = [f.split()[0] for f in _MEASURES.split(", ")]
    kept = [c for c in docs.columns if c != "text" and c.lower() not in names]

    def measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [encode(t) for t in batch.column("text").to_pylist()]
            for part in batches([len(t) for t in texts]):
                counts = measure_texts(texts[part])
                own = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [own.column(c) for c in kept] + [pa.array(counts[c], pa.int64()) for c in names],
                    [*kept, *names],
                )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]
    return docs.select(*kept, "text").mapInArrow(measure, ", ".join([*fields, _MEASURES]))


def _log_binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed from its largest term down."""
    if p <= 0:
        return 1.0
    i = np.arange(k, -1, -1)
    logs = np.array([math.lgamma(n + 1) - math.lgamma(x + 1) - math.lgamma(n - x + 1) for x in i])
    return float(np.exp(logs + i * math.log(p) + (n - i) * math.log1p(-p)).sum())


def passes_bound(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether the exact (Clopper-Pearson) upper bound of a rejection rate is within ``limit``."""
    return good > 0 and rejected <= limit * good and _log_binomial_tail(rejected, good, limit) <= error


def _rates() -> dict[str, F.Column]:
    ratio = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "mean_word_chars": ratio("word_chars", "n_words"),
    }


def select_cutoffs(
    good: DataFrame,
    stratum: str,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error: float = ERROR_PROBABILITY,
) -> dict[tuple[str, str], float]:
    """(stratum, rule) -> strictest certified cutoff; pairs without one are absent.

    ``good`` holds measured good documents. One aggregate counts, per stratum,
    how many of them the cutoffs of each step would reject together.
    """
    rates = _rates()
    rejected, cutoffs = [], {}
    for i, (rule, cut) in enumerate(STEPS):
        cutoffs[rule] = cut
        fails = [rates[r] > c for r, c in cutoffs.items()]
        rejected.append(F.count_if(reduce(or_, fails)).alias(f"t{i}"))
    rows = (
        good.groupBy(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("s"))
        .agg(F.count("*").alias("n"), *rejected)
        .collect()
    )
    found: dict[tuple[str, str], float] = {}
    for row in rows:
        for i, (rule, cut) in enumerate(STEPS):
            if not passes_bound(row[f"t{i}"], row["n"], max_false_rejection, error / len(rows)):
                break
            found[row["s"], rule] = cut
    return found


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error: float = ERROR_PROBABILITY,
    carried: Sequence[str] = (),
) -> DataFrame:
    """The counts of every document with ``base_failed``, ``failed_rules`` and ``kept``.

    ``docs`` needs doc_id and text, and may lack the stratum column (then all
    documents are one stratum); ``labels`` needs doc_id and quality (1 is good).
    A document fails the base rules with fewer than 10 words, or when over 20
    percent of its words lie in repeated five-word windows; an empty or null
    text fails. Certified cutoffs reject further documents. Strata with too few
    labelled documents to certify anything apply the base rules alone. Repeated
    rows each get their own result, with the columns of ``docs`` named in ``carried``.
    """
    checkpoint_dir(docs.sparkSession)
    known = docs.select(
        "doc_id", F.col(stratum).cast("string").alias("stratum") if stratum in docs.columns else F.lit("").alias("stratum"), "text", *carried
    )
    measured = (
        measure_documents(known)
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
        .checkpoint()
    )
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = select_cutoffs(
        measured.where("not base_failed").join(good, "doc_id", "left_semi"), "stratum", max_false_rejection, error
    )
    rates = _rates()
    own = F.coalesce("stratum", F.lit(""))
    failed = [F.when((own == s) & (rates[rule] > cut), rule) for (s, rule), cut in sorted(cutoffs.items())]
    rules = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return (
        measured.withColumn("failed_rules", rules)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum")
    )


def keep_passing_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged.

    Rows sharing a doc_id fail together; rows without one are judged one by one.
    """
    packed, restore = set_aside(docs, ("doc_id", "text", stratum))
    keyed = packed.withColumn("_row", key_without_id(*[c for c in (stratum,) if c in docs.columns], "text"))
    failed = apply_quality_rules(keyed, labels, stratum, carried=["_row"]).where("not kept")
    failed = failed.select(F.col("doc_id").alias("_id"), F.col("_row").alias("_failed")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_row").eqNullSafe(F.col("_failed"))
    return restore(keyed.join(failed, same, "left_anti"))
