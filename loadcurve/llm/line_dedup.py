"""Removal of repeated lines by an exact set-similarity join in Spark SQL.

A line is the set of its five-word shingles. Lines whose Jaccard similarity
reaches a threshold must share tokens among the rarest ones of each, so only
those prefixes are joined; lengths and token positions discard most pairs that
meet there, and the rest are verified on their full sets. Within a list of
lines that share a token, lines first meet the earliest ones only, one a round.
Lines that this does not settle then meet every earlier line, so large groups
of copies never multiply into all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.llm.columns import set_aside
from loadcurve.session import checkpoint_dir, frees_shuffles, scratch_path

MIN_SIMILARITY = 0.75
SHINGLE_WORDS = 5
#: Tokens are ordered by how often their hash slot occurs; a power of two.
RARITY_SLOTS = 4096
_SLOT_BITS = 12
#: Shared prefix tokens that a similar pair must have; any similar, unequal sets share three.
SHARED_TOKENS = 2
#: Rounds in which open lines meet one earlier line per list, before they meet all.
ROUNDS = 3
#: Up to so many ids (16 bytes each at most) are broadcast as a filter; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_SPACES = " \t\r\x0b\x0c"


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (number from 0) and hashes of its shingles, for lines with words.

    Outer explodes, here and of the tokens, keep Spark from computing the
    array once more for a filter on its size.
    """
    lines = docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line", "content"))
    trimmed = F.btrim("content", F.lit(_SPACES))

    def shingles(words: Column) -> Column:
        whole = F.greatest(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))
        own = lambda _, i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE_WORDS)])
        return F.array_distinct(F.transform(F.slice(words, 1, whole), own))

    # As the variable of an outer transform, the words are split once per line;
    # a plain column would be put in place of each of its uses.
    tokens = F.get(F.transform(F.array(F.split(trimmed, r"[ \t\r\x0B\f]+")), shingles), F.lit(0))
    return lines.where(trimmed != "").select("doc_id", "line", tokens.alias("tokens"))


def _rarity(lines: DataFrame) -> Column:
    """Rank of each hash slot, rarest first, as a constant array of fixed size."""
    slot = F.col("token").bitwiseAND(F.lit(RARITY_SLOTS - 1))
    counts = dict(lines.select(F.explode_outer("tokens").alias("token")).groupBy(slot.alias("s")).count().collect())
    order = sorted(range(RARITY_SLOTS), key=lambda s: (counts.get(s, 0), s))
    rank = {s: i for i, s in enumerate(order)}
    return F.split(F.lit(",".join(str(rank[s]) for s in range(RARITY_SLOTS))), ",").cast("array<long>")


def _by_rarity(tokens: Column, ranks: Column) -> Column:
    """Tokens sorted from rare to frequent; the slot's rank replaces the slot's bits."""
    own = lambda t: F.shiftleft(F.get(ranks, t.bitwiseAND(F.lit(RARITY_SLOTS - 1)).cast("int")), 63 - _SLOT_BITS).bitwiseOR(
        F.shiftrightunsigned(t, _SLOT_BITS + 1)
    )
    return F.sort_array(F.transform(tokens, own))


def _fits(n: str, pos: str, other_n: str, other_pos: str, limit: float) -> Column:
    """Length and positional filters: whether enough tokens can still be shared."""
    least = F.lit(limit / (1 + limit)) * (F.col(n) + F.col(other_n)) - 1e-9
    left = F.least(F.col(n) - F.col(pos), F.col(other_n) - F.col(other_pos))
    return (
        (F.least(n, other_n) >= F.lit(limit) * F.greatest(n, other_n) - 1e-9)
        & (F.least(pos, other_pos) + left >= least)
    )


def _least_met(n: str, p: str, other_n: str, other_p: str, limit: float) -> Column:
    """How many prefix tokens a similar pair shares at least.

    A set may lack only so many tokens of the other one. Of the two prefixes, the
    one that ends earlier in the common order meets all its shared tokens in the
    other, so that many of its tokens at most are missing there.
    """
    shared = F.ceil(F.lit(limit / (1 + limit)) * (F.col(n) + F.col(other_n)) - 1e-9)
    return F.greatest(F.lit(1), shared + F.least(F.col(p) - F.col(n), F.col(other_p) - F.col(other_n)))


def _similar(pairs: DataFrame, sets: DataFrame, limit: float) -> DataFrame:
    """The rows (at, earlier) of ``pairs`` whose full token sets are similar."""
    both = pairs.join(sets, "at").join(sets.select(F.col("at").alias("earlier"), F.col("tokens").alias("_other")), "earlier")
    shared = F.size(F.array_intersect("tokens", "_other"))
    union = F.size("tokens") + F.size("_other") - shared
    return both.where(shared >= F.lit(limit) * union - 1e-9).select("at", "earlier")


def _small(ids: DataFrame) -> DataFrame:
    """``ids``, marked for broadcast if they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _sets_of(docs: DataFrame, pairs: DataFrame, places: _Places) -> DataFrame:
    """Token sets of every line named in ``pairs``, read again from the texts.

    Within one pair of lines, the upper half of each hash tells tokens apart.
    """
    named = pairs.select("at").unionByName(pairs.select(F.col("earlier").alias("at"))).distinct().checkpoint()
    ids = _small(named.select(places.doc("at").alias("doc_id")).distinct())
    half = F.transform("tokens", lambda t: F.shiftright(t, 32).cast("int"))
    lines = _lines(docs.join(ids, "doc_id", "left_semi")).withColumn("at", places.of("doc_id", "line"))
    return lines.join(named, "at", "left_semi").select("at", half.alias("tokens")).dropDuplicates(["at"])


class _Places:
    """A line's place in the corpus as one sortable number, and back.

    The number is a long where ids and line numbers leave room for each other,
    as they nearly always do, and a decimal otherwise.
    """

    def __init__(self, docs: DataFrame):
        low, high, chars = docs.agg(F.min("doc_id"), F.max("doc_id"), F.max(F.length("text"))).first()
        small = 0 <= (low or 0) and (high or 0) < 2**39 and (chars or 0) < 2**24
        self.type = "long" if small else "decimal(38,0)"
        self.lines = F.lit(2**24 if small else 2**31).cast("long" if small else "decimal(11,0)")

    def of(self, doc_id: str, line: str) -> Column:
        id_type = "long" if self.type == "long" else "decimal(20,0)"
        return (F.col(doc_id).cast(id_type) * self.lines + F.col(line)).cast(self.type)

    def doc(self, at: str) -> Column:
        return F.floor((F.col(at) - self.line(at)) / self.lines).cast("long")

    def line(self, at: str) -> Column:
        return F.pmod(F.col(at), self.lines).cast("int")


@frees_shuffles
def repeated_lines(docs: DataFrame, limit: float = MIN_SIMILARITY, every_pair: bool = False) -> DataFrame:
    """doc_id, line, earlier_doc_id, earlier_line of every line with a similar earlier line.

    One similar line is enough to show that a line repeats. With ``every_pair``,
    a line has one row for each similar earlier line instead. Lines with equal
    sets then stand for each other: the later ones name the first one only, and
    the first one is paired with all different lines that are similar.

    Lines are ordered by doc_id and line number; both lines may belong to one
    document. Lines without words never repeat, and documents with a null id or
    text have no rows. Rows with the same doc_id count as one document: equal
    lines at the same place of them do not repeat each other.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    places = _Places(texts)
    ranks = _rarity(_lines(texts))
    ordered = _lines(texts).withColumn("tokens", _by_rarity(F.col("tokens"), ranks))
    prefix = lambda n: F.least(n, n - F.ceil(F.lit(limit) * n - 1e-9) + SHARED_TOKENS).cast("int")
    path = scratch_path(spark, "lines")
    ordered.select(
        places.of("doc_id", "line").alias("at"),
        F.xxhash64("tokens").alias("key"),
        F.size("tokens").alias("n"),
        F.slice("tokens", 1, prefix(F.size("tokens"))).alias("prefix"),
    ).write.parquet(path)
    lines = spark.read.parquet(path)

    # Equal sets: every later line matches the first one.
    firsts = lines.groupBy("key").agg(F.min("at").alias("earlier"))
    equal = lines.select("at", "key").join(firsts, "key").where("at > earlier").select("at", "earlier").checkpoint()
    later = _small(equal.select("at"))
    tokens = lines.where("n > 2").join(later, "at", "left_anti").select("at", "n", F.posexplode("prefix").alias("pos", "token"))
    # Most tokens occur in one line only and go before anything else is done with them.
    # All tokens are shuffled for that, so a row is three numbers.
    packed = tokens.select("token", "at", (F.col("n") * F.lit(2**31) + F.col("pos")).alias("n_pos"))
    met = packed.withColumn("met", F.count("*").over(Window.partitionBy("token"))).where("met > 1")
    n = F.shiftright("n_pos", 31).cast("int")
    pos = F.col("n_pos").bitwiseAND(F.lit(2**31 - 1)).cast("int")
    shared = met.select("token", "at", n.alias("n"), prefix(n).alias("p"), pos.alias("pos")).checkpoint()

    def candidates(later: DataFrame, earlier: DataFrame, rule: Column) -> DataFrame:
        other = earlier.select("token", F.col("at").alias("earlier"), *[F.col(c).alias(f"_{c}") for c in ("n", "p", "pos")])
        met = later.join(other, "token").where(rule & _fits("n", "pos", "_n", "_pos", limit))
        pairs = met.groupBy("at", "earlier").agg(F.count("*").alias("met"), F.first(_least_met("n", "p", "_n", "_p", limit)).alias("least"))
        return pairs.where("met >= least").select("at", "earlier", "met")

    # In each list, every open line meets one earlier line a round, the earliest
    # one first. This settles nearly all copies in large groups.
    open_lines = shared.withColumn("earliest", F.lit(None).cast(places.type))
    tried = settled = equal.limit(0)
    for _ in range(0 if every_pair else ROUNDS):
        fresh = F.col("earliest").isNull() | (F.col("at") > F.col("earliest"))
        heads = open_lines.where(fresh).groupBy("token").agg(F.min("at").alias("earliest"))
        open_lines = open_lines.drop("earliest").join(heads, "token").checkpoint()
        pairs = candidates(open_lines.where("at > earliest"), open_lines.where("at = earliest"), F.lit(True)).drop("met")
        pairs = pairs.join(tried, ["at", "earlier"], "left_anti").checkpoint()
        done = _similar(pairs, _sets_of(texts, pairs, places), limit).checkpoint()
        tried, settled = tried.unionByName(pairs), settled.unionByName(done)
        open_lines = open_lines.join(done.select("at").distinct(), "at", "left_anti")
    still = shared.join(settled.select("at").distinct(), "at", "left_anti")
    rest = candidates(still, shared, F.col("earlier") < F.col("at")).join(tried, ["at", "earlier"], "left_anti").checkpoint()
    sets = _sets_of(texts, rest, places).checkpoint()
    if every_pair:
        found = equal.unionByName(_similar(rest, sets, limit)).distinct()
    else:
        # The earlier line that shares most comes first; a line that it settles meets no other.
        closest = _similar(rest.groupBy("at").agg(F.max_by("earlier", F.struct("met", "earlier")).alias("earlier")), sets, limit).checkpoint()
        more = closest.unionByName(_similar(rest.join(closest.select("at"), "at", "left_anti"), sets, limit))
        # A line equal to a first line that itself repeats an earlier one still matches that first line.
        found = equal.unionByName(settled).unionByName(more).groupBy("at").agg(F.min("earlier").alias("earlier"))
    return found.select(
        places.doc("at").alias("doc_id"),
        places.line("at").alias("line"),
        places.doc("earlier").alias("earlier_doc_id"),
        places.line("earlier").alias("earlier_line"),
    )


def repeated_lines_by_document(docs: DataFrame, limit: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id, n_lines, n_repeated and repeated (line, earlier_doc_id, earlier_line) of every row.

    ``repeated`` holds every pair of similar lines, as ``repeated_lines`` gives them.
    """
    found = (
        repeated_lines(docs, limit, every_pair=True)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("line", "earlier_doc_id", "earlier_line"))).alias("repeated"))
    )
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    none = F.array().cast("array<struct<line:int,earlier_doc_id:bigint,earlier_line:int>>")
    return (
        docs.select("doc_id", n_lines.cast("long").alias("n_lines"))
        .join(found, "doc_id", "left")
        .withColumn("repeated", F.coalesce("repeated", none))
        .select("doc_id", "n_lines", F.size(F.array_distinct("repeated.line")).cast("long").alias("n_repeated"), "repeated")
    )


def remove_repeated_lines(docs: DataFrame, limit: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with every line removed that has a similar earlier line.

    Documents left without any line that they had are dropped; documents that
    were empty or null before stay as they are. Other columns are kept.
    """
    repeated = repeated_lines(docs, limit).checkpoint()
    gone = repeated.groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    # Few enough line numbers go to the texts; otherwise both are shuffled.
    gone = F.broadcast(gone) if repeated.count() <= BROADCAST_IDS else gone
    packed, restore = set_aside(docs, ("doc_id", "text"))
    joined = packed.join(gone.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left").drop("_id")
    rest = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    left = joined.withColumn("text", text).where(F.col("_gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return restore(left)
