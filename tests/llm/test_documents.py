"""Document operators against brute force on small built tables with odd rows."""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadcurve.llm import document_dedup, language_model, line_dedup, quality_rules, sharding
from loadcurve.llm.words import Words, encode

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = {900: None, 901: "", 902: " \t\n ", 903: "one", 904: "one", 905: "a\x0bb c", 906: "x " * 3000}


def shingles(text, lower=True):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}) if lower else text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a, b):
    return bool(a and b) and 4 * len(a & b) >= 3 * len(a | b)


def edited(text, *places):
    words = text.split(" ")
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def test_word_hashes_do_not_depend_on_the_batch():
    together = Words([encode("the cat"), encode(None), encode("a  cat\n")])
    assert together.count.tolist() == [2, 0, 2]
    assert together.hash[1] == together.hash[3] == Words([b"cat"]).hash[0]


def test_near_duplicates_match_brute_force(make_docs, prose):
    texts = {i: prose(i, 120) for i in range(1, 8)}
    for i in range(1, 5):  # copies with more and more edits, and one in other case
        texts |= {10 * i + j: edited(texts[i], *range(5, 5 + 11 * j, 11)) for j in range(5)}
    texts |= {99: texts[1].upper(), **ODD}
    sets = {i: shingles(t) for i, t in texts.items()}
    low = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            low[a] = min(low[b] for b in texts if b == a or similar(sets[a], sets[b]))
    found = {r.doc_id: r for r in document_dedup.near_duplicates(make_docs(texts)).collect()}
    assert {i: r.component_id for i, r in found.items()} == low
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_large_groups_are_verified_in_blocks(make_docs, prose, monkeypatch):
    monkeypatch.setattr(document_dedup, "BLOCK_SHINGLES", 400)
    base = prose(3, 100)
    texts = {i: edited(base, i % 97, (7 * i) % 97) for i in range(30)}
    found = document_dedup.near_duplicates(make_docs(texts)).collect()
    assert {r.component_id for r in found} == {0}


def test_repeated_lines_match_brute_force(make_docs, prose):
    long, other = prose(1, 60), prose(2, 50)
    texts = {
        1: f"{long}\n{other}\nshort line",
        2: f"{edited(long, 3)}\n{prose(4, 30)}\nshort line",
        3: f"{edited(long, 3, 30)}\n{edited(other, 9, 25, 40)}",
        4: f"\n\n{prose(5, 20)}\n{prose(5, 20)}",
        **ODD,
    }
    lines = [(i, n, shingles(x, False)) for i in sorted(texts) for n, x in enumerate((texts[i] or "").split("\n"))]
    want = {(i, n) for k, (i, n, s) in enumerate(lines) if any(similar(s, e) for _, _, e in lines[:k])}
    docs = make_docs(texts)
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()} == want
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left[1] == texts[1] and left[4] == f"\n\n{prose(5, 20)}" and left[900] is None
    assert 904 not in left


def test_every_pair_of_similar_lines_is_found(make_docs, prose):
    base = prose(1, 80)
    texts = {i: edited(base, *range(3, 3 + 9 * (i % 4), 9), 70 + i % 5) for i in range(12)}
    texts |= {20: f"{texts[3]}\n{prose(2, 30)}\n{texts[7]}", 21: edited(prose(2, 30), 0), **ODD}
    lines = [(i, n, shingles(x, False)) for i in sorted(texts) for n, x in enumerate((texts[i] or "").split("\n"))]
    want, firsts = set(), []
    for i, n, own in lines:
        same = [(j, m) for j, m, s in firsts if s == own]
        want |= {(i, n, j, m) for j, m in same or [(j, m) for j, m, s in firsts if similar(own, s)]}
        firsts += [] if same or not own else [(i, n, own)]
    found = line_dedup.repeated_lines_by_document(make_docs(texts)).collect()
    pairs = [(r.doc_id, p.line, p.earlier_doc_id, p.earlier_line) for r in found for p in r.repeated]
    assert len(pairs) == len(want) > 20 and set(pairs) == want
    assert {r.doc_id: r.n_repeated for r in found} == {i: len({n for j, n, *_ in want if i == j}) for i in texts}


def test_shards_are_contiguous_and_balanced(make_docs, prose):
    rows = [(i, prose(i, i % 50)) for i in range(400)] + [(None, None), (7, "again"), (7, "again"), (401, "é")]
    found = sharding.balanced_shards(make_docs(rows), 4).collect()
    assert len(found) == len(rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ordered = sorted(found, key=lambda r: (r.shard, r.slot))
    ids = [r.doc_id for r in ordered if r.doc_id is not None]
    assert ids == sorted(ids)
    accent = next(r for r in found if r.doc_id == 401)
    assert (accent.size, accent.text_crc32) == (3, zlib.crc32("é".encode()))


def test_quality_counts():
    line = "one two three four five six"
    found = quality_rules.measure_texts([encode(t) for t in (f"{line}\n{line}\n # é$", None, "")])
    assert {k: v.tolist() for k, v in found.items()} == {
        "n_words": [14, 0, 0], "word_chars": [47, 0, 0], "n_symbols": [2, 0, 0],
        "n_dup_lines": [1, 0, 0], "n_lines": [3, 0, 0], "n_repeat_words": [12, 0, 0],
    }


def test_exact_bound():
    assert quality_rules.passes_bound(0, 299, 0.01, 0.05)
    assert not quality_rules.passes_bound(0, 298, 0.01, 0.05)
    assert not quality_rules.passes_bound(3, 299, 0.01, 0.05)


def test_certified_rule_rejects_symbol_junk_only(spark, make_docs, prose):
    texts = {i: prose(i, 40) for i in range(1000, 2500)} | {5000 + i: "#$%& " * 3 + prose(i, 12) for i in range(5)} | ODD
    labels = spark.createDataFrame([(i, 1) for i in range(1000, 2500)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(make_docs(texts), labels).collect()}
    assert all(found[i].kept for i in range(1000, 2500))
    assert all("symbol_share" in found[5000 + i].failed_rules for i in range(5))
    assert not any(found[i].kept for i in ODD)


def test_rows_without_an_id_are_judged_one_by_one(spark, make_docs, prose):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    docs = make_docs([(None, "too short"), (None, prose(1, 40)), (2, prose(2, 40)), (3, "short")])
    left = quality_rules.keep_passing_documents(docs, labels)
    assert {(r.doc_id, r.text) for r in left.collect()} == {(None, prose(1, 40)), (2, prose(2, 40))}
    assert left.columns == docs.columns

    copy, alone = edited(prose(2, 120), 5), prose(3, 120)
    docs = make_docs([(None, copy), (None, alone), (None, alone), (None, edited(alone, 7)), (None, ""), (None, ""), (2, prose(2, 120))])
    left = document_dedup.keep_one_of_each_group(docs)
    texts = [r.text for r in left.collect()]
    assert len(texts) == 4 and {"", prose(2, 120)} < set(texts) and copy not in texts
    assert left.columns == docs.columns


def test_few_labelled_documents_certify_cutoffs_of_each_language(spark):
    # Made-up counts: 230 clean documents in each of four languages.
    measures = "0L as n_symbols, 200L as word_chars, 0L as n_dup_lines, 5L as n_lines, 0L as n_repeat_words, 40L as n_words"
    good = spark.range(920).selectExpr("cast(id % 4 as string) as lang", *measures.split(", "))
    found = quality_rules.select_cutoffs(good, "lang")
    assert found == {(str(s), rule): cuts[-1] for s in range(4) for rule, cuts in quality_rules.RULES.items()}
    assert not quality_rules.select_cutoffs(good.limit(800), "lang")


def test_language_model_beats_single_words(spark):
    # An invented language in which each word says much about the next one.
    draw = np.random.default_rng(1)
    texts = []
    for i in range(300):
        word, words = 0, []
        for _ in range(30):
            word = (3 * word + int(draw.integers(0, 3))) % 40
            words.append(f"v{word}")
        texts.append((i, " ".join(words), i % 7 == 2))
    vocabulary = sorted({w for _, t, _ in texts for w in t.split()})
    probes = [(1000 + i, f"v1 {w}", True) for i, w in enumerate(vocabulary)] + [(2000, None, None), (2001, "v1", True)]
    docs = spark.createDataFrame(texts + probes, "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    held = [found[i] for i, _, h in texts if h]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert (found[2000].n_tokens, found[2000].held_out) == (1, False)
    assert len(found) == len(docs.collect())


def test_longer_histories_tell_more(spark):
    # An invented language in which only two words together say what follows.
    draw = np.random.default_rng(5)
    texts = []
    for i in range(400):
        words = draw.integers(0, 12, 2).tolist()
        while len(words) < 30:
            words.append((words[-1] + words[-2] + int(draw.integers(0, 2))) % 12)
        texts.append((i, " ".join(f"v{w}" for w in words), i % 7 == 2))
    docs = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")
    score = lambda n: sum(r.score for r in language_model.score_texts(docs, order=n).collect() if r.held_out)
    assert score(3) > 0.6 * score(2)


def test_backoff_distribution_is_exact():
    counts = np.array([1] * 10 + [2] * 6 + [3] * 4 + [4] * 2 + [5] * 2 + [6] + [7] * 5)
    model = language_model.WordModel.from_counts(int(counts.sum()), len(counts), np.bincount(counts)[1:7].tolist())
    types = 10**2 / (2 * 6)
    assert model.chance(counts).sum() + types * model.unseen == pytest.approx(1)


@pytest.mark.parametrize("text", [None, "", "a b c"])
def test_tables_without_or_with_one_row(make_docs, text):
    empty, one = make_docs({1: "x"}).where("doc_id < 0"), make_docs({1: text})
    for run in (document_dedup.near_duplicates, sharding.balanced_shards, line_dedup.repeated_lines_by_document):
        assert run(one).count() == 1
        if text is None:
            assert run(empty).count() == 0


def test_other_columns_never_clash(spark, prose):
    names = ["_id", "_row", "_gone", "_dropped", "_failed", "a.b", "count", "tokens", "none"]
    rows = [(1, prose(1, 60), *range(9)), (2, prose(2, 60) + "\n" + prose(1, 60), *range(9)), (3, None, *range(9)), (4, "x", *range(9))]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    whole = {1: rows[0][1], 2: rows[1][1], 3: None, 4: "x"}
    for stage, want in (
        (lambda d: quality_rules.keep_passing_documents(d, labels), {1: whole[1], 2: whole[2]}),
        (line_dedup.remove_repeated_lines, whole | {2: prose(2, 60)}),
        (document_dedup.keep_one_of_each_group, whole),
    ):
        found = stage(docs)
        assert found.columns == docs.columns
        assert {r[0]: r[1] for r in found.collect()} == want
        assert {tuple(r)[2:] for r in found.collect()} == {tuple(range(9))}


def test_empty_tables_stay_empty(spark, make_docs):
    empty = make_docs({1: "x"}).where("doc_id < 0")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    held = empty.selectExpr("*", "false as held_out")
    assert language_model.score_texts(held).count() == 0
    assert quality_rules.apply_quality_rules(empty, labels).count() == 0
    for stage in (line_dedup.remove_repeated_lines, document_dedup.keep_one_of_each_group):
        assert stage(empty).count() == 0
    assert quality_rules.keep_passing_documents(empty, labels).count() == 0


def test_lines_that_share_a_passage_are_not_compared_in_pairs(make_docs, prose, monkeypatch):
    compared = []
    similar = line_dedup._similar

    def count(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_similar", count)
    passage, n = prose(9, 14), 150
    texts = {i: f"{prose(100 + i, 30)} {passage} {prose(500 + i, 20)}" for i in range(n)} | {999: prose(100, 30) + f" {passage} " + prose(500, 20)}
    assert [(r.doc_id, r.earlier_doc_id) for r in line_dedup.repeated_lines(make_docs(texts)).collect()] == [(999, 0)]
    assert sum(compared) <= n  # of some 11,000 pairs


def test_line_dedup_keeps_no_shuffle_files_of_finished_steps(spark, make_docs, prose):
    def shuffled() -> set[str]:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    docs = make_docs({i: f"{prose(i % 20, 30)}\n{prose(i, 40)}" for i in range(60)})
    before = shuffled()
    line_dedup.repeated_lines(docs, every_pair=True)
    for _ in range(50):  # Spark deletes them in the background
        if not (left := shuffled() - before):
            break
        time.sleep(0.1)
    assert not left
