"""Token, page and vector operators against the public libraries, labels and brute force."""

from __future__ import annotations

import hashlib
import itertools
import os
import time
import zlib

import numpy as np
import pandas as pd
import pytest

from loadcurve.llm import byte_bpe, packing, page_text, token_counts, vector_graph
from loadcurve.llm.queries import tokenizer_file

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokeniser files")
TEXTS = {
    1: "It's a plain  sentence,\n\nwith   gaps.\t",
    2: "日本語のテキスト " * 40,
    3: "<|endoftext|> and<|endoftext|>",
    4: "x\x1cy \x1c z\x85　w é",
    5: "a" * 700,
    6: " ".join(f"word{i}" for i in range(4000)),
    7: None,
    8: "",
    9: "\n \n",
}


@needs_tokenizers
def test_byte_bpe_equals_the_public_library(make_docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_and_decode(make_docs(TEXTS), path).collect():
        text = TEXTS[row.doc_id] or ""
        ids = np.array(public.encode_ordinary(text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@needs_tokenizers
@pytest.mark.parametrize("chunk", [64, 32_768])
def test_token_counts_equal_whole_encodings(make_docs, chunk):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(make_docs(TEXTS), path, chunk=chunk).collect():
        text = TEXTS[row.doc_id] or ""
        want = len(whole.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (want, len(text.encode()), want > 2048)


@needs_tokenizers
def test_packing_places_every_token_once(make_docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack_documents(make_docs(TEXTS), path, capacity=256, group_pieces=10).collect()
    for doc, text in TEXTS.items():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN], "<u4")
        own = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc)
        assert [s for s, _, _ in own] == list(range(0, len(ids), 256))
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == c for s, n, c in own)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256


def test_first_fit_matches_a_plain_search():
    lengths = sorted(np.random.default_rng(2).integers(1, 100, 300).tolist(), reverse=True)
    free = []
    want = []
    for n in lengths:
        at = next((i for i, f in enumerate(free) if f >= n), len(free))
        free += [100] * (at == len(free))
        want.append((at, 100 - free[at]))
        free[at] -= n
    bins, offsets = packing.first_fit(lengths, 100)
    assert list(zip(bins.tolist(), offsets.tolist())) == want


def test_page_model_labels_pages_it_has_not_seen():
    model = page_text.train_model()
    right = total = 0
    for page, labels in page_text.training_pages(seed=77, copies=4):
        found = model.decode(page_text.features(page_text.leaf_blocks(page)))
        right += sum(a == b for a, b in zip(found, labels))
        total += len(labels)
    assert right / total > 0.97


def test_decoding_finds_the_best_of_all_labellings():
    draw = np.random.default_rng(6)
    for n in range(1, 9):
        model = page_text.ChainField({str(i): tuple(draw.normal(0, 1, 2).tolist()) for i in range(12)}, draw.normal(0, 1, (2, 2)))
        rows = [[str(i) for i in draw.integers(0, 12, 3)] for _ in range(n)]

        def score(labels):
            own = sum(model.weights[f][label] for row, label in zip(rows, labels) for f in row)
            return own + sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=n), key=score)
        assert [int(x) for x in model.decode(rows)] == list(best)


@pytest.mark.parametrize(
    "page",
    [
        "<a " * 330_000,
        "<a title='x' b=\"" * 60_000,
        "<div>" * 80_000 + "</b>" * 150_000,
        "<p><div>" + "<b>" * 160_000 + "<p></p>" * 70_000,
        "".join(f"<div class={'abcdefgh'[i % 8] * (i % 500 + 1)}>x" for i in range(4_000)),
        "<" * 1_000_000,
    ],
    ids=["unclosed tags", "unclosed quotes", "stray end tags", "deep inline", "deep classes", "brackets"],
)
def test_malformed_pages_take_time_in_proportion_to_their_length(page):
    started = time.process_time()
    page_text.leaf_blocks(page, {"<div>", "a"})
    assert time.process_time() - started < 8  # well over what they take; minutes, if the work were quadratic


@needs_tokenizers
def test_vocabulary_is_read_once_per_worker(monkeypatch):
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = b"\n".join(file.read().splitlines()[:300])
    first = byte_bpe.worker_codec(ranks)
    assert byte_bpe.worker_codec(bytes(ranks)) is first
    assert byte_bpe.worker_codec(ranks + b"\n") is not first


def test_no_tokens_pages_or_vectors_from_empty_tables(spark, make_docs):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert page_text.extract_main_text(pages).count() == 0
    assert vector_graph.near_duplicate_vectors(vectors).count() == 0
    if "TOKENIZER_DIR" in os.environ:
        empty = make_docs({1: "x"}).where("doc_id < 0")
        assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
        assert token_counts.count_tokens(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
        assert byte_bpe.encode_and_decode(empty, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_main_text_of_odd_pages(spark):
    body = "A first sentence of the article that says something of use to readers. " * 3
    pages = {
        1: f"<body><nav><a href=/>Home</a></nav><article><p>{body}<br>more&nbsp;&amp;\n more.<p>{body}<aside>Ad text</aside></article>"
        "<script>if (a<b) '</p>'</script><footer>&copy; us",
        2: None,
        3: "",
        4: "<p",
        5: "<nav><a href=/>Home</a></nav>",
    }
    rows = spark.createDataFrame([(i, None, p, "x") for i, p in pages.items()], "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in page_text.extract_main_text(rows).collect()}
    clean = body.strip()
    assert found[1].text == f"{clean} more & more.\n{clean}"
    assert found[1].n_chars == len(found[1].text)
    assert [found[i].text for i in (2, 3, 5)] == ["", "", ""]


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CELL_VECTORS", 150)
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 120)
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 16))
    rows = [(i, (base[i % 60] + draw.normal(size=16) * 0.06).tolist(), i % 2) for i in range(600)]
    rows += [(700, rows[0][1], 0), (701, rows[0][1], None), (702, None, 0), (703, [0.0] * 16, 0), (704, [None] * 16, 0)]
    rows += [(705, [float("nan")] * 16, 0), (706, [], 0), (707, [1.0], 0)]
    good = [(i, np.array(v) / np.linalg.norm(v), g) for i, v, g in rows if i <= 700]
    links = {i: {j for j, w, h in good if j != i and g == h and v @ w >= 0.98} for i, v, g in good}
    low = {i: i for i, _, _ in rows}
    for _ in range(20):
        for i, near in links.items():
            low[i] = min([low[i], *(low[j] for j in near)])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_graph.near_duplicate_vectors(table).collect()}
    assert set(found) == {i for i, _, _ in rows}
    true = sum(map(len, links.values()))
    assert sum(r.n_links for r in found.values()) >= 0.98 * true
    assert all(found[i].n_links <= len(links.get(i, ())) for i in found)
    assert sum(found[i].component_id != low[i] for i in found) <= 6


def test_a_large_group_keeps_all_links_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CELL_VECTORS", 150)
    draw = np.random.default_rng(8)
    centre = draw.normal(size=16)
    values = centre / np.linalg.norm(centre) + draw.normal(size=(1_200, 16)) * 0.03
    units = values / np.linalg.norm(values, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(values)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vector_graph.near_duplicate_vectors(table).collect()}
    assert [found[i] for i in range(len(values))] == ((units @ units.T >= 0.98).sum(1) - 1).tolist()


def test_no_comparison_task_outgrows_its_bound(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 200)
    one_cell = spark.range(2_000).selectExpr(
        "1 as label", "16 as dim", "id as node", "1L as copies", "binary('') as unit", "false as audit", "array(0) as cells", "array(0) as reach"
    )
    graph = spark.createDataFrame([], "node long, neighbours array<long>")
    tasks = vector_graph.search_tasks(one_cell, graph).groupBy("cell", "shard", "block").count().collect()
    assert len(tasks) == 100
    assert max(t["count"] for t in tasks) < 1.5 * (200 + 200)


def test_range_search_on_the_pruned_graph_finds_what_comparison_finds():
    draw = np.random.default_rng(3)
    groups = np.repeat(draw.normal(size=(150, 32)), 10, axis=0)
    crowd = np.repeat(draw.normal(size=(1, 32)), 700, axis=0)
    values = np.concatenate([groups, crowd, draw.normal(size=(800, 32))])
    values += draw.normal(size=values.shape) * 0.08
    units = values / np.linalg.norm(values, axis=1)[:, None]
    a, b = vector_graph.pruned_neighbours(units)
    assert len(a) < 3 * vector_graph.DEGREE * len(units)
    graph = np.append(0, np.cumsum(np.bincount(a, minlength=len(units)))), b
    met = np.zeros((len(units), len(units)), bool)
    entries = vector_graph.medoids(units)
    for at in range(0, len(units), 256):
        q, m = vector_graph.range_search(units[at : at + 256], units, graph, entries, 0.98)
        met[at + q, m] = True
    real = units @ units.T >= 0.98
    assert met.sum() >= 0.99 * real.sum()
    assert not (met & ~real).any()


def test_a_search_that_loses_links_is_replaced_by_comparison(spark, monkeypatch):
    draw = np.random.default_rng(5)
    values = draw.normal(size=16) + draw.normal(size=(300, 16)) * 0.02
    task = pd.DataFrame({"node": np.arange(300), "copies": 1, "unit": [(v / np.linalg.norm(v)).tobytes() for v in values]})
    task = task.assign(audit=task["node"] % 100 == 0, home=True, neighbours=None)
    both = pd.concat([task.assign(asks=True), task.assign(asks=False)], ignore_index=True)
    # Without any neighbours a search ends where it starts.
    found = vector_graph.find_links(both, 0.98)
    assert found["links"].sum() == 300 * 299
    assert found["held"].sum() < 0.1 * found["audited"].sum()


def test_merges_of_a_word_keep_their_order(monkeypatch):
    # A made-up vocabulary in which a later merge takes a token from its better neighbour.
    tokens = [bytes([i]) for i in range(256)] + [b"ab", b"abc", b"cd", b"bc", b"abab"]
    codec = byte_bpe.BytePairCodec({t: i for i, t in enumerate(tokens)})
    words = [b"abcd", b"", b"bcd", b"cd" * 9, b"ab" * 5, b"x"]
    want = [[b"abc", b"d"], [], [b"b", b"cd"], [b"cd"] * 9, [b"abab", b"abab", b"ab"], [b"x"]]
    for rows in (byte_bpe.STATE_ROWS, 1):
        monkeypatch.setattr(byte_bpe, "STATE_ROWS", rows)
        found = codec.encode(words)
        assert [[tokens[i] for i in ids] for ids in found] == want
        assert codec.decode(found) == words
