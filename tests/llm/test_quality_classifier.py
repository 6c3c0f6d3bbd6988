"""The quality classifier on an invented language with two kinds of junk."""

from __future__ import annotations

import numpy as np

from loadcurve.llm import quality_classifier
from loadcurve.llm.words import encode


def made_up_texts(n, seed):
    """(text, is good): plain sentences, sentences full of symbols, and one word said again and again."""
    draw = np.random.default_rng(seed)
    out = []
    for i in range(n):
        words = [f"w{k}" for k in draw.zipf(1.3, 60) % 5000]
        if i % 5 == 0:
            words = [w + "###" for w in words]
        elif i % 5 == 1:
            words = [words[0]] * 60
        out.append((" ".join(words), int(i % 5 > 1)))
    return out


def test_held_out_documents_are_told_apart(spark):
    texts = made_up_texts(600, 1)
    odd = [(9000, None, True), (9001, "", True), (9002, " \n", False), (None, "w1 w2", None), (1, texts[1][0], False)]
    docs = spark.createDataFrame(
        [(i, t, i % 4 == 2) for i, (t, _) in enumerate(texts)] + odd, "doc_id long, text string, held_out boolean"
    )
    # Labels of held-out rows are wrong on purpose: they must not be learned.
    labels = spark.createDataFrame(
        [(i, 1 - good if i % 4 == 2 else good) for i, (_, good) in enumerate(texts)] + [(5, None)],
        "doc_id long, quality int",
    )
    found = quality_classifier.score_quality(docs, labels).collect()
    assert len(found) == len(texts) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 9000]
    assert np.mean([r.predicted == texts[r.doc_id][1] for r in held]) > 0.95


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", False), (2, None, True)], "doc_id long, text string, held_out boolean")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_classifier.score_quality(docs, labels).collect()} == {0.5}
    assert quality_classifier.score_quality(docs.where("doc_id = 3"), labels).count() == 0


def test_context_sums_match_a_direct_count():
    texts = [encode(t) for t in ("a b, c a", "", "c", "b a b")]
    index = quality_classifier.index_vectors()
    total = np.zeros((quality_classifier.SLOTS, quality_classifier.DIMENSIONS), np.int32)
    quality_classifier.add_contexts(total, texts, index)
    slot = {w: int(quality_classifier.Tokens([w.encode()]).slots()[0]) for w in "abc,"}
    want = np.zeros_like(total)
    for words in (["a", "b", ",", "c", "a"], ["c"], ["b", "a", "b"]):
        for i, w in enumerate(words):
            for k in (i - 2, i - 1, i + 1, i + 2):
                if 0 <= k < len(words):
                    want[slot[w]] += index[slot[words[k]]]
    assert (total == want).all()


def test_temperature_softens_overconfident_scores():
    draw = np.random.default_rng(2)
    x = draw.normal(0, 1, (500, 4))
    y = (draw.random(500) < 0.5).astype(float)  # nothing to learn
    net = quality_classifier.fit_network(x, y, epochs=300, decay=0)
    assert net.temperature > 1.5
