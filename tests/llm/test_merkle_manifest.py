"""The hash-tree manifest against a plain Python tree over small tables made for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loadcurve.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(nodes, shown):
    """Root of ``nodes`` and, per node, its siblings on the way up and the root that ``shown`` leads to."""
    proofs, at, shown = [[] for _ in nodes], list(range(len(nodes))), list(shown)
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for k, place in enumerate(at):
            run, own = list(runs[place // 3]), place % 3
            proofs[k] += run[:own] + run[own + 1 :]
            run[own] = shown[k]
            shown[k], at[k] = digest("".join(run)), place // 3
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], proofs, shown


def expected(rows, change):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    trees = []
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        leaves = [leaf(r, r[4]) for r in own]
        trees.append((own, leaves, *climb(leaves, [leaf(r, change(r[4])) for r in own])))
    out = []
    for k, (own, leaves, subroot, proofs, shown) in enumerate(trees):
        for row, own_leaf, proof, folded in zip(own, leaves, proofs, shown):
            subroots = [t[2] for t in trees]
            root, above, _ = climb(subroots, subroots)
            _, _, last = climb(subroots, [folded if i == k else s for i, s in enumerate(subroots)])
            out.append((row[0], own_leaf, subroot, root, digest("".join(proof + above[k])), last[k], last[k] == root))
    return sorted(out, key=str)


def documents():
    """Sources of 1 to 40 rows, a null one, equal rows, and nulls in every field."""
    rows = [(100 * s + i, f"s{s}", "en", i, f"text {i}\nof {s}") for s, n in enumerate((1, 2, 3, 4, 10, 40)) for i in range(n)]
    rows += [(7, None, None, None, None), (None, None, "é", -1, "ü\n"), (8, "", "en", 0, ""), (9, "é", "en", 1, "a\n" * 9000)]
    return rows + [(100, "s1", "en", 0, "again"), (101, "s1", "en", 1, "text 1\nof 1")]


@pytest.mark.parametrize("wide", [40_000, 4])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, wide):
    monkeypatch.setattr(merkle_manifest, "WIDE_RUNS", wide)
    rows = documents()
    docs = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    found = merkle_manifest.verify_documents(docs, presented=F.replace("text", F.lit("\n"), F.lit("")))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, lambda t: t and t.replace("\n", ""))


def test_unchanged_documents_are_verified(spark):
    docs = spark.createDataFrame([(*r, "extra") for r in documents()], SCHEMA)
    assert merkle_manifest.verify_documents(docs).where("not verified").count() == 0


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "extra")], SCHEMA)
    only = merkle_manifest.verify_documents(docs).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == digest("")
    assert merkle_manifest.verify_documents(docs.where("doc_id = 2")).count() == 0
