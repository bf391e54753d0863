"""Prefix trees and numbered rows of made-up chat turns against plain versions."""

import random

import pytest

from tremora.llm import conversation_trie as trie
from tremora.llm.ordered_rows import number_rows


@pytest.mark.parametrize(("batch", "bits"), [(10_000, 12), (3, 2)])
def test_subtrees_equal_a_plain_tree(spark, monkeypatch, batch, bits):
    """With small batches and blocks, conversations and the tour are split into many parts."""
    rng = random.Random(batch)
    talks = {i: [(rng.choice("ua"), rng.choice(["é", "yes", "", "b"])) for _ in range(rng.randrange(5))] for i in range(1, 80)}
    talks |= {i: [("u", "same"), ("a", "again")] * 6 for i in range(100, 120)}
    rows = [(i, n, None if role == "u" and n == 1 else role, text or None) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    talks = {i: tuple(("" if role == "u" and n == 1 else role, text) for n, (role, text) in enumerate(talk)) for i, talk in talks.items()}
    monkeypatch.setattr(trie, "BLOCK_BITS", bits)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns, ids = spark.createDataFrame(rows, "id long, n int, r string, t string"), spark.createDataFrame([(i,) for i in talks], "id long")
        found = trie.prefixes(turns, "id", ["n"], "r", "t")
        got = {(r.conversation, r.depth): (r.parent, r.members, r.children, r.leaves, r.savings) for r in trie.conversation_trie(found, ids).collect()}
        ends = {r.conversation: (r.a, r.b) for r in trie.endings(found, ids).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    members = {}
    for i, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(i)
    below = lambda top: [node for node in members if node[: len(top)] == top]
    parents = {node[:-1] for node in members if node}
    want = {}
    for node, some in members.items():
        savings = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(node) if x)
        children = sum(len(x) == len(node) + 1 for x in below(node))
        want[min(some), len(node)] = (min(members[node[:-1]]) if node else None, len(some), children, sum(x not in parents for x in below(node)), savings)
    assert got == want
    assert len(ends) == len(talks) and len(set(ends.values())) == len(set(talks.values()))


def test_no_conversations(spark):
    turns, ids = spark.createDataFrame([], "id long, n int, r string, t string"), spark.createDataFrame([], "id long")
    found = trie.prefixes(turns, "id", ["n"], "r", "t")
    assert trie.conversation_trie(found, ids).count() == trie.endings(found, ids).count() == 0


def test_numbered_rows(spark):
    rows = [(g, n, "x" * n) for g in (None, 1, 2) for n in range(25)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        table = spark.createDataFrame(rows, "g long, n int, text string").repartition(6)
        assert all(r.position == r.n + 1 and len(r.text) == r.n for r in number_rows(table, "g", ["n"]).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
