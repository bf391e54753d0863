"""Repairs of made-up chat turns against a plain search over all edits."""

import random
from functools import cache
from hashlib import sha256

import pytest

from tremora.llm.conversation_repair import repair_conversations, repair_report, repaired_turns
from tremora.llm.digests import ordered_digests

COLUMNS = ("id", "n", "who", "said")
SCHEMA = "id long, n int, who string, said string, place string"
NEXT = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}
KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def cheapest(turns):
    """(cost, audit, repaired turns) of (role, text) turns, by trying every edit."""

    @cache
    def best(i, state, inserted=0):
        ways = [(0, "", ())] if i == len(turns) and state in (0, 3) else []

        def add(cost, name, turn, rest):
            if rest:
                ways.append((cost + rest[0], name + rest[1], turn + rest[2]))

        after, role = NEXT[state]
        if inserted < 3:
            add(5, "I", ((role, ""),), best(i, after, inserted + 1))
        if i < len(turns):
            who, said = turns[i]
            add(2, "D", (), best(i + 1, state))
            if said.strip(" \t\n") and turns[i] not in turns[:i]:
                cut = 0 if said.strip(" \t\n")[-1] in ".!?" else 5
                add(cut + 1, "R", ((role, said),), best(i + 1, after))
                if state in KEEP.get(who[:1], {}):
                    add(cut, "K", ((who, said),), best(i + 1, KEEP[who[:1]][state]))
        return min(ways, default=None)

    return best(0, 0)


@pytest.mark.parametrize("batch", [10_000, 4])
def test_repairs_equal_a_search_over_all_edits(spark, batch):
    """With small batches, conversations are split into many runs."""
    rng = random.Random(batch)
    rows = []
    for i in range(60):
        length = 40 if i == 7 else rng.randrange(1, 9)
        for n in range(length):
            who = rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None, ""])
            said = rng.choice([f"Line {n}.", f"line {n}", f"What {n}? \n", "Same.", "", " \t", None])
            rows += [(i if i else None, n if n else None, who, said, "x")] * rng.choice([1, 1, 1, 1, 3])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = spark.createDataFrame(rows, SCHEMA)
        repairs = repair_conversations(turns, *COLUMNS)
        report = {r.conversation: r for r in repair_report(repairs).collect()}
        repaired = {}
        for r in repaired_turns(turns, repairs, *COLUMNS).orderBy("place", "part").collect():
            repaired.setdefault(r.conversation, []).append((r.role, r.text))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(report) == 60
    for i, found in report.items():
        own = sorted((r[1] or -1, r[2] or "", r[3] or "") for r in rows if r[0] == i)
        cost, audit, turns = cheapest(tuple((who, said) for _, who, said in own))
        assert (found.cost, found.audit, tuple(repaired.get(i, []))) == (cost, audit, turns)
        letters = [who[:1] for _, who, _ in own]
        assert found.disorder == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        assert found.blank == sum(not said.strip(" \t\n") for _, _, said in own)


def test_gaps_and_empty_table(spark):
    rows = [(1, 3, "user", "Hi.", ""), (1, 7, "assistant", "Hi.", ""), (1, 7, "assistant", "Hi.", ""), (1, None, "user", "A.", ""), (2, None, "user", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    report = {r.conversation: r for r in repair_report(repair_conversations(turns, *COLUMNS)).collect()}
    assert (report[1].gaps, report[1].duplicate, report[2].gaps, report[2].audit) == (3, 1, 0, "D")
    nothing = repair_conversations(turns.limit(0), *COLUMNS)
    assert repair_report(nothing).count() == repaired_turns(turns.limit(0), nothing, *COLUMNS).count() == 0


def test_digests_of_joined_texts(spark):
    rows = [(g, n, None if n == 3 else f"é{n}") for g in (1, 2, None) for n in range(30)]
    table = spark.createDataFrame(rows, "g long, n int, t string").repartition(5)
    want = sha256("|".join("" if n == 3 else f"é{n}" for n in range(30)).encode()).hexdigest()
    assert {r.g: r.sha256 for r in ordered_digests(table, ["g"], ["n"], "t", "|").collect()} == dict.fromkeys((1, 2, None), want)
    assert ordered_digests(table.limit(0), ["g"], ["n"], "t", "|").count() == 0
