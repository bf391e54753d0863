"""The prefix tree of conversations: which openings they share, and what sharing them saves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.llm.ordered_rows import number_rows
from tremora.llm.shipping import ship_package
from tremora.llm.tables import stored

# Tree nodes whose part of the tour one task follows at once, as a power of two.
BLOCK_BITS = 12


def prefixes(turns: DataFrame, id_col: str, order: list[str | Column], role_col: str, text_col: str) -> DataFrame:
    """Every beginning of every conversation: conversation, position (its turns), a and b (128 bits that
    stand for its roles and texts), before_a and before_b (those without the last turn), and the last text's bytes.

    A null role or text counts as empty, and rows with a null id form one conversation.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    names = [f"order_{i}" for i in range(len(order))]
    by = [(F.col(c) if isinstance(c, str) else c).alias(n) for c, n in zip(order, names)]
    hashes = [F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b")]
    light = turns.select(F.col(id_col).alias("conversation"), *by, *hashes, F.octet_length(text).cast("bigint").alias("bytes"))
    # Turns that the order doesn't tell apart come by their hash.
    return stored(number_rows(light, "conversation", [*names, F.col("a").alias("tie")], ("a", "b")).drop(*names))


def endings(found: DataFrame, ids: DataFrame) -> DataFrame:
    """(conversation, a, b): the whole of each conversation of ``ids``; without turns a and b are 0."""
    whole = found.groupBy(F.col("conversation").alias("c")).agg(F.max_by("a", "position").alias("a"), F.max_by("b", "position").alias("b"))
    ids = ids.toDF("conversation").distinct()
    joined = ids.join(whole, F.col("conversation").eqNullSafe(F.col("c")), "left")
    return joined.select("conversation", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("a", "b")))


def _followed(arcs: pa.Table) -> pa.Table:
    """Follow the tour within a block: sums from each arc to where the tour leaves, and where it goes then."""
    nodes = arcs["node"].to_numpy()
    names = np.concatenate([2 * nodes, 2 * nodes + 1])
    order = np.argsort(names)
    names = names[order]
    after = np.concatenate([arcs["after_enter"].to_numpy(), arcs["after_exit"].to_numpy()])[order]
    weights = [np.concatenate([arcs[c].to_numpy(), np.zeros(len(nodes), np.int64)])[order] for c in ("leaf", "saving")]
    at = np.minimum(np.searchsorted(names, after), len(names) - 1)
    inside = names[at] == after
    heads = np.ones(len(names), bool)
    heads[at[inside]] = False
    jump = np.where(inside, at, np.arange(len(names)))
    sums = [np.where(inside, w, 0) for w in weights]
    while (jump[jump] != jump).any():
        sums = [s + s[jump] for s in sums]
        jump = jump[jump]
    sums = [s + w[jump] for s, w in zip(sums, weights)]
    return pa.table({"arc": names, "head": heads, "after": after[jump], "leaves": sums[0], "savings": sums[1]})


def _ranked(arcs: DataFrame) -> DataFrame:
    """Sums from each arc of a list to the list's end, by doubling how far every arc points.

    ``after`` is the next arc, -1 at the end. The rounds grow with the logarithm of the list's length.
    """
    ahead = arcs.toDF("next", "next_after", "next_leaves", "next_savings")
    while arcs.where("after >= 0").limit(1).count():
        far = arcs.join(ahead, F.col("after") == F.col("next"), "left")
        more = lambda c: (F.col(c) + F.coalesce(f"next_{c}", F.lit(0))).alias(c)
        arcs = stored(far.select("arc", F.coalesce("next_after", F.lit(-1)).alias("after"), more("leaves"), more("savings")))
        ahead = arcs.toDF("next", "next_after", "next_leaves", "next_savings")
    return arcs


def conversation_trie(found: DataFrame, ids: DataFrame) -> DataFrame:
    """The nodes of the prefix tree over ``prefixes``, for the conversations whose ids ``ids`` holds.

    A node is a distinct sequence of first turns, from none (the root) on. Returns a and b (its sequence),
    conversation (the smallest id of its members), depth (turns), parent (the parent's conversation, null for the
    root), members, children, leaves (nodes without children in its subtree) and savings (over its subtree, the
    bytes of a node's last text for each member but one). Without ids the result is empty.

    An Euler tour enters and leaves every node. Tasks first follow it within blocks of neighbouring nodes;
    the remaining list, of the places where it changes blocks, is ranked by joins. What the tour
    collects between entering and leaving a node belongs to the node's subtree.
    """
    ship_package(found.sparkSession)
    least = lambda *names: [F.min(c).alias(c) for c in names]
    nodes = found.groupBy("a", "b").agg(F.min("conversation").alias("conversation"), F.count("*").alias("members"), *least("position", "bytes", "before_a", "before_b"))
    zero = F.lit(0).cast("bigint")
    root = ids.toDF("conversation").distinct().agg(F.min("conversation").alias("conversation"), F.count("*").alias("members")).where("members > 0")
    root = root.select(zero.alias("a"), zero.alias("b"), "conversation", "members", *(zero.alias(c) for c in ("position", "bytes", "before_a", "before_b")))
    near = ["conversation", "position", "a", "b"]  # a conversation's own nodes lie side by side
    nodes = nodes.unionByName(root).repartitionByRange(*near).sortWithinPartitions(*near)
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()).withColumn("block", F.shiftright("node", BLOCK_BITS)))

    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("up"), F.col("conversation").alias("parent"))
    under = (F.col("before_a") == F.col("up_a")) & (F.col("before_b") == F.col("up_b")) & (F.col("position") > 0)
    nodes = stored(nodes.join(parents, under, "left").drop("up_a", "up_b", "before_a", "before_b"))

    # Children of a node follow one another: within a block by number, then on to the next block that has some.
    families = nodes.where("up is not null").groupBy("up", "block").agg(F.min("node").alias("first"), F.count("*").alias("n"))
    families = families.withColumn("next_first", F.lead("first").over(Window.partitionBy("up").orderBy("block")))
    eldest = families.groupBy(F.col("up").alias("of")).agg(F.min("first").alias("first_child"), F.sum("n").alias("children"))
    beside = F.lead("node").over(Window.partitionBy("up", "block").orderBy("node"))
    families = families.select(F.col("up").alias("u"), F.col("block").alias("k"), "next_first")
    tour = nodes.withColumn("sibling", beside).join(families, (F.col("up") == F.col("u")) & (F.col("block") == F.col("k")), "left")
    tour = tour.join(eldest, F.col("node") == F.col("of"), "left").select(
        "node",
        "block",
        F.coalesce("children", F.lit(0)).alias("children"),
        F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("after_enter"),
        F.coalesce(2 * F.coalesce("sibling", "next_first"), 2 * F.col("up") + 1, F.lit(-1)).alias("after_exit"),
        F.col("first_child").isNull().cast("bigint").alias("leaf"),
        ((F.col("members") - 1) * F.col("bytes")).alias("saving"),
    )
    tour = stored(tour)
    arcs = stored(tour.groupBy("block").applyInArrow(_followed, "arc bigint, head boolean, after bigint, leaves bigint, savings bigint"))
    ranked = _ranked(arcs.where("head").drop("head")).select(F.col("arc").alias("onward"), F.col("leaves").alias("more_leaves"), F.col("savings").alias("more_savings"))
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    between = lambda c: F.sum(sign * (F.col(c) + F.coalesce(f"more_{c}", F.lit(0)))).alias(c)
    sums = arcs.join(ranked, F.col("after") == F.col("onward"), "left").groupBy(F.shiftright("arc", 1).alias("node")).agg(between("leaves"), between("savings"))
    return nodes.join(tour.select("node", "children"), "node").join(sums, "node").select(
        "a", "b", "conversation", F.col("position").alias("depth"), "parent", "members", "children", "leaves", "savings"
    )
