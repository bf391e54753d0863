"""Connected components: of links held in arrays, and of link tables of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.llm.tables import stored


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of ``left[i]`` and ``right[i]`` for every i.

    ``labels[x]`` is the smallest member of the component of x, before and after.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        labels = parent[labels]


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Point every node's neighbours (large: those above it; else: those below it) to the least one."""
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if large:
        ends = ends.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = ends.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    pointed = ends.join(least, "node")
    if large:
        out = pointed.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        out = pointed.select(F.col("near").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return out.where("high != low").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest node reachable.

    Alternates two steps that replace a node's links by links to its least neighbour, until
    only stars around the smallest nodes are left. The number of rounds grows with the logarithm
    of the nodes. A node with very many links is grouped with partial sums and its join can
    be split; no component is ever held in one task.
    """
    edges = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct()
    )
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if tuple(now) == mark:
            break
        mark = tuple(now)
        edges = stored(_stars(_stars(edges, large=True), large=False))
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def name_components(rows: DataFrame, links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for all non-null nodes of ``rows`` (id, node), linked by ``links``.

    Rows with the same node belong together. component is the smallest id of all rows reachable,
    null if all their ids are null.
    """
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    grouped = nodes.join(components(links, left, right), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("id").alias("name"))
    return grouped.join(names, "component").select("node", F.col("name").alias("component"))
