"""Exact top-k search by inner product: tiled matrix products and merged top lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.llm.shipping import ship_package

# Candidates multiplied at once with a block of queries; bounds the memory of a task.
SLICE = 4096


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in vectors.chunks])
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _best(queries: np.ndarray, shard: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the columns and scores of its k best shard rows, earlier rows first among equals.

    ``own`` marks the shard rows (query, row) that a query must not find.
    """
    n = len(shard)
    peak = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * queries.shape[1]
    exact = (peak + 1) * 2 * n < 2**53  # scores with their tie-break fit a double
    if exact:
        rank = queries.astype(np.float64) @ shard.T.astype(np.float64)
        scores = rank.copy()
        rank *= n
        rank -= np.arange(n)
        rank[own] = -np.inf
        if k < n:
            at = np.argpartition(rank, n - k, axis=1)[:, n - k :]
        else:
            at = np.broadcast_to(np.arange(n), rank.shape)
    else:
        scores = queries @ shard.T
        order = np.argsort(~scores, axis=1, kind="stable")  # ~x falls as x rises, without overflow
        taken = np.zeros(scores.shape, bool)
        taken[own] = True
        last = np.take_along_axis(taken, order, 1).argsort(axis=1, kind="stable")
        at = np.take_along_axis(order, last, 1)[:, :k]
    return at, np.take_along_axis(scores, at, 1)


def top_inner_products(
    vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int, query_block: int = 2048, shard_rows: int = 32768
) -> DataFrame:
    """The k rows with the highest inner product for each query row, among all other rows.

    ``vector_col`` holds integers (array<bigint>). Queries are dealt into blocks and all rows
    into shards; each (block, shard) tile is one task's matrix product, which keeps k rows per
    query. Those lists are merged in groups of 64 shards until one list is left.

    Rows with a null id, a null or empty vector or a null component take no part. Vectors of
    different lengths never meet. Ties go to the smaller id. A row never finds rows of its own
    id; a repeated query row counts once, repeated candidates count each. Fewer than k rows are
    returned if there are no more. Sums beyond 64 bits wrap, as Spark's own do.

    Returns query_id, rank (from 1), neighbour (the id of the found row) and score.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<bigint>").alias("v"), is_query.alias("q"))
    rows = rows.where("id is not null and size(v) > 0 and not exists(v, x -> x is null)").withColumn("d", F.size("v"))
    queries = rows.where("q").select("id", "v", "d").distinct()
    size = rows.agg(F.count("*").alias("n"), F.count_if("q").alias("q")).first()
    blocks, shards = -(-size.q // query_block) or 1, -(-size.n // shard_rows) or 1

    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    left = queries.withColumn("block", deal(blocks, 1)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    right = rows.select("id", "v", "d").withColumn("shard", deal(shards, 2)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found, asked, shard = [], rows.filter(rows["q"]), rows.filter(pc.invert(rows["q"]))
        if len(asked) and len(shard):
            q_ids, ids = asked["id"].to_numpy(), shard["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            q, rows, ids = _matrix(asked["v"]), _matrix(shard["v"])[order], ids[order]
            for low in range(0, len(ids), SLICE):
                some = ids[low : low + SLICE]
                first, last = np.searchsorted(some, q_ids, "left"), np.searchsorted(some, q_ids, "right")
                width = last - first
                own_query = np.repeat(np.arange(len(q_ids)), width)
                own_row = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
                at, scores = _best(q, rows[low : low + SLICE], (own_query, own_row), k)
                near, asked_by = some[at], np.repeat(q_ids, at.shape[1]).reshape(at.shape)
                keep = near != asked_by
                found.append((asked_by[keep], near[keep], scores[keep].astype(np.int64)))
        if not found:
            found = [(np.empty(0, np.int64),) * 3]
        query, near, score = (np.concatenate(x) for x in zip(*found))
        if len(query):  # the task's own merge of its slices
            order = np.lexsort((near, ~score, query))
            query, near, score = query[order], near[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            query, near, score = query[place < k], near[place < k], score[place < k]
        part = np.full(len(query), key[1].as_py(), np.int32)
        return pa.table({"query_id": query, "neighbour": near, "score": score, "part": part})

    tiles = left.withColumn("q", F.lit(True)).unionByName(right.withColumn("q", F.lit(False)))
    lists = tiles.groupBy("block", "shard", "d").applyInArrow(tile, "query_id bigint, neighbour bigint, score bigint, part int")
    while True:
        lists = lists.withColumn("part", F.floor(F.col("part") / 64).cast("int"))
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "neighbour")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        shards = -(-shards // 64)
        if shards == 1:
            return lists.select("query_id", "rank", "neighbour", "score")
        lists = lists.drop("rank")
