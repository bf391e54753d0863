"""Near-duplicate vectors: tiled cosine comparison over dimensions in the order of their weight."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.llm.components import join_labels, name_components
from tremora.llm.shipping import ship_package
from tremora.llm.tables import stored

# Rounding allowance of single-precision sums; pairs within it are decided in double precision.
SLACK = 1e-4
# Rows of a tile that are multiplied at once, and dimensions added before the next bound check.
ROWS, STEP = 1024, 16


def _matrix(vectors) -> np.ndarray:
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    flat = pa.concat_arrays([c.flatten() for c in chunks])
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of tiny or huge components stay finite
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = {}
    for batch in batches:
        for d in np.unique(sizes := batch["d"].to_numpy()):
            x = _units(_matrix(batch["v"].filter(pa.array(sizes == d))))
            total[int(d)] = total.get(int(d), 0) + x.T @ x
    for d, sums in total.items():
        for i, row in enumerate(sums):
            yield pa.record_batch({"d": pa.array(np.full(d, d, np.int32)), "i": pa.array(np.full(d, i, np.int32)), "j": pa.array(np.arange(d, dtype=np.int32)), "x": row})


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length d the d x d axes of all unit vectors, heaviest first.

    The sums run over all rows; the driver gets one d x d matrix per length.
    """
    sums = vectors.select("d", "v").mapInArrow(_second_moments, "d int, i int, j int, x double")
    axes = {}
    for d, part in sums.groupBy("d", "i", "j").agg(F.sum("x").alias("x")).toPandas().groupby("d"):
        moments = np.zeros((d, d))
        moments[part.i, part.j] = part.x
        axes[int(d)] = np.linalg.eigh(moments)[1][:, ::-1].copy()
    return axes


def _suffix_norms(x: np.ndarray) -> np.ndarray:
    """Column s: the norm of what lies beyond the first s * STEP dimensions."""
    squares = np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([squares[:, ::STEP], np.zeros((len(x), 1))], axis=1))


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) with a[i] . b[j] >= least, for unit rows in rotated coordinates.

    Adds STEP dimensions at a time for ROWS rows of ``a``. What the other dimensions can still
    add is at most the product of both suffix norms, so the sum stops once no pair can reach
    ``least``. Few surviving pairs are summed alone, many by a full product.
    """
    a32, b32, rest_a, rest_b = a.astype(np.float32), b.astype(np.float32), _suffix_norms(a), _suffix_norms(b)
    for low in range(0, len(a), ROWS):
        part, high = np.float32(0), min(low + ROWS, len(a))
        for s in range(rest_a.shape[1] - 1):
            dims = slice(s * STEP, (s + 1) * STEP)
            part = part + a32[low:high, dims] @ b32[:, dims].T
            bound = np.outer(rest_a[low:high, s + 1].astype(np.float32), rest_b[:, s + 1].astype(np.float32))
            bound += part
            open_pairs = bound >= least - SLACK
            left = np.count_nonzero(open_pairs)
            if left < 0.01 * open_pairs.size:
                break
        if not left:
            continue
        if left < 0.01 * open_pairs.size:
            i, j = np.nonzero(open_pairs)
            dots = np.concatenate([np.einsum("ij,ij->i", a[low + i[k : k + 65536]], b[j[k : k + 65536]]) for k in range(0, len(i), 65536)])
            yield low + i[dots >= least], j[dots >= least]
        else:
            i, j = np.nonzero(a[low:high] @ b.T >= least)
            yield low + i, j


def near_duplicate_vectors(vectors: DataFrame, id_col: str, vector_col: str, least: float = 0.95, tile_rows: int = 4096) -> DataFrame:
    """Link all vectors with cosine >= ``least`` and name the component of each.

    1. Equal vectors become one row with its number of copies.
    2. The principal axes of all unit vectors rotate the rows, so leading dimensions weigh most.
    3. The first rotated coordinate deals the rows into ranges of about ``tile_rows``. Two unit
       vectors with cosine c differ by at most sqrt(2 - 2c) in it, so distant ranges never meet.
    4. Each pair of ranges is one task (see ``linked_pairs``). It returns link counts and one
       edge per row and local component, never the pairs.

    The number of compared pairs grows with the square of the rows. Vectors that are null, empty,
    zero or hold null or non-finite components, and vectors of different lengths, link with
    nothing.

    Returns per row: id, n_links (other rows linked directly, copies included), component (the
    smallest id reachable) and kept (id = component). A null id counts as larger than any other.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = "size(v) > 0 and not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(v, x -> x != 0)"
    rows = stored(rows.withColumn("node", F.when(F.expr(f"coalesce({usable}, false)"), F.xxhash64("v"))))
    distinct = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.first("v").alias("v"))
        .withColumn("d", F.size("v"))
    )
    axes = principal_axes(distinct)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["d"].to_numpy()
            for d in np.unique(sizes):
                some = batch.filter(pa.array(sizes == d))
                x = _units(_matrix(some["v"])) @ axes[int(d)]
                turned = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, d), pa.int32()), pa.array(x.ravel()))
                yield pa.record_batch({"node": some["node"], "copies": some["copies"], "d": some["d"], "v": turned, "first": x[:, 0]})

    turned = stored(distinct.select("node", "copies", "d", "v").mapInArrow(rotate, "node bigint, copies bigint, d int, v array<double>, first double"))
    ranges = -(-turned.count() // tile_rows) or 1
    cuts = turned.approxQuantile("first", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    lows, highs = np.array([-np.inf, *cuts]), np.array([*cuts, np.inf])
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + SLACK

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.searchsorted(cuts, batch["first"].to_numpy(), side="right")
            for r in np.unique(own):
                some = batch.filter(pa.array(own == r))
                for other in np.flatnonzero((lows <= highs[r] + reach) & (highs >= lows[r] - reach)):
                    n = len(some)
                    yield pa.record_batch({
                        "low": pa.array(np.full(n, min(r, other), np.int32)), "high": pa.array(np.full(n, max(r, other), np.int32)),
                        "own": pa.array(np.full(n, r, np.int32)), "node": some["node"], "copies": some["copies"], "d": some["d"], "v": some["v"],
                    })

    def compare(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        low, high = key[0].as_py(), key[1].as_py()
        own, nodes, copies, x = tile["own"].to_numpy(), tile["node"].to_numpy(), tile["copies"].to_numpy(), _matrix(tile["v"])
        a = np.flatnonzero(own == low)
        b = np.flatnonzero(own == high)
        labels, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        if len(a) and len(b):
            for i, j in linked_pairs(x[a], x[b], least):
                i, j = a[i], b[j]
                if low == high:
                    i, j = i[i != j], j[i != j]  # each pair comes both ways; a row's own copies are added later
                np.add.at(links, i, copies[j])
                if low != high:
                    np.add.at(links, j, copies[i])
                labels = join_labels(labels, i, j)
        some = np.flatnonzero(links)
        return pa.table({"node": nodes[some], "root": nodes[labels[some]], "links": links[some]})

    tiles = turned.mapInArrow(deal, "low int, high int, own int, node bigint, copies bigint, d int, v array<double>")
    found = stored(tiles.groupBy("low", "high", "d").applyInArrow(compare, "node bigint, root bigint, links bigint"))

    sums = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        distinct.select("node", "copies")
        .join(sums, "node", "left")
        .join(name_components(rows, found, "node", "root"), "node")
        .select("node", "component", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return rows.select("id", "node").join(named, "node", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(False)).alias("kept"),
    )
