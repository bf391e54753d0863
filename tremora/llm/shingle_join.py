"""Similarity join on word n-grams: blocked products of the document by n-gram incidence."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremora.llm.components import components, join_labels, name_components
from tremora.llm.shipping import ship_package
from tremora.llm.tables import stored
from tremora.llm.wordhash import NON_SPACE, hashed_words, keys, mix

# Keys of a set at most, as long as single hashes can do with so many; and the chance that two sets
# which just reach the similarity share none.
MOST_KEYS, LOST = 70, 1e-12
# Keys of up to FEW sets give their pairs. From SIGNED percent, those with signatures that differ
# in more than MOST_APART of 128 bits are dropped. Sets with a similarity of 0.8 differ in about 13
# bits, and in more than 45 with a chance below 10^-12; unrelated large sets differ in about 64.
# Less similar sets can differ in more, so all their pairs are compared.
FEW, SIGNED, MOST_APART = 6, 80, 45
# N-grams and sets of the documents in a tile; they bound a task's memory and time.
TILE_GRAMS, TILE_SETS = 2_000_000, 20_000
# Columns (n-grams) of one dense block of the product, and the sets that it compares with others.
BLOCK_COLUMNS, BLOCK_ROWS, BLOCK_OTHERS = 4096, 512, 4096


def word_grams(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, n-gram hashes of a block of texts, and each text's bounds in them."""
    factors = keys(width, 3)
    for first, words, bounds in hashed_words(texts, NON_SPACE):
        sizes = np.diff(bounds)
        found = np.maximum(sizes - width + 1, np.minimum(sizes, 1))  # fewer words: all as one
        ends = np.concatenate([[0], np.cumsum(found)])
        at = np.repeat(bounds[:-1] - ends[:-1], found) + np.arange(ends[-1])
        left = np.repeat(bounds[1:], found) - at
        sums = np.zeros(len(at), np.uint64)
        for i, factor in enumerate(factors):
            inside = left > i
            sums[inside] += words[at[inside] + i] * factor
        yield first, mix(sums + np.minimum(left, width).astype(np.uint64)), ends


def gram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's set of word n-grams as sorted distinct hashes."""
    for _, grams, ends in word_grams(texts, width):
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(grams[a:b])


def set_hash(grams: np.ndarray) -> int:
    """One 64-bit hash for a whole set; equal sets share it."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].astype(np.int64))


def signature(grams: np.ndarray) -> np.ndarray:
    """128 bits as two longs: a bit of the least hash in each of 128 groups of n-grams."""
    least = np.zeros(128, np.uint64)
    group, first = np.unique(grams >> np.uint64(57), return_index=True)  # the hashes are sorted
    least[group.astype(np.int64)] = mix(grams[first])
    return np.packbits((least & np.uint64(1)).astype(np.uint8)).view(np.int64)


def linked_sets(sets: list[np.ndarray], percent: int, half: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sets with 100 * intersection >= percent * union.

    With ``half``, only pairs between sets[:half] and sets[half:]. Overlaps are summed over blocks of
    the incidence matrix. N-grams of a single set are left out, and so are rows whose sizes rule
    a link out.
    """
    sizes = np.array(list(map(len, sets)))
    order = np.argsort(sizes, kind="stable")
    sizes, owner = sizes[order], np.repeat(np.arange(len(sets)), sizes[order])
    grams = np.concatenate([sets[i] for i in order])
    _, column, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    width = min(BLOCK_COLUMNS, int(column.max(initial=0)) + 1)
    by_block = np.argsort(column // width, kind="stable")  # and by set within each block
    owner, column = owner[by_block], column[by_block]
    cuts = np.flatnonzero(np.diff(column // width, prepend=-1, append=-1))
    blocks = [(owner[a:b], column[a:b] % width) for a, b in zip(cuts[:-1], cuts[1:])]

    def dense(some: np.ndarray, at: np.ndarray, low: int, high: int) -> np.ndarray | None:
        a, b = np.searchsorted(some, [low, high])
        if a == b:
            return None
        block = np.zeros((high - low, width), np.float32)
        block[some[a:b] - low, at[a:b]] = 1
        return block

    for low in range(0, len(sets), BLOCK_ROWS):
        high = min(low + BLOCK_ROWS, len(sets))
        top = int(np.searchsorted(sizes, sizes[high - 1] * 100 // percent, side="right"))  # larger sets cannot link
        for left in range(low, top, BLOCK_OTHERS):
            right = min(left + BLOCK_OTHERS, top)
            overlap = np.zeros((high - low, right - left), np.float32)
            for some, at in blocks:
                rows = dense(some, at, low, high)
                others = dense(some, at, left, right) if rows is not None else None
                if others is not None:
                    overlap += rows @ others.T
            both = sizes[low:high, None] + sizes[None, left:right]
            i, j = np.nonzero((100 + percent) * overlap.astype(np.int64) >= percent * both)
            i, j = i + low, j + left
            i, j = order[i[i < j]], order[j[i < j]]
            if half:
                across = (i < half) != (j < half)
                i, j = i[across], j[across]
            yield i, j


def key_shape(percent: int) -> tuple[int, int]:
    """How many keys a set gets, and from how many least hashes each is made.

    Sets with similarity s agree in one least hash with chance s, and in a key of r with s^r. So more
    hashes per key keep unrelated sets apart, and need more keys to find the related ones.
    """

    def needed(hashes: int) -> int:
        return math.ceil(math.log(LOST) / math.log1p(-min(percent / 100, 1 - LOST) ** hashes))

    hashes = 1
    while hashes < 8 and needed(hashes + 1) <= MOST_KEYS:
        hashes += 1
    return needed(hashes), hashes


@functools.cache
def _hash_functions(count: int) -> tuple[np.ndarray, ...]:
    """64-bit factors and shifts, and the odd factors and the shifts of ``count`` 32-bit hashes."""
    factors, shifts = keys(count, 4), keys(count, 5)
    factor, shift = ((x >> np.uint64(31)).astype(np.uint32)[:, None] for x in (factors, shifts))
    return factors, shifts, factor | np.uint32(1), shift


def set_keys(grams: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Keys of a set of n-grams; similar sets share some, unrelated ones almost never."""
    factors, shifts, factor, shift = _hash_functions(shape[0] * shape[1])
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for first in range(0, len(short), 4096):  # bounds the memory for long texts
        hashes = factor * short[first : first + 4096]
        hashes += shift
        least = np.minimum(least, hashes.min(axis=1))
    return mix((least * factors).reshape(shape).sum(axis=1, dtype=np.uint64) + shifts[: shape[0]])


def likely_links(sets: DataFrame, percent: int) -> DataFrame:
    """(node, least) edges that join all sets which may be linked, from their ``keys`` and signatures.

    A key of many sets gives one edge per set, never all pairs.
    """
    found = sets.select("node", F.explode("keys").alias("key")).repartition("key").dropDuplicates(["key", "node"])
    column = Window.partitionBy("key")
    shared = found.withColumn("least", F.min("node").over(column)).withColumn("nodes", F.count("*").over(column)).where("nodes > 1")
    before = F.array(*[F.lag("node", i).over(column.orderBy("node")) for i in range(1, FEW)])
    few = shared.where(F.col("nodes") <= FEW).withColumn("before", before)
    pairs = few.select("node", F.explode("before").alias("least")).where("least is not null").distinct()
    signs = sets.where("sign_a is not null").select("node", "sign_a", "sign_b").dropDuplicates(["node"])
    others = signs.toDF("least", "other_a", "other_b")
    apart = F.bit_count(F.col("sign_a").bitwiseXOR(F.col("other_a"))) + F.bit_count(F.col("sign_b").bitwiseXOR(F.col("other_b")))
    alike = pairs.join(signs, "node").join(others, "least").where(apart <= MOST_APART) if percent >= SIGNED else pairs
    many = shared.where((F.col("nodes") > FEW) & (F.col("node") != F.col("least")))
    return alike.select("node", "least").unionByName(many.select("node", "least"))


def near_duplicate_texts(documents: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose word n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are what white space separates, with A-Z lower-cased. A text of fewer than ``width``
    words has them all as its one n-gram; a text without words has none and links with nothing.

    1. Each set gets keys, made of its least n-gram hashes. Two sets that are similar enough share
       one, with a chance below 10^-12 that they don't; unrelated sets share none, however common
       their n-grams are and however many texts there are. Equal sets become one node.
    2. Sets that share a key are joined into families, with one edge per set and key.
    3. Families' texts are read again and their incidence matrix is multiplied in blocks. A large
       family is cut into tiles that meet in pairs of tasks. Each task returns one edge per
       linked set.
    4. The components of these edges are named by their smallest id.

    Sets and n-grams are told apart by 64-bit hashes. Returns per row: id, n_shingles and
    component (the smallest id reachable through links, its own included).
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    shape = key_shape(percent)

    def keyed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # a task sends the keys of equal sets once
        for batch in batches:
            nodes, sizes, found, signs = [], [], [], []
            for grams in gram_sets(batch["text"], width):
                node = set_hash(grams) if len(grams) else None
                first, sign = grams[:0], (None, None)
                if len(grams) and node not in seen:
                    seen.add(node)
                    sign = signature(grams).tolist()
                    first = set_keys(grams, shape)
                nodes.append(node)
                sizes.append(len(grams))
                found.append(first)
                signs.append(sign)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            flat = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
            yield pa.record_batch({"id": batch["id"], "node": pa.array(nodes, pa.int64()), "n": pa.array(sizes, pa.int64()), "keys": pa.ListArray.from_arrays(ends, pa.array(flat)),
                "sign_a": pa.array([a for a, _ in signs], pa.int64()), "sign_b": pa.array([b for _, b in signs], pa.int64())})

    sets = stored(texts.mapInArrow(keyed_sets, f"id {id_type}, node bigint, n bigint, keys array<bigint>, sign_a bigint, sign_b bigint"))
    families = stored(components(likely_links(sets, percent), "node", "least").withColumnRenamed("component", "family"))

    wanted = sets.select("id", "node", "n").join(families, "node").groupBy("node", "family").agg(F.min("id").alias("wanted"), F.first("n").alias("n"))
    weights = stored(wanted.groupBy("family").agg(F.greatest(F.sum("n") / TILE_GRAMS, F.count("*") / TILE_SETS).alias("weight")))
    total = int(weights.agg(F.sum("weight")).first()[0] or 0)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(gram_sets(batch["text"], width))
            same = np.array([len(x) > 0 and set_hash(x) == node for x, node in zip(found, batch["node"].to_pylist())], bool)
            found = [x for x, keep in zip(found, same) if keep]
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            flat = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
            yield pa.record_batch({"node": batch["node"].filter(pa.array(same)), "family": batch["family"].filter(pa.array(same)), "grams": pa.ListArray.from_arrays(ends, pa.array(flat))})

    members = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted"))).select("node", "family", "text")
    members = members.mapInArrow(full_sets, "node bigint, family bigint, grams array<bigint>")
    tiles = F.ceil("weight").cast("int")
    dealt = (
        members.join(weights.select("family", tiles.alias("tiles")), "family")
        .withColumn("own", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        # Small families share tasks; a tile pair of a large one has a task of its own.
        .withColumn("group", F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("family"), F.lit(1 + total))).otherwise(F.col("family")))
        .select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "family", "own", "grams")
    )

    def compare(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        nodes, family, own = tile["node"].to_numpy(), tile["family"].to_numpy(), tile["own"].to_numpy()
        order = np.lexsort((own, family))
        labels = np.arange(len(nodes))
        grams = [g.values.to_numpy() for g in tile["grams"]]
        for some in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            half = int(np.searchsorted(own[some], own[some[-1]])) if len(some) else 0
            for i, j in linked_sets([grams[k] for k in some], percent, half):
                labels = join_labels(labels, some[i], some[j])
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"node": nodes[moved], "root": nodes[labels[moved]]})

    links = dealt.groupBy("group", "low", "high").applyInArrow(compare, "node bigint, root bigint")
    named = name_components(sets, links, "node", "root")
    return sets.select("id", "node", "n").join(named, "node", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
