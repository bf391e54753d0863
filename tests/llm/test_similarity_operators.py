"""Vector search and near-duplicates against brute force on small made-up rows."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tremora.llm import shingle_join
from tremora.llm.components import components
from tremora.llm.neardup_vectors import near_duplicate_vectors
from tremora.llm.shingle_join import near_duplicate_texts
from tremora.llm.topk import top_inner_products


def grouped(links, nodes):
    name = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert {r.node: r.component for r in found.collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_top_products_with_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 4).tolist()) for i in range(300)] + [(900, None), (901, [1, None, 2, 3]), (902, [])]
    vectors = spark.createDataFrame(rows, "id long, v array<long>")
    found = top_inner_products(vectors, "id", "v", F.col("id") % 50 == 0, k=5, query_block=2, shard_rows=3)
    got = sorted((r.query_id, r.rank, r.neighbour, r.score) for r in found.collect())
    want = []
    for q, v in rows[:300:50]:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows[:300] if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == want
    assert top_inner_products(vectors.limit(0), "id", "v", F.lit(True), k=5).count() == 0


def test_vector_groups(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 20))
    x = [base[i % 30] + rng.normal(size=20) * rng.choice([0, 0.1, 0.3]) for i in range(200)]
    odd = [(900, None), (901, [0.0] * 20), (902, [float("nan")] * 20), (903, [None] * 20), (904, [1.0])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "id long, v array<double>")
    unit = np.array([v / np.linalg.norm(v) for v in x])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    name = grouped(np.argwhere(linked).tolist(), range(200))
    rows = {r.id: r for r in near_duplicate_vectors(vectors, "id", "v", tile_rows=40).collect()}
    assert {i: (rows[i].n_links, rows[i].component) for i in range(200)} == {i: (linked[i].sum(), name[i]) for i in range(200)}
    assert all((rows[i].n_links, rows[i].component, rows[i].kept) == (0, i, True) for i in range(900, 905))


def test_text_groups(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_GRAMS", 300)  # so that the larger families meet in several tiles
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(3, 90))]
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    texts += [None, "", " \n", "one", "ONE"]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    for width, percent in ((4, 85), (5, 80)):
        sets = []
        for text in texts:
            found = re.findall(r"[^ \t-\r]+", (text or "").lower())
            sets.append({tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set())
        links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        name = grouped(links, range(len(sets)))
        rows = near_duplicate_texts(documents, "doc_id", "text", width, percent).collect()
        assert {r.id: (r.n_shingles, r.component) for r in rows} == {i: (len(s), name[i]) for i, s in enumerate(sets)}
    assert near_duplicate_texts(documents.limit(0), "doc_id", "text").count() == 0


def test_many_short_sets_are_compared_in_bounded_memory():
    shared = np.arange(9, dtype=np.uint64)
    sets = [np.append(shared, np.uint64(100 + i)) for i in range(12_000)]  # each pair has 9 of 11
    tracemalloc.start()
    links = sum(len(i) for i, _ in shingle_join.linked_sets(sets, 80))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == 12_000 * 11_999 // 2
    assert peak < 200e6


def test_text_groups_in_tiles_of_few_sets(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_SETS", 4)
    texts = [" ".join([f"w{i}" for i in range(30)] + [f"end{k}"]) for k in range(25)] + ["another text"]
    rows = near_duplicate_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text").collect()
    assert {r.id: r.component for r in rows} == {**dict.fromkeys(range(25), 0), 25: 25}


def test_less_similar_texts_are_linked_whatever_their_signatures(spark):
    def differing(texts):
        a, b = (shingle_join.signature(grams) for grams in shingle_join.gram_sets(pa.array(texts), 1))
        return sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))

    # 300 of 700 words are shared, 43%.
    pairs = ([" ".join(f"{k}w{i}" for i in range(500)), " ".join(f"{k}w{i}" for i in range(200, 700))] for k in range(2000))
    texts = next(pair for pair in pairs if differing(pair) > 45)
    rows = near_duplicate_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text", width=1, percent=40).collect()
    assert {r.component for r in rows} == {0}


def test_unrelated_texts_of_common_words_are_not_compared(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.sample(words, 20)) for _ in range(400)]  # each word stands in about 40 texts
    texts.append(texts[0].replace("w", "W", 1) + " more")
    shape = shingle_join.key_shape(80)
    rows = [
        (i, i, [int(k) for k in shingle_join.set_keys(grams, shape).view(np.int64)], *shingle_join.signature(grams).tolist())
        for i, grams in enumerate(shingle_join.gram_sets(pa.array(texts), 1))
    ]
    sets = spark.createDataFrame(rows, "id long, node long, keys array<long>, sign_a long, sign_b long")
    links = {(r.least, r.node) for r in shingle_join.likely_links(sets, 80).collect()}
    assert (0, 400) in links
    assert len(links) < 40
