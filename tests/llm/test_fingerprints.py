"""Fingerprints against exact similarities of small made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tremora.llm.fingerprints import BINS, densify, fingerprint_texts, likeness


def sequences(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def test_likeness_is_close_to_the_exact_similarity(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([1, 3, 8, 40, 400, 3000]))]
        cut = int(len(words) * rng.random())
        rows.append((i, " ".join(words), " ".join(words[:cut] + [f"x{rng.randrange(5000)}" for _ in words[cut:]])))
    rows += [(900, None, ""), (901, "", " \t "), (902, "one word less", None), (903, "Same TEXT", "same text"), (904, "lone", "other")]
    texts = spark.createDataFrame(rows, "id long, a string, b string")
    found = fingerprint_texts(texts, {"a": "first", "b": "second"}).withColumn("near", likeness("first", "second"))
    near = {r.id: r.near for r in found.collect()}
    apart = np.array([near[i] - len(sequences(a) & sequences(b)) / len(sequences(a) | sequences(b)) for i, a, b in rows])
    assert len(near) == len(rows) and abs(apart).max() < 0.13 and abs(apart.mean()) < 0.01
    assert near[900] == near[901] == near[903] == 1 and near[902] < 0.1 and near[904] < 0.13


def test_equal_texts_have_equal_fingerprints_and_other_columns_stay(spark):
    rows = [(None, "a b c d e f g", 1), (5, "a b c d e f g", 2), (5, "x", 3), (6, None, 4), (7, "", 5)]
    texts = spark.createDataFrame(rows, "first long, text string, `odd name` int")
    found = {r["odd name"]: (r.first_, tuple(r.print)) for r in fingerprint_texts(texts, {"text": "print"}).withColumnRenamed("first", "first_").collect()}
    assert found[1][1] == found[2][1] != found[3][1] and found[4][1] == found[5][1] and found[1][0] is None
    assert len(found[1][1]) * 32 == BINS
    assert fingerprint_texts(texts.limit(0), {"text": "print"}).where(F.lit(True)).count() == 0


def test_empty_bins_borrow_in_a_fixed_order():
    nothing = np.uint64(2**64 - 1)
    one, two, none = np.full((3, BINS), nothing)
    one[7] = two[7] = 70
    two[300] = 30
    dense = densify(np.stack([one, two, none]))
    assert (dense[0] == 70).all() and (dense[2] == nothing).all()
    assert set(dense[1]) == {30, 70} and 150 < (dense[1] == 30).sum() < 360
