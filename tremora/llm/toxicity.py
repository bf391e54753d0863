"""Toxicity scores from confirmed toxic texts and unlabelled text only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.llm.language_id import letters
from tremora.llm.shipping import ship_package
from tremora.llm.wordhash import keys

# A text's features are the runs of this many bytes that it holds; a word's start counts as one.
RUN = 5
BUCKETS = 1 << 22
# Bytes of a long text whose runs are found together; bounds the memory of a task.
PART_BYTES = 1 << 20
_FACTORS = (keys(RUN, 7) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
# Standard errors by which a run must be more common in toxic texts; chance alone stays below.
LEAST_Z = 5.5
# Texts that score this much or more count as toxic.
TOXIC = 0.3


def _buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the byte run that begins at each place."""
    data = data.astype(np.uint32) + np.uint32(1)
    mixed = np.zeros(len(data), np.uint32)
    for i, factor in enumerate(_FACTORS):
        mixed[: len(data) - i] += data[i:] * factor
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    mixed >>= np.uint32(10)
    return mixed.view(np.int32)


def runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bucket of the byte run at each place, and each text's bounds, by blocks.

    A long text comes in several blocks of its own, which overlap so that no run is lost.
    """
    for first, data, bounds in letters(texts):
        # A space before each text: its first word also has a start.
        data = np.insert(data, bounds[:-1], 32)
        bounds = bounds + np.arange(len(bounds))
        if len(bounds) > 2:
            yield first, _buckets(data), bounds
            continue
        for low in range(0, len(data), PART_BYTES):
            part = _buckets(data[low : low + PART_BYTES + RUN - 1])
            yield first, part, np.array([0, len(part)])


def _distinct(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct runs of every text."""
    row, seen = 0, None
    for first, buckets, bounds in runs(texts):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            some = np.unique(buckets[a : max(a, b - RUN + 1)])
            if seen is not None and first + i == row:
                seen = np.union1d(seen, some)
                continue
            if seen is not None:
                yield seen
            row, seen = first + i, some
    if seen is not None:
        yield seen


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 200, rate: float = 0.1, decay: float = 0.003) -> np.ndarray:
    """Weights (the last is the bias) of a logistic model by non-negative PU learning.

    The risk of unlabelled texts as negatives holds the positives among them; ``prior`` times the
    positives' own risk as negatives takes that out. Where the difference falls below zero, the
    model has begun to fit single texts, and the step goes the other way.
    """
    p = np.hstack([positive, np.ones((len(positive), 1))]).astype(np.float32)
    u = np.hstack([unlabelled, np.ones((len(unlabelled), 1))]).astype(np.float32)
    w = np.zeros(p.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        at_p, at_u = sigmoid(p @ w), sigmoid(u @ w)
        negative_risk = -np.log(1 - at_u + 1e-9).mean() + prior * np.log(1 - at_p + 1e-9).mean()
        as_negative = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
        slope = prior * (p.T @ (at_p - 1)) / len(p) + as_negative if negative_risk >= 0 else -as_negative
        slope[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= (rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return w.astype(np.float64)


def learn_toxicity(sample: DataFrame, prior: float, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets and weights from a bounded sample of (text, toxic).

    Features are the runs that are most over-represented in toxic texts. The driver gets counts of
    the chosen runs and the sample's rows in these features only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {True: [], False: []}
        for batch in batches:
            for toxic, some in zip(batch["toxic"].to_pylist(), _distinct(batch["text"])):
                total[toxic].append(some)
        for toxic, some in total.items():
            if some:
                bucket, n = np.unique(np.concatenate(some), return_counts=True)
                yield pa.record_batch({"bucket": bucket, "toxic": pa.array(np.full(len(bucket), toxic)), "n": n.astype(np.int64)})

    sizes = sample.agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u")).first()
    if not sizes.p or not sizes.u:
        return np.empty(0, np.int64), np.array([np.log(prior / (1 - prior))])
    counts = sample.mapInArrow(count, "bucket int, toxic boolean, n bigint").groupBy("bucket")
    counts = counts.agg(F.sum(F.when(F.col("toxic"), F.col("n"))).alias("p"), F.coalesce(F.sum(F.when(~F.col("toxic"), F.col("n"))), F.lit(0)).alias("u"))
    share = (F.col("p") + F.col("u") + 1) / (sizes.p + sizes.u + 2)
    strength = (F.col("p") / sizes.p - F.col("u") / sizes.u) / F.sqrt(share * (1 - share) * (1 / sizes.p + 1 / sizes.u))
    best = counts.select("bucket", strength.alias("z")).where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "bucket").limit(features).toPandas()
    chosen = np.sort(best.bucket.to_numpy(np.int64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(chosen, some, assume_unique=True)).tolist() for some in _distinct(batch["text"])]
            yield pa.record_batch({"toxic": batch["toxic"], "has": pa.array(found, pa.list_(pa.int32()))})

    table = sample.mapInArrow(rows, "toxic boolean, has array<int>").toPandas()
    x = np.zeros((len(table), len(chosen)), np.float32)
    for i, has in enumerate(table.has):
        x[i, has] = 1
    toxic = table.toxic.to_numpy(bool)
    return chosen, fit_non_negative(x[toxic], x[~toxic], prior)


def score_toxicity(documents: DataFrame, id_col: str, text_col: str, labels: DataFrame, most_toxic: int = 2000, most_unlabelled: int = 6000, features: int = 512) -> DataFrame:
    """Add ``score``, the toxicity (0 to 1) of every whole text, learned from ``labels`` (id, toxic 0/1).

    Confirmed toxic texts are the positives; texts drawn from all ids of ``labels``, whatever
    their label or null, stand for unlabelled text. At most ``most_toxic`` and
    ``most_unlabelled`` rows are used, picked by a hash of their id. The share of toxic labels is
    the class prior. Null and empty texts get the score of a text without any feature; without
    positives every text gets the prior. A column that is already named score is replaced.
    """
    ship_package(documents.sparkSession)
    known = labels.toDF("key", "toxic")
    share = known.agg(F.avg("toxic")).first()[0]
    prior = min(max(float(share or 0.0), 0.001), 0.5)
    by_hash = [F.xxhash64("key"), F.col("key")]
    toxic = known.where("toxic = 1").select("key").distinct().orderBy(*by_hash).limit(most_toxic)
    others = known.select("key").distinct().orderBy(F.xxhash64("key", F.lit(1)), "key").limit(most_unlabelled)
    # At most most_toxic + most_unlabelled ids, so they fit every executor.
    picked = F.broadcast(toxic.withColumn("toxic", F.lit(True)).unionByName(others.withColumn("toxic", F.lit(False))))
    sample = documents.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(picked, "key").select("text", "toxic").persist()
    chosen, weights = learn_toxicity(sample, prior, features)
    sample.unpersist()
    model = documents.sparkSession.sparkContext.broadcast((chosen, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, weights = model.value
        place = np.full(BUCKETS, -1, np.int16)
        place[chosen] = np.arange(len(chosen))
        for batch in batches:
            has = np.zeros((batch.num_rows, len(weights)), bool)
            has[:, -1] = True
            for first, buckets, bounds in runs(batch[text_col]):
                found = place[buckets]
                at = np.flatnonzero(found >= 0)
                row = np.searchsorted(bounds, at, side="right") - 1
                inside = at <= bounds[row + 1] - RUN
                has[first + row[inside], found[at[inside]]] = True
            total = np.array([weights[row].sum() for row in has])
            yield pa.record_batch({c: batch[c] for c in kept} | {"score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

    kept = [c for c in documents.columns if c != "score"]
    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept]
    return documents.select(*[f"`{c}`" for c in kept]).mapInArrow(score, ", ".join([*fields, "score double"]))
