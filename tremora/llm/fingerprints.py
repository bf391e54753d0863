"""Short fingerprints of whole texts whose agreement estimates how alike the texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.llm.shingle_join import word_grams
from tremora.llm.shipping import ship_package
from tremora.llm.wordhash import keys, mix

# Bins of a fingerprint; each keeps the two lowest bits of its least hash, so 16 longs in all.
BINS = 512
# Texts whose bins are filled together; bounds the memory of a task.
TEXTS_AT_ONCE = 1024

_EMPTY = np.uint64(2**64 - 1)
_BIN_KEYS = keys(BINS, 13)
# Bin i looks for a full bin at FIRST[i], FIRST[i] + STEP[i], ... An odd step visits all bins.
_FIRST = (keys(BINS, 11) >> np.uint64(40)).astype(np.int64) % BINS
_STEP = (keys(BINS, 12) >> np.uint64(40)).astype(np.int64) % BINS | 1


def densify(least: np.ndarray) -> np.ndarray:
    """Fill each row's empty bins from full ones, every bin in its own order of search.

    The order doesn't depend on the texts, so two similar texts fill a bin from the same place.
    A row without any full bin stays as it is.
    """
    full = least != _EMPTY
    dense = least.copy()
    row, bin_ = np.nonzero(~full & full.any(axis=1)[:, None])
    at = _FIRST[bin_]
    while len(row):
        found = full[row, at]
        dense[row[found], bin_[found]] = least[row[found], at[found]]
        row, bin_, at = row[~found], bin_[~found], at[~found]
        at = (at + _STEP[bin_]) % BINS
    return dense


def fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    """One row of 16 longs for every text (null: empty)."""
    packed = np.zeros((len(texts), BINS // 32), np.int64)
    for first, grams, ends in word_grams(texts, width):
        for low in range(0, len(ends) - 1, TEXTS_AT_ONCE):
            high = min(low + TEXTS_AT_ONCE, len(ends) - 1)
            some = grams[ends[low] : ends[high]]
            owner = np.repeat(np.arange(high - low), np.diff(ends[low : high + 1]))
            least = np.full((high - low) * BINS, _EMPTY)
            np.minimum.at(least, owner * BINS + (some >> np.uint64(55)).astype(np.int64), some)
            # The bin's number goes into its bits, so bins that share a hash still err independently.
            values = mix(densify(least.reshape(-1, BINS)) + _BIN_KEYS).astype(np.uint8) & 3
            bits = np.stack([values >> 1, values & 1], axis=2).reshape(high - low, -1)
            packed[first + low : first + high] = np.packbits(bits, axis=1).view(np.int64)
    return packed


def fingerprint_texts(documents: DataFrame, text_cols: dict[str, str], width: int = 5) -> DataFrame:
    """Replace the text columns that ``text_cols`` names by fingerprints with the names it gives.

    One-permutation MinHash: the hashes of a text's ``width``-word sequences are dealt into 512 bins
    once, and each bin keeps its least. Empty bins are filled from full ones. A shorter text counts as
    one sequence. Equal texts have equal fingerprints; so have all texts without words, null
    included. All other columns stay.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c not in text_cols and c not in text_cols.values()]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text, name in text_cols.items():
                flat = fingerprints(batch[text], width)
                found[name] = pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.ravel()))
            yield pa.record_batch({c: batch[c] for c in kept} | found)

    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept]
    columns = [f"`{c}`" for c in [*kept, *text_cols]]
    return documents.select(*columns).mapInArrow(convert, ", ".join([*fields, *(f"`{c}` array<bigint>" for c in text_cols.values())]))


def likeness(left: str, right: str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprint columns.

    Bins of unlike texts agree by chance in a quarter of all cases; the estimate takes that out.
    Its standard error is at most 0.03.
    """
    apart = F.expr(f"aggregate(zip_with(`{left}`, `{right}`, (x, y) -> x ^ y), 0, (n, x) -> n + bit_count((x | shiftrightunsigned(x, 1)) & 6148914691236517205L))")
    return F.greatest(F.lit(0.0), 1 - apart / (0.75 * BINS))
