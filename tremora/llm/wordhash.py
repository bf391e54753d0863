"""Words of whole Arrow text batches as 64-bit hashes, computed with NumPy on the text buffers.

A batch's texts stay one byte buffer. Each byte that belongs to a word contributes
``T[byte] * K[position in word]``; the sum is mixed to 64 bits. Two different words collide with
a chance of about 2^-56, so hashes stand for words in counts, sets and lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text whose words are hashed together; bounds the memory of a task.
BLOCK_BYTES = 1 << 20

_MAX_POSITION = 1 << 12


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd pseudo-random 64-bit factors."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BYTE_KEYS = keys(256, 1)
_POSITION_KEYS = keys(_MAX_POSITION, 2)

# Lower-cases A-Z and leaves every other byte.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(keep) -> np.ndarray:
    """A 256-entry table that says which (lower-cased) bytes belong to words."""
    return np.array([bool(keep(b)) for b in range(256)])


# Words are what white space (space, tab to carriage return) separates.
NON_SPACE = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = byte_class(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


class Words(NamedTuple):
    """Words of consecutive texts: hash per word, and where each text's words begin."""

    first_row: int  # row of the batch that the first text stands in
    hashes: np.ndarray  # uint64, in text order
    bounds: np.ndarray  # of length texts + 1; text i has words bounds[i]:bounds[i + 1]


def _ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges with at most ``size`` bytes of text, or one longer text."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high
        low = high


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts (null: empty): first row, their UTF-8 bytes, and each text's bounds."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for low, high in _ranges(offsets, size):
        yield low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Hash the words of every text (null: no words), lower-casing A-Z first."""
    for low, block, at in text_blocks(texts):
        block = _LOWER[block]
        inside = np.empty(len(block) + 1, bool)
        inside[:-1] = word_bytes[block]
        inside[-1] = False
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[at] = inside[at]  # a text's end also ends its last word
        begins = np.flatnonzero(opens)
        if not len(begins):
            yield Words(low, np.empty(0, np.uint64), np.zeros(len(at), np.int64))
            continue
        chars = np.flatnonzero(inside)
        first = np.searchsorted(chars, begins)
        lengths = np.diff(np.append(first, len(chars)))
        place = np.arange(len(chars)) - np.repeat(first, lengths)
        parts = _BYTE_KEYS[block[chars]] * _POSITION_KEYS[place & (_MAX_POSITION - 1)]
        hashes = mix(np.add.reduceat(parts, first) + lengths.astype(np.uint64))
        yield Words(low, hashes, np.searchsorted(begins, at))


def hash_word(word: str) -> int:
    """The hash of one word, as ``hashed_words`` gives it."""
    (found,) = hashed_words(pa.array([word]), np.ones(256, bool))
    return int(found.hashes[0])
