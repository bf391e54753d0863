"""Language identification by cross-parsing against suffix automata of labelled text."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.llm.shipping import ship_package
from tremora.llm.wordhash import text_blocks

UNKNOWN = "und"
# Bytes parsed side by side; a new phrase begins at each piece.
PIECE = 1024
# Bits a byte above which a text of LEAST_JUDGED bytes or more fits no learned language. All of
# 12,499 labelled texts that nothing was learned from needed less; the size of a sample hardly matters.
MOST_BITS, LEAST_JUDGED = 4.6, 100
# Bytes of text that are lower-cased together; bounds the memory of a task.
LETTER_BYTES = 1 << 20
_BROKEN = 1 << 30  # marks a step at which a phrase ended


def automaton(text: bytes) -> list[dict[int, int]]:
    """The states of the suffix automaton of ``text``: it follows exactly its substrings."""
    follow, link, length, last = [{}], [-1], [0], 0
    for byte in text:
        new, at = len(follow), last
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and byte not in follow[at]:
            follow[at][byte] = new
            at = link[at]
        if at >= 0:
            old = follow[at][byte]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(follow)
                follow.append(dict(follow[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                while at >= 0 and follow[at].get(byte) == old:
                    follow[at][byte] = copy
                    at = link[at]
                link[old] = link[new] = copy
        last = new
    return follow


class PhraseCounter:
    """Counts, for many texts at once, the phrases of each language's cross-parsing.

    A phrase is the longest run from its start that occurs in the language's sample. All automata
    lie in one table: entry (state, symbol) holds the next state, and whether a phrase ended.
    """

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.languages = [name for name, _ in samples]
        known = sorted(set(b"".join(text for _, text in samples)))
        self.symbols = np.full(256, len(known), np.int32)  # bytes of no sample share one symbol
        self.symbols[known] = np.arange(len(known))
        self.width = len(known) + 2
        self.padding = len(known) + 1
        tables, self.roots, base = [], [], 0
        for _, text in samples:
            states = automaton(text)
            first = np.full(self.width, base * self.width, np.int32)
            for byte, to in states[0].items():
                first[self.symbols[byte]] = (base + to) * self.width
            table = np.tile(first | _BROKEN, (len(states), 1))
            table[:, self.padding] = (base + np.arange(len(states))) * self.width
            for state, follow in enumerate(states):
                for byte, to in follow.items():
                    table[state, self.symbols[byte]] = (base + to) * self.width
            tables.append(table)
            self.roots.append(base * self.width)
            base += len(states)
        self.table = np.concatenate(tables).ravel()
        self.bits = np.array([math.log2(len(text) + 1) for _, text in samples])

    def normalised(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits per byte, texts x languages: phrases times the bits of a place in the sample."""
        sizes = np.diff(bounds)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = bounds[owner] + place * PIECE
        length = np.minimum(PIECE, bounds[owner + 1] - begin)
        order = np.argsort(-length, kind="stable")  # finished pieces drop off the end
        owner, begin, length = owner[order], begin[order], length[order]
        symbols = self.symbols[data]
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(owner), axis=1)
        phrases = np.ones(state.shape, np.int32)
        active = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
        for step, n in enumerate(active):
            found = self.table[state[:, :n] + symbols[begin[:n] + step]]
            phrases[:, :n] += found >> 30
            state[:, :n] = found & (_BROKEN - 1)
        total = np.stack([np.bincount(owner, row, len(sizes)) for row in phrases], axis=1)
        return total * self.bits / np.maximum(sizes, 1)[:, None]


def _lower(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case texts given as bytes and bounds."""
    texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    _, ends, found = pc.utf8_lower(texts).buffers()
    ends = np.frombuffer(ends, np.int64)[: len(bounds)]
    return np.frombuffer(found or b"", np.uint8)[: ends[-1]], ends


def _letters(data: np.ndarray, bounds: np.ndarray, inside: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Keep letters, and one space for a run of others, but not at a text's start unless ``inside`` a text."""
    data, bounds = _lower(data, bounds)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first of a run of others
    starts = bounds[:-1][np.diff(bounds) > 0]
    keep[starts] = letter[starts] | inside
    places = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, data, 32).astype(np.uint8)[keep], places[bounds]


def letters(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of lower-cased texts as bytes and bounds; runs of anything but letters are one space."""
    for first, data, bounds in text_blocks(texts, LETTER_BYTES):
        if len(data) <= LETTER_BYTES:
            yield first, *_letters(data, bounds)
            continue
        parts, low = [], 0  # one long text, cut between characters
        while low < len(data):
            high = min(low + LETTER_BYTES, len(data))
            while high < len(data) and data[high] & 0xC0 == 0x80:
                high -= 1
            inside = bool(parts) and bool(len(parts[-1])) and parts[-1][-1] != 32
            parts.append(_letters(data[low:high], np.array([0, high - low]), inside)[0])
            low = high
        whole = np.concatenate(parts)
        yield first, whole, np.array([0, len(whole)])


def language_samples(documents: DataFrame, id_col: str, text_col: str, lang_col: str, learn: Column, texts: int, size: int) -> tuple[tuple[str, bytes], ...]:
    """Up to ``texts`` labelled texts per language, picked by a hash of their id; ``size`` bytes in all."""
    rows = documents.where(learn & F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"))
    picked = rows.groupBy("lang", F.pmod("key", F.lit(texts)).alias("slot")).agg(F.min("key").alias("key")).select("lang", "key")
    found = rows.join(picked, ["lang", "key"]).select("lang", "key", F.substring("text", 1, 4 * size // texts).alias("text")).distinct().toPandas()
    samples = []
    for name, some in found.sort_values(["lang", "key", "text"]).groupby("lang"):
        joined = b" ".join(data.tobytes() for _, data, _ in letters(pa.array(some["text"], pa.string())))[:size]
        if joined.strip():
            samples.append((name, joined))
    return tuple(samples)


def identify_language(documents: DataFrame, id_col: str, text_col: str, lang_col: str, learn: Column, texts: int = 64, size: int = 48_000) -> DataFrame:
    """Add lang_pred, score and fits to every document, from its whole text.

    The rows that ``learn`` selects and that have a language give each language a sample: at most
    ``texts`` texts and ``size`` bytes. A document is cut into phrases, each the longest that
    occurs in the sample. The language that needs the fewest bits for its phrases wins.

    lang_pred is ``und`` if the text is null or has no letter, or if there is nothing to learn
    from. score is 0 then; else it is 1 less the ratio of the best language's bits to the second
    best's (1 if there is one language). fits is false if the text has no letter, or needs so many
    bits that it is in none of the languages. Columns that already have these names are replaced.
    """
    ship_package(documents.sparkSession)
    samples = documents.sparkSession.sparkContext.broadcast(language_samples(documents, id_col, text_col, lang_col, learn, texts, size))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built for each task and gone with it, so that idle workers don't hold its table.
        counter = PhraseCounter(samples.value) if samples.value else None
        for batch in batches:
            texts = batch[text_col]
            usable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, scores, fits = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), usable.copy()
            if counter:
                for first, data, bounds in letters(texts):
                    bits = counter.normalised(data, bounds)
                    best = bits.argmin(axis=1)
                    ordered = np.sort(bits, axis=1)
                    rows = slice(first, first + len(best))
                    names[rows] = np.array(counter.languages, object)[best]
                    scores[rows] = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9) if bits.shape[1] > 1 else 1.0
                    fits[rows] &= (ordered[:, 0] <= MOST_BITS) | (np.diff(bounds) < LEAST_JUDGED)
            names[~usable], scores[~usable] = UNKNOWN, 0.0
            yield pa.record_batch({c: batch[c] for c in kept} | {"lang_pred": pa.array(names, pa.string()), "score": scores, "fits": pa.array(fits)})

    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "fits")]
    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept]
    return documents.select(*[f"`{c}`" for c in kept]).mapInArrow(predict, ", ".join([*fields, "lang_pred string", "score double", "fits boolean"]))
