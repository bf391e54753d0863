"""Token counts of whole texts; huge texts are encoded in overlapping chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tremora.llm.shipping import ship_package

# Texts of one call to the tokenizer.
ROWS = 256


def chunked_count(text: str, token_starts: Callable[[str], list[int]], chunk: int, overlap: int, skip: int) -> int:
    """Tokens of ``text`` from chunks that overlap, as if it were encoded whole.

    The vocabulary must have no piece that joins another character to a space after it. A place
    between such two is then a token boundary whatever stands around it, and what follows does
    not depend on what comes before. Each two neighbouring chunks are spliced at the last such
    place that both have as a boundary. If the overlap has none, it is doubled.

    ``token_starts`` gives the characters at which a text's tokens begin. ``skip`` is 1 for models
    that put a space before every text: it stands for the space at which a chunk begins.
    """
    total, begin = 0, 0
    while True:
        end, shared = min(begin + chunk, len(text)), overlap
        while True:
            starts = token_starts(text[begin:end])
            if end == len(text):
                return total + len(starts)
            known = set(starts)
            after = end - shared if end - shared > begin else begin
            following = {after + s for s in token_starts(text[after : min(end + overlap, len(text))])}
            places = (c for c in range(end - 1, after, -1) if text[c] == " " and text[c - 1] != " " and c - begin in known and c in following)
            if splice := next(places, None):
                break
            if after == begin:
                end = min(begin + 2 * (end - begin), len(text))
            shared *= 2
        total += sum(s < splice - begin for s in starts)
        begin = splice + skip


class Counter:
    """Counts tokens with one sentencepiece model."""

    def __init__(self, model: bytes, chunk: int, overlap: int):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.stable = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.chunk, self.overlap = chunk, overlap
        self.skip = int(self.model.encode("a", return_type=str)[0].startswith("▁"))

    def starts(self, text: str) -> list[int]:
        return [begin for begin, _ in self.model.encode(text, return_type="offset_mapping")["offsets"]]

    def counts(self, texts: list[str]) -> list[int]:
        long = [self.stable and len(text) > self.chunk for text in texts]
        short = iter(self.model.encode([t for t, is_long in zip(texts, long) if not is_long], num_threads=1))
        return [chunked_count(t, self.starts, self.chunk, self.overlap, self.skip) if is_long else len(next(short)) for t, is_long in zip(texts, long)]


@cache
def _counter(model: bytes, chunk: int, overlap: int) -> Counter:
    return Counter(model, chunk, overlap)


def count_tokens(texts: DataFrame, text_col: str, model_path: str, chunk: int = 65_536, overlap: int = 256) -> DataFrame:
    """Replace the text column by n_bytes (UTF-8) and n_tokens of the whole text (null: empty).

    ``model_path`` is a sentencepiece model on the machine that plans the job. Texts of more than
    ``chunk`` characters are encoded in chunks, so the tokenizer's memory stays bounded. Other
    columns are kept, but for columns named n_bytes or n_tokens.
    """
    ship_package(texts.sparkSession)
    model = texts.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    kept = [c for c in texts.columns if c not in ("n_bytes", "n_tokens", text_col)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value, chunk, overlap)
        for batch in batches:
            strings = [text or "" for text in batch[text_col].to_pylist()]
            tokens = [n for low in range(0, len(strings), ROWS) for n in counter.counts(strings[low : low + ROWS])]
            sizes = np.array([len(text.encode()) for text in strings], np.int64)
            yield pa.record_batch({c: batch[c] for c in kept} | {"n_bytes": sizes, "n_tokens": pa.array(tokens, pa.int64())})

    fields = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept]
    return texts.select(*[f"`{c}`" for c in kept], text_col).mapInArrow(count, ", ".join([*fields, "n_bytes bigint", "n_tokens bigint"]))
