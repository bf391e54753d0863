"""Byte-level BPE: whole texts to token ids with byte offsets, and back to the exact bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.models import BPE

from tremora.llm.encoded_parts import EncodedParts, word_encoder
from tremora.llm.shipping import ship_package

# The split pattern of the common byte-level vocabularies: contractions, letters, digits, other
# characters (each with one space before), and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A word with the white space before it. No match of SPLIT runs from a word into the white space
# after it, so these parts can be encoded alone. (Unlike in SPLIT, U+001C to U+001F are white
# space to Python; here they count as word characters.)
_PART = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

# Texts of one output batch.
ROWS = 512


def byte_characters() -> list[str]:
    """A printable character for each byte: printable Latin-1 stands for itself, the rest is
    numbered from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


_TO_CHARACTERS = dict(enumerate(byte_characters()))


def characters(data: bytes) -> str:
    """The text that a byte-level model sees in place of ``data``."""
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def read_ranks(lines: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


def bpe_model(ranks: dict[bytes, int]) -> BPE:
    """A BPE model that joins the pair whose result has the lowest rank.

    A rank file names results, not pairs, so every split of a token into two tokens is a merge,
    in the order of the ranks.
    """
    named = {token: characters(token) for token in ranks}
    merges = [
        (named[token[:i]], named[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    return BPE(vocab={named[token]: rank for token, rank in ranks.items()}, merges=merges)


@cache
def _encoder(lines: str) -> EncodedParts:
    encode_words, split = word_encoder(bpe_model(read_ranks(lines))), regex.compile(SPLIT)

    def encode(parts: list[str]) -> Iterator[bytes]:
        pieces = [split.findall(part) for part in parts]
        found = iter(encode_words([characters(piece.encode()) for some in pieces for piece in some]))
        return (b"".join(islice(found, len(some))) for some in pieces)

    return EncodedParts(encode)


@cache
def _token_bytes(lines: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in one buffer, and where each id's bytes begin."""
    ranks = read_ranks(lines)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else [], kind))


def encode_texts(texts: DataFrame, text_col: str, ranks_path: str, offsets: bool = False) -> DataFrame:
    """Add ``ids`` (array<int>) to each row: its whole text (null: empty) as byte-level BPE tokens.

    ``ranks_path`` is a rank file on the machine that plans the job. ``offsets`` also adds
    ``starts``, the byte at which each token begins; a token can begin inside a character.
    Special tokens in a text are ordinary text. Any other column is kept, but for columns that
    already have the names ids or starts.
    """
    ship_package(texts.sparkSession)
    lines = texts.sparkSession.sparkContext.broadcast(Path(ranks_path).read_text())
    kept = [c for c in texts.columns if c not in ("ids", "starts", text_col)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (_, begins) = _encoder(lines.value), _token_bytes(lines.value)
        lengths = np.diff(begins)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                some = batch.slice(low, ROWS)
                parts = [_PART.findall(text or "") for text in some[text_col].to_pylist()]
                ids = [np.frombuffer(found, "<i4") for found in known.ids(parts)]
                columns = {c: some[c] for c in kept} | {"ids": _lists(ids, pa.int32())}
                if offsets:
                    columns["starts"] = _lists([np.cumsum(lengths[x]) - lengths[x] for x in ids], pa.int64())
                yield pa.record_batch(columns)

    fields = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept]
    fields += ["ids array<int>", *["starts array<bigint>"] * offsets]
    return texts.select(*[f"`{c}`" for c in kept], text_col).mapInArrow(encode, ", ".join(fields))


def decode_ids(tokens: DataFrame, ids_col: str, ranks_path: str) -> DataFrame:
    """Add ``decoded`` (binary): the bytes of each row's token ids, joined (null: none).

    The bytes of neighbouring tokens are joined before anything reads them as characters, so
    characters split between tokens come back whole. Cast the column to string for text. An id
    that the vocabulary lacks raises an error.
    """
    ship_package(tokens.sparkSession)
    lines = tokens.sparkSession.sparkContext.broadcast(Path(ranks_path).read_text())
    kept = [c for c in tokens.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, begins = _token_bytes(lines.value)
        lengths = np.diff(begins)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                some = batch.slice(low, ROWS)
                texts = []
                for row in some[ids_col]:
                    ids = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0, int)
                    if len(ids) and ids.min() < 0:
                        raise ValueError("token ids cannot be negative")
                    size = lengths[ids]
                    shift = begins[ids] - (np.cumsum(size) - size)
                    texts.append(data[np.repeat(shift, size) + np.arange(size.sum())].tobytes())
                yield pa.record_batch({c: some[c] for c in kept} | {"decoded": pa.array(texts, pa.binary())})

    fields = [f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in kept]
    return tokens.select(*[f"`{c}`" for c in kept]).mapInArrow(decode, ", ".join([*fields, "decoded binary"]))
