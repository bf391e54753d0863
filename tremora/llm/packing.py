"""Packing token sequences: documents cut and dealt into classes that fill a sequence evenly."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tremora.llm.byte_bpe import characters
from tremora.llm.encoded_parts import EncodedParts, word_encoder
from tremora.llm.shipping import ship_package
from tremora.llm.wordhash import text_blocks

# A word of Latin letters and the ASCII marks after it, between which the tokenizer splits.
_PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\[-`{-~]*)")
# Bytes of the documents that are encoded together.
BLOCK_BYTES = 8 << 20


class Piece(NamedTuple):
    document: int  # which document of the task
    start: int
    length: int


class Placed(NamedTuple):
    piece: Piece
    sequence: int
    offset: int


def cut(document: int, tokens: int, capacity: int) -> list[Piece]:
    """Full sequences first; then one piece of exactly capacity // k tokens, and the rest.

    k is the smallest number for which such a piece fits. The rest is then short (less than
    the square of the remainder over the capacity), so what its class pads hardly counts.
    """
    pieces, start = [], 0
    while tokens - start >= capacity:
        pieces.append(Piece(document, start, capacity))
        start += capacity
    if left := tokens - start:
        even = capacity // -(-capacity // left)
        pieces.append(Piece(document, start, even))
        if left > even:
            pieces.append(Piece(document, start + even, left - even))
    return pieces


def _padding_free(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a partly filled sequence into groups whose lengths are powers of two."""
    left = sum(p.length for p in pieces)
    group, room = [], 1 << (left.bit_length() - 1) if left else 0
    for piece in pieces:
        while piece.length:
            part = min(piece.length, room)
            group.append(Piece(piece.document, piece.start, part))
            piece = Piece(piece.document, piece.start + part, piece.length - part)
            room, left = room - part, left - part
            if not room:
                yield group
                group, room = [], 1 << (left.bit_length() - 1) if left else 0


class HarmonicPacker:
    """Places pieces as they come; memory is bounded by the open sequences.

    Class k takes pieces with capacity / (k + 1) < length <= capacity / k, and a sequence of it
    holds exactly k of them. At the end the open sequences' pieces are put together, longest
    first, into the first sequence with room. What is still half empty is cut into powers of
    two, which need no padding.
    """

    def __init__(self, capacity: int):
        self.capacity, self.open, self.sequences = capacity, {}, 0

    def _close(self, pieces: list[Piece]) -> Iterator[Placed]:
        offset = 0
        for piece in pieces:
            yield Placed(piece, self.sequences, offset)
            offset += piece.length
        self.sequences += 1

    def add(self, piece: Piece) -> Iterator[Placed]:
        k = self.capacity // piece.length
        waiting = self.open.setdefault(k, [])
        waiting.append(piece)
        if len(waiting) == k:
            del self.open[k]
            yield from self._close(waiting)

    def finish(self) -> Iterator[Placed]:
        bins: list[tuple[int, list[Piece]]] = []
        for piece in sorted((p for waiting in self.open.values() for p in waiting), key=lambda p: -p.length):
            for i, (room, pieces) in enumerate(bins):
                if piece.length <= room:
                    pieces.append(piece)
                    bins[i] = (room - piece.length, pieces)
                    break
            else:
                bins.append((self.capacity - piece.length, [piece]))
        self.open = {}
        for room, pieces in bins:
            for group in [pieces] if room <= self.capacity // 64 else _padding_free(pieces):
                yield from self._close(group)


@cache
def _words(tokenizer_json: str) -> EncodedParts:
    """Ids of parts between spaces. Only for tokenizers that drop white space and lower-case."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode_words = word_encoder(tokenizer.model)

    def encode(parts: list[str]) -> Iterator[bytes]:
        plain = [m.groups() if (m := _PLAIN.fullmatch(part.lower())) else None for part in parts]
        words = list({x for pair in plain if pair for x in pair})
        known = dict(zip(words, encode_words([characters(x.encode()) for x in words])))
        others = iter(tokenizer.encode_batch_fast([p for p, pair in zip(parts, plain) if not pair], add_special_tokens=False))
        for pair in plain:
            yield known[pair[0]] + known[pair[1]] if pair else np.array(next(others).ids, "<u4").tobytes()

    return EncodedParts(encode)


def pack_documents(documents: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack the token ids of all texts, each closed by ``end_id``, into sequences of ``capacity``.

    A null text counts as empty. Documents may be cut; each token lies in exactly one piece.
    Each task packs its own documents, without a shuffle, and its sequence ids carry the task's
    number. A sequence is padded to ``capacity`` unless its length is a power of two.

    Returns a row per piece: the document's id, start (tokens of the document before it), length,
    ids_crc32 (of the ids as little-endian uint32), doc_tokens, sequence_id and offset.
    """
    ship_package(documents.sparkSession)
    source = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())
    id_type = documents.schema[id_col].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, packer = _words(source.value), HarmonicPacker(capacity)
        first = TaskContext.get().partitionId() << 36
        names, sizes, texts = {}, {}, {}  # of documents with pieces that wait for their place

        def rows(placed: list[Placed]) -> pa.RecordBatch:
            piece = [p.piece for p in placed]
            return pa.record_batch({
                id_col: pa.array([names[p.document] for p in piece], id_arrow),
                "start": pa.array([p.start for p in piece], pa.int64()),
                "length": pa.array([p.length for p in piece], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(texts[p.document][p.start * 4 : (p.start + p.length) * 4]) for p in piece], pa.int64()),
                "doc_tokens": pa.array([sizes[p.document] for p in piece], pa.int64()),
                "sequence_id": pa.array([first + p.sequence for p in placed], pa.int64()),
                "offset": pa.array([p.offset for p in placed], pa.int64()),
            })

        number, waiting, id_arrow = 0, {}, None
        for batch in batches:
            id_arrow = batch[id_col].type
            for low, _, at in text_blocks(batch[text_col], BLOCK_BYTES):
                some, placed = batch.slice(low, len(at) - 1), []
                spaced = pc.replace_substring(pc.fill_null(some[text_col], ""), "\n", " ")
                flat, bounds = known.flat_ids(pc.split_pattern(spaced, " "))
                for name, a, b in zip(some[id_col].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    ids = flat[a:b].tobytes() + end_id.to_bytes(4, "little")
                    names[number], sizes[number], texts[number] = name, len(ids) // 4, ids
                    pieces = cut(number, len(ids) // 4, capacity)
                    waiting[number] = len(pieces)
                    for piece in pieces:
                        placed += packer.add(piece)
                    number += 1
                yield rows(placed)
                _forget(placed, waiting, names, sizes, texts)
        if placed := list(packer.finish()):
            yield rows(placed)

    fields = f"`{id_col}` {id_type.simpleString()}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return documents.select(id_col, text_col).mapInArrow(pack, fields)


def _forget(placed: list[Placed], waiting: dict[int, int], *stores: dict) -> None:
    """Drop what is kept of documents whose pieces all have their place."""
    for p in placed:
        waiting[p.piece.document] -= 1
        if not waiting[p.piece.document]:
            del waiting[p.piece.document]
            for store in stores:
                del store[p.piece.document]
