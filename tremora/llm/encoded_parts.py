"""A bounded per-process store of encoded text parts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

# Parts kept by a Python worker; about 200 bytes each.
MOST_PARTS = 1_000_000


class EncodedParts(dict):
    """Token ids of text parts as little-endian uint32 bytes.

    Corpora repeat most words, so a part is encoded when it first comes and then looked up. When
    the store is full it starts anew, which costs time but changes no result. ``encode`` takes
    the new parts of many texts at once.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode = encode

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The joined ids of each text, given as its parts."""
        self._learn(set(chain.from_iterable(texts)))
        return [b"".join(map(self.__getitem__, parts)) for parts in texts]

    def flat_ids(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's bounds in it.

        Only distinct parts are looked up, so long blocks of texts take much less time than with :meth:`ids`.
        """
        coded = texts.flatten().dictionary_encode()
        distinct, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        self._learn(distinct)
        found = list(map(self.__getitem__, distinct))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
        parts = np.concatenate([[0], np.cumsum(texts.value_lengths().to_numpy())])
        return np.frombuffer(b"".join(found), "<u4")[at], ends[parts]

    def _learn(self, parts: Collection[str]) -> None:
        """Encode those of some distinct parts that are not in the store."""
        new = [part for part in parts if part not in self]
        if len(self) + len(new) > MOST_PARTS:
            self.clear()
            new = list(parts)
        self.update(zip(new, self.encode(new)))


def word_encoder(model: BPE) -> Callable[[list[str]], list[bytes]]:
    """Encode words one by one with the bare model: no normaliser, split or special tokens."""
    tokenizer = Tokenizer(model)

    def encode(words: list[str]) -> list[bytes]:
        if not words:
            return []
        found = tokenizer.encode_batch([words], is_pretokenized=True, add_special_tokens=False)[0]
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words)), side="right") * 4
        ids = np.array(found.ids, "<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    return encode
