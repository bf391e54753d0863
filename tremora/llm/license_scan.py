"""License scan: rare license words, looked up with their positions in known license texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.llm.shipping import ship_package
from tremora.llm.wordhash import ALPHANUMERIC, Words, hash_word, hashed_words

# Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Per license: a characteristic passage of its published text, and the phrase it must hold.
TEMPLATES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
        "merge publish distribute sublicense and or sell copies of the software",
        "to deal in the software without restriction",
    ),
    "apache-2": (
        "you may not use this file except in compliance with the license you may obtain a copy of the license at unless required by "
        "applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without "
        "warranties or conditions of any kind either express or implied",
        "except in compliance with the license",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer",
        "redistributions of source code must retain",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies",
        "for any purpose with or without fee",
    ),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation either version of the license or at your option any later version",
        "gnu general public license",
    ),
    "lgpl": (
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public "
        "license as published by the free software foundation either version of the license or at your option any later version",
        "gnu lesser general public license",
    ),
    "mpl-2": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed "
        "with this file you can obtain one at",
        "mozilla public license",
    ),
    "unlicense": (
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile "
        "sell or distribute this software either in source code form or as a compiled binary",
        "free and unencumbered software",
    ),
}


class LicenseIndex:
    """Vocabulary, phrases and templates as numbers; postings of each template's rarest words."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, tuple[str, str]], rare_words: int):
        self.phrases, self.templates, self.rare_words = phrases, templates, rare_words
        texts = [*phrases, *(text for pair in templates.values() for text in pair)]
        self.hashes = np.sort(np.array([hash_word(w) for w in {w for text in texts for w in text.split()}], np.uint64))
        self.maybe = np.zeros(1 << 16, bool)  # by a hash's last bits, to pass over most words
        self.maybe[self.hashes & np.uint64(0xFFFF)] = True
        self.labels = sorted({*phrases.values(), *templates})

    def words(self, text: str) -> np.ndarray:
        return np.searchsorted(self.hashes, np.array([hash_word(w) for w in text.split()], np.uint64))

    @cached_property
    def base(self) -> list[tuple[int, np.ndarray]]:
        return [(self.labels.index(label), self.words(phrase)) for phrase, label in self.phrases.items()]

    def occurrences(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of vocabulary words, and which words they are."""
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        word = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[word] == hashes[at]
        return at[same], word[same]

    def weigh(self, documents: int, found_in: np.ndarray) -> None:
        """Choose each template's words of the highest inverse document frequency."""
        idf = np.log((documents + 1) / (found_in + 0.5))
        word, template, place = [], [], []
        self.total, self.mandatory = [], []
        for name, (text, key) in self.templates.items():
            words = self.words(text)
            distinct, first = np.unique(words, return_index=True)
            rare = distinct[np.lexsort((first, -idf[distinct]))[: self.rare_words]]
            places = np.flatnonzero(np.isin(words, rare))
            word += words[places].tolist()
            place += places.tolist()
            template += [len(self.total)] * len(places)
            self.total.append(idf[rare].sum())
            self.mandatory.append((self.labels.index(name), self.words(key)))
        order = np.argsort(word, kind="stable")
        self.idf, self.word, self.template, self.place = idf, np.array(word)[order], np.array(template)[order], np.array(place)[order]


def _phrase_places(at: np.ndarray, word: np.ndarray, phrase: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places where the words of ``phrase`` stand one after another within one text."""
    start = np.flatnonzero(word[: max(0, len(word) - len(phrase) + 1)] == phrase[0])
    for i, w in enumerate(phrase[1:], 1):
        start = start[(word[start + i] == w) & (at[start + i] == at[start] + i) & (text[start + i] == text[start])]
    return at[start]


def scan(index: LicenseIndex, words: Words, slack: int, least: float) -> list[tuple]:
    """Per text: n_words, n_base, first_word, last_word, base_labels, labels, score."""
    texts = len(words.bounds) - 1
    at, word = index.occurrences(words.hashes)
    text = np.searchsorted(words.bounds, at, side="right") - 1
    places, base = [np.empty(0, np.int64)], [set() for _ in range(texts)]
    for label, phrase in index.base:
        found = _phrase_places(at, word, phrase, text)
        places.append(found)
        for t in np.unique(np.searchsorted(words.bounds, found, side="right") - 1):
            base[t].add(index.labels[label])
    places = np.sort(np.concatenate(places))
    cuts = np.searchsorted(places, words.bounds)

    # Postings of the rare words, as the place in the text at which the template would begin.
    low, high = np.searchsorted(index.word, word, "left"), np.searchsorted(index.word, word, "right")
    n = high - low
    posting = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    begin = np.repeat(at, n) - index.place[posting]
    owner, template, rare = np.repeat(text, n), index.template[posting], np.repeat(word, n)
    labels, scores = [set(x) for x in base], np.array([1.0 if x else 0.0 for x in base])
    for shift in (0, slack):  # neighbouring windows overlap, so no alignment is cut in two
        window = (begin + shift) // (2 * slack)
        rows = np.unique(np.stack([owner, template, window, rare]), axis=1)
        groups, group = np.unique(rows[:3], axis=1, return_inverse=True)
        covered = np.bincount(group.ravel(), index.idf[rows[3]], groups.shape[1]) if groups.size else np.empty(0)
        for (t, k, _), weight in zip(groups.T, covered):
            share = float(weight / index.total[k])
            if share < least:
                continue
            label, key = index.mandatory[k]
            own = slice(*np.searchsorted(at, words.bounds[t : t + 2]))
            if len(_phrase_places(at[own], word[own], key, text[own])):
                labels[t].add(index.labels[label])
                scores[t] = max(scores[t], min(share, 1.0))
    out = []
    for t in range(texts):
        some = places[cuts[t] : cuts[t + 1]] - words.bounds[t]
        first, last = (int(some[0]), int(some[-1])) if len(some) else (None, None)
        out.append((int(words.bounds[t + 1] - words.bounds[t]), len(some), first, last, ",".join(sorted(base[t])), ",".join(sorted(labels[t])), scores[t]))
    return out


def _count(batches: Iterator[pa.RecordBatch], index: LicenseIndex) -> Iterator[pa.RecordBatch]:
    texts, found_in = 0, np.zeros(len(index.hashes), np.int64)
    for batch in batches:
        for words in hashed_words(batch["text"], ALPHANUMERIC):
            at, word = index.occurrences(words.hashes)
            text = np.searchsorted(words.bounds, at, side="right") - 1
            found_in += np.bincount(np.unique(text * len(index.hashes) + word) % len(index.hashes), minlength=len(index.hashes))
            texts += len(words.bounds) - 1
    yield pa.record_batch({"word": np.arange(-1, len(found_in)), "n": np.concatenate([[texts], found_in])})


def scan_licenses(
    documents: DataFrame, id_col: str, text_col: str, phrases: dict[str, str] = PHRASES, templates: dict[str, tuple[str, str]] = TEMPLATES,
    rare_words: int = 12, slack: int = 8, least: float = 0.6,
) -> DataFrame:
    """Find licenses in every whole text (null: empty), by phrases that name them and by their wording.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Of each
    template the ``rare_words`` words that the fewest documents hold are indexed with their
    positions. A document has a license's wording if words worth ``least`` of their weight stand
    in it at about the same relative positions (``slack`` words inserted or lost), and if it
    holds the license's key phrase.

    Returns per document: n_words, n_base (places of naming phrases), first_word and last_word (the first and
    last such place, null if none), base_labels, labels (those found by wording too) and score
    (1 for a naming phrase, else the best share of weight).
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_col), F.col(text_col).alias("text"))
    index = LicenseIndex(phrases, templates, rare_words)
    counts = dict(texts.select("text").mapInArrow(partial(_count, index=index), "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect())
    index.weigh(counts.get(-1, 0), np.array([counts.get(w, 0) for w in range(len(index.hashes))]))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for words in hashed_words(batch["text"], ALPHANUMERIC) for row in scan(index, words, slack, least)]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch({id_col: batch[id_col]} | {name: pa.array(list(c), kind) for name, c, kind in zip(names, columns, types)})

    fields = f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    return texts.mapInArrow(find, fields)
