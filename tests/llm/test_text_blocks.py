"""Letters, byte runs and phrases of texts against plain versions, and the memory they take."""

import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from tremora.llm import language_id, toxicity
from tremora.llm.language_id import PIECE, PhraseCounter, letters


def plain_letters(text):
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", (text or "").lower().encode()).lstrip(b" ")


def test_letters_of_long_and_short_texts(monkeypatch):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aBé ñ.!\n9ÜÑ", k=rng.choice([0, 3, 30, 400]))) for _ in range(300)] + [None, "", "   ", ". a"]
    want = [plain_letters(text) for text in texts]
    for size in (1 << 20, 50, 7):  # small blocks cut texts into parts
        monkeypatch.setattr(language_id, "LETTER_BYTES", size)
        got = [data[a:b].tobytes() for _, data, bounds in letters(pa.array(texts)) for a, b in zip(bounds[:-1], bounds[1:])]
        assert got == want


def test_runs_of_a_split_text_are_those_of_the_whole(monkeypatch):
    texts = pa.array(["some words of a text that is cut " * 9, "ab", None, "another long text, also with words " * 8])
    monkeypatch.setattr(language_id, "LETTER_BYTES", 64)
    whole = [set(x.tolist()) for x in toxicity._distinct(texts)]
    monkeypatch.setattr(toxicity, "PART_BYTES", 16)
    assert [set(x.tolist()) for x in toxicity._distinct(texts)] == whole and len(whole) == 4


def test_memory_of_runs_is_bounded():
    for texts in (["words in a short text. " * 40] * 20_000, ["one very long text. " * 1_000_000]):
        array = pa.array(texts)
        tracemalloc.start()
        for _ in toxicity.runs(array):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 100 << 20


def test_phrases_equal_a_plain_cross_parsing():
    rng = random.Random(2)
    samples = tuple((name, "".join(rng.choices(some, k=300)).encode()) for name, some in (("aa", "ab c"), ("bb", "bcd ")))
    texts = ["".join(rng.choices("abcd e", k=n)).encode() for n in (1, 7, 80, PIECE - 1, PIECE, 3 * PIECE + 5)]
    bounds = np.cumsum([0, *map(len, texts)])
    found = PhraseCounter(samples).normalised(np.frombuffer(b"".join(texts), np.uint8), bounds)
    for row, text in zip(found, texts):
        for bits, (_, sample) in zip(row, samples):
            phrases = 0
            for piece in (text[i : i + PIECE] for i in range(0, len(text), PIECE)):
                phrases, match = phrases + 1, b""
                for byte in (piece[i : i + 1] for i in range(len(piece))):
                    if match + byte in sample:
                        match += byte
                    else:  # a new phrase; a byte that the sample lacks leaves it empty
                        phrases, match = phrases + 1, byte if byte in sample else b""
            assert math.isclose(bits, phrases * math.log2(len(sample) + 1) / len(text))
