"""Number of unigram-tokenizer pieces of each text, without making the pieces.

An Aho-Corasick automaton finds all vocabulary pieces in a word. Going through the word once, each
place keeps the best score of a path that ends there and how many pieces it has. As in the
tokenizer, of two paths with equal scores the one whose last piece starts earlier wins, and a
character that is no piece costs ten more than the worst piece and counts one piece per byte.
No piece spans a blank, so words are counted apart and each distinct word once.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from playstar.llm import words as w

BLANK = "▁"
UNKNOWN = 10.0
REMEMBERED, ENTRY = 32 << 20, 100  # bytes of words that a worker remembers; each counts for ENTRY more
#: Scores from here down mark pieces that are never meant to win, such as runs of blanks.
NEVER = -1e8


def _fields(data: bytes) -> Iterator[tuple[int, bytes | int]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        out = shift = 0
        while True:
            byte, at = data[at], at + 1
            out |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return out

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


def vocabulary(model: bytes) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model file, and their scores."""
    pieces = (dict(_fields(value)) for field, value in _fields(model) if field == 1)
    scored = {p[1].decode(): struct.unpack("<f", p[2])[0] for p in pieces if p.get(3, 1) == 1}
    usual = {piece: score for piece, score in scored.items() if score > NEVER}
    return usual | {BLANK: usual.get(BLANK, min(usual.values()))}


class Counter:
    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.remembered = 0

    def pieces_in(self, word: str) -> int:
        best, count = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        found = self.automaton.iter(word)
        end, match = next(found, (len(word), None))
        for at in range(len(word)):
            top, n, single = -np.inf, 0, False
            while end == at:  # the longest piece comes first
                size, score = match
                if (score := best[at + 1 - size] + score) > top:
                    top, n = score, count[at + 1 - size] + 1
                single |= size == 1
                end, match = next(found, (len(word), None))
            if not single and best[at] + self.unknown > top:
                top, n = best[at] + self.unknown, count[at] + len(word[at].encode())
            best[at + 1], count[at + 1] = top, n
        return count[-1]

    def count(self, texts: pa.Array) -> np.ndarray:
        parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if self.remembered > REMEMBERED:
            self.forget()
        for word in words:
            if word not in self.known:
                self.remembered += len(word) + ENTRY
                self.known[word] = self.pieces_in(BLANK + word)
        counts = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        totals = w.per_text(counts, parts.offsets.to_numpy() - parts.offsets[0].as_py())
        return np.where(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0, totals, 0)


@lru_cache(maxsize=2)
def _loaded(name: str) -> Counter:
    with open(SparkFiles.get(name), "rb") as file:
        return Counter(vocabulary(file.read()))


def with_token_counts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the number of pieces in each text.

    A blank goes before the first word, as in the tokenizer. Null and empty texts have no pieces.
    A column of that name is replaced; repeated rows count alike. The file is sent to all workers.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]
    count = w.text_function(lambda texts: pa.array(_loaded(name).count(texts)), "bigint", after=lambda: _loaded(name).forget())
    return docs.withColumn("n_tokens", count(text))
