"""Small documents for the tests, all of them made up: prose, copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    vocabulary = ["the", "of", "and", "to"] * 30 + ["".join(rnd.choices("abcdefghilmnorst", k=rnd.randint(3, 9))) for _ in range(400)]
    return " ".join(rnd.choices(vocabulary, k=words))


def rows(texts: list[str | None], sources: list[str | None] | None = None) -> list[tuple]:
    sources = sources or [f"s{k % 3}" for k in range(len(texts))]
    return [(k, text, "en", source, len(text or "")) for k, (text, source) in enumerate(zip(texts, sources))]


#: Null, empty, blank and one-word texts, white space of other kinds, other scripts, a long text.
ODD = [None, "", "  \n\t ", "word", "The the THE", "\x0b a\x0cb\r\nc ", "漢字 ☃ é x", "a  b\n\n a", prose(1, 30_000), "x" * 50_000]
