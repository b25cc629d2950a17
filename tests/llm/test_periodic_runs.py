"""Periodic runs against a plain search of all stretches."""

from __future__ import annotations

import random

import pyarrow as pa

from playstar.llm.periodic_runs import find_runs, with_runs
from playstar.llm.words import words
from tests.llm.texts import ODD, SCHEMA, prose, rows


def plain_runs(w: list[str]) -> list[tuple[int, int, int]]:
    best: dict[tuple[int, int], int] = {}
    for q in range(1, len(w) // 4 + 1):
        start = 0
        while start < len(w) - q:
            end = start
            while end < len(w) - q and w[end] == w[end + q]:
                end += 1
            if end > start and end + q - start >= max(6, 4 * q):
                best.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in best.items())


def collapsed(w: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return " ".join(x for k, x in enumerate(w) if k not in gone)


def made_up() -> list[str]:
    rnd = random.Random(5)
    texts = [" ".join(rnd.choices("ab", k=rnd.randint(1, 60))) for _ in range(300)]
    for k in range(200):  # prose with loops put in, some next to or within each other
        parts = []
        for _ in range(rnd.randint(1, 4)):
            loop = prose(rnd.randint(1, 9), rnd.randint(1, 12)).split()
            parts += prose(rnd.randint(1, 99), rnd.randint(0, 9)).split() + loop * rnd.randint(1, 9) + loop[: rnd.randint(0, len(loop))]
        texts.append(" ".join(parts))
    return texts + ["a " * 3000, "a b b " * 700, "x " * 5, "x " * 6, "x y " * 3 + "x", "x y " * 4]


def test_same_as_all_stretches():
    texts = made_up()
    hashes, begins = words(pa.array(texts))
    got = find_runs(hashes, begins).tolist()
    expected = [(begins[k] + s, begins[k] + s + n, q) for k, text in enumerate(texts) for s, n, q in plain_runs(text.split())]
    assert [tuple(r) for r in got] == expected and len(expected) > 300


def test_rows_and_odd_texts(spark):
    texts = [*ODD[:8], "keep a\tb  a b a b\na b z", prose(2, 50), prose(2, 50), "tag " * 40_000]
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(3).union(spark.createDataFrame(rows(texts)[-4:], SCHEMA))
    got = with_runs(docs).collect()
    assert len(got) == len(texts) + 4
    for r in got:
        w = [x.decode() for x in (texts[r.doc_id] or "").encode().split()]
        runs = plain_runs(w) if len(w) < 1000 else [(0, 40_000, 1)]
        assert [tuple(x) for x in r.periodicity.runs] == runs
        assert r.periodicity.collapsed == collapsed(w, runs)
    assert with_runs(docs.limit(0)).count() == 0
