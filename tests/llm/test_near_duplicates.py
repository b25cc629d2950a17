"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from playstar.llm import near_duplicates as nd
from playstar.llm import words as w
from tests.llm.texts import ODD, SCHEMA, prose, rows


def _groups(texts: list[str | None], length: int) -> tuple[list[int], list[int]]:
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k : k + length]) for k in range(len(found) - length + 1)} or ({tuple(found)} if found else set()))
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root, list(map(len, sets))


def test_groups_equal_all_pairs(spark):
    rnd = random.Random(8)
    texts = list(ODD) + [prose(k, 60) for k in range(20)] + [prose(0, 60)] * 5 + ["a b", "A B", "a b c d e f", "a b c d e g"]
    base = prose(99, 120).split()
    for _ in range(150):  # copies of one text, changed a little or a lot: some links lead over others
        copy = list(base)
        for at in rnd.sample(range(len(copy)), rnd.randint(1, 12)):
            copy[at] = f"new{rnd.randrange(10**6)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    for length in (2, 5):
        root, sizes = _groups(texts, length)
        got = {r.doc_id: r for r in nd.near_duplicates(docs, length=length).collect()}
        assert [got[k].component_id for k in range(len(texts))] == root
        assert [got[k].n_shingles for k in range(len(texts))] == sizes
        assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_rows_without_or_with_repeated_keys(spark):
    text = prose(5, 50)
    data = [(None, text), (None, text), (4, text), (4, text), (4, prose(6, 50)), (2, text), (9, None)]
    got = nd.near_duplicates(spark.createDataFrame(data, "doc_id bigint, text string")).collect()
    assert len(got) == len(data)
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [
        (-1, -1, True), (-1, -1, True), (2, 2, True), (4, 2, False), (4, 2, False), (4, 4, True), (9, 9, True)
    ]
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_sketches_merge():
    a, b = prose(1, 300), prose(2, 300)
    one, two, both = (w.shingle_sets(w.words(pa.array([t])), 1) for t in (a, b, f"{a} {b}"))
    assert np.array_equal(np.maximum(nd.sketches(one), nd.sketches(two)), nd.sketches(both))


def test_blocks_stay_small_on_pages_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 16)
    monkeypatch.setattr(nd, "SEEKERS", 32)
    sizes = spark.sparkContext.accumulator(0)
    compare = nd._confirmed

    def watched(percent: int):
        inner = compare(percent)

        def run(block):
            sizes.add(int(len(block) > 2 * (16 + 32)))
            return inner(block)

        return run

    monkeypatch.setattr(nd, "_confirmed", watched)
    template = prose(3, 200).split()
    texts = []
    for k in range(300):  # about 0.75 alike; every tenth page is there in two versions
        page = template[:172] + prose(1000 + k - (k % 10 == 1), 28).split()
        texts.append(" ".join(page if k % 10 != 1 else page[:-1] + ["other"]))
    root, _ = _groups(texts, 2)
    got = {r.doc_id: r.component_id for r in nd.near_duplicates(spark.createDataFrame(rows(texts), SCHEMA), length=2).collect()}
    assert [got[k] for k in range(300)] == root and 100 < len(set(root)) < 300
    assert sizes.value == 0
