"""Ranked search against a plain version that scores every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from playstar.llm import lexical_search
from playstar.llm.lexical_search import plan, scores, search
from tests.llm.texts import ODD, SCHEMA, prose, rows


def cut(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], most: int = 10) -> list[tuple]:
    bags = [(key, Counter(cut(text))) for key, text, *_ in docs]
    n_docs, n_terms = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        found = []
        for key, bag in bags:
            m = 25 + (75 * bag.total() * n_docs) // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in cut(text) if bag[t])
            if score > 0 and key is not None:
                found.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:most], 1)]
    return sorted(out, key=repr)


def test_same_as_plain_search(spark, monkeypatch):
    texts = [*ODD, "The_quick-brown FOX2 é", "the", *[prose(k, 40 + k) for k in range(80)], prose(7, 47), prose(7, 47)]
    documents = rows(texts) + [(None, prose(9, 49), "en", "s", 1)]
    items = [(k, " ".join(prose(k, 40 + k).split()[5:25])) for k in range(0, 80, 3)] + [(900, None), (901, ""), (902, "quick fox2 FOX2 É é"), (None, "the of"), (903, "nowhereatall")]
    docs = spark.createDataFrame(documents, SCHEMA).repartition(4)
    queries = spark.createDataFrame(items + items[:2], "item_id bigint, text string")
    expected = plain_search(documents, items)
    for size in (1 << 22, 700):  # one block of queries, several blocks
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", size)
        got = [(r.item_id, r.rank, r.doc_id, r.score) for r in search(docs, queries).collect()]
        assert sorted(got, key=repr) == expected
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0


def test_sums_are_shared():
    texts = [" ".join(prose(1, 30).split()[: 10 + k]) for k in range(15)] + ["a a a b", "a a b", ""]
    made = plan(pa.array(texts))
    values = np.random.default_rng(0).integers(0, 100, (len(made.vocabulary), 3))
    hashes = {t: k for k, t in enumerate(made.vocabulary.tolist())}
    expected = [sum((values[hashes[int(h)]] for h in lexical_search.terms(pa.array([t]))[0]), np.zeros(3, int)) for t in texts]
    assert scores(made, values).tolist() == [e.tolist() for e in expected]
    added = sum(len(left) for left, _ in made.steps) + len(made.parts)
    assert added < sum(len(cut(t)) for t in texts) / 2
