"""Fingerprints and edits against a plain version."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from playstar.llm.fingerprints import edit_test, likeness, signatures
from tests.llm.texts import ODD, SCHEMA, prose, rows


def test_edits_follow_the_next_key(spark):
    texts = [*ODD, *[prose(k, 150) for k in range(30)], prose(3, 150)]
    docs = spark.createDataFrame([(7 * k - 50, *r[1:]) for k, r in enumerate(rows(texts))], SCHEMA).repartition(5)
    got = {(r.doc_id + 50) // 7: r for r in edit_test(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert (got[k].n_chars, got[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[13].fingerprint == got[40].fingerprint  # equal texts
    assert all(got[k].near_edited > 0.3 > 0.1 > got[k].near_next for k in range(12, 38))


def test_one_document_follows_itself(spark):
    (row,) = edit_test(spark.createDataFrame([(1, "the quick brown fox")], "doc_id bigint, text string")).collect()
    assert row.near_next == 1.0
    assert edit_test(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_likeness_is_jaccard_and_prunes_by_length():
    texts = [prose(1, 80), prose(1, 80) + " " + prose(2, 80), "", "a"]
    a, b = signatures(pa.array(texts)), signatures(pa.array([texts[1], texts[0], "", ""]))
    sets = [set(x.hashes[i:j].tolist()) for x in (a, b) for i, j in zip(x.begins, x.begins[1:])]
    expected = [len(x & y) / len(x | y) if x | y else 1.0 for x, y in zip(sets[:4], sets[4:])]
    assert likeness(a, b).tolist() == expected
    assert likeness(a, b, least=0.9).tolist() == [0, 0, 1, 0]


def test_texts_without_common_words_are_covered():
    start = [f"k{k}" for k in range(60)]
    changed = [[*start[:at], "other", *start[at + 1 :]] for at in range(60)]
    a = signatures(pa.array([" ".join(start)] * 60 + ["x y z q"]))
    b = signatures(pa.array([*map(" ".join, changed), "x y z r"]))
    assert all(0.5 < x < 1 for x in likeness(a, b)[:60]) and likeness(a, b)[60] < 1
    assert likeness(a, signatures(pa.array([" ".join(start[:2] + [f"m{k}" for k in range(58)])] * 61))).max() < 0.2


def test_punctuation_around_common_words():
    for left, right in ('""', "()", "«»", "“”", "「」", "*;"):
        plain, marked = (signatures(pa.array([f"{the} quick fox {of} old town"])) for the, of in (("the", "of"), (f"{left}the{right}", f"{left}of{right}")))
        assert set(plain.hashes.tolist()) & set(marked.hashes.tolist())


def test_chains_equal_a_plain_version():
    rnd = random.Random(4)
    words = [[rnd.choice(["the", "of", "to"]) if k % 4 == 0 or rnd.random() < 0.2 else f"w{rnd.randrange(12)}" for k in range(60)] for _ in range(80)]

    def chains(text: list[str]) -> set[tuple[str, ...]]:
        found = {tuple(text[:2])}
        for k, word in enumerate(text):
            content = [x for x in text[k:] if x[0] == "w"][:2]
            found |= {tuple(content)} if word[0] != "w" and content else set()
        return found

    sets = list(map(chains, words))
    a, b = signatures(pa.array(map(" ".join, words))), signatures(pa.array(map(" ".join, words[1:] + words[:1])))
    assert np.diff(a.begins).tolist() == [*map(len, sets)]
    assert likeness(a, b).tolist() == [len(x & y) / len(x | y) for x, y in zip(sets, sets[1:] + sets[:1])]


def test_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, prose(1, 40)), (5, prose(1, 40)), (5, None), (9, "z")], "doc_id bigint, text string")
    got = edit_test(docs.repartition(4)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == sorted([(0, 5), (0, 5), (5, 0), (9, 1)] + [(5, len(prose(1, 40)))] * 2)
