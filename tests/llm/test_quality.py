"""Quality rules against a plain count, host verdicts, and votes on held-out texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playstar.llm.quality_rules import with_rules
from playstar.llm.quality_votes import fit, learn, term_counts, votes, with_votes
from tests.llm.texts import ODD, SCHEMA, prose, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measured(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark):
    texts = [*ODD, "a b\na b\n a b\n\na b", prose(2, 9) + " " + prose(2, 9), "#*$ %&|<> x\n" * 3, prose(3, 8) * 2]
    docs = spark.createDataFrame(rows(texts), SCHEMA).withColumn("kept", F.lit("an old column"))
    got = {r.doc_id: r for r in with_rules(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measured(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_hosts_with_many_failures_are_judged_strictly(spark):
    clean, doubtful, bad = prose(4, 100), prose(5, 90) + " ##########" * 2, "|" * 200 + prose(6, 50)
    texts = [bad] * 40 + [doubtful, clean] + [clean] * 40 + [doubtful] + [clean]
    hosts = ["spam"] * 42 + ["good"] * 41 + [None]
    got = {r.doc_id: r for r in with_rules(spark.createDataFrame(rows(texts, hosts), SCHEMA)).collect()}
    assert not got[40].kept and got[82].kept  # the same text
    assert got[41].kept and got[83].kept  # a clean document stays, with any host or none
    assert got[0].host_rate > 0.5 > got[82].host_rate


def test_votes_on_held_out_texts(spark):
    texts = [prose(k, 80) if k % 2 else prose(k, 40).upper().replace(" ", "!! ") for k in range(120)] + ODD
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(None, 1), (3, None), (999, 0), (5, 1)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in with_votes(docs.withColumn("score", F.lit("old")), learn(docs, labels)).collect()}
    assert all(got[k].predicted == k % 2 for k in range(60, 120))
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got.values())


def test_without_labels_every_score_is_even(spark):
    docs = spark.createDataFrame(rows(["a b c", None]), SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert learn(docs, labels) is None
    assert {r.score for r in with_votes(docs, None).collect()} == {0.5}


@pytest.mark.parametrize("function", [with_rules, lambda docs: with_votes(docs, None)])
def test_empty_table(spark, function):
    assert function(spark.createDataFrame([], SCHEMA)).count() == 0


def test_votes_equal_a_plain_count(spark):
    rnd = np.random.default_rng(7)
    texts = [prose(k, 30) for k in range(60)]
    model = fit(term_counts(pa.array(texts)), rnd.integers(0, 2, 60), rnd.uniform(1, 5, 60), dimensions=8)
    asked = [prose(k, 20) for k in range(100, 110)]
    for text, got in zip(asked, votes(pa.array(asked), model, neighbours=5)):
        vector = (np.sqrt(term_counts(pa.array([text]))[0]) * model.rarity) @ model.axes
        near = sorted(((float(vector @ v / np.linalg.norm(vector)), k) for k, v in enumerate(model.vectors)), reverse=True)[:5]
        voices = [(max(cosine, 0) ** 8 * model.weights[k], model.labels[k]) for cosine, k in near]
        assert got == pytest.approx(sum(v * label for v, label in voices) / sum(v for v, _ in voices), abs=1e-3)


def test_one_text_with_both_labels_is_even(spark):
    docs = spark.createDataFrame([*rows([prose(1, 50)] * 8), *rows([prose(1, 50)] * 2)], SCHEMA)
    labels = spark.createDataFrame([(k, k % 2) for k in range(2, 8)], "doc_id bigint, quality int")
    scores = [r.score for r in with_votes(docs, learn(docs, labels)).collect()]
    assert scores == pytest.approx([0.5] * 10)
