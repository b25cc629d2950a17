"""Language-model scores against plain counts, and better than these on unseen texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from playstar.llm import language_model as lm
from tests.llm.texts import ODD, SCHEMA, prose, rows


def _tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "HEAD", 50)  # so that most words are joined
    texts = [prose(7, 400 + k)[k * 5 :] for k in range(40)] + ODD
    docs = spark.createDataFrame(rows(texts), SCHEMA).withColumn("score", F.lit("old"))
    got = {r.doc_id: r for r in lm.with_scores(docs, docs.where("doc_id % 5 > 0")).collect()}
    counts = Counter(t for k, text in enumerate(texts) if k % 5 for t in _tokens(text))
    n, v = sum(counts.values()), len(counts)
    for k, text in enumerate(texts):
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in _tokens(text))
        assert math.isclose(got[k].base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(_tokens(text)), sum(counts[t] > 0 for t in _tokens(text)), n)
        assert got[k].score < 0
    held_out = [got[k] for k in range(0, 40, 5)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(rows(["a b", None]), SCHEMA)
    got = lm.with_scores(docs, docs.limit(0)).collect()
    assert [(r.n_known, r.train_tokens) for r in got] == [(0, 0), (0, 0)] and all(math.isfinite(r.score) for r in got)
    assert lm.with_scores(docs.limit(0), docs).count() == 0


def test_filter_reads_counts_back(spark):
    text = " ".join(word for k in range(12) for word in [f"w{k}"] * 2**k)
    segments, means = lm.build_filter(spark.createDataFrame([(text,)], "text string"), 0)
    (segment,) = segments.collect()
    keys, _ = lm._keys(lm.tokens(pa.array([" ".join(f"w{k}" for k in range(12))])))
    assert lm.levels(segment.bits, lm._short(keys[:12], 0)).tolist() == list(np.arange(12) + 1)
    assert means[0][1:13].tolist() == [1, *(2**k for k in range(1, 12))]  # the end of the text is there once, too


def test_word_shares_add_up_to_one(spark, monkeypatch):
    made = []
    monkeypatch.setattr(lm, "_model_scores", lambda rows, segments, part_bits, blocks, model: made.append(model) or rows.select("_row", F.lit(0.0).alias("score")))
    texts = [prose(k, 300) for k in range(30)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    lm.with_scores(docs, docs)
    counts = Counter(t for text in texts for t in _tokens(text))
    levels = np.array([n.bit_length() for n in counts.values()] + [0] * (len(counts) + 1))
    assert math.isclose(made[0].word_shares(levels).sum(), 1, rel_tol=1e-9)


def test_every_word_and_pair_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "PART_TOKENS", 300)  # many segments, several copies of each
    monkeypatch.setattr(lm, "PIECE", 5000)
    running = prose(7, 12_000).split()
    texts = [" ".join(running[k : k + 300]) for k in range(0, 12_000, 300)] + ODD[:8]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    got = {r.doc_id: r.score for r in lm.with_scores(docs, docs.where("doc_id < 10")).collect()}
    known = [_tokens(text) for text in texts[:10]]
    words, pairs = Counter(t for text in known for t in text), Counter(p for text in known for p in zip(text, text[1:]))
    assert sum(n == 1 for n in pairs.values()) > 500
    once, twice = (sum(n == k for n in words.values()) for k in (1, 2))
    discount = once / (once + 2 * twice)

    def means(counts: Counter) -> dict[int, float]:
        alike: dict[int, list[int]] = {}
        for n in counts.values():
            alike.setdefault(n.bit_length(), []).append(n)
        return {level: sum(some) / len(some) for level, some in alike.items()} | {0: 0.0}

    alone, together = means(words), means(pairs)
    for k, text in enumerate(map(_tokens, texts)):
        total = 0.0
        for before, word in zip([None, *text], text):
            about = alone[words[word].bit_length()]
            share = (about - discount if about else discount * len(words) / (len(words) + 1)) / sum(words.values())
            if words[before]:
                share = 0.2 * min(together[pairs[before, word].bit_length()] / alone[words[before].bit_length()], 1) + 0.8 * share
            total += math.log10(share)
        assert math.isclose(got[k], total, rel_tol=0.02)  # a filter finds a few pairs that it doesn't hold
