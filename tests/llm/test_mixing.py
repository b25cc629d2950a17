"""The mix of sources: targets, totals, limits and reruns."""

from __future__ import annotations

import pytest

from playstar.llm import mixing
from tests.llm.texts import ODD, SCHEMA, prose, rows


def test_every_source_meets_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 40)  # so that leftovers meet in further rounds
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    texts = [prose(k, 5 + k * 7 % 60) for k in range(900)]
    sources = ["a" if k < 300 else None if k < 310 else f"b{k % 4}" for k in range(900)]
    docs = spark.createDataFrame(rows(texts, sources), SCHEMA)
    got = mixing.with_copies(docs).collect()
    total, taken, targets, sizes = 0, {}, {}, {}
    for r in got:
        assert 0 <= r.copies <= 3
        total += r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        targets[r.source], sizes[r.source] = r.target, r.source_size
    assert sum(targets.values()) == pytest.approx(total)
    assert targets[None] == 3 * sizes[None]  # a small source stops at three times its size
    assert targets["b1"] / targets["a"] == pytest.approx(3) and targets["b0"] / targets["a"] == pytest.approx(2)
    assert all(abs(taken[s] - targets[s]) <= 65 for s in targets)  # at most one document
    again = mixing.with_copies(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)
    assert mixing.mixed(docs).count() == sum(r.copies for r in got)


def test_odd_rows(spark):
    docs = spark.createDataFrame([*rows(ODD), (None, "x y", None, None, 3), *rows(ODD)[:4]], SCHEMA)
    got = mixing.with_copies(docs).collect()
    assert len(got) == len(ODD) + 5 and {r.size for r in got if r.doc_id in (0, 1, 2)} == {0}
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.with_copies(docs.limit(0)).count() == 0
