"""The stages from raw documents to token ids, on small made-up documents with odd rows."""

from __future__ import annotations

import corpus_pipeline
import pytest
from tests.llm.texts import ODD, SCHEMA, prose, rows

GOOD, BAD = range(0, 120, 2), range(1, 120, 2)
NEAR, EXACT, NO_KEY = 200, range(201, 204), "a document without an id "


def _folder(spark, path) -> str:
    """Prose and shouted prose, half of it labelled, with copies, a repeated row and odd texts."""
    texts = [prose(k, 120) if k in GOOD else prose(k, 60).upper().replace(" ", "!! ") for k in range(120)]
    docs = rows(texts)
    docs += [(300 + k, text, None, None, None) for k, text in enumerate(ODD)]
    docs += [(NEAR, texts[0] + " more", "en", "s1", 0), *[(k, texts[2], "en", None, 0) for k in EXACT], docs[4]]
    docs += [(None, NO_KEY + prose(500, 120), "en", "s2", 0)]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k in GOOD)) for k in range(120)] + [(None, 1), (4, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if stage is not corpus_pipeline.encode:
            assert out.schema == docs.schema
        docs = corpus_pipeline.settled(out)
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    votes, rules, single, mix, coded = kept
    assert set(GOOD) <= set(votes) and not set(BAD) & set(votes)
    assert set(GOOD) <= set(rules) <= set(votes) and not {300, 301, 302, 303} & set(rules)  # no text, or one word
    assert set(GOOD) | {None} <= set(single) and not {NEAR, *EXACT} & set(single)
    assert set(mix) <= set(single) and max(mix.count(k) for k in GOOD) <= 6  # a repeated row counts twice
    assert sorted(coded, key=str) == sorted(mix, key=str)


def test_all_stages(spark, tmp_path):
    found = corpus_pipeline.run(spark, _folder(spark, tmp_path)).collect()
    assert found and all(r.exact and r.n_tokens == len(r.ids) > 0 for r in found)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_no_documents(spark, tmp_path, stage):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0
