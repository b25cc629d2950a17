"""Token ids and counts against the tokenizer library, which reads the same files."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from playstar.llm.bpe import encode_decode
from playstar.llm.token_counts import BLANK, Counter, vocabulary, with_token_counts
from tests.llm.texts import ODD, SCHEMA, prose, rows

FOLDER = os.environ["TOKENIZER_DIR"]


def _texts() -> list[str | None]:
    rnd = random.Random(3)
    wild = ["".join(rnd.choices("ab \n\t \x1c '.,1é漢<|endoftext|>", k=rnd.randrange(40))) for _ in range(300)]
    return [*ODD, *wild, "it's 's we'll", " lead", "tail ", "<|endoftext|>", "a<|endoftext|> b", "a\0b c", prose(1, 500), "ab" * 900]


def test_byte_level_codes_and_round_trip(spark):
    path, texts = os.path.join(FOLDER, "byte_bpe_50k.json"), _texts()
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(rows(texts), SCHEMA).withColumn("ids", F.lit("an old column"))
    got = {r.doc_id: r for r in encode_decode(docs, path).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        assert got[k].ids == library.encode(text or "", add_special_tokens=False).ids, text
        assert got[k].decoded == (text or "")


def test_unigram_counts(spark):
    path, texts = os.path.join(FOLDER, "piece_bpe_32k.model"), [t for t in _texts() if len(t or "") < 9000]
    with open(path, "rb") as file:
        pieces = vocabulary(file.read())
    unknown = len(pieces)
    library = Tokenizer(models.Unigram([*pieces.items(), ("<unknown>", 0.0)], unk_id=unknown))

    def expected(text: str | None) -> int:
        marked = BLANK + text.replace(" ", BLANK) if text else ""
        found = library.encode(marked, add_special_tokens=False)
        return sum(len(marked[a:b].encode()) if k == unknown else 1 for k, (a, b) in zip(found.ids, found.offsets))

    got = {r.doc_id: r.n_tokens for r in with_token_counts(spark.createDataFrame(rows(texts), SCHEMA), path).collect()}
    assert got == {k: expected(text) for k, text in enumerate(texts)}


def test_equal_scores_prefer_the_earlier_start():
    # Both "ab" + "c" and "a" + "bc" cost 2; the piece that starts earlier ends the word: "a", "bc".
    scores = {BLANK: -1.0, "a": -1.0, "bc": -1.0, "ab": -1.0, "c": -1.0, "d": -5.0}
    assert Counter(scores).count(pa.array(["abc", None, "d☃"])).tolist() == [3, 0, 5]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert encode_decode(empty, os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    assert with_token_counts(empty, os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0
