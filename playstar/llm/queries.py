"""One job per operator: read the tables of a folder, apply the operator to every row, and return
a compact result with digests in place of long texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.bpe import encode_decode
from playstar.llm.fingerprints import edit_test
from playstar.llm.language_model import with_scores
from playstar.llm.lexical_search import search
from playstar.llm.main_text import train, with_main_text
from playstar.llm.mixing import with_copies
from playstar.llm.near_duplicates import near_duplicates
from playstar.llm.quality_rules import with_rules
from playstar.llm.quality_votes import learn, with_votes
from playstar.llm.token_counts import with_token_counts
from playstar.llm.vector_search import nearest

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(file: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def fold(key: str, folds: int) -> Column:
    """A number below ``folds`` for each key, the same in every run; null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", *columns, "text")


def quality_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and the verdict for every document, strict at hosts with many failures."""
    found = with_rules(documents(spark, folder, "source"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "host_rate")


def quality_model(docs: DataFrame, folder: str):
    """Voters from the labelled documents outside the held-out fold (remainder 1 of 3)."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return learn(docs, labels.where(fold("doc_id", 3) != 1))


def quality_by_votes(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from the votes of similar labelled texts."""
    docs = documents(spark, folder)
    scored = with_votes(docs, quality_model(docs, folder))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    coded = encode_decode(documents(spark, folder), tokenizer_path())
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mix = with_copies(documents(spark, folder, "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to the next document."""
    return edit_test(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document is in, by pairs of words."""
    return near_duplicates(documents(spark, folder), length=2)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of those outside the held-out tenth."""
    docs = documents(spark, folder).withColumn("held_out", F.coalesce(fold("doc_id", 10) == 0, F.lit(False)))
    scored = with_scores(docs, docs.where("not held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    found = with_main_text(pages, train(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram-tokenizer pieces of every document, for budgets before tokenizing."""
    counted = with_token_counts(documents(spark, folder, "source"), tokenizer_path("piece_bpe_32k.model"))
    return counted.select("doc_id", "source", F.char_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"), "n_tokens")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item the ten documents that match its words best, to find leaked tests."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return search(documents(spark, folder), items, "item_id").select("item_id", "rank", "doc_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector, among all vectors."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
