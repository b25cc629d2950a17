"""From raw documents to token ids for training.

Bad documents go first, by a quality model and then by rules, so that later stages don't work on
them. Of near-duplicates one stays. What is left is mixed to the wanted share of each source, and
encoded. Each stage is written before the next one reads it: a lost machine or a rerun costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.bpe import encode_decode
from playstar.llm.mixing import mixed
from playstar.llm.near_duplicates import near_duplicates
from playstar.llm.quality_rules import with_rules
from playstar.llm.quality_votes import with_votes
from playstar.llm.queries import quality_model, tokenizer_path
from playstar.llm.words import sent, settled


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the votes of similar labelled texts find good."""
    return with_votes(docs, quality_model(docs, folder)).where("predicted = 1").select(*docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that keep the quality rules of their host."""
    return with_rules(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words."""
    dropped = settled(near_duplicates(docs).where("not kept").select("doc_id").distinct())
    return docs.join(sent(dropped), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as its source's share of the mix asks for."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids, and whether they decode to the text."""
    coded = encode_decode(docs, tokenizer_path())
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality votes", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, folder))
    return docs
