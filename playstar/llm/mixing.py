"""Mixing sources to target weights by dependent rounding.

A source's target divided by its size is the number of copies that each of its documents should
have, say 1.4. The whole part is given to all. The fractions are rounded in pairs: words move at
random from one document's share to the other's until one of the two is 0 or 1, so a source's
total never changes, and only the last document of a source is rounded by itself. Blocks of
documents do this side by side, and what each block has left over meets in the next round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.llm import words as w

BLOCK_ROWS = 20_000
FAN_IN = 1_000
MOST_COPIES = 3


def _count_words(texts: pa.Array) -> pa.Array:
    data, begins = w.text_bytes(texts)
    starts, _ = w.word_spans(data, begins)
    return pa.array(np.diff(np.searchsorted(starts, begins)))


word_count = w.text_function(_count_words, "bigint")


def source_targets(sizes: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    """Per source: rows, ``source_size`` and ``target``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the sum of all sizes by
    weight. A target stops at three times its source's size, and the excess is shared again.
    """
    per_source = sizes.groupBy(source).agg(F.sum(size).alias("source_size"), F.count("*").alias("docs"))
    order = Window.orderBy(F.col(source).asc_nulls_last())  # one row per source
    weighed = w.settled(per_source.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1))
    most = MOST_COPIES * F.col("source_size")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:  # each round fills at least one more source
        at_most = most <= share * F.col("weight")
        now = weighed.agg(
            F.count(F.when(at_most, 1)).alias("full"), F.sum(F.when(at_most, most)).alias("taken"), F.sum(F.when(~at_most, F.col("weight"))).alias("weights")
        ).first()
        if now.full == full or not now.weights:
            break
        full, share = now.full, (total - (now.taken or 0)) / now.weights
    return weighed.select(source, "docs", "source_size", F.least(most.cast("double"), share * F.col("weight")).alias("target"))



def _round_pairs(block: pd.DataFrame) -> pd.DataFrame:
    """``block`` with every ``part`` rounded to 0 or 1, but for one row that may keep a fraction.

    Large documents go first, so that the small ones can still balance what they leave. If the
    block is all of its source, that row is rounded as well, and small documents whose own
    fraction allows it change sides to make up for the words that this adds or takes.
    """
    block = block.sort_values(["size", "_key"], ascending=[False, True])
    sizes, parts = block["size"].tolist(), block["part"].tolist()
    draws = (w.mixed(w.mixed(block["_key"].to_numpy().view(np.uint64))) >> np.uint64(11)).astype(float) / (1 << 53)
    left = None  # the row with a fraction
    for k, (size, draw) in enumerate(zip(sizes, draws.tolist())):
        if size == 0 or not 0 < parts[k] < 1:
            parts[k] = float(round(parts[k]))
        elif left is None:
            left = k
        else:
            other = sizes[left]
            up, down = min((1 - parts[left]) * other, parts[k] * size), min(parts[left] * other, (1 - parts[k]) * size)
            moved = up if draw * (up + down) < down else -down  # words, so that no share changes on average
            for row, part in ((left, parts[left] + moved / other), (k, parts[k] - moved / size)):
                parts[row] = float(round(part)) if abs(part - round(part)) < 1e-9 else part
            left = next((row for row in (left, k) if 0 < parts[row] < 1), None)
    if left is not None and block["_blocks"].iloc[0] == 1:
        missing = (parts[left] - round(parts[left])) * sizes[left]
        parts[left] = float(round(parts[left]))
        for k in np.flatnonzero(block["part"].between(0, 1, inclusive="neither")).tolist():
            wanted = float(missing > 0)
            if k != left and parts[k] != wanted and 0 < sizes[k] <= abs(missing):
                parts[k] = wanted
                missing -= sizes[k] if wanted else -sizes[k]
    return block.assign(part=parts)


def with_copies(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``source``, ``size`` in words, ``source_size``, ``target`` (its source's) and
    ``copies`` (0 to 3).

    A null or empty text has size 0 and adds nothing. Documents without a source form one of
    their own. Repeated rows are rounded one by one. Reruns agree, as all draws come from keys.
    """
    sizes = w.settled(docs.select(key, F.col(source).alias("source"), word_count(text).alias("size")))
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    wanted = F.when(F.col("source_size") > 0, F.least(F.lit(float(MOST_COPIES)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    units = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("_whole", F.floor(wanted).cast("int")).withColumn("part", wanted - F.col("_whole"))
        .withColumn("_key", F.xxhash64(key)).withColumn("_blocks", F.ceil(F.col("docs") / BLOCK_ROWS)).withColumn("_block", F.pmod(F.xxhash64("_key"), "_blocks"))
    )
    most = targets.agg(F.max("docs")).first()[0] or 0
    blocks = -(-most // BLOCK_ROWS)
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    done, open_ = None, units
    while True:
        grouped = open_.withColumn("_group", F.concat_ws("/", F.col("_block").cast("string"), name))
        rounded = w.settled(grouped.groupBy("_group").applyInPandas(_round_pairs, grouped.schema))
        closed = rounded.where(F.col("part").isin(0.0, 1.0))
        done = closed if done is None else done.union(closed)
        open_ = rounded.where(~F.col("part").isin(0.0, 1.0)).drop("_group").withColumn("_block", F.floor(F.col("_block") / FAN_IN))
        if blocks <= 1:
            break
        blocks = -(-blocks // FAN_IN)
    last = open_.withColumn("_group", F.lit("")).withColumn("part", F.round("part"))
    return done.unionByName(last).select(key, "source", "size", "source_size", "target", (F.col("_whole") + F.col("part").cast("int")).alias("copies"))


def mixed(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with every document as often as :func:`with_copies` says; ids repeat with it.

    Rows that share an id are taken alike. A document without an id is taken once.
    """
    copies = w.settled(with_copies(docs, key, source, text).where(F.col(key).isNotNull()).groupBy(key).agg(F.max("copies").alias("_copies")))
    times = F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))
    taken = docs.join(w.sent(copies), key, "left").where("_copies is null or _copies > 0")
    return taken.withColumn("_copy", F.explode(times)).select(*docs.columns)
