"""Equi-joins that stay balanced when one key holds a large share of the rows.

A many-to-many join on a key such as a song title sends every row of a key to one task. If one
title holds a tenth (or a third) of all events, that task does a tenth (or a third) of the work.
:func:`skew_safe_join` finds such hot keys in one pass with a top-k sketch and spreads each one
over as many tasks as its share of the rows asks for: the big side's rows of a hot key get a salt
from a hash of the row, and the other side's rows of that key are copied once per salt. Cold keys
join as usual. Every pair is produced exactly once, whichever keys the sketch reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KeyPairs = list[tuple[str, str]]


def _as_pairs(big_key: str | list[str], small_key: str | list[str]) -> KeyPairs:
    bk = [big_key] if isinstance(big_key, str) else list(big_key)
    sk = [small_key] if isinstance(small_key, str) else list(small_key)
    if len(bk) != len(sk):
        raise ValueError("key lists differ in length")
    return list(zip(bk, sk))


def hot_share(spark: SparkSession) -> float:
    """The share of rows from which a key is hot: five times an average task's, within limits
    that keep the list of hot keys short."""
    return min(0.02, max(0.0005, 5 / int(spark.conf.get("spark.sql.shuffle.partitions"))))


def hot_keys(df: DataFrame, keys: str | list[str], min_share: float) -> dict[int, float]:
    """Hashes of the keys that hold about ``min_share`` of the rows or more, with their shares; rows
    with a NULL among their keys don't count. At most ``2 / min_share`` are returned."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    keys = [keys] if isinstance(keys, str) else list(keys)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    most = int(2 / min_share)
    hashed = df.where(present).select(F.xxhash64(*keys).alias("_k"))
    found = hashed.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(_k, {most}, {10 * most})").alias("top")).first()
    return {r["item"]: r["count"] / found["n"] for r in found["top"] or [] if r["count"] >= min_share * found["n"]}


def _salts(cols: list[str], hot: dict[int, float], tasks: int) -> Column:
    """Over how many tasks a key is spread: a power of 4 that covers its share of all ``tasks``."""
    levels: dict[int, list[int]] = {}
    for key, share in hot.items():
        salts = 4
        while salts < share * tasks:
            salts *= 4
        levels.setdefault(min(salts, max(tasks, 2)), []).append(key)
    out = F.lit(1)
    for salts, keys in levels.items():
        out = F.when(F.xxhash64(*cols).isin(keys), salts).otherwise(out)
    return out


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str | list[str],
    small_key: str | list[str],
    how: str = "inner",
    min_share: float | None = None,
    tasks: int | None = None,
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """``big`` joined to ``small`` on equal keys (NULL never matches).

    ``how`` is 'inner' or 'left'. Both inputs keep all their columns; the caller selects. ``tasks``
    is the number of tasks that share the join, by default that of a shuffle. Hot keys are looked for
    in ``keys_in``, if given: a table that holds the same keys and is cheaper to read than ``big``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    pairs = _as_pairs(big_key, small_key)
    big_cols, small_cols = [p[0] for p in pairs], [p[1] for p in pairs]
    cond = reduce(lambda a, b: a & b, [F.col(b) == F.col(s) for b, s in pairs])
    hot = hot_keys(keys_in or big, big_cols, min_share or hot_share(big.sparkSession))
    if not hot:
        return big.join(small, cond, how)
    tasks = tasks or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    big_salted = big.withColumn("_salt_b", F.pmod(F.xxhash64(*big.columns), _salts(big_cols, hot, tasks)).cast("int"))
    small_salted = small.withColumn("_salt_s", F.explode(F.sequence(F.lit(0), _salts(small_cols, hot, tasks) - 1)))
    salted = cond & (F.col("_salt_b") == F.col("_salt_s"))
    return big_salted.join(small_salted, salted, how).drop("_salt_b", "_salt_s")
