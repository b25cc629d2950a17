"""Ordered-sequence operators that stay balanced when one key holds a third of all rows.

A window ``PARTITION BY user ORDER BY ts`` sends all of a user's rows to one task. Here rows
are windowed per ``(key, block)`` instead, where ``block`` cuts the ordering into ranges (for
instance one day of event time). What crosses a block boundary - the previous row's values,
the number of islands started so far - is carried through a per-(key, block) summary that
has one row per block, so it stays small whatever the key's size.

``islands`` numbers maximal runs of rows ("islands"): a row starts a new island when a
predicate over it and its predecessor holds. Gap sessions (a new session after more than N ms
of silence) and level-history runs (a new run when the value changes) are both islands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def islands(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    carry: list[str],
    starts: Callable[[dict[str, Column], dict[str, Column]], Column],
) -> DataFrame:
    """Add ``_island`` (1-based island number within the key) to each row.

    ``order`` must be non-decreasing with ``block``. ``carry`` lists the columns the
    predicate needs from the predecessor. ``starts(cur, prev)`` gets dicts of Columns for the
    current and preceding row (``prev`` values are NULL for a key's first row) and returns
    whether the current row starts a new island.
    """
    b = df.withColumn("_block", block)
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    for c in carry:
        b = b.withColumn(f"_prev_{c}", F.lag(c).over(within))
    b = b.withColumn("_first_in_block", F.row_number().over(within) == 1)

    # Last row of each (key, block): max over a struct of the ordering columns.
    last_struct = F.max(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_c_{c}") for c in carry]))
    summary = b.groupBy(*keys, "_block").agg(last_struct.alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_block")
    summary = summary.select(
        *keys,
        "_block",
        *[F.lag(F.col(f"_last._c_{c}")).over(per_key).alias(f"_blockprev_{c}") for c in carry],
        F.lag(F.lit(1)).over(per_key).alias("_blockprev_exists"),
    )
    b = b.join(summary, [*keys, "_block"], "left")
    prev = {
        c: F.when(F.col("_first_in_block"), F.col(f"_blockprev_{c}")).otherwise(F.col(f"_prev_{c}"))
        for c in carry
    }
    has_prev = ~F.col("_first_in_block") | F.col("_blockprev_exists").isNotNull()
    cur = {c: F.col(c) for c in carry}
    is_start = F.when(~has_prev, F.lit(True)).otherwise(F.coalesce(starts(cur, prev), F.lit(False)))
    b = b.withColumn("_start", is_start.cast("int"))

    # Island number = starts in earlier blocks + running starts within this block.
    block_starts = b.groupBy(*keys, "_block").agg(F.sum("_start").alias("_bs"))
    block_starts = block_starts.select(
        *keys,
        "_block",
        (F.sum("_bs").over(per_key.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    b = b.join(block_starts, [*keys, "_block"], "left")
    running = F.sum("_start").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_island", F.coalesce(F.col("_before"), F.lit(0)) + running)
    return b.drop(
        "_block", "_first_in_block", "_start", "_before", "_blockprev_exists",
        *[f"_prev_{c}" for c in carry], *[f"_blockprev_{c}" for c in carry],
    )


def gap_sessions(
    df: DataFrame,
    key: str,
    ts_ms: str,
    gap_ms: int,
    block_ms: int = 86_400_000,
    measures: dict[str, Column] | None = None,
) -> DataFrame:
    """Split each key's rows wherever more than ``gap_ms`` pass between consecutive rows.

    Rows are first reduced to one per (key, ts) with their measure sums, so repeated
    timestamps cost nothing extra. Returns key, ``session_start_ms``, ``session_end_ms`` and
    each measure summed over the session (``measures`` maps output name to a per-row value).
    """
    measures = measures or {}
    per_ts = df.groupBy(key, ts_ms).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    numbered = islands(
        per_ts,
        keys=[key],
        order=[ts_ms],
        block=F.floor(F.col(ts_ms) / F.lit(block_ms)),
        carry=[ts_ms],
        starts=lambda cur, prev: (cur[ts_ms] - prev[ts_ms]) > F.lit(gap_ms),
    )
    return numbered.groupBy(key, "_island").agg(
        F.min(ts_ms).alias("session_start_ms"),
        F.max(ts_ms).alias("session_end_ms"),
        *[F.sum(name).alias(name) for name in measures],
    ).drop("_island")
