"""Quantiles with a bounded relative error, in one pass.

``relative_quantiles`` counts values into logarithmic buckets whose bounds differ by a factor
gamma = (1 + a) / (1 - a); any value in a bucket is within relative error ``a`` of the bucket's
representative, so a quantile read from the bucket counts is within ``a`` of the exact one.
The bucket table has a few thousand rows whatever the input size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def relative_quantiles(df: DataFrame, column: str, probs: list[float], accuracy: float = 0.01) -> DataFrame:
    """Rows (q, value): the nearest-rank quantile at 1-based position ceil(q * n), within
    relative error ``accuracy``; exact zeros come back as 0."""
    gamma = (1 + accuracy) / (1 - accuracy)
    x = F.col(column).cast("double")
    idx = F.ceil(F.log(F.abs(x)) / F.lit(math.log(gamma)))
    sign = F.signum(x).cast("int")
    # Sort key: negatives in descending magnitude, then zero, then positives ascending.
    keyed = df.where(x.isNotNull()).select(
        sign.alias("_sign"), F.when(sign != 0, idx).otherwise(F.lit(0)).cast("long").alias("_idx")
    )
    buckets = keyed.groupBy("_sign", "_idx").agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col("_sign"), F.when(F.col("_sign") < 0, -F.col("_idx")).otherwise(F.col("_idx"))]
    # One row per bucket: a single-partition window over a table of a few thousand rows.
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.select("*", F.sum("_c").over(w).alias("_cum")).checkpoint(eager=True)
    n = cum.agg(F.sum("_c")).first()[0] or 0
    rep = F.col("_sign") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("_idx")) / F.lit(gamma + 1)
    parts = []
    for q in probs:
        hit = cum.where(F.col("_cum") >= F.lit(math.ceil(q * n))).agg(
            F.min(F.struct("_cum", rep.alias("_v")))["_v"].alias(column)
        )
        parts.append(hit.select(F.lit(float(q)).alias("q"), column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("q", F.when(F.col(column) == 0, F.lit(0.0)).otherwise(F.col(column)).alias(column))
