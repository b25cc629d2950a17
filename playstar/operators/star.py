"""Generic star-schema builders: project and rename, distinct dimensions, keyed facts, and
the analyst's star join that keeps exactly one row per fact row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.operators.joins import skew_safe_join
from playstar.spec import TableSpec


def conform(df: DataFrame, spec: TableSpec, positional: bool = False) -> DataFrame:
    """Rows shaped as ``spec``: columns by name (or by position, as an INSERT column list
    binds them), each cast to the declared type."""
    if positional:
        if len(df.columns) != len(spec.columns):
            raise ValueError(f"{len(df.columns)} values for {len(spec.columns)} columns")
        df = df.toDF(*spec.column_names)
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def distinct_dimension(df: DataFrame, key: str, mapping: dict[str, Column | str]) -> DataFrame:
    """Whole-row DISTINCT of the mapped columns over rows whose ``key`` source is not NULL.

    NULLs compare equal and text compares exactly. The aggregation is partial before the
    shuffle, so repeated combinations collapse map-side.
    """
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
    src = mapping[key]
    src = F.col(src) if isinstance(src, str) else src
    return df.where(src.isNotNull()).select(*cols).distinct()


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row that sorts first by ``order`` (ascending, NULLs
    last; text by code point).

    Implemented as a min over a struct of the ordering columns, so the shuffle carries one
    partial row per key per task instead of all rows of a key; a key held by many rows costs
    no more than any other.
    """
    others = [c for c in df.columns if c != key]
    # NULLs last: sort on (is_null, value) pairs.
    ordering = []
    for c in order:
        ordering += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    rest = [F.col(c).alias(f"_r_{c}") for c in others]
    packed = df.where(F.col(key).isNotNull()).select(key, F.struct(*ordering, *rest).alias("_s"))
    best = packed.groupBy(key).agg(F.min("_s").alias("_s"))
    return best.select(key, *[F.col(f"_s._r_{c}").alias(c) for c in others])


def star_join(
    fact: DataFrame,
    dimensions: list[tuple[DataFrame, str, dict[str, str]]],
) -> DataFrame:
    """Left-join ``fact`` to each reduced dimension; one row per fact row.

    Each dimension is ``(frame, key, {dimension column: output name})`` and must already hold
    one row per key (see :func:`first_per_key`), so no join multiplies fact rows. A key that many
    fact rows share is spread over several tasks; such keys are found in the fact itself, so the joins
    before are not run for it.
    """
    out = fact
    names = list(fact.columns)
    for i, (dim, key, renamed) in enumerate(dimensions):
        taken = dim.select(F.col(key).alias(f"_key{i}"), *[F.col(src).alias(dst) for src, dst in renamed.items()])
        out = skew_safe_join(out, taken, key, f"_key{i}", "left", keys_in=fact).drop(f"_key{i}")
        names += renamed.values()
    return out.select(*names)


def rank_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Rows ranked 1..n by ``order`` (no shared ranks); the global order is a top-n that
    Spark plans as a per-partition top-n then one small merge."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
