"""Constraints the Parquet store does not enforce: NOT NULL, byte limits and primary keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns], F.lit(False))


def split_not_null(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every ``columns`` value present, rejected rows with ``null_columns``)."""
    if not columns:
        return df, df.limit(0).withColumn("null_columns", F.array().cast("array<string>"))
    bad = _any_null(columns)
    nulls = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return df.where(~bad), df.where(bad).withColumn("null_columns", nulls)


def enforce_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Strict mode: a NULL in any ``columns`` fails the job that evaluates the frame."""
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in columns:
            c = F.when(
                F.col(name).isNull(),
                F.raise_error(F.lit(f"NOT NULL violated: {table}.{name}")),
            ).otherwise(F.col(name))
        out.append(c.alias(name))
    return df.select(*out)


def not_null_violations(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """One row per column with NULLs: table_name, column_name, violations."""
    counts = df.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stack}) AS (column_name, violations)"),
    ).where(F.col("violations") > 0)


def over_byte_limit(df: DataFrame, limits: dict[str, int]) -> Column:
    return reduce(
        lambda a, b: a | b,
        [F.coalesce(F.octet_length(F.col(c)) > F.lit(n), F.lit(False)) for c, n in limits.items()],
        F.lit(False),
    )


def audit_primary_key(df: DataFrame, key: str, table: str, key_text: Column | None = None) -> DataFrame:
    """Key values found in more than one row: table_name, key_value (as text), occurrences."""
    text = key_text if key_text is not None else F.col(key).cast("string")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(text.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
    )
