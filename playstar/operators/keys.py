"""Surrogate keys without a global sort.

Rows are written once as Parquet. From then on a row has a fixed place: the number of its file and
its position in it. The key is that position plus the rows of all files before, so it needs no
second look at the data (the sizes come from the files' footers), and a task that is run again
gives each row the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.session import new_run_dir


def assign_identity(df: DataFrame, column: str, start: int = 0, step: int = 1) -> DataFrame:
    """``df`` with ``column`` in front, holding ``start + step * n`` for n = 0, 1, 2, ... once each,
    in the order of partitions and of their rows."""
    spark = df.sparkSession
    path = new_run_dir(spark, "unkeyed")
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    # Writers number the files of a run by task, then within the task: part-00012-<run>-c000.
    number = [F.regexp_extract("_metadata.file_name", pattern, 1).cast("bigint") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    file = number[0] * 1_000_000 + number[1]
    sizes = written.groupBy(file.alias("_file")).agg(F.count("*").alias("_rows"))
    # One row per file, ordered by one task; the planner sends the small result to all tasks.
    before = sizes.select("_file", (F.sum("_rows").over(Window.orderBy("_file")) - F.col("_rows")).alias("_before"))
    offsets = new_run_dir(spark, "offsets")
    before.write.parquet(offsets)
    placed = written.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    key = F.lit(start) + F.lit(step) * (F.col("_before") + F.col("_row"))
    return placed.join(spark.read.parquet(offsets), "_file").select(key.cast("bigint").alias(column), *df.columns)
