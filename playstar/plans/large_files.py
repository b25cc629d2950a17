"""Loading an event log that arrives as one file, larger than any machine's memory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.plans.model import STAGING_EVENTS
from playstar.plans.staging import parse_event_lines
from playstar.sources.json_records import accepted
from playstar.sources.landing import Landing, read_log_files

_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


class LoadedFile(NamedTuple):
    events: DataFrame  # line_no and the staging columns of every accepted line
    quarantine: DataFrame  # line_no, reason and text of every rejected line


def load_large_log_file(spark: SparkSession, file: str, paths: list[str], out: str) -> LoadedFile:
    """Every line of ``file`` loaded or quarantined below ``out``, blank ones aside.

    Columns are bound by the path list ``paths``. The file is read in splits, so neither rows nor
    line numbers depend on how many tasks read it. Lines are parsed once: accepted and rejected
    ones are stored side by side, in folders of their own.
    """
    lines = read_log_files(spark, file)
    parsed = parse_event_lines(Landing(lines, lines, lines), paths).where("not _blank")
    parsed = parsed.withColumn("rejected", F.col("_reason").isNotNull()).withColumn("line", F.when(F.col("rejected"), F.col("line")))
    rows = parsed.select("line_no", *STAGING_EVENTS.column_names, "_reason", "_blank", "line", "rejected")
    usual = spark.conf.get(_OPEN_WRITERS)
    spark.conf.set(_OPEN_WRITERS, "2")  # a task writes to both folders at once; by default it first sorts all its rows by folder
    try:
        rows.write.partitionBy("rejected").parquet(out)
    finally:
        spark.conf.set(_OPEN_WRITERS, usual)
    stored = spark.read.schema("line_no bigint, " + STAGING_EVENTS.ddl_columns() + ", _reason string, _blank boolean, line string, rejected boolean").parquet(out)
    return LoadedFile(
        accepted(stored.where("not rejected"), ["line_no", *STAGING_EVENTS.column_names]),
        stored.where("rejected").select("line_no", F.col("_reason").alias("reason"), "line"),
    )
