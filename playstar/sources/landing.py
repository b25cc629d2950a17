"""Raw inputs as they land: event-log lines, catalogue files and the path list.

Two layouts are supported. A *landing table* folder holds three Parquet tables that already
carry one row per log line (``log_lines``), one per catalogue file (``track_files``) and the
path list (``json_path_files``). A *file* layout holds the JSON files themselves under a log
prefix and a catalogue prefix; :func:`read_log_files` and :func:`read_track_files` turn those
into the same row shapes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.session import file_system, new_run_dir
from playstar.sources.json_records import parse_path_list

LOG_LINES = "log_lines"
TRACK_FILES = "track_files"
PATH_FILES = "json_path_files"
_OPEN_COST = "spark.sql.files.openCostInBytes"


@dataclass
class Landing:
    """The three raw inputs of the song-play model."""

    log_lines: DataFrame  # file_path, line_no, line, file_modified
    track_files: DataFrame  # path, body
    path_files: DataFrame  # path, body

    def event_paths(self) -> list[str]:
        """The ordered JSON paths for the event columns (one small configuration document)."""
        rows = self.path_files.select("body").limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"expected exactly one path-list document, found {len(rows)}")
        return parse_path_list(rows[0]["body"])


def read_landing_tables(spark: SparkSession, folder: str) -> Landing:
    """Read the three landing tables stored as ``<folder>/<name>.parquet``."""
    folder = folder.rstrip("/")
    return Landing(
        log_lines=spark.read.parquet(f"{folder}/{LOG_LINES}.parquet"),
        track_files=spark.read.parquet(f"{folder}/{TRACK_FILES}.parquet"),
        path_files=spark.read.parquet(f"{folder}/{PATH_FILES}.parquet"),
    )


def _starting_with(spark: SparkSession, prefix: str) -> str:
    """A file pattern for all paths that start with ``prefix``, taken as plain text.

    Spark passes over names that begin with ``_`` or ``.``. Such files are an error here, unless
    they are empty, as their lines would be missing without a word.
    """
    plain = re.sub(r"([*?\[\]{}\\])", r"\\\1", prefix)
    system, path = file_system(spark, prefix)

    def found(pattern: str) -> list:
        return list(system.globStatus(path(pattern)) or [])

    level, hidden = f"{plain}*", found(f"{plain}[_.]*") if prefix.endswith("/") else []
    while system.globStatus(path(level)):
        hidden += found(f"{level}/[_.]*")
        level += "/*"
    for file in hidden:
        if file.isDirectory() or file.getLen():
            raise ValueError(f"Spark can't read {file.getPath()}: rename files that begin with _ or .")
    return f"{plain}*"


def read_log_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every line of every file whose path starts with ``prefix``, at any folder depth, with its
    number in the file from 1. Only a line feed ends a line.

    Files of any size are read in splits, by many tasks at once. The lines are first written as
    they come, each with the split it is from. Its place there, plus the lines of all splits before
    it in its file, is its number, however the reading was divided.
    """
    path = new_run_dir(spark, "lines")
    raw = spark.read.text(_starting_with(spark, prefix), lineSep="\n", recursiveFileLookup=True)
    source = ["_metadata.file_path", "_metadata.file_block_start", F.col("_metadata.file_modification_time").alias("file_modified")]
    raw.select(*source, F.col("value").alias("line")).write.parquet(path)

    written = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_part"), F.col("_metadata.row_index").alias("_row"))
    split = ["file_path", "file_block_start", "_part"]
    sizes = written.groupBy(*split).agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    # One row per split; a split's rows may go on in a task's next file.
    earlier = Window.partitionBy("file_path").orderBy("file_block_start", "_part")
    before = new_run_dir(spark, "splits")
    sizes.select(*split, (F.sum("_lines").over(earlier) - F.col("_lines") - F.col("_first")).alias("_before")).write.parquet(before)
    number = F.col("_before") + F.col("_row") + 1
    return written.join(spark.read.parquet(before), split).select("file_path", number.alias("line_no"), "line", "file_modified")


def read_track_files(spark: SparkSession, prefix: str) -> DataFrame:
    """One row per catalogue file under ``prefix`` at any depth: path and whole body.

    There may be millions of small files. Each is opened once, thousands of them by one task, and kept
    in a table that later steps read.
    """
    table = new_run_dir(spark, "whole-files")
    files = spark.read.text(_starting_with(spark, prefix), wholetext=True, recursiveFileLookup=True)
    usual = spark.conf.get(_OPEN_COST)
    spark.conf.set(_OPEN_COST, "16k")  # by default a file counts as 4 MB, so a task gets 32
    try:
        files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")).write.parquet(table)
    finally:
        spark.conf.set(_OPEN_COST, usual)
    return spark.read.parquet(table)


def read_files(spark: SparkSession, root: str, event_prefix: str, song_prefix: str, path_list: str) -> Landing:
    """The raw inputs as JSON files below ``root``: all log files and all catalogue files whose
    paths start with a prefix, and the path-list file."""
    root = root.rstrip("/")
    return Landing(
        log_lines=read_log_files(spark, f"{root}/{event_prefix}"),
        track_files=read_track_files(spark, f"{root}/{song_prefix}"),
        path_files=read_track_files(spark, f"{root}/{path_list}"),
    )
