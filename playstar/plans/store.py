"""Typed tables of a landing folder, stored once and read by every report.

Parsing JSON is the dear part of a report. The first one that needs a table writes it as Parquet
under the session's shared folder; later ones read only the columns and row groups they need. A
table is written anew when the landing files have changed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.session import new_run_dir
from playstar.sources.landing import LOG_LINES, PATH_FILES, TRACK_FILES

_PATHS: dict[tuple, str] = {}


def _state(spark: SparkSession, folder: str) -> tuple:
    """Number and digest of the landing files' names, sizes and times; no data column is read."""
    files = [
        spark.read.parquet(f"{folder}/{name}.parquet").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        for name in (LOG_LINES, TRACK_FILES, PATH_FILES)
    ]
    digest = F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))
    return tuple(reduce(DataFrame.union, files).agg(F.count("*"), digest).first())


def stored(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` of ``folder``; ``build`` makes it if this session hasn't stored it yet."""
    key = (spark.sparkContext.applicationId, folder, name, _state(spark, folder))
    if key not in _PATHS:
        path = new_run_dir(spark, name)
        build().write.parquet(path)
        _PATHS[key] = path
    return spark.read.parquet(_PATHS[key])
