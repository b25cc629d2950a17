"""Staging loads of the song-play model: event-log lines and catalogue files to typed rows.

Events bind columns to the path list by position; catalogue records match keys to column
names. Bad input is never silently dropped: each rejected line or file goes to the quarantine
with its reason, and blank log lines are the only input neither loaded nor rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.plans.model import STAGING_EVENTS, STAGING_SONGS
from playstar.sources.json_records import (
    accepted,
    bindings_by_name,
    bindings_by_path_list,
    parse_records,
)
from playstar.sources.landing import Landing

EVENT_COLUMNS = STAGING_EVENTS.column_names
SONG_COLUMNS = STAGING_SONGS.column_names
LINE_KEEP = ["file_path", "line_no", "line", "file_modified"]
FILE_KEEP = ["path", "body"]

QUARANTINE_COLUMNS = ["source", "path", "line_no", "reason", "raw"]


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has task slots.

    Parsing is CPU-bound and a small landing table may be a single file split; at scale the
    input already has far more splits than slots and this adds no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def parse_event_lines(landing: Landing, paths: list[str] | None = None) -> DataFrame:
    """Every log line with ``_blank``, ``_reason`` and the 18 typed event columns."""
    paths = paths if paths is not None else landing.event_paths()
    return parse_records(
        spread(landing.log_lines),
        "line",
        bindings_by_path_list(STAGING_EVENTS.schema, paths),
        byte_limits=STAGING_EVENTS.byte_limits,
        keep=LINE_KEEP,
    )


def parse_track_files(landing: Landing) -> DataFrame:
    """Every catalogue file with ``_blank``, ``_reason`` and the 10 typed song columns.

    A catalogue file has no blank state: an empty body is malformed.
    """
    parsed = parse_records(
        spread(landing.track_files),
        "body",
        bindings_by_name(STAGING_SONGS.schema),
        keep=FILE_KEEP,
    )
    return parsed.withColumn(
        "_reason", F.when(F.col("_blank"), F.lit("malformed")).otherwise(F.col("_reason"))
    ).withColumn("_blank", F.lit(False))


def without_loaded_text(parsed: DataFrame, text: str) -> DataFrame:
    """``parsed`` with the raw text of rejected records only: the others are never read as text again."""
    return parsed.withColumn(text, F.when(F.col("_reason").isNotNull(), F.col(text)))


def staging_events(landing: Landing, paths: list[str] | None = None) -> DataFrame:
    """The typed ``staging_events`` rows: one per accepted line, repeats kept."""
    return accepted(parse_event_lines(landing, paths), EVENT_COLUMNS)


def staging_events_with_source(landing: Landing, paths: list[str] | None = None) -> DataFrame:
    """Accepted event rows with their file path, line number and file time."""
    return accepted(
        parse_event_lines(landing, paths), ["file_path", "line_no", "file_modified"] + EVENT_COLUMNS
    )


def staging_songs(landing: Landing) -> DataFrame:
    """The typed ``staging_songs`` rows: one per accepted catalogue file."""
    return accepted(parse_track_files(landing), SONG_COLUMNS)


def staging_songs_with_source(landing: Landing) -> DataFrame:
    return accepted(parse_track_files(landing), ["path"] + SONG_COLUMNS)


def event_rejects(parsed_events: DataFrame) -> DataFrame:
    return parsed_events.where(F.col("_reason").isNotNull()).select(
        F.lit("events").alias("source"),
        F.col("file_path").alias("path"),
        "line_no",
        F.col("_reason").alias("reason"),
        F.col("line").alias("raw"),
    )


def song_rejects(parsed_songs: DataFrame) -> DataFrame:
    return parsed_songs.where(F.col("_reason").isNotNull()).select(
        F.lit("songs").alias("source"),
        F.col("path"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_reason").alias("reason"),
        F.col("body").alias("raw"),
    )


def quarantine(landing: Landing, paths: list[str] | None = None) -> DataFrame:
    """Every rejected log line and catalogue file, with the first reason that applies."""
    return event_rejects(parse_event_lines(landing, paths)).unionByName(
        song_rejects(parse_track_files(landing))
    )


def _text_under(key: str) -> Column:
    """The text under a key of a rejected line, which may break off later on."""
    quoted = F.regexp_extract("raw", rf'"{key}"\s*:\s*("[^"\\]*+(?:\\.[^"\\]*+)*+")', 1)
    return F.get(F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>"), 0)


def rejected_lines_of(users: DataFrame, events: DataFrame, rejects: DataFrame) -> DataFrame:
    """(source, path, line_no) of the quarantined log lines that speak of ``users`` (``user_id``).

    A line speaks of the user whose id it names, however the key is capitalised. One that breaks
    off before its id is complete speaks of everyone with its first and last name in ``events``, and
    with its registration time if it gets that far.
    """
    number = r'"?\s*(\d+)(?:\.\d*)?\s*[",}]'
    lines = rejects.where("source = 'events'").select(
        "source", "path", "line_no",
        F.regexp_extract("raw", rf'(?i)"userid"\s*:\s*{number}', 1).try_cast("bigint").alias("_id"),
        _text_under("firstName").alias("_first"),
        _text_under("lastName").alias("_last"),
        F.regexp_extract("raw", rf'"registration"\s*:\s*{number}', 1).try_cast("bigint").alias("_since"),
    )
    ids = users.select(F.col("user_id").try_cast("bigint").alias("_id")).distinct()
    people = events.select(F.col("userId").cast("bigint").alias("_id"), "firstName", "lastName", F.col("registration").try_cast("double").try_cast("bigint").alias("since"))
    people = people.join(ids, "_id", "left_semi").drop("_id").distinct()
    same = (F.col("_first") == F.col("firstName")) & (F.col("_last") == F.col("lastName")) & (F.col("_since").isNull() | (F.col("_since") == F.col("since")))
    found = lines.join(ids, "_id", "left_semi").select("source", "path", "line_no")
    return found.union(lines.where("_id is null").join(people, same, "left_semi").select("source", "path", "line_no")).distinct()
