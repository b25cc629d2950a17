"""Builders of the song-play star: the fact and four dimensions from the staging tables.

These are pure DataFrame transforms; :mod:`playstar.plans.etl` writes their results. Each
builder that has NOT NULL columns returns ``(rows, rejects)``: candidate rows with a NULL in a
required column are kept aside rather than written (``strict=True`` fails the write instead,
as the original warehouse load did).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions.timeparts import calendar_fields, epoch_ms_to_timestamp
from playstar.operators.constraints import enforce_not_null, split_not_null
from playstar.operators.joins import skew_safe_join
from playstar.operators.star import distinct_dimension
from playstar.plans.model import ARTIST, SONG, SONGPLAY, TIME, USERS

PAIR_COLUMNS = [c for c in SONGPLAY.column_names if c != "songplay_id"]


def _split(df: DataFrame, required: list[str], table: str, strict: bool):
    if strict:
        return enforce_not_null(df, required, table), df.limit(0)
    return split_not_null(df, required)


def _required(spec) -> list[str]:
    return [c for c in spec.not_null_columns if c != spec.identity]


def songplay_pairs(events: DataFrame, songs: DataFrame, event_keep: list[str] | None = None, song_keep: list[str] | None = None) -> DataFrame:
    """Every (event, catalogue record) pair with ``song == title`` exactly, as fact columns.

    Any page counts, NULL titles match nothing, and a title held by k records (copies
    included) gives k rows per event. The join is skew-safe: a title holding a large share
    of the events is spread over many tasks. ``event_keep`` and ``song_keep`` are carried along.
    """
    event_keep, song_keep = event_keep or [], song_keep or []
    e = events.select("ts", "userId", "level", "sessionId", "location", "userAgent", "song", *event_keep)
    s = songs.select(
        F.col("title").alias("_title"),
        F.col("song_id").alias("_song_id"),
        F.col("artist_id").alias("_artist_id"),
        *song_keep,
    ).where(F.col("_title").isNotNull())
    joined = skew_safe_join(e, s, "song", "_title", "inner")
    return joined.select(
        epoch_ms_to_timestamp(F.col("ts")).alias("start_time"),
        F.col("userId").cast("string").alias("user_id"),
        F.col("level"),
        F.col("_song_id").alias("song_id"),
        F.col("_artist_id").alias("artist_id"),
        F.col("sessionId").cast("string").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        *event_keep,
        *song_keep,
    )


def songplay_rows(events: DataFrame, songs: DataFrame, strict: bool = False, event_keep: list[str] | None = None, song_keep: list[str] | None = None):
    """(fact rows without ``songplay_id``, rejected pairs).

    All required columns come from the event, so events are split before the join: the few that
    lack one meet the catalogue apart, and the join for the fact runs once.
    """
    required = {"start_time": "ts", "user_id": "userId", "level": "level", "session_id": "sessionId", "location": "location", "user_agent": "userAgent"}
    if strict:
        return _split(songplay_pairs(events, songs, event_keep, song_keep), _required(SONGPLAY), "songplay", strict)
    complete, lacking = split_not_null(events, [required[c] for c in _required(SONGPLAY)])
    rejects = split_not_null(songplay_pairs(lacking.drop("null_columns"), songs, event_keep, song_keep), _required(SONGPLAY))[1]
    return songplay_pairs(complete, songs, event_keep, song_keep), rejects


def users_rows(events: DataFrame, strict: bool = False):
    cand = distinct_dimension(
        events,
        "user_id",
        {
            "user_id": F.col("userId").cast("string"),
            "first_name": "firstName",
            "last_name": "lastName",
            "gender": "gender",
            "level": "level",
        },
    )
    return _split(cand, _required(USERS), "users", strict)


def song_rows(songs: DataFrame, strict: bool = False):
    cand = distinct_dimension(
        songs,
        "song_id",
        {"song_id": "song_id", "title": "title", "artist_id": "artist_id", "year": "year",
         "duration": "duration"},
    )
    return _split(cand, _required(SONG), "song", strict)


def artist_rows(songs: DataFrame, strict: bool = False):
    cand = distinct_dimension(
        songs,
        "artist_id",
        {"artist_id": "artist_id", "name": "artist_name", "location": "artist_location",
         "latitude": "artist_latitude", "longitude": "artist_longitude"},
    )
    return _split(cand, _required(ARTIST), "artist", strict)


def time_rows(songplay: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per songplay row (repeats kept): start_time and its calendar fields."""
    ts = F.col("start_time")
    return songplay.select(ts, *[c.alias(n) for n, c in calendar_fields(ts).items()], *(keep or []))


def time_rows_distinct(songplay: DataFrame) -> DataFrame:
    """The time dimension honouring its key: one row per distinct start_time."""
    return time_rows(songplay.select("start_time").where(F.col("start_time").isNotNull()).distinct())


def candidate_frames(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """Rows each builder forms before rejecting NULLs (for constraint reports)."""
    return {
        "songplay": songplay_pairs(events, songs),
        "users": distinct_dimension(
            events, "user_id",
            {"user_id": F.col("userId").cast("string"), "first_name": "firstName",
             "last_name": "lastName", "gender": "gender", "level": "level"}),
        "song": distinct_dimension(
            songs, "song_id",
            {"song_id": "song_id", "title": "title", "artist_id": "artist_id", "year": "year",
             "duration": "duration"}),
        "artist": distinct_dimension(
            songs, "artist_id",
            {"artist_id": "artist_id", "name": "artist_name", "location": "artist_location",
             "latitude": "artist_latitude", "longitude": "artist_longitude"}),
    }


__all__ = [
    "PAIR_COLUMNS",
    "TIME",
    "artist_rows",
    "candidate_frames",
    "song_rows",
    "songplay_pairs",
    "songplay_rows",
    "time_rows",
    "time_rows_distinct",
    "users_rows",
]
