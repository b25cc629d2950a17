"""Reports over the stored star: key audits, referential integrity and the analyst's join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions.timeparts import timestamp_text_ms
from playstar.operators.constraints import audit_primary_key
from playstar.operators.star import first_per_key, star_join


def audit_star_keys(songplay: DataFrame, users: DataFrame, song: DataFrame,
                    artist: DataFrame, time: DataFrame) -> DataFrame:
    parts = [
        audit_primary_key(songplay, "songplay_id", "songplay"),
        audit_primary_key(users, "user_id", "users"),
        audit_primary_key(song, "song_id", "song"),
        audit_primary_key(artist, "artist_id", "artist"),
        audit_primary_key(time, "start_time", "time", timestamp_text_ms(F.col("start_time"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_fact_keys(songplay: DataFrame, users: DataFrame, song: DataFrame,
                     artist: DataFrame, time: DataFrame) -> DataFrame:
    """Distinct non-NULL fact keys missing from their dimension, with their play counts.

    The fact is first counted per key value (partial aggregation), then anti-joined to the
    dimension's distinct keys, so the join runs over key values rather than plays.
    """
    checks = [
        ("users", "user_id", users, F.col("user_id")),
        ("song", "song_id", song, F.col("song_id")),
        ("artist", "artist_id", artist, F.col("artist_id")),
        ("time", "start_time", time, None),
    ]
    out = None
    for dim_name, key, dim, _ in checks:
        per_key = songplay.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("plays"))
        keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
        missing = per_key.join(keys, key, "left_anti")
        text = timestamp_text_ms(F.col(key)) if key == "start_time" else F.col(key).cast("string")
        part = missing.select(F.lit(dim_name).alias("dimension"), text.alias("key_value"), "plays")
        out = part if out is None else out.unionByName(part)
    return out


def analyst_star_join(songplay: DataFrame, users: DataFrame, song: DataFrame,
                      artist: DataFrame, time: DataFrame) -> DataFrame:
    """One row per songplay row with user, song, artist and time attributes.

    Each dimension is reduced to one row per key first - the row sorting first by its other
    columns in declared order, NULLs last - so repeated dimension keys never multiply plays.
    """
    u = first_per_key(users, "user_id", ["first_name", "last_name", "gender", "level"])
    s = first_per_key(song, "song_id", ["title", "artist_id", "year", "duration"])
    a = first_per_key(artist, "artist_id", ["name", "location", "latitude", "longitude"])
    t = first_per_key(time, "start_time", ["hour", "day", "week", "month", "year", "weekday"])
    return star_join(
        songplay,
        [
            (u, "user_id", {"first_name": "first_name", "last_name": "last_name", "gender": "gender"}),
            (s, "song_id", {"title": "song_title", "year": "song_year", "duration": "song_duration"}),
            (a, "artist_id", {"name": "artist_name", "location": "artist_location",
                              "latitude": "artist_latitude", "longitude": "artist_longitude"}),
            (t, "start_time", {"hour": "hour", "day": "day", "week": "week", "month": "month",
                               "year": "year", "weekday": "weekday"}),
        ],
    )
