"""The song-play star schema: two staging tables, one fact and four dimensions.

Types follow the warehouse DDL the model was designed for: ``varchar`` is Spark ``string``
(bare ``varchar`` has no length limit here; ``varchar(n)`` keeps an n-byte limit), ``float`` is
an 8-byte ``double``, ``timestamp`` is ``timestamp_ntz`` holding UTC wall-clock time, and the
identity key is widened to ``bigint`` so the fact can pass 2^31 rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

from playstar.spec import ColumnSpec as C
from playstar.spec import TableSpec

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

STAGING_EVENTS = TableSpec(
    name="staging_events",
    columns=(
        C("artist", S),
        C("auth", S, max_bytes=12),
        C("firstName", S),
        C("gender", S, max_bytes=1),
        C("itemInSession", I),
        C("lastName", S),
        C("length", D),
        C("level", S, max_bytes=8),
        C("location", S),
        C("method", S, max_bytes=8),
        C("page", S),
        C("registration", D),
        C("sessionId", I),
        C("song", S),
        C("status", I),
        C("ts", L),
        C("userAgent", S),
        C("userId", I),
    ),
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    columns=(
        C("num_songs", I),
        C("artist_id", S),
        C("artist_latitude", D),
        C("artist_longitude", D),
        C("artist_location", S),
        C("artist_name", S),
        C("song_id", S),
        C("title", S),
        C("duration", D),
        C("year", I),
    ),
)

SONGPLAY = TableSpec(
    name="songplay",
    columns=(
        C("songplay_id", L, not_null=True),
        C("start_time", TS, not_null=True),
        C("user_id", S, not_null=True),
        C("level", S, not_null=True),
        C("song_id", S),
        C("artist_id", S),
        C("session_id", S, not_null=True),
        C("location", S, not_null=True),
        C("user_agent", S, not_null=True),
    ),
    primary_key=("songplay_id",),
    identity="songplay_id",
    distribution_key="songplay_id",
    sort_key=("start_time", "session_id"),
)

USERS = TableSpec(
    name="users",
    columns=(
        C("user_id", S, not_null=True),
        C("first_name", S, not_null=True),
        C("last_name", S, not_null=True),
        C("gender", S),
        C("level", S, not_null=True),
    ),
    primary_key=("user_id",),
    sort_key=("user_id",),
)

SONG = TableSpec(
    name="song",
    columns=(
        C("song_id", S, not_null=True),
        C("title", S, not_null=True),
        C("artist_id", S, not_null=True),
        C("year", I),
        C("duration", D),
    ),
    primary_key=("song_id",),
    distribution_key="song_id",
    sort_key=("year",),
)

ARTIST = TableSpec(
    name="artist",
    columns=(
        C("artist_id", S, not_null=True),
        C("name", S, not_null=True),
        C("location", S),
        C("latitude", D),
        C("longitude", D),
    ),
    primary_key=("artist_id",),
)

TIME = TableSpec(
    name="time",
    columns=(
        C("start_time", TS, not_null=True),
        C("hour", I, not_null=True),
        C("day", I, not_null=True),
        C("week", I, not_null=True),
        C("month", I, not_null=True),
        C("year", I, not_null=True),
        C("weekday", I, not_null=True),
    ),
    primary_key=("start_time",),
    sort_key=("start_time",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAY, USERS, SONG, ARTIST, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
