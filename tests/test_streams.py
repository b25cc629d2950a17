"""Streams over files that arrive one after the other, restarted between them."""

from __future__ import annotations

import datetime as dt
import json

from playstar.streaming import log_stream as ls

KEYS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
PATHS = [f"$['{k}']" for k in KEYS]
START = dt.datetime(2018, 11, 1, tzinfo=dt.timezone.utc)
DAY = 86_400_000


def _events(day: int, minutes: list[int]) -> str:
    # Invented plays of one user.
    first = int(START.timestamp() * 1000) + day * DAY
    keep = {"level": "free", "location": "T, ST", "userAgent": "x", "userId": 7, "sessionId": 1, "page": "NextSong", "song": "One"}
    return "\n".join(json.dumps(keep | {"ts": first + m * 60_000}) for m in minutes)


def test_sessions_of_a_user_who_never_pauses_for_long(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "state"))
    (tmp_path / "in" / "file_path=a").mkdir(parents=True)
    expected = []
    for wave, day in enumerate(range(0, 60, 10)):  # active every ten days, with the usual lateness between
        (tmp_path / "in" / "file_path=a" / f"{wave}.json").write_text(_events(day, [0, 20, 90]))
        ls.start_session_stream(spark, source, PATHS, sink, checkpoint).awaitTermination()
        begin = START.replace(tzinfo=None) + dt.timedelta(days=day)
        expected += [(7, begin, begin + dt.timedelta(minutes=20), 2, 2), (7, begin + dt.timedelta(minutes=90), begin + dt.timedelta(minutes=90), 1, 1)]
    assert sorted(tuple(r) for r in ls.sessions(spark, sink).collect()) == expected
    assert ls.BatchSink(spark, sink).read("sessions").count() == len(expected)  # each session came out once


def test_songplay_ids_go_on_from_batch_to_batch(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "state"))
    (tmp_path / "in" / "file_path=a").mkdir(parents=True)
    songs = "num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, artist_name string, song_id string, title string, duration double, year int"
    catalogue = spark.createDataFrame([(1, "A1", None, None, None, "N", "S1", "One", 1.0, 0)], songs)
    for wave in range(3):
        (tmp_path / "in" / "file_path=a" / f"{wave}.json").write_text(_events(wave, [1, 2]))
        ls.start_songplay_stream(spark, source, PATHS, catalogue, sink, checkpoint).awaitTermination()
    assert sorted(r.songplay_id for r in ls.songplay_table(spark, sink).collect()) == list(range(6))
