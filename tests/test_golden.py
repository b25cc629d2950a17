"""The song-play model on a small hand-written landing set (all content made up for the
test): quirks of the title-only join, repeated dimension keys, and append-only reruns."""

from __future__ import annotations

import datetime as dt
from playstar.plans import star_schema as star
from playstar.plans.model import STAGING_EVENTS
from playstar.sources.landing import Landing

# Made-up catalogue: an exact duplicate, a shared title, an artist with two locations, NULL ids.
SONGS = [
    '{"num_songs":1,"artist_id":"A1","artist_latitude":59.91,"artist_longitude":10.75,"artist_location":"Oslo","artist_name":"Fjord Trio","song_id":"S1","title":"Dawn","duration":200.5,"year":2001}',
    '{"num_songs":1,"artist_id":"A1","artist_latitude":59.91,"artist_longitude":10.75,"artist_location":"Oslo","artist_name":"Fjord Trio","song_id":"S1","title":"Dawn","duration":200.5,"year":2001}',
    '{"num_songs":1,"artist_id":"A1","artist_latitude":60.39,"artist_longitude":5.32,"artist_location":"Bergen","artist_name":"Fjord Trio","song_id":"S2","title":"Intro","duration":90.0,"year":0}',
    '{"num_songs":1,"artist_id":"A2","artist_latitude":null,"artist_longitude":null,"artist_location":"","artist_name":"Bo","song_id":"S3","title":"Intro","duration":61.25,"year":1999}',
    '{"num_songs":1,"artist_name":"Unknown","title":"Ghost","extra":"ignored"}',
]
# Made-up events: plain match, level change on a shared title, case mismatch, logged out,
# match on the id-less record, a non-play page at the same instant as the first row.
EVENTS = [
    '{"artist":"Fjord Trio","firstName":"Ana","lastName":"Ek","gender":"F","level":"free","location":"Lund","page":"Play","sessionId":10,"song":"Dawn","ts":1541289600123,"userAgent":"ua1","userId":"7"}',
    '{"artist":"Bo","firstName":"Ana","lastName":"Ek","gender":"F","level":"paid","location":"Lund","page":"Play","sessionId":11,"song":"Intro","ts":1546214400000,"userAgent":"ua1","userId":"7"}',
    '{"artist":"Fjord Trio","firstName":"Ben","lastName":"Li","gender":"M","level":"free","location":"Bath","page":"Play","sessionId":12,"song":"dawn","ts":1609459199999,"userAgent":"ua2","userId":8}',
    '{"level":"free","page":"Home","sessionId":13,"song":null,"ts":1609459199999,"userId":""}',
    '{"artist":"Unknown","firstName":"Ben","lastName":"Li","gender":"M","level":"free","location":"Bath","page":"Play","sessionId":12,"song":"Ghost","ts":1609459200000,"userAgent":"ua2","userId":8}',
    '{"artist":"Other","firstName":"Cy","lastName":"Oz","gender":null,"level":"free","location":"Cork","page":"Home","sessionId":9,"song":"Dawn","ts":1541289600123,"userAgent":"ua3","userId":9}',
]


def landing(spark) -> Landing:
    modified = dt.datetime(2018, 11, 5)
    lines = spark.createDataFrame(
        [("log_data/2018/11/2018-11-04-events.json", i + 1, t, modified) for i, t in enumerate(EVENTS)],
        "file_path string, line_no int, line string, file_modified timestamp",
    )
    files = spark.createDataFrame([(f"song_data/A/A/A/TR{i}.json", b) for i, b in enumerate(SONGS)], "path string, body string")
    body = '{"jsonpaths": [' + ", ".join(f"\"$['{c}']\"" for c in STAGING_EVENTS.column_names) + "]}"
    paths = spark.createDataFrame([("log_json_path.json", body)], "path string, body string")
    return Landing(lines, files, paths)


def test_songplay_rejects_are_kept(spark):
    land = landing(spark)
    from playstar.plans import staging as stg

    rows, rejects = star.songplay_rows(stg.staging_events(land), stg.staging_songs(land))
    assert rows.count() == 7 and rejects.count() == 0
