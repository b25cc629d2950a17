"""The live star against a full refresh over the same files."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from playstar.plans.live_star import LiveStar
from playstar.plans.model import ALL_TABLES, SONGPLAY, STAGING_EVENTS
from playstar.plans.staging import rejected_lines_of
from playstar.session import new_run_dir
from playstar.sources.landing import Landing

# Invented events and records. Each log file and each catalogue file is one arrival.
PERSON = {7: ("Ana", "Ek", "F"), 8: ("Ben", "Li", "M"), 9: ("Cy", "Oz", None)}


def _event(user, song, level="free", **more) -> str:
    first, last, gender = PERSON.get(user, (None, None, None))
    return json.dumps({"userId": user, "firstName": first, "lastName": last, "gender": gender, "song": song, "level": level, "location": "Town", "userAgent": "Agent", "sessionId": 3, "page": "NextSong", "ts": 1541289600123} | more)


LOGS = {
    "log_data/11/a": [_event(7, "Dawn"), _event(8, "Intro"), "", "{", _event("", "Dawn")],
    "log_data/11/b": [_event(7, "Dawn", "paid"), _event(7, "Dawn"), _event(9, None), _event(8, "Dusk")],
    "log_data/12/c": [_event(9, "Intro"), _event(8, "Dawn", gender="xx"), _event(7, "Dawn")],
}
RECORDS = {
    "song_data/A/1": {"song_id": "S1", "title": "Dawn", "artist_id": "A1", "artist_name": "Trio", "year": 2001},
    "song_data/A/2": {"song_id": "S1", "title": "Dawn", "artist_id": "A1", "artist_name": "Trio", "year": 2001},
    "song_data/B/3": {"song_id": "S2", "title": "Intro", "artist_id": "A1", "artist_name": "Trio", "artist_location": "Oslo"},
    "song_data/B/4": {"song_id": "S3", "title": "Intro", "artist_name": "Bo"},
    "song_data/B/5": "{",
}


def files(spark, *names: str) -> Landing:
    lines = [(f, k, x) for f, held in LOGS.items() if f in names for k, x in enumerate(held, 1)]
    tracks = [(f, r if isinstance(r, str) else json.dumps(r)) for f, r in RECORDS.items() if f in names]
    paths = json.dumps({"jsonpaths": [f"$['{c}']" for c in STAGING_EVENTS.column_names]})
    return Landing(
        spark.createDataFrame(lines, "file_path string, line_no int, line string").withColumn("file_modified", F.timestamp_millis(F.lit(0))),
        spark.createDataFrame(tracks, "path string, body string"),
        spark.createDataFrame([("list", paths)], "path string, body string"),
    )


def contents(read) -> dict[str, Counter]:
    """All tables as bags of rows, without surrogate keys."""
    return {s.name: Counter(map(repr, read(s).select(*[c for c in s.column_names if c != "songplay_id"]).collect())) for s in ALL_TABLES}


def plays(live: LiveStar) -> dict[int, str]:
    return {r[0]: repr(r[1:]) for r in live.read(SONGPLAY).collect()}


def test_quarantined_lines_of_a_user(spark):
    # Invented lines, most of them cut off on purpose.
    name = '{"firstName": "Zo\\u00eb", "gender": "F", "lastName": "O\'Hara \\"Z\\""'
    theirs = ['{"userId": "12", "gender": "xx"}', '{"userID":12,"ts":"x"}', '{"userId": 12.0, ', name, name + ', "registration": 1540000000000.0, "userId": "1', name + ', "registration": 154']
    others = ['{"userId": "123"}', '{"userId": "12', '{"userId": 1', name + ', "registration": 1550000000000.0, "se', name + ', "userId": "13"', '{"firstName": "Zo\\u00eb", "lastN', "{", "", None]
    rejects = spark.createDataFrame([("events", "f", k, "malformed", raw) for k, raw in enumerate(theirs + others)] + [("songs", "f", None, "malformed", theirs[0])], "source string, path string, line_no int, reason string, raw string")
    events = spark.createDataFrame([(12, "Zoë", 'O\'Hara "Z"', 1.54e12), (13, "Zoë", "Li", 1.55e12), (12, None, None, None)], "userId int, firstName string, lastName string, registration double")
    found = rejected_lines_of(spark.createDataFrame([("12",), ("x",)], "user_id string"), events, rejects)
    assert sorted(r.line_no for r in found.collect()) == [*range(len(theirs))]


def test_lines_are_not_shuffled_to_find_new_files(spark, tmp_path, capsys):
    """Many catalogue files are loaded; the list of new log files is still short."""
    live = LiveStar(spark, new_run_dir(spark, "live"))
    many = spark.range(5000).selectExpr("'songs' source", "sha2(string(id), 256) path")
    live.tables.commit({"loaded_files": live.tables.write("loaded_files", many)})
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        stored = str(tmp_path / "lines")
        files(spark, *LOGS).log_lines.write.parquet(stored)
        lines, new = live._new(spark.read.parquet(stored), "events", "file_path", str(tmp_path / "new"))
        lines.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "hashpartitioning" not in capsys.readouterr().out
    assert new.count() == len(LOGS) and lines.count() == sum(map(len, LOGS.values()))
