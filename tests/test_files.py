"""The ETL from JSON files: nested folders, line numbers and records over several lines."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import DataFrameWriter

from playstar.plans.etl import QUARANTINE, refresh_from_files
from playstar.plans.model import SONGPLAY, STAGING_EVENTS, STAGING_SONGS
from playstar.plans.large_files import load_large_log_file
from playstar.sources.landing import read_log_files, read_track_files

KEYS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]


def _event(**values) -> str:
    # An invented event; only the fields that the fact needs matter here.
    base = {"level": "free", "location": "Town, ST", "userAgent": "Agent", "userId": 7, "sessionId": 3, "page": "NextSong", "ts": 1541289600123}
    return json.dumps(base | values)


def test_refresh_from_files(spark, tmp_path):
    logs, songs = tmp_path / "log_data" / "2018" / "11", tmp_path / "song_data" / "A" / "B"
    logs.mkdir(parents=True)
    songs.mkdir(parents=True)
    (logs / "a.json").write_text(_event(song="One") + "\n   \n" + '{"ts":\n' + _event(song="Two") + "\n\n")
    (tmp_path / "log_data" / "b.json").write_text(_event(song="One", location=None))
    (tmp_path / "other.json").write_text("not read")
    (songs / "one.json").write_text(json.dumps({"song_id": "S1", "artist_id": "A1", "title": "One"}, indent=2))
    (songs / "bad.json").write_text("{")
    (tmp_path / "log_json_path.json").write_text(json.dumps({"jsonpaths": [f"$['{k}']" for k in KEYS]}))

    numbers = read_log_files(spark, f"{tmp_path}/log_data").select("file_path", "line_no").collect()
    assert sorted((r.file_path.rsplit("/", 1)[-1], r.line_no) for r in numbers) == [("a.json", k) for k in range(1, 6)] + [("b.json", 1)]

    done = refresh_from_files(spark, str(tmp_path), str(tmp_path / "warehouse"))
    assert (done.count(STAGING_EVENTS), done.count(STAGING_SONGS)) == (3, 1)
    assert [(r.song_id, r.user_id, r.songplay_id) for r in done.read(SONGPLAY).collect()] == [("S1", "7", 0)]
    bad = {(r.path.rsplit("/", 1)[-1], r.line_no, r.reason) for r in done.read(QUARANTINE).collect()}
    assert bad == {("a.json", 3, "malformed"), ("bad.json", None, "malformed")}


def _in_small_splits(spark, size: int):
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    rnd = random.Random(4)
    files = {f"log_data/{k}/x{k}.json": [rnd.choice(["", " ", "\r", "é" * rnd.randint(1, 90), "a\rb"]) for _ in range(rnd.randint(0, 300))] for k in range(6)}
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes("".join(f"{x}\n" for x in lines).encode() + (b"no feed" if "3" in name else b""))
    files["log_data/3/x3.json"].append("no feed")
    expected = sorted((name, k, x) for name, lines in files.items() for k, x in enumerate(lines, 1))
    try:
        for size in (997, 10_000, 1 << 27):
            _in_small_splits(spark, size)
            got = read_log_files(spark, f"{tmp_path}/log_data").collect()
            assert sorted((r.file_path.split(f"{tmp_path}/")[1], r.line_no, r.line) for r in got) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_names_that_spark_skips_are_an_error(spark, tmp_path):
    (tmp_path / "logs" / "a").mkdir(parents=True)
    (tmp_path / "logs" / "a" / "_late.json").write_text("{}")
    (tmp_path / "logs" / "b.json").write_text("{}")
    (tmp_path / "logs" / "_SUCCESS").write_text("")
    for prefix in ("logs", "logs/", "logs/a/"):
        with pytest.raises(ValueError, match="_late.json"):
            read_track_files(spark, f"{tmp_path}/{prefix}")
    assert read_track_files(spark, f"{tmp_path}/logs/b").count() == 1


def test_one_large_file(spark, tmp_path):
    lines = [_event(song=f"S{k}") if k % 3 else ("", '{"ts":', _event(userId="x"), _event(gender="xx"))[k // 3 % 4] for k in range(400)]
    (tmp_path / "all.json").write_text("".join(f"{x}\n" for x in lines))
    try:
        _in_small_splits(spark, 5000)
        done = load_large_log_file(spark, str(tmp_path / "all.json"), [f"$['{k}']" for k in KEYS], str(tmp_path / "out"))
        loaded, bad = done.events.collect(), done.quarantine.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted((r.line_no, r.song) for r in loaded) == [(k + 1, f"S{k}") for k in range(400) if k % 3]
    reasons = [None, "malformed", "bad_value", "too_long"]
    assert sorted((r.line_no, r.reason, r.line) for r in bad) == [(k + 1, reasons[k // 3 % 4], lines[k]) for k in range(0, 400, 3) if k // 3 % 4]


def test_a_large_file_is_stored_without_sorting_it(spark, tmp_path, monkeypatch):
    (tmp_path / "all.json").write_text(f"{_event()}\n")
    writers, write = [], DataFrameWriter.parquet

    def watched(self, path, *more, **options):
        writers.append((path, int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))))
        write(self, path, *more, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    out = str(tmp_path / "out")
    load_large_log_file(spark, str(tmp_path / "all.json"), [f"$['{k}']" for k in KEYS], out)
    assert dict(writers)[out] == 2  # with none, Spark sorts each task's rows by folder


def test_catalogue_files_are_read_once(spark, tmp_path):
    file = tmp_path / "songs" / "A" / "one.json"
    file.parent.mkdir(parents=True)
    file.write_text('{"title": "first"}\n')
    found = read_track_files(spark, f"{tmp_path}/songs/")
    file.write_text('{"title": "later"}\n')
    assert [r.body for r in found.collect()] == ['{"title": "first"}\n']
