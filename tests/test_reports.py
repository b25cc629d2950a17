"""Reports on hand-made inputs, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from playstar.operators import joins
from playstar.operators.constraints import enforce_not_null
from playstar.plans.analytics import play_length_percentiles
from playstar.plans.star_reports import analyst_star_join
from playstar.plans.usage import CUBE, play_cube
from playstar.sources.inventory import scan_json_inferred, unexpected_event_keys

LINES = [  # made-up log lines
    ("f1", '{"a":1,"b":null,"c":"x"}'), ("f1", '{"a":2.5,"a":3,"d":[1]}'), ("f1", "  "), ("f1", '{"a":1'), ("f2", '{"a":true,"e":{"x":1}}'), ("f2", '{"b":7}'),
]


def test_keys_found_in_the_log(spark):
    lines = spark.createDataFrame(LINES, "file_path string, line string")
    got = {tuple(r) for r in scan_json_inferred(lines).collect()}
    assert got == {("a", "string", 3, 3), ("b", "bigint", 2, 1), ("c", "string", 1, 1), ("d", "array", 1, 1), ("e", "struct", 1, 1)}
    drift = {tuple(r) for r in unexpected_event_keys(lines, ["a", "b"]).collect()}
    assert drift == {("f1", "c", "extra", 1), ("f1", "d", "extra", 1), ("f1", "b", "missing", 1), ("f2", "e", "extra", 1), ("f2", "a", "missing", 1), ("f2", "b", "missing", 1)}


def _star(spark) -> dict:
    day = dt.datetime(2018, 11, 4, 10)
    fact = [(k, day, "u1", "free", song, "A1" if song else None, "1", "T, ST", "x") for k, song in enumerate(["S1"] * 40 + [None, "S9"])]
    return {
        "songplay": spark.createDataFrame(fact, "songplay_id long, start_time timestamp_ntz, user_id string, level string, song_id string, artist_id string, session_id string, location string, user_agent string"),
        "users": spark.createDataFrame([("u1", "Zoe", "B", "F", "free"), ("u1", "Ann", "B", "F", "paid")], "user_id string, first_name string, last_name string, gender string, level string"),
        "song": spark.createDataFrame([("S1", "T", "A1", 2001, 200.0), ("S1", "T", "A1", 1999, 100.0)], "song_id string, title string, artist_id string, year int, duration double"),
        "artist": spark.createDataFrame([("A1", "N", None, None, None), ("A1", "N", "L", 1.0, 2.0)], "artist_id string, name string, location string, latitude double, longitude double"),
        "time": spark.createDataFrame([(day, 10, 4, 44, 11, 2018, 0)] * 3, "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"),
    }


def test_star_join_keeps_each_play_once(spark):
    joined = analyst_star_join(**_star(spark))
    rows = {r.songplay_id: r for r in joined.collect()}
    assert joined.count() == len(rows) == 42
    assert (rows[0].first_name, rows[0].song_year, rows[0].artist_location, rows[0].hour) == ("Ann", 1999, "L", 10)
    assert (rows[40].song_title, rows[40].artist_name, rows[41].song_title) == (None, None, None)
    cube = {r.grouping: r for r in play_cube(joined).where("song_year is null or song_year = 1999").orderBy("plays").collect()}
    assert len(play_cube(joined).select("grouping").distinct().collect()) == 16
    assert (cube[""].plays, cube[""].listeners, cube[""].songs) == (42, 1, 2)
    assert (cube["song_year"].plays, cube["play_month,gender"].play_month) == (40, dt.date(2018, 11, 1))


def test_star_join_looks_for_hot_keys_in_the_fact_only(spark, monkeypatch):
    seen, find = [], joins.hot_keys
    monkeypatch.setattr(joins, "hot_keys", lambda df, *more: seen.append(df.columns) or find(df, *more))
    star = _star(spark)
    analyst_star_join(**star)
    assert seen == [star["songplay"].columns] * 4  # columns of a dimension would mean that a join runs again


def test_cube_counts_members_afresh_without_multiplying_plays(spark, capsys):
    rnd = random.Random(4)
    days = [dt.datetime(2018, 11, 4), dt.datetime(2018, 12, 4), None]
    rows = [tuple(map(rnd.choice, (days, ["free", "paid", None], ["F", None], [0, 1999, None], ["u1", "u2", "u3", None], ["S1", "S2", None]))) for _ in range(150)]
    cube = play_cube(spark.createDataFrame(rows, "start_time timestamp_ntz, level string, gender string, song_year int, user_id string, song_id string"))
    expected = defaultdict(list)
    for day, *others, user, song in rows:
        values = (day and day.date().replace(day=1), *others)
        for kept in product((False, True), repeat=4):
            expected[",".join(c for c, k in zip(CUBE, kept) if k), *[v if k else None for v, k in zip(values, kept)]].append((user, song))
    counts = {(*key, len(found), len({u for u, _ in found} - {None}), len({s for _, s in found} - {None})) for key, found in expected.items()}
    got = [tuple(r) for r in cube.collect()]
    assert len(got) == len(counts) and set(got) == counts
    cube.explain()
    assert "Expand" not in capsys.readouterr().out  # it would send each play through the shuffle many times


def test_percentiles_by_nearest_rank(spark):
    lengths = [100 + k / 10 for k in range(101)]
    plays = spark.createDataFrame([("NextSong", "free", x) for x in lengths] + [("NextSong", "paid", 5.5)], "page string, level string, length double")
    got = {r.level: (r.plays, r.p50, r.p90, r.p99) for r in play_length_percentiles(plays).collect()}
    assert got == {"free": (101, 105.0, 109.0, 109.9), "paid": (1, 5.5, 5.5, 5.5)}


def test_strict_mode_fails_on_a_missing_value(spark):
    rows = enforce_not_null(spark.createDataFrame([("a",), (None,)], "k string"), ["k"], "t")
    with pytest.raises(Exception, match="NOT NULL violated: t.k"):
        rows.collect()
