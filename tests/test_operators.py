"""Operators on small hand-built inputs, checked against brute-force versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from playstar.operators.graph import connected_components, pagerank
from playstar.operators.joins import skew_safe_join
from playstar.operators.keys import assign_identity
from playstar.operators.sequences import gap_sessions
from playstar.operators.sketches import relative_quantiles
from playstar.functions.timeparts import timestamp_text_ms
from playstar.plans.analytics import approx_distinct_listeners_per_song, approx_heavy_hitter_titles
from playstar.plans.graphs import user_song_components
from playstar.plans.model import STAGING_EVENTS
from playstar.sources.json_records import bindings_by_path_list, parse_records


def test_strict_json_lines(spark):
    # Made-up log lines covering each acceptance rule.
    lines = [
        ('{"userId":"7","ts":1541289600123,"gender":"F"}', None),
        ('{"userId":7}{"userId":8}', "malformed"),
        ('{"userId":7}],[{"x":1}', "malformed"),
        ('{"userId":7}}', "malformed"),
        ('[1,2]', "malformed"),
        ('{"userId":"abc"}', "bad_value"),
        ('{"sessionId":2147483648}', "bad_value"),
        ('{"itemInSession":"1.5"}', "bad_value"),
        ('{"gender":"FF"}', "too_long"),
        ('{"gender":"é"}', "too_long"),
        ('{"length":"","userId":""}', None),
        ('{"length":"1e400"}', "bad_value"),
        ('{"userId":1,"userId":9}', None),
        ('  {"userID": 5, "extra": true}  ', None),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(lines)] + [(99, "   ")], "id int, line string")
    paths = [f"$['{c}']" for c in STAGING_EVENTS.column_names]
    parsed = parse_records(df, "line", bindings_by_path_list(STAGING_EVENTS.schema, paths),
                           STAGING_EVENTS.byte_limits, keep=["id"])
    got = {r["id"]: (r["_blank"], r["_reason"], r["userId"], r["length"]) for r in parsed.collect()}
    for i, (_, reason) in enumerate(lines):
        assert got[i][1] == reason, (lines[i], got[i])
    assert got[99][0] and got[99][1] is None
    assert got[0][2] == 7 and got[10][2] is None and got[10][3] is None
    assert got[12][2] == 9  # the last of a repeated key
    assert got[13][2] is None  # userID is another key than userId


def test_skew_safe_join_equals_plain_join(spark):
    rnd = random.Random(3)
    big = [(rnd.choice(["hot"] * 30 + ["a", "b", "c", None]), i) for i in range(400)]
    small = [("hot", "x"), ("hot", "y"), ("a", "z"), ("d", "w"), (None, "n")]
    b = spark.createDataFrame(big, "k string, v int")
    s = spark.createDataFrame(small, "t string, w string")
    salted = skew_safe_join(b, s, "k", "t", "inner", min_share=0.2, tasks=7).select("k", "v", "w")
    expected = Counter((k, v, w) for k, v in big for t, w in small if k is not None and k == t)
    assert Counter(tuple(r) for r in salted.collect()) == expected
    left = skew_safe_join(b, s, "k", "t", "left", min_share=0.2, tasks=7).select("k", "v", "w")
    exp_left = Counter()
    for k, v in big:
        m = [w for t, w in small if k is not None and k == t]
        for w in m or [None]:
            exp_left[(k, v, w)] += 1
    assert Counter(tuple(r) for r in left.collect()) == exp_left


def test_gap_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    rows, t = [], 0
    for _ in range(300):  # one very active user over several days, plus others
        t += rnd.choice([1000, 60_000, 1_800_000, 1_800_001, 7_200_000, 0])
        rows.append((1, t))
    rows += [(2, 5), (2, 5), (2, 1_800_005), (3, 100)]
    df = spark.createDataFrame(rows, "u int, ts long")
    got = gap_sessions(df, "u", "ts", 1_800_000, block_ms=3_600_000, measures={"n": F.lit(1)})
    got = sorted((r["u"], r["session_start_ms"], r["session_end_ms"], r["n"]) for r in got.collect())
    expected = []
    for u in sorted({u for u, _ in rows}):
        ts = sorted(x for v, x in rows if v == u)
        start = prev = ts[0]
        n = 0
        for x in ts:
            if x - prev > 1_800_000:
                expected.append((u, start, prev, n))
                start, n = x, 0
            n += 1
            prev = x
        expected.append((u, start, prev, n))
    assert got == sorted(expected)


def test_identity_is_dense_and_unique(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("x"), F.rand().alias("y"))
    keyed = assign_identity(df, "k", start=5)
    rows = keyed.collect()
    assert sorted(r.k for r in rows) == list(range(5, 1005)) and len({r.x for r in rows}) == 1000
    assert sorted(keyed.collect()) == sorted(rows)  # random values too: rows are read, not made again
    assert [r.k for r in assign_identity(df.limit(3), "k", start=-1, step=-2).orderBy("k").collect()] == [-5, -3, -1]
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 40)  # several files per task
    try:
        assert sorted(r.k for r in assign_identity(df, "k").collect()) == list(range(1000))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert assign_identity(df.where("false"), "k").count() == 0


def test_heavy_hitters_guarantee(spark):
    rnd = random.Random(9)
    items = ["top"] * 500 + ["mid"] * 80 + ["low"] * 20 + [f"r{rnd.randint(0, 3000)}" for _ in range(9400)]
    rnd.shuffle(items)
    df = spark.createDataFrame([("NextSong", x) for x in items], "page string, song string").repartition(5)
    n, exact = len(items), Counter(items)
    got = {r["song"]: r["approx_plays"] for r in approx_heavy_hitter_titles(df).collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n


def test_relative_quantiles_within_two_percent(spark):
    rnd = random.Random(2)
    values = [0.0] * 30 + [rnd.lognormvariate(7, 1.5) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = {r["q"]: r["d"] for r in relative_quantiles(df, "d", [0.005, 0.5, 0.9, 0.99]).collect()}
    ordered = sorted(values)
    for q, est in got.items():
        exact = ordered[math.ceil(q * len(values)) - 1]
        assert (est == 0.0) if exact == 0 else abs(est - exact) <= 0.02 * exact


def test_pagerank_makes_its_edges_once(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    edges = spark.createDataFrame([("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0)], "src string, dst string, weight double")
    assert pagerank(edges.mapInPandas(count, edges.schema)).count() == made.value == 3


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 1.0), ("c", "e", 1.0)]
    got = {r["node"]: r["score"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    nodes = sorted({x for s, d, _ in edges for x in (s, d)})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = Counter()
    for s, _, w in edges:
        out[s] += w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(n, 1 / n)
    for _ in range(500):
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        r = 0.15 / n + 0.85 * (m @ r) + 0.85 * dangling / n
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, -1), (2, -1), (3, -2), (4, -2), (4, -3), (5, -4)], "a long, b long")
    got = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert got[1] == got[2] and got[3] == got[4] and got[1] != got[3] and got[5] != got[1]


def test_long_paths_are_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(900, 901)], "a long, b long")
    got = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {k: 0 for k in range(301)} | {900: 900, 901: 900}


def test_negative_user_ids_have_components(spark):
    plays = [("-5", "S1")] * 3 + [("7", "S1")] * 3 + [("9", "S2")] * 3 + [("11", "S1")]
    got = user_song_components(spark.createDataFrame(plays, "user_id string, song_id string")).collect()
    assert {tuple(r) for r in got} == {("-5", "-5", 2), ("7", "-5", 2), ("9", "9", 1), ("11", "11", 1)}


def test_listener_estimates_of_small_songs(spark):
    rows = [(f"s{n}", f"u{k}") for n in (1, 2, 4, 13, 18, 60) for k in range(n)]
    got = approx_distinct_listeners_per_song(spark.createDataFrame(rows, "song_id string, user_id string")).collect()
    assert len(got) == 6 and all(abs(r.approx_listeners - r.plays) <= 0.05 * r.plays for r in got)


def test_times_as_text_ignore_the_session_zone(spark):
    # 02:30 does not exist on this day in the zone that the tests run in.
    times = spark.sql("select explode(array(timestamp_ntz'2019-03-10 02:30:00.500', timestamp_ntz'2019-03-10 02:30:00')) as t")
    assert sorted(r[0] for r in times.select(timestamp_text_ms(F.col("t"))).collect()) == ["2019-03-10 02:30:00.000", "2019-03-10 02:30:00.500"]
