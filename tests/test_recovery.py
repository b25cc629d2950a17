"""Overlapping sets and misspelled titles against comparisons of all pairs."""

from __future__ import annotations

import random
from playstar.plans.recovery import close_texts, suggest_title_matches


def plain_overlap(sets: dict[str, set], n: int, least: int) -> list[tuple]:
    out = []
    for a, x in sets.items():
        found = [(-len(x & y) / len(x | y), -len(x & y), b) for b, y in sets.items() if b != a and len(x & y) >= least]
        out += [(a, k, b, -c, -s) for k, (s, c, b) in enumerate(sorted(found)[:n], 1)]
    return sorted(out)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_texts_misses_none(spark):
    rnd = random.Random(8)
    left = {"", "a", "é", "ab", "abc"} | {"".join(rnd.choices("abé", k=rnd.randint(1, 9))) for _ in range(150)}
    right = {"", "b", "ba"} | {"".join(rnd.choices("abé", k=rnd.randint(1, 9))) for _ in range(150)}
    base = "".join(rnd.choices("abcdefgh", k=40))
    left.add(base)
    right |= {base[1:], base[2:], base[3:], base[:-2], "x" + base + "y", base[:20] + "zz" + base[20:], base[:10] + base[12:], "zzz" + base}
    got = sorted(tuple(r) for r in close_texts(spark.createDataFrame([(x,) for x in left], "a string"), spark.createDataFrame([(x,) for x in right], "b string")).collect())
    assert got == sorted((a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 2)


def test_titles_are_compared_once(spark, capsys):
    events = spark.createDataFrame([("Helo World", "x", 1), ("Far", "x", 1)], "song string, artist string, userId int")
    songs = spark.createDataFrame([("Hello World", "X"), ("Hello Wrld", "y")], "title string, artist_name string")
    found = suggest_title_matches(events, songs)
    assert sorted(tuple(r) for r in found.collect()) == [("Helo World", "Hello World", 1, 1, True)]
    found.explain()
    assert "levenshtein" not in capsys.readouterr().out
