"""What got lost between the app and the fact, and how to get it back."""

from __future__ import annotations

import json
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.functions.timeparts import epoch_ms_to_timestamp
from playstar.operators.joins import skew_safe_join
from playstar.plans.quality import normalized_title, unmatched_titles
from playstar.session import new_run_dir

EDITS = 2
PARTS = EDITS + 2


def lost_session_events(e: DataFrame) -> DataFrame:
    """Runs of missing numbers in each session's events, with the times around them.

    Repeated lines are folded before sessions are put in order.
    """
    numbered = e.where("sessionId is not null and itemInSession >= 0").groupBy(F.col("sessionId").alias("session_id"), "itemInSession").agg(F.min("ts").alias("earliest"), F.max("ts").alias("latest"))
    order = Window.partitionBy("session_id").orderBy("itemInSession")
    before = F.lag("itemInSession", 1, -1).over(order)
    gaps = numbered.select("session_id", (before + 1).alias("first_item"), (F.col("itemInSession") - 1).alias("last_item"), F.lag("latest").over(order).alias("latest"), "earliest")
    return gaps.where("first_item <= last_item").select(
        "session_id", "first_item", "last_item",
        (F.col("last_item") - F.col("first_item") + 1).cast("bigint").alias("lost"),
        epoch_ms_to_timestamp("latest").alias("time_before"),
        epoch_ms_to_timestamp("earliest").alias("time_after"),
    )


def late_catalogue_plays(sourced_events: DataFrame, sourced_songs: DataFrame, deliveries: DataFrame, required: list[str]) -> DataFrame:
    """Log lines whose matching catalogue records all arrived after them.

    A record without a delivery was there from the start. ``required`` are the event columns that a
    play needs. Records are folded per title first, so plays are never multiplied.
    """
    first = deliveries.groupBy("path").agg(F.min("delivered_at").alias("arrived"))
    records = sourced_songs.where("title is not null").join(first, "path", "left")
    titles = records.groupBy("title").agg(F.min("arrived").alias("record_arrived"), F.count("*").alias("gained_rows"), F.count("arrived").alias("_delivered"))
    late = titles.where("gained_rows = _delivered").drop("_delivered")
    plays = sourced_events.dropna(subset=required).select("file_path", "line_no", "song", F.col("file_modified").alias("play_arrived"))
    found = skew_safe_join(plays, late, "song", "title").where("record_arrived > play_arrived")
    return found.select("file_path", "line_no", "song", "play_arrived", "record_arrived", "gained_rows")


def _part(text: Column, size: Column, k: Column, moved: Column) -> Column:
    """The k-th of PARTS nearly equal parts of a text of ``size`` characters, read ``moved`` further on."""
    start = F.floor(size * k / PARTS)
    return F.substring(text, (start + 1 + moved).cast("int"), (F.floor(size * (k + 1) / PARTS) - start).cast("int"))


def close_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """``a``, ``b``, ``edits`` for all texts of ``left`` (``a``) and ``right`` (``b``), both distinct, that at
    most EDITS insertions, deletions and replacements of a character turn into each other.

    Of the EDITS + 2 parts of ``b``, an edit can touch one each, so two parts are in ``a`` unchanged. The
    edits before, between and after them say how far they can have moved. Texts meet by two such parts,
    which is half a text, and the length of ``b``.
    """
    two = list(combinations(range(PARTS), 2))
    moves = [(more, m, n) for more, m, n in product(range(-EDITS, EDITS + 1), repeat=3) if abs(m) + abs(n - m) + abs(more + n) <= EDITS]

    def keyed(texts: DataFrame, text: str, ways: list[tuple]) -> DataFrame:
        way = F.explode(F.from_json(F.lit(json.dumps([dict(zip("ijxmn", w)) for w in ways])), "array<struct<i int, j int, x int, m int, n int>>"))
        size = F.char_length(text) + F.col("way.x")
        parts = [_part(F.col(text), size, F.col(f"way.{k}"), F.col(f"way.{moved}")) for k, moved in ("im", "jn")]
        return texts.select(text, way.alias("way")).where(size >= 0).select(text, F.xxhash64("way.i", "way.j", size, *parts).alias("key"))

    # Each text becomes many rows, so texts are spread wider than their size asks for.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a = keyed(left.repartition(tasks, "a"), "a", [(*ij, *move) for ij in two for move in moves])
    b = keyed(right, "b", [(*ij, 0, 0, 0) for ij in two])
    met = a.join(b, "key").select("a", "b", F.levenshtein("a", "b", EDITS).alias("edits"))
    return met.where("edits >= 0").distinct()


def suggest_title_matches(e: DataFrame, s: DataFrame) -> DataFrame:
    """For each song text without a catalogue title, the titles with the fewest edits, up to two."""
    songs = unmatched_titles(e, s).select("song", "events", normalized_title(F.col("song")).alias("a"))
    titles = s.where("title is not null").select("title").distinct().withColumn("b", normalized_title(F.col("title")))
    table = new_run_dir(e.sparkSession, "close-titles")  # read twice below
    close_texts(songs.select("a").distinct(), titles.select("b").distinct()).write.parquet(table)
    close = e.sparkSession.read.parquet(table)
    fewest = close.groupBy("a").agg(F.min("edits").alias("edits"))
    found = songs.join(close.join(fewest, ["a", "edits"]), "a").join(titles, "b").select("song", "title", "edits", "events")
    players = e.where("song is not null and artist is not null").select("song", normalized_title(F.col("artist")).alias("name")).distinct()
    makers = s.where("title is not null and artist_name is not null").select("title", normalized_title(F.col("artist_name")).alias("name")).distinct()
    same = found.select("song", "title").join(players, "song").join(makers, ["title", "name"]).select("song", "title").distinct().withColumn("same", F.lit(True))
    return found.join(same, ["song", "title"], "left").select("song", "title", "edits", "events", F.coalesce("same", F.lit(False)).alias("same_artist"))
