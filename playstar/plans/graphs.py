"""Graph reports over listening: artist-to-artist moves and user-song communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.operators.graph import connected_components, pagerank


def artist_transitions(e_dedup: DataFrame) -> DataFrame:
    """Weighted directed edges between consecutive plays' artists within a session."""
    rows = e_dedup.where(
        (F.col("page") == "NextSong") & F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
        & F.col("artist").isNotNull() & F.col("ts").isNotNull()
    )
    w = Window.partitionBy("userId", "sessionId").orderBy("ts", "itemInSession", "artist")
    moves = rows.select(F.col("artist").alias("src"), F.lead("artist").over(w).alias("dst"))
    return (
        moves.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def artist_transition_pagerank(e_dedup: DataFrame) -> DataFrame:
    ranks = pagerank(artist_transitions(e_dedup))
    return ranks.select(F.col("node").alias("artist"), "score")


def user_song_components(songplay: DataFrame, min_plays: int = 3) -> DataFrame:
    """Users linked through songs each played at least ``min_plays`` times.

    Users without such a song stand alone. A component is named by its smallest user id.
    """
    edges = (
        songplay.where(F.col("song_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_plays)
    )
    user = F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
    song = F.struct(F.lit("song").alias("kind"), F.col("song_id").alias("id"))
    found = connected_components(edges.select(user.alias("a"), song.alias("b"))).where("vertex.kind = 'user'")
    linked = found.select(F.col("vertex.id").alias("user_id"), F.col("component").alias("_c"))
    by_comp = linked.groupBy("_c").agg(F.min(F.col("user_id").cast("long")).cast("string").alias("_root"), F.count("*").alias("_users"))
    users = songplay.select("user_id").distinct()
    return users.join(linked, "user_id", "left").join(by_comp, "_c", "left").select(
        "user_id",
        F.coalesce("_root", "user_id").alias("component"),
        F.coalesce("_users", F.lit(1)).cast("bigint").alias("component_users"),
    )
