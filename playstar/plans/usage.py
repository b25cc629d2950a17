"""Usage reports: navigation, listening by level, a summary cube, shared accounts, file accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.session import new_run_dir

CUBE = ("play_month", "level", "gender", "song_year")


def session_funnel_pages(e_dedup: DataFrame) -> DataFrame:
    """How often one page follows another within sessions, and in how many of them."""
    rows = e_dedup.where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull() & F.col("page").isNotNull())
    w = Window.partitionBy("sessionId").orderBy("ts", F.col("itemInSession").asc_nulls_first(), "page")
    moves = rows.select("sessionId", F.col("page").alias("from_page"), F.lead("page").over(w).alias("to_page")).where("to_page is not null")
    per_session = moves.groupBy("from_page", "to_page", "sessionId").agg(F.count("*").alias("n"))
    return per_session.groupBy("from_page", "to_page").agg(F.sum("n").alias("transitions"), F.count("*").alias("sessions"))


def artist_plays_by_level(songplay: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and listeners per artist and level, and how many of these listeners were at another
    level later."""
    per_user = songplay.where("artist_id is not null").groupBy("artist_id", "level", "user_id").agg(F.count("*").alias("n"), F.min("start_time").alias("first"))
    last = songplay.groupBy("user_id", "level").agg(F.max("start_time").alias("last"))
    levels = last.groupBy("user_id").agg(F.collect_list(F.struct("level", "last")).alias("levels"))  # a few per user
    later = F.exists("levels", lambda x: (x.level != F.col("level")) & (x.last > F.col("first")))
    counts = per_user.join(levels, "user_id").groupBy("artist_id", "level").agg(
        F.sum("n").alias("plays"), F.count("*").alias("listeners"), F.count_if(later).alias("switched")
    )
    names = songs.where("artist_id is not null").groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    return counts.join(names, "artist_id", "left").select("artist_id", "artist_name", "level", "plays", "listeners", "switched")


def _distinct_in_cube(plays: DataFrame, member: str, *more: Column) -> DataFrame:
    """For every combination of every subset of CUBE, the distinct non-NULL values of ``member``.

    All rows of a member lie in one partition, so the subsets, which multiply them, never leave it. What
    is shuffled after that is one row per combination and task.
    """
    rows = plays.groupBy(member, *CUBE).agg(F.sum("n").alias("n")).repartition(member)
    every = rows.withColumn("_set", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE) - 1))))
    kept = [F.when(F.col("_set").bitwiseAND(1 << i) != 0, F.col(c)).alias(c) for i, c in enumerate(CUBE)]
    per_member = every.select("_set", *kept, member, "n").groupBy("_set", *CUBE, member).agg(F.sum("n").alias("n"))
    return per_member.groupBy("_set", *CUBE).agg(F.count(member).alias(f"{member}s"), *more)


def play_cube(joined: DataFrame) -> DataFrame:
    """Plays, listeners and songs for every combination of month, level, gender and release year,
    with all subtotals. Equal plays are counted together and stored before the cube multiplies them."""
    month = F.trunc(F.col("start_time").cast("date"), "month").alias("play_month")
    table = new_run_dir(joined.sparkSession, "cube")
    joined.groupBy(month, "level", "gender", "song_year", "user_id", "song_id").agg(F.count("*").alias("n")).write.parquet(table)
    plays = joined.sparkSession.read.parquet(table)
    users, songs = _distinct_in_cube(plays, "user_id", F.sum("n").alias("plays")), _distinct_in_cube(plays, "song_id")
    same = reduce(lambda a, b: a & b, [users[c].eqNullSafe(songs[c]) for c in ("_set", *CUBE)])
    names = F.concat_ws(",", *[F.when(users["_set"].bitwiseAND(1 << i) != 0, F.lit(c)) for i, c in enumerate(CUBE)])
    return users.join(songs, same).select(
        names.alias("grouping"), *[users[c] for c in CUBE], "plays", F.col("user_ids").alias("listeners"), F.col("song_ids").alias("songs"))


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Pairs of one user's sessions that run at the same time.

    Sessions meet by user and day; a pair that shares several days counts on the day on which the
    overlap starts.
    """
    start, end = F.col("session_start"), F.col("session_end")
    days = sessions.select("user_id", "session_id", "session_start", "session_end", F.explode(F.sequence(start.cast("date"), end.cast("date"))).alias("day"))
    a, b = days.alias("a"), days.alias("b")
    begins, ends = F.greatest("a.session_start", "b.session_start"), F.least("a.session_end", "b.session_end")
    same = (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.day") == F.col("b.day")) & (F.col("a.session_id") < F.col("b.session_id"))
    return a.join(b, same & (begins <= ends) & (begins.cast("date") == F.col("a.day"))).select(
        F.col("a.user_id").alias("user_id"), F.col("a.session_id").alias("session_a"), F.col("b.session_id").alias("session_b"),
        begins.alias("overlap_start"), ends.alias("overlap_end"),
    )


def reconcile_log_files(parsed: DataFrame, songs: DataFrame, required: list[str]) -> DataFrame:
    """Per log file, what became of its lines: blank, rejected or loaded, and how many plays and
    fact rows they gave. ``required`` are the event columns without which a pair is rejected."""
    complete = F.lit(True)
    for column in required:
        complete &= F.col(column).isNotNull()
    loaded = ~F.col("_blank") & F.col("_reason").isNull()
    # Equal lines of a file are counted together, so a hot title is joined once per file.
    kinds = parsed.groupBy(
        "file_path", F.col("_blank").alias("blank"), F.col("_reason").isNotNull().alias("rejected"), loaded.alias("loaded"),
        (loaded & F.coalesce(F.col("page") == "NextSong", F.lit(False))).alias("play"), F.when(loaded & complete, F.col("song")).alias("song"),
    ).agg(F.count("*").alias("n"))
    records = songs.where("title is not null").groupBy(F.col("title").alias("song")).agg(F.count("*").alias("records"))
    rows = F.coalesce("records", F.lit(0))

    def total(condition, value=F.col("n")):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    return kinds.join(records, "song", "left").groupBy("file_path").agg(
        F.sum("n").alias("lines"), total(F.col("blank")).alias("blank_lines"), total(F.col("rejected")).alias("rejected_lines"),
        total(F.col("loaded")).alias("loaded_rows"), total(F.col("play")).alias("plays"),
        total(F.col("play") & (rows == 0)).alias("lost_plays"), total(F.col("loaded"), F.col("n") * rows).alias("songplay_rows"),
    )
