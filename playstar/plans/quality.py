"""Data-quality reports: where the title-only join gains or loses plays, repeated and late
input, key and NOT NULL audits, and stricter or looser variants of the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.functions.timeparts import epoch_ms_to_date, epoch_ms_to_timestamp
from playstar.operators.constraints import not_null_violations as column_violations
from playstar.operators.constraints import split_not_null
from playstar.operators.joins import skew_safe_join
from playstar.operators.star import first_per_key
from playstar.plans.model import ARTIST, SONG, SONGPLAY, STAGING_EVENTS, STAGING_SONGS, USERS
from playstar.plans.star_schema import PAIR_COLUMNS


def normalized_title(c: Column) -> Column:
    """Lower-cased text without leading or trailing white space."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def ambiguous_title_matches(e: DataFrame, s: DataFrame) -> DataFrame:
    records = s.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("song_id").alias("song_ids"),
        F.countDistinct("artist_id").alias("artist_ids"),
    ).where(F.col("records") > 1)
    events = e.where(F.col("song").isNotNull()).groupBy(F.col("song").alias("title")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return records.join(events, "title").withColumn(
        "fact_rows", F.col("records") * F.col("events")
    ).select("title", "records", "song_ids", "artist_ids", "events", "fact_rows")


def unmatched_titles(e: DataFrame, s: DataFrame) -> DataFrame:
    titles = s.where(F.col("title").isNotNull()).select("title").distinct()
    songs = e.where(F.col("song").isNotNull()).groupBy("song").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("userId").alias("users")
    )
    missing = songs.join(titles, songs.song == titles.title, "left_anti")
    near = titles.select(normalized_title(F.col("title")).alias("_norm")).distinct()
    return missing.join(near, normalized_title(F.col("song")) == F.col("_norm"), "left").select(
        "song", "events", "users", F.col("_norm").isNotNull().alias("near_match")
    )


def _fact_columns(df: DataFrame, song_id: str, artist_id: str) -> list[Column]:
    return [
        epoch_ms_to_timestamp(F.col("ts")).alias("start_time"),
        F.col("userId").cast("string").alias("user_id"),
        F.col("level"),
        F.col(song_id).alias("song_id"),
        F.col(artist_id).alias("artist_id"),
        F.col("sessionId").cast("string").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def songplay_title_artist_match(e: DataFrame, s: DataFrame) -> DataFrame:
    """One row per play event: the catalogue record with the same title and artist name and
    the smallest (song_id, artist_id), NULLs last; unmatched plays keep NULL song keys.

    The catalogue is first reduced to one record per (title, artist name), so the join is
    many-to-one and never multiplies events.
    """
    best = first_per_key(
        s.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).select(
            F.struct("title", "artist_name").alias("_k"), "song_id", "artist_id"
        ),
        "_k",
        ["song_id", "artist_id"],
    ).select(
        F.col("_k.title").alias("_title"), F.col("_k.artist_name").alias("_artist"),
        F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id"),
    )
    plays = e.where(F.col("page") == "NextSong")
    joined = skew_safe_join(plays, best, ["song", "artist"], ["_title", "_artist"], "left")
    rows = joined.select(*_fact_columns(joined, "_song_id", "_artist_id"),
                         F.col("itemInSession").alias("item_in_session"))
    good, _ = split_not_null(rows, [c for c in SONGPLAY.not_null_columns if c != "songplay_id"])
    return good


def songplay_title_normalized(e: DataFrame, s: DataFrame) -> DataFrame:
    ev = e.withColumn("_norm", normalized_title(F.col("song")))
    cat = s.select(
        normalized_title(F.col("title")).alias("_tnorm"),
        F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id"),
    ).where(F.col("_tnorm").isNotNull())
    joined = skew_safe_join(ev, cat, "_norm", "_tnorm", "inner")
    rows = joined.select(*_fact_columns(joined, "_song_id", "_artist_id"))
    good, _ = split_not_null(rows, [c for c in SONGPLAY.not_null_columns if c != "songplay_id"])
    return good.select(*PAIR_COLUMNS)


def catalogue_duplicate_records(s_src: DataFrame) -> DataFrame:
    cols = STAGING_SONGS.column_names
    return (
        s_src.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("copies") >= 2)
        .select("song_id", "title", "artist_id", "copies", "paths")
    )


def artist_location_conflicts(s: DataFrame) -> DataFrame:
    rows = s.where(F.col("artist_id").isNotNull())
    variants = rows.select("artist_id", "artist_location", "artist_latitude", "artist_longitude").distinct()
    return (
        variants.groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("artist_location")).alias("locations"),
        )
        .where(F.col("variants") > 1)
    )


def file_date(path: Column) -> Column:
    """The YYYY-MM-DD that begins the last path segment."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.try_to_date(F.regexp_extract(name, r"^(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_arriving_events(e_src: DataFrame) -> DataFrame:
    rows = e_src.where(F.col("ts").isNotNull()).select(
        "file_path", "line_no", epoch_ms_to_date("ts").alias("event_date"),
        file_date(F.col("file_path")).alias("file_date"),
    )
    return rows.where(F.col("event_date") < F.col("file_date")).withColumn(
        "days_late", F.datediff("file_date", "event_date").cast("int")
    )


def duplicate_event_lines(e_src: DataFrame) -> DataFrame:
    cols = STAGING_EVENTS.column_names
    return (
        e_src.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_path").alias("files"))
        .where(F.col("copies") >= 2)
        .select("userId", "sessionId", "itemInSession", "ts", "page", "copies", "files")
    )


def dedup_events(e: DataFrame) -> DataFrame:
    return e.distinct()


def not_null_violations(candidates: dict[str, DataFrame]) -> DataFrame:
    specs = {"songplay": SONGPLAY, "users": USERS, "song": SONG, "artist": ARTIST}
    out = None
    for name, df in candidates.items():
        cols = [c for c in specs[name].not_null_columns if c in df.columns]
        part = column_violations(df, cols, name)
        out = part if out is None else out.unionByName(part)
    return out
