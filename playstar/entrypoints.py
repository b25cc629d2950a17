"""Runnable jobs and reports over a landing folder.

Each function takes a SparkSession and the folder holding the landing tables
(``log_lines.parquet``, ``track_files.parquet``, ``json_path_files.parquet``) and returns a
DataFrame. Jobs that write (loads, builds, refreshes) do so in a fresh warehouse under the
session's shared checkpoint folder and return what they wrote or a size report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators.tables import Warehouse
from playstar.plans import analytics as an
from playstar.plans import quality as qa
from playstar.plans import staging as stg
from playstar.plans import star_schema as star
from playstar.plans.etl import SongplayEtl, restart_full_refresh
from playstar.plans.model import ARTIST, SONG, SONGPLAY, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from playstar.operators.keys import assign_identity
from playstar.operators.overlap import most_overlapping
from playstar.plans import recovery, star_reports, usage
from playstar.plans.live_star import LiveStar
from playstar.plans.store import stored
from playstar.session import new_run_dir
from playstar.sources import inventory as inv
from playstar.sources.landing import Landing, read_landing_tables

PLAY_COLUMNS = ["ts", "userId", "level", "sessionId", "location", "userAgent"]  # an event without one is no play


def _landing(spark: SparkSession, folder: str) -> Landing:
    return read_landing_tables(spark, folder)


def _sourced_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staging events with the file, line number and file time they came from."""
    return stored(spark, folder, "staging_events", lambda: stg.staging_events_with_source(_landing(spark, folder)))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return _sourced_events(spark, folder).select(*STAGING_EVENTS.column_names)


def _sourced_songs(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, folder, "staging_songs", lambda: stg.staging_songs_with_source(_landing(spark, folder)))


def _songs(spark: SparkSession, folder: str) -> DataFrame:
    return _sourced_songs(spark, folder).select(*STAGING_SONGS.column_names)


def _songplay(spark: SparkSession, folder: str) -> DataFrame:
    """The songplay fact without its surrogate key."""
    return stored(spark, folder, "songplay", lambda: star.songplay_rows(_events(spark, folder), _songs(spark, folder))[0])


def _etl(spark: SparkSession, folder: str, label: str) -> SongplayEtl:
    return SongplayEtl(_landing(spark, folder), Warehouse(spark, new_run_dir(spark, label)))


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five tables of the star, the fact with its surrogate key stored once."""
    events, songs = _events(spark, folder), _songs(spark, folder)
    fact = stored(spark, folder, "songplay_keyed", lambda: assign_identity(_songplay(spark, folder), "songplay_id"))
    return {
        "songplay": fact,
        "users": star.users_rows(events)[0],
        "song": star.song_rows(songs)[0],
        "artist": star.artist_rows(songs)[0],
        "time": star.time_rows(fact),
    }


# -- sources ------------------------------------------------------------------------------------

def load_staging_events(spark, folder):
    """Load the event log into its staging table and the rejected lines into the quarantine."""
    etl = _etl(spark, folder, "load-events")
    etl.reset_schema()
    etl.load_staging_events()
    return etl.wh.read(STAGING_EVENTS)


def load_staging_songs(spark, folder):
    """Load the catalogue into its staging table and the rejected files into the quarantine."""
    etl = _etl(spark, folder, "load-songs")
    etl.reset_schema()
    etl.load_staging_songs()
    return etl.wh.read(STAGING_SONGS)


def quarantine_bad_lines(spark, folder):
    return stg.quarantine(_landing(spark, folder))


def list_source_files(spark, folder):
    land = _landing(spark, folder)
    return inv.list_source_files(land.log_lines, land.track_files)


def scan_json_inferred(spark, folder):
    return inv.scan_json_inferred(_landing(spark, folder).log_lines)


def scan_prefix(spark, folder, prefix: str = "log_data/2018/1"):
    return inv.scan_prefix(_landing(spark, folder).log_lines, prefix)


def limit_rows(spark, folder, files: int = 5, lines: int = 3):
    return inv.limit_rows(_landing(spark, folder).log_lines, files, lines)


def unexpected_event_keys(spark, folder):
    land = _landing(spark, folder)
    return inv.unexpected_event_keys(land.log_lines, inv.expected_keys(land.event_paths()))


# -- builders and jobs -------------------------------------------------------------------------

def build_songplay(spark, folder):
    etl = _etl(spark, folder, "build-songplay")
    etl.reset_schema()
    etl.load_staging()
    etl.build_songplay()
    return etl.wh.read(SONGPLAY)


def build_users(spark, folder):
    etl = _etl(spark, folder, "build-users")
    etl.reset_schema()
    etl.load_staging_events()
    etl.build_users()
    return etl.wh.read(USERS)


def build_song(spark, folder):
    etl = _etl(spark, folder, "build-song")
    etl.reset_schema()
    etl.load_staging_songs()
    etl.build_song()
    return etl.wh.read(SONG)


def build_artist(spark, folder):
    etl = _etl(spark, folder, "build-artist")
    etl.reset_schema()
    etl.load_staging_songs()
    etl.build_artist()
    return etl.wh.read(ARTIST)


def build_time(spark, folder):
    etl = _etl(spark, folder, "build-time")
    etl.reset_schema()
    etl.load_staging()
    etl.build_songplay()
    etl.build_time()
    return etl.wh.read(TIME)


def load_staging(spark, folder):
    etl = _etl(spark, folder, "load-staging")
    etl.reset_schema()
    return etl.load_staging()


def build_star(spark, folder):
    etl = _etl(spark, folder, "build-star")
    etl.reset_schema()
    etl.load_staging()
    return etl.build_star()


def run_etl(spark, folder):
    etl = _etl(spark, folder, "run-etl")
    etl.reset_schema()
    return etl.run_etl()


def full_refresh(spark, folder):
    return _etl(spark, folder, "full-refresh").full_refresh()


def rerun_etl_without_reset(spark, folder):
    etl = _etl(spark, folder, "rerun-etl")
    etl.reset_schema()
    etl.run_etl()
    return etl.run_etl()


def restart_after_failure(spark, folder, stop_after: str = "users"):
    wh = Warehouse(spark, new_run_dir(spark, "restart"))
    return restart_full_refresh(_landing(spark, folder), wh, stop_after)


# -- star reports ------------------------------------------------------------------------------

def audit_primary_key(spark, folder):
    return star_reports.audit_star_keys(**_star(spark, folder))


def orphan_fact_keys(spark, folder):
    return star_reports.orphan_fact_keys(**_star(spark, folder))


def star_join(spark, folder):
    return star_reports.analyst_star_join(**_star(spark, folder))


def time_dim_distinct(spark, folder):
    return star.time_rows_distinct(_songplay(spark, folder))


def not_null_violations(spark, folder):
    return qa.not_null_violations(star.candidate_frames(_events(spark, folder), _songs(spark, folder)))


# -- analytics -----------------------------------------------------------------------------------

def daily_active_users(spark, folder):
    return an.daily_active_users(_events(spark, folder))


def approx_daily_active_users(spark, folder):
    return an.approx_daily_active_users(_events(spark, folder))


def monthly_active_users(spark, folder):
    return an.monthly_active_users(_events(spark, folder))


def rolling_7day_active_users(spark, folder):
    return an.rolling_7day_active_users(_events(spark, folder))


def weekly_retention_cohorts(spark, folder):
    return an.weekly_retention_cohorts(_events(spark, folder))


def page_event_counts(spark, folder):
    return an.page_event_counts(_events(spark, folder))


def error_rate_daily(spark, folder):
    return an.error_rate_daily(_events(spark, folder))


def user_agent_platforms(spark, folder):
    return an.user_agent_platforms(_events(spark, folder))


def gender_level_split(spark, folder):
    return an.gender_level_split(_events(spark, folder))


def plays_per_user(spark, folder):
    return an.plays_per_user(_events(spark, folder))


def repeat_listens(spark, folder):
    return an.repeat_listens(_events(spark, folder))


def user_top_artist(spark, folder):
    return an.user_top_artist(_events(spark, folder))


def play_length_percentiles(spark, folder):
    return an.play_length_percentiles(_events(spark, folder))


def sessions_summary(spark, folder):
    return an.sessions_summary(_events(spark, folder))


def sessions_by_inactivity_gap(spark, folder):
    return an.sessions_by_inactivity_gap(_events(spark, folder))


def listening_streaks(spark, folder):
    return an.listening_streaks(_events(spark, folder))


def user_level_history(spark, folder):
    return an.user_level_history(_events(spark, folder))


def attribute_logged_out_events(spark, folder):
    return an.attribute_logged_out_events(_events(spark, folder))


def song_transitions(spark, folder):
    return an.song_transitions(qa.dedup_events(_events(spark, folder)))


def upgrade_funnel(spark, folder):
    return an.upgrade_funnel(_events(spark, folder))


def churned_users(spark, folder):
    return an.churned_users(_events(spark, folder))


def plays_by_hour(spark, folder):
    return an.plays_by_hour(_songplay(spark, folder))


def plays_by_weekday(spark, folder):
    return an.plays_by_weekday(_songplay(spark, folder))


def plays_by_level_daily(spark, folder):
    return an.plays_by_level_daily(_songplay(spark, folder))


def top_songs(spark, folder):
    return an.top_songs(_songplay(spark, folder), _songs(spark, folder))


def top_artists(spark, folder):
    return an.top_artists(_songplay(spark, folder), _songs(spark, folder))


def top_locations(spark, folder):
    return an.top_locations(_songplay(spark, folder))


def approx_distinct_listeners_per_song(spark, folder):
    return an.approx_distinct_listeners_per_song(_songplay(spark, folder))


def catalogue_by_year(spark, folder):
    rows, _ = star.song_rows(_songs(spark, folder))
    return an.catalogue_by_year(rows)


def artist_catalogue_stats(spark, folder):
    songs = _songs(spark, folder)
    rows, _ = star.song_rows(songs)
    return an.artist_catalogue_stats(rows, songs)


# -- usage --------------------------------------------------------------------------------------

def session_funnel_pages(spark, folder):
    return usage.session_funnel_pages(qa.dedup_events(_events(spark, folder)))


def artist_plays_by_level(spark, folder):
    return usage.artist_plays_by_level(_songplay(spark, folder), _songs(spark, folder))


def play_cube(spark, folder):
    return usage.play_cube(star_join(spark, folder))


def concurrent_sessions(spark, folder):
    return usage.concurrent_sessions(an.sessions_summary(_events(spark, folder)))


def reconcile_log_files(spark, folder):
    return usage.reconcile_log_files(stg.parse_event_lines(_landing(spark, folder)), _songs(spark, folder), PLAY_COLUMNS)


def related_artists(spark, folder):
    """For every artist, the ten artists whose listeners overlap most with its own."""
    plays = _events(spark, folder).where("page = 'NextSong'").select(F.col("artist").alias("item"), F.col("userId").alias("member"))
    return most_overlapping(plays).toDF("artist", "rank", "related_artist", "common_listeners", "similarity")


# -- quality ------------------------------------------------------------------------------------

def ambiguous_title_matches(spark, folder):
    return qa.ambiguous_title_matches(_events(spark, folder), _songs(spark, folder))


def unmatched_titles(spark, folder):
    return qa.unmatched_titles(_events(spark, folder), _songs(spark, folder))


def songplay_title_artist_match(spark, folder):
    return qa.songplay_title_artist_match(_events(spark, folder), _songs(spark, folder))


def songplay_title_normalized(spark, folder):
    return qa.songplay_title_normalized(_events(spark, folder), _songs(spark, folder))


def catalogue_duplicate_records(spark, folder):
    return qa.catalogue_duplicate_records(_sourced_songs(spark, folder))


def artist_location_conflicts(spark, folder):
    return qa.artist_location_conflicts(_songs(spark, folder))


def late_arriving_events(spark, folder):
    return qa.late_arriving_events(_sourced_events(spark, folder))


def duplicate_event_lines(spark, folder):
    return qa.duplicate_event_lines(_sourced_events(spark, folder))


def dedup_events(spark, folder):
    return qa.dedup_events(_events(spark, folder))


# -- recovery ---------------------------------------------------------------------------------------

def lost_session_events(spark, folder):
    return recovery.lost_session_events(_events(spark, folder))


def late_catalogue_plays(spark, folder):
    deliveries = spark.read.parquet(f"{folder}/track_deliveries.parquet")
    return recovery.late_catalogue_plays(_sourced_events(spark, folder), _sourced_songs(spark, folder), deliveries, PLAY_COLUMNS)


def suggest_title_matches(spark, folder):
    return recovery.suggest_title_matches(_events(spark, folder), _songs(spark, folder))


# -- approximate -------------------------------------------------------------------------------

def approx_heavy_hitter_titles(spark, folder):
    return an.approx_heavy_hitter_titles(_events(spark, folder))


def approx_session_length_quantiles(spark, folder):
    return an.approx_session_length_quantiles(_events(spark, folder))


# -- stored tables that change --------------------------------------------------------------------

def _live(spark: SparkSession, folder: str, label: str) -> LiveStar:
    live = LiveStar(spark, new_run_dir(spark, label))
    live.load(_landing(spark, folder))
    return live


def erase_users(spark, folder, user_ids: DataFrame | None = None):
    """Erase users from all stored tables; by default those who cancelled their account."""
    live = _live(spark, folder, "erase-users")
    if user_ids is None:
        user_ids = live.read(STAGING_EVENTS).where("page = 'Cancellation Confirmation'").select("userId").distinct()
    return live.erase_users(user_ids)


def withdraw_source_files(spark, folder, prefixes: tuple[str, ...] = ("log_data/2018/12/", "song_data/A/")):
    """Take all files below some prefixes back out of the stored tables."""
    return _live(spark, folder, "withdraw-files").withdraw(list(prefixes))


# -- incremental ---------------------------------------------------------------------------------

def _arrival_waves(landing: Landing, waves: int) -> DataFrame:
    """log_lines with ``wave`` 1..waves: files in arrival order (file time, then path).

    The ranking runs over one row per file, not per line. It is stored, so that the planner knows how
    small it is and leaves the lines where they are.
    """
    from pyspark.sql import Window

    files = landing.log_lines.groupBy("file_path").agg(F.max("file_modified").alias("_m"))
    ranked = files.select(
        "file_path", F.ntile(waves).over(Window.orderBy("_m", "file_path")).alias("wave")
    )
    path = new_run_dir(ranked.sparkSession, "waves")
    ranked.write.parquet(path)
    return landing.log_lines.join(ranked.sparkSession.read.parquet(path), "file_path")


def _upto(landing: Landing, lines: DataFrame, wave: int) -> Landing:
    return Landing(lines.where(F.col("wave") <= wave).drop("wave"), landing.track_files, landing.path_files)


def load_new_log_files(spark, folder):
    """Three arrival waves, a rerun with nothing new and a run stopped before its commit;
    every file ends up loaded exactly once."""
    from playstar.plans.incremental import IncrementalEventLoad

    land = _landing(spark, folder)
    lines = _arrival_waves(land, 3)
    load = IncrementalEventLoad(spark, new_run_dir(spark, "incremental-events"))
    load.run(_upto(land, lines, 1))
    load.run(_upto(land, lines, 1))
    load.run(_upto(land, lines, 2), stop_before_commit=True)
    load.run(_upto(land, lines, 2))
    load.run(_upto(land, lines, 3))
    return load.staging_events()


def append_songplay_increment(spark, folder):
    """The fact grown increment by increment as event batches arrive, with a stopped run."""
    from playstar.plans.incremental import IncrementalEventLoad, IncrementalSongplay

    land = _landing(spark, folder)
    songs = _songs(spark, folder)
    lines = _arrival_waves(land, 3)
    root = new_run_dir(spark, "incremental-fact")
    load = IncrementalEventLoad(spark, f"{root}/events")
    fact = IncrementalSongplay(spark, f"{root}/fact")
    load.run(_upto(land, lines, 1))
    fact.run(load, songs)
    load.run(_upto(land, lines, 2))
    fact.run(load, songs, stop_before_commit=True)
    fact.run(load, songs)
    load.run(_upto(land, lines, 3))
    fact.run(load, songs)
    fact.run(load, songs)
    return fact.songplay()


def upsert_users_current(spark, folder):
    """Users merged in four batches of log files, the second batch merged twice."""
    from playstar.plans.incremental import CurrentUsers

    land = _landing(spark, folder)
    lines = _arrival_waves(land, 4)
    users = CurrentUsers(spark, new_run_dir(spark, "current-users"))
    paths = land.event_paths()
    for wave in (1, 2, 2, 4, 3):
        batch = Landing(lines.where(F.col("wave") == wave).drop("wave"), land.track_files, land.path_files)
        users.merge(stg.staging_events(batch, paths))
    return users.table()


def write_songplay_by_day(spark, folder):
    """Write the fact by play date, rewrite its first week, and report rows per date folder."""
    from playstar.plans.incremental import SongplayByDay

    rows = _songplay(spark, folder)
    store = SongplayByDay(spark, new_run_dir(spark, "songplay-by-day"))
    store.write(rows)
    first = rows.agg(F.min(F.to_date("start_time"))).first()[0]
    if first is not None:
        week = rows.where(F.to_date("start_time") < F.date_add(F.lit(first), 7))
        store.write(week)
    return store.read().groupBy("play_date").agg(F.count(F.lit(1)).alias("rows"))


# -- graphs --------------------------------------------------------------------------------------

def artist_transition_pagerank(spark, folder):
    from playstar.plans.graphs import artist_transition_pagerank as rank

    return rank(qa.dedup_events(_events(spark, folder)))


def user_song_components(spark, folder):
    from playstar.plans.graphs import user_song_components as components

    return components(_songplay(spark, folder))


# -- learned models ------------------------------------------------------------------------------

def churn_prediction(spark, folder):
    from playstar.plans.models import churn_prediction as predict

    return predict(_events(spark, folder), model_path=new_run_dir(spark, "churn-model"))


def song_recommendations(spark, folder):
    from playstar.plans.models import song_recommendations as recommend

    return recommend(_songplay(spark, folder))


def user_listening_clusters(spark, folder):
    from playstar.plans.models import user_listening_clusters as clusters

    return clusters(_events(spark, folder))
