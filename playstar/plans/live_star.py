"""The seven tables kept current as files arrive, are corrected, or as users ask to be forgotten.

After every job the tables hold what a full refresh over all files loaded so far would give, but
nothing is rebuilt: new events meet the whole catalogue, new catalogue records meet the earlier
events, and dimensions gain only combinations that they lack. Files may arrive in any order and in
any batches; a file is known by its path and loaded once. All tables change in one step
(:mod:`playstar.operators.snapshots`), so a job that stops half way and is started again loses and
doubles nothing.

Plays, and their rows in ``time``, also keep which files they come from, so that files can be
withdrawn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.operators.keys import assign_identity
from playstar.operators.snapshots import Snapshots
from playstar.plans import staging as stg
from playstar.plans import star_schema as star
from playstar.plans.etl import QUARANTINE, REPORT_SCHEMA
from playstar.plans.model import ALL_TABLES, ARTIST, SONG, SONGPLAY, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from playstar.session import file_system, new_run_dir
from playstar.sources.json_records import accepted
from playstar.sources.landing import Landing
from playstar.spec import ColumnSpec, TableSpec

MOST_FOLDERS = 50  # of a table; more are stored as one
REMOVAL_SCHEMA = "table_name string, removed bigint, kept bigint"


def _text(*names: str) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(name, T.StringType()) for name in names)


def _stored(spec: TableSpec, *more: ColumnSpec) -> TableSpec:
    return TableSpec(spec.name, spec.columns + more, distribution_key=spec.distribution_key, sort_key=spec.sort_key)


def _rejects(spec: TableSpec, *more: ColumnSpec) -> TableSpec:
    nulls = ColumnSpec("null_columns", T.ArrayType(T.StringType()))
    return TableSpec(f"{spec.name}_rejects", tuple(c for c in spec.columns if c.name != spec.identity) + (*more, nulls))


FROM_FILES = _text("event_file", "song_file")
STORED = [
    _stored(STAGING_EVENTS, *_text("event_file")),
    _stored(STAGING_SONGS, *_text("song_file")),
    _stored(SONGPLAY, *FROM_FILES),
    _stored(TIME, *_text("user_id"), *FROM_FILES),
    *map(_stored, (USERS, SONG, ARTIST)),
    _rejects(SONGPLAY, *FROM_FILES),
    *map(_rejects, (USERS, SONG, ARTIST)),
    QUARANTINE,
    TableSpec("loaded_files", _text("source", "path")),
]
# Each dimension, how it is built, and the staging table that it is built from.
DIMENSIONS = [(USERS, star.users_rows, STAGING_EVENTS), (SONG, star.song_rows, STAGING_SONGS), (ARTIST, star.artist_rows, STAGING_SONGS)]


class LiveStar:
    """The seven tables below ``root``, with what was rejected on the way to them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.tables = spark, Snapshots(spark, root, STORED)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.tables.read(spec.name).select(*spec.column_names)

    def sizes(self) -> DataFrame:
        return self.spark.createDataFrame([(spec.name, self.read(spec).count()) for spec in ALL_TABLES], REPORT_SCHEMA)

    def _new(self, files: DataFrame, source: str, path: str, listed: str) -> tuple[DataFrame, DataFrame]:
        """The rows of ``files`` whose file isn't loaded yet, and these files.

        The files are stored in ``listed`` before their rows are looked for. The planner then sees
        how short the list is, and sends it to the rows instead of shuffling them.
        """
        loaded = self.tables.read("loaded_files")
        found = files.select(F.lit(source).alias("source"), F.col(path).alias("path")).distinct()
        found.join(loaded, ["source", "path"], "left_anti").write.parquet(listed)
        new = self.spark.read.parquet(listed)
        if self.tables.folders["loaded_files"]:
            files = files.join(new.select(F.col("path").alias(path)), path, "left_semi")
        return files, new

    def load(self, landing: Landing, before_commit=lambda: None) -> bool:
        """Load the files of ``landing`` that aren't loaded yet; false if there are none.

        ``before_commit`` runs when everything is written but nothing counts yet.
        """
        tables = self.tables
        tables.reload()
        parsed = new_run_dir(self.spark, "parsed")
        lines, log_files = self._new(landing.log_lines, "events", "file_path", f"{parsed}/log_files")
        tracks, track_files = self._new(landing.track_files, "songs", "path", f"{parsed}/track_files")
        system, folder = file_system(self.spark, parsed)
        files = tables.write("loaded_files", log_files.union(track_files))
        if not files:
            system.delete(folder(parsed), True)  # made above
            return False
        new: dict[str, list[str]] = {"loaded_files": files}

        # Lines are parsed once, into a table of their own.
        view = Landing(lines, tracks, landing.path_files)
        stg.without_loaded_text(stg.parse_event_lines(view), "line").where("not _blank").write.parquet(f"{parsed}/events")
        stg.without_loaded_text(stg.parse_track_files(view), "body").write.parquet(f"{parsed}/songs")
        events, songs = self.spark.read.parquet(f"{parsed}/events"), self.spark.read.parquet(f"{parsed}/songs")
        new["quarantine"] = tables.write("quarantine", stg.event_rejects(events).unionByName(stg.song_rejects(songs)))
        new[STAGING_EVENTS.name] = tables.write(STAGING_EVENTS.name, accepted(events, ["file_path", *STAGING_EVENTS.column_names]).withColumnRenamed("file_path", "event_file"))
        new[STAGING_SONGS.name] = tables.write(STAGING_SONGS.name, accepted(songs, ["path", *STAGING_SONGS.column_names]).withColumnRenamed("path", "song_file"))

        self._add_plays(new)
        for spec, build, source in DIMENSIONS:
            rows, rejects = build(tables.read(source.name, new[source.name]))
            for name, found in ((spec.name, rows), (f"{spec.name}_rejects", rejects)):
                new[name] = tables.write(name, found.subtract(tables.read(name)) if tables.folders[name] else found)
        before_commit()
        tables.commit({name: tables.folders[name] + folders for name, folders in new.items() if folders}, next_id=self._next_id)
        system.delete(folder(parsed), True)  # made above; it names people
        if any(len(folders) > MOST_FOLDERS for folders in tables.folders.values()):
            tables.compact()
        return True

    def _add_plays(self, new: dict[str, list[str]]) -> None:
        """Plays of new events with all records, and of earlier events with new records."""
        tables = self.tables
        events, songs = STAGING_EVENTS.name, STAGING_SONGS.name
        keep = {"event_keep": ["event_file"], "song_keep": ["song_file"]}
        found = []
        if new[events]:
            found.append(star.songplay_rows(tables.read(events, new[events]), tables.read(songs, tables.folders[songs] + new[songs]), **keep))
        if new[songs] and tables.folders[events]:
            found.append(star.songplay_rows(tables.read(events), tables.read(songs, new[songs]), **keep))
        self._next_id = tables.numbers.get("next_id", 0)
        if not found:
            return
        plays, rejects = (reduce(DataFrame.unionByName, parts) for parts in zip(*found))
        new[SONGPLAY.name] = tables.write(SONGPLAY.name, assign_identity(plays, "songplay_id", start=self._next_id))
        stored = tables.read(SONGPLAY.name, new[SONGPLAY.name])
        self._next_id += stored.count()
        new[TIME.name] = tables.write(TIME.name, star.time_rows(stored, keep=["user_id", "event_file", "song_file"]))
        new[f"{SONGPLAY.name}_rejects"] = tables.write(f"{SONGPLAY.name}_rejects", rejects)

    def _remove(self, gone: dict[str, DataFrame | str]) -> DataFrame:
        """Take rows out of several tables at once; how many went and stayed in each of the seven."""
        changes, removed = {}, {}
        for name, rows in gone.items():
            changes[name], removed[name] = self.tables.without(name, rows)
        self.tables.commit(changes)
        report = [(spec.name, removed.get(spec.name, 0), self.read(spec).count()) for spec in ALL_TABLES]
        return self.spark.createDataFrame(report, REMOVAL_SCHEMA)

    def erase_users(self, user_ids: DataFrame) -> DataFrame:
        """Remove everything stored about the users in the only column of ``user_ids``.

        Rows without a user id stay. Quarantined lines go if they speak of these users
        (:func:`playstar.plans.staging.rejected_lines_of`). The log files themselves are left alone, and
        folders that only earlier snapshots name keep their rows until they are deleted.
        """
        self.tables.reload()
        ids = user_ids.toDF("user_id").where("user_id is not null").select(F.col("user_id").cast("string")).distinct()
        by_id = {name: ids for name in (SONGPLAY.name, TIME.name, USERS.name, f"{SONGPLAY.name}_rejects", f"{USERS.name}_rejects")}
        lines = stg.rejected_lines_of(ids, self.tables.read(STAGING_EVENTS.name), self.tables.read("quarantine"))
        return self._remove({"quarantine": lines, STAGING_EVENTS.name: ids.select(F.col("user_id").try_cast("int").alias("userId")), **by_id})

    def withdraw(self, prefixes: list[str]) -> DataFrame:
        """Take back all files whose paths start with one of ``prefixes``, so that corrected ones can
        be loaded. A combination in a dimension stays while another file supports it."""
        tables = self.tables
        tables.reload()

        def within(*columns: str) -> str:
            tests = [f"startswith({c}, '{_escaped(p)}')" for c in columns for p in prefixes]
            return " or ".join(f"coalesce({test}, false)" for test in tests) or "false"

        by_file = {STAGING_EVENTS.name: ("event_file",), STAGING_SONGS.name: ("song_file",), "quarantine": ("path",), "loaded_files": ("path",)}
        by_file |= {name: ("event_file", "song_file") for name in (SONGPLAY.name, TIME.name, f"{SONGPLAY.name}_rejects")}
        gone: dict[str, DataFrame | str] = {name: within(*columns) for name, columns in by_file.items()}
        for spec, build, source in DIMENSIONS:
            rows, match = tables.read(source.name), within(*by_file[source.name])
            for name, old, left in zip((spec.name, f"{spec.name}_rejects"), build(rows.where(match)), build(rows.where(f"not ({match})"))):
                gone[name] = old.subtract(left)
        return self._remove(gone)

    def compact(self) -> DataFrame:
        """Store all tables in as few files as their rows need; files of the seven before and after."""
        self.tables.reload()
        before = {spec.name: self.tables.files(spec.name) for spec in ALL_TABLES}
        self.tables.compact()
        report = [(spec.name, self.read(spec).count(), before[spec.name], self.tables.files(spec.name)) for spec in ALL_TABLES]
        return self.spark.createDataFrame(report, "table_name string, rows bigint, files_before bigint, files_after bigint")


def _escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
