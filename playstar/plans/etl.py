"""The song-play ETL: reset the schema, load staging, build the star.

Steps run one after another in one session and stop at the first failure; tables written by
earlier steps stay as they are, as in the original per-statement commits. Every write
appends, so running the ETL twice without a reset multiplies tables exactly as the original
job did. A full refresh resets first (in a fresh generation folder) and is therefore safe to
restart from the beginning after any interruption: the interrupted generation is never read. It can
also be finished (:meth:`SongplayEtl.finish_refresh`): tables that were written as a whole stay, and
the others are built anew in a fresh folder.

Rejected input and rejected candidate rows are kept: log lines and catalogue files in the
``quarantine`` table, NOT NULL rejects of each star table under ``rejects/<table>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.operators.commits import CommitLog, new_id
from playstar.operators.keys import assign_identity
from playstar.operators.tables import Warehouse
from playstar.plans import staging as stg
from playstar.plans import star_schema as star
from playstar.plans.model import (
    ALL_TABLES,
    ARTIST,
    SONG,
    SONGPLAY,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from playstar.sources.json_records import accepted, fail_on_reject
from playstar.sources.landing import Landing, read_files
from playstar.spec import ColumnSpec, TableSpec

QUARANTINE = TableSpec(
    name="quarantine",
    columns=(
        ColumnSpec("source", T.StringType()),
        ColumnSpec("path", T.StringType()),
        ColumnSpec("line_no", T.LongType()),
        ColumnSpec("reason", T.StringType()),
        ColumnSpec("raw", T.StringType()),
    ),
)

REPORT_SCHEMA = "table_name string, rows bigint"
LOAD_REPORT_SCHEMA = "table_name string, rows bigint, rejected bigint"


class StepFailed(RuntimeError):
    """Raised by a step hook to stop the ETL between writes."""


class SongplayEtl:
    """The ETL over one landing source and one warehouse.

    ``strict=True`` reproduces the original all-or-nothing behaviour: a rejected line, file or
    candidate row fails its write instead of going to the quarantine or rejects output.
    ``after_step`` is called with each table name once its write has committed (used to
    stop a run part way, for restart drills).
    """

    def __init__(self, landing: Landing, warehouse: Warehouse, strict: bool = False,
                 after_step: Callable[[str], None] | None = None):
        self.landing = landing
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark
        self.strict = strict
        self.after_step = after_step or (lambda name: None)
        self.steps = CommitLog(self.spark, f"{warehouse.root}/steps", "id string, generation string, table_name string")

    def _finished(self, name: str) -> None:
        """Note that a table of this generation is written as a whole."""
        self.steps.commit(new_id(), self.wh.generation, name)
        self.after_step(name)

    # -- schema ------------------------------------------------------------------------------
    def reset_schema(self) -> None:
        """Drop the seven tables (and the quarantine), then create them empty."""
        self._start_generation(ALL_TABLES + (QUARANTINE,))

    def _start_generation(self, tables: tuple[TableSpec, ...], kept: tuple[str, ...] = ()) -> None:
        """Create ``tables`` empty in a fresh folder; those ``kept`` count as written there."""
        for spec in tables:
            self.wh.drop_table(spec)
        generation, started = self.wh.new_generation(), new_id()
        self.steps.append(self.spark.createDataFrame([(started, generation, name) for name in ("", *kept)], self.steps.schema))
        self.wh.fit(max(self.landing.log_lines.count(), self.landing.track_files.count()))
        for spec in tables:
            self.wh.create_table(spec)

    def _rows(self, spec: TableSpec) -> int:
        return self.wh.count(spec) if self.wh.exists(spec) else 0

    def _rejects_path(self, table: str) -> str:
        return f"{self.wh.generation or self.wh.root}/rejects/{table}"

    def _keep_rejects(self, table: str, rejects: DataFrame) -> None:
        if not self.strict:
            rejects.write.mode("append").parquet(self._rejects_path(table))

    # -- staging -----------------------------------------------------------------------------
    def _load(self, spec: TableSpec, parsed: DataFrame, rejects: DataFrame) -> tuple[int, int]:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows_before, q_before = self._rows(spec), self._rows(QUARANTINE)
            if self.strict:
                self.wh.append(spec, fail_on_reject(parsed, spec.column_names, spec.name))
            else:
                self.wh.append(spec, accepted(parsed, spec.column_names))
                self.wh.append(QUARANTINE, rejects)
            return self._rows(spec) - rows_before, self._rows(QUARANTINE) - q_before
        finally:
            parsed.unpersist()

    def load_staging_events(self) -> tuple[int, int]:
        parsed = stg.without_loaded_text(stg.parse_event_lines(self.landing), "line")
        out = self._load(STAGING_EVENTS, parsed, stg.event_rejects(parsed))
        self._finished(STAGING_EVENTS.name)
        return out

    def load_staging_songs(self) -> tuple[int, int]:
        parsed = stg.without_loaded_text(stg.parse_track_files(self.landing), "body")
        out = self._load(STAGING_SONGS, parsed, stg.song_rejects(parsed))
        self._finished(STAGING_SONGS.name)
        return out

    def load_staging(self) -> DataFrame:
        ev = self.load_staging_events()
        so = self.load_staging_songs()
        return self.spark.createDataFrame(
            [(STAGING_EVENTS.name, *ev), (STAGING_SONGS.name, *so)], LOAD_REPORT_SCHEMA
        )

    # -- star ----------------------------------------------------------------------------------
    def _append_counted(self, spec: TableSpec, df: DataFrame) -> int:
        before = self._rows(spec)
        self.wh.append(spec, df)
        self._finished(spec.name)
        return self._rows(spec) - before

    def next_identity(self) -> int:
        if not self.wh.exists(SONGPLAY):
            return 0
        top = self.wh.read(SONGPLAY).agg(F.max("songplay_id")).first()[0]
        return 0 if top is None else int(top) + 1

    def build_songplay(self) -> int:
        rows, rejects = star.songplay_rows(self.wh.read(STAGING_EVENTS), self.wh.read(STAGING_SONGS), self.strict)
        self._keep_rejects("songplay", rejects)
        keyed = assign_identity(rows, "songplay_id", start=self.next_identity())
        return self._append_counted(SONGPLAY, keyed)

    def _build_dimension(self, spec: TableSpec, builder, source: DataFrame) -> int:
        rows, rejects = builder(source, strict=self.strict)
        self._keep_rejects(spec.name, rejects)
        return self._append_counted(spec, rows)

    def build_users(self) -> int:
        return self._build_dimension(USERS, star.users_rows, self.wh.read(STAGING_EVENTS))

    def build_song(self) -> int:
        return self._build_dimension(SONG, star.song_rows, self.wh.read(STAGING_SONGS))

    def build_artist(self) -> int:
        return self._build_dimension(ARTIST, star.artist_rows, self.wh.read(STAGING_SONGS))

    def build_time(self) -> int:
        # Reads the fact as written, so it sees every songplay row the table holds.
        return self._append_counted(TIME, star.time_rows(self.wh.read(SONGPLAY)))

    def _star_steps(self) -> list[tuple[TableSpec, Callable[[], int]]]:
        return [(SONGPLAY, self.build_songplay), (USERS, self.build_users), (SONG, self.build_song),
                (ARTIST, self.build_artist), (TIME, self.build_time)]

    def build_star(self) -> DataFrame:
        return self.spark.createDataFrame([(spec.name, step()) for spec, step in self._star_steps()], REPORT_SCHEMA)

    # -- jobs -----------------------------------------------------------------------------------
    def table_sizes(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(spec.name, self._rows(spec)) for spec in ALL_TABLES], REPORT_SCHEMA
        )

    def run_etl(self) -> DataFrame:
        self.load_staging()
        self.build_star()
        return self.table_sizes()

    def full_refresh(self) -> DataFrame:
        self.reset_schema()
        return self.run_etl()

    def finish_refresh(self) -> DataFrame:
        """Finish the warehouse's last full refresh, which stopped part way, over the same files.

        Staging is loaded again unless both of its tables and their quarantine were finished. A star
        table that wasn't is dropped with whatever its write left, and built anew.
        """
        steps = self.steps.read().collect()
        last = max(steps, default=None, key=lambda step: step.id)
        done = {step.table_name for step in steps if step.generation == last.generation}
        staged = {STAGING_EVENTS.name, STAGING_SONGS.name} <= done
        if not staged or not all(self.wh.exists(name) for name in done - {""}):
            return self.full_refresh()
        left = [(spec, step) for spec, step in self._star_steps() if spec.name not in done]
        if left:
            self._start_generation(tuple(spec for spec, _ in left), tuple(sorted(done - {""})))
        for _, step in left:
            step()
        return self.table_sizes()


def refresh_from_files(spark: SparkSession, root: str, warehouse_root: str, event_prefix: str = "log_data",
                       song_prefix: str = "song_data/", path_list: str = "log_json_path.json") -> Warehouse:
    """A full refresh from the JSON files below ``root``; the seven tables are in the warehouse."""
    warehouse = Warehouse(spark, warehouse_root)
    SongplayEtl(read_files(spark, root, event_prefix, song_prefix, path_list), warehouse).full_refresh()
    return warehouse


def restart_full_refresh(landing: Landing, warehouse: Warehouse, stop_after: str,
                         strict: bool = False) -> DataFrame:
    """Run a full refresh that stops after the table ``stop_after`` is written, then finish it.

    Finished tables are kept and the rest is built in a fresh folder, so no partial or doubled rows
    from the interrupted attempt are ever read.
    """

    def stop(name: str) -> None:
        if name == stop_after:
            raise StepFailed(f"stopped after {name}")

    try:
        SongplayEtl(landing, warehouse, strict, after_step=stop).full_refresh()
    except StepFailed:
        pass
    return SongplayEtl(landing, warehouse, strict).finish_refresh()
