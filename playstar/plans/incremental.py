"""Incremental, restart-safe loads: each log file once, each fact increment once, a merged
current-users table, and a fact stored by play date.

Nothing is ever overwritten or deleted. Every run writes its output into a folder of its own
and then appends one small *commit marker* row naming that folder; readers see only folders
named by a marker. A run stopped before its marker leaves a folder no reader sees, and the
next run simply does the work again into a new folder - so each file, increment or batch is
applied exactly once, however often runs are stopped and repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.functions.timeparts import epoch_ms_to_timestamp
from playstar.operators.commits import CommitLog, new_id
from playstar.operators.keys import assign_identity
from playstar.plans import staging as stg
from playstar.plans import star_schema as star
from playstar.plans.model import STAGING_EVENTS
from playstar.sources.json_records import accepted
from playstar.sources.landing import Landing


class IncrementalEventLoad:
    """staging_events loaded file by file: a log file (by path) is loaded exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.batches = CommitLog(spark, f"{self.root}/_committed_batches", "batch string")

    def _committed(self) -> DataFrame:
        return self.batches.read()

    def loaded_files(self) -> DataFrame:
        """Paths recorded by committed batches."""
        committed = self._committed()
        if committed.limit(1).count() == 0:
            return self.spark.createDataFrame([], "file_path string").limit(0)  # known to be empty: nothing is shuffled for it
        ledger = self.spark.read.parquet(f"{self.root}/files")
        return ledger.join(committed, "batch", "left_semi").select("file_path").distinct()

    def run(self, landing: Landing, stop_before_commit: bool = False) -> str | None:
        """Load every file of ``landing`` not loaded before; returns the batch id or None."""
        new_lines = landing.log_lines.join(self.loaded_files(), "file_path", "left_anti")
        if new_lines.limit(1).count() == 0:
            return None
        batch = new_id()
        view = Landing(new_lines, landing.track_files, landing.path_files)
        parsed = stg.without_loaded_text(stg.parse_event_lines(view, landing.event_paths()), "line").persist()
        try:
            accepted(parsed, STAGING_EVENTS.column_names).write.parquet(f"{self.root}/rows/batch={batch}")
            stg.event_rejects(parsed).write.parquet(f"{self.root}/quarantine/batch={batch}")
            new_lines.select("file_path").distinct().write.parquet(f"{self.root}/files/batch={batch}")
        finally:
            parsed.unpersist()
        if stop_before_commit:
            return None
        self.batches.commit(batch)
        return batch

    def staging_events(self, batches: DataFrame | None = None) -> DataFrame:
        """Rows of committed batches (or of the given batch ids)."""
        if self._committed().limit(1).count() == 0:
            return self.spark.createDataFrame([], STAGING_EVENTS.schema)
        keep = self._committed() if batches is None else batches
        rows = self.spark.read.parquet(f"{self.root}/rows")
        return rows.join(keep, "batch", "left_semi").select(*STAGING_EVENTS.column_names)

    def committed_batches(self) -> list[str]:
        """Committed batch ids in commit order (one per run: a short list)."""
        return sorted(r[0] for r in self._committed().collect())


class IncrementalSongplay:
    """The songplay fact maintained from committed event batches, each applied once."""

    SCHEMA = "batch string, attempt string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.applied = CommitLog(spark, f"{self.root}/_applied", self.SCHEMA)

    def songplay(self) -> DataFrame:
        applied = self.applied.read()
        if applied.limit(1).count() == 0:
            return self.spark.createDataFrame([], "songplay_id bigint, " + ", ".join(
                f"{c} {t}" for c, t in [("start_time", "timestamp_ntz"), ("user_id", "string"),
                                        ("level", "string"), ("song_id", "string"), ("artist_id", "string"),
                                        ("session_id", "string"), ("location", "string"),
                                        ("user_agent", "string")]))
        rows = self.spark.read.parquet(f"{self.root}/songplay")
        return rows.join(applied, ["batch", "attempt"], "left_semi").drop("batch", "attempt")

    def next_id(self) -> int:
        top = self.songplay().agg(F.max("songplay_id")).first()[0]
        return 0 if top is None else int(top) + 1

    def run(self, events: IncrementalEventLoad, songs: DataFrame, stop_before_commit: bool = False) -> int:
        """Apply every committed event batch not yet in the fact; returns batches applied."""
        done = {r[0] for r in self.applied.read().select("batch").collect()}
        pending = [b for b in events.committed_batches() if b not in done]
        for batch in pending:
            increment = events.staging_events(self.spark.createDataFrame([(batch,)], "batch string"))
            rows, rejects = star.songplay_rows(increment, songs)
            keyed = assign_identity(rows, "songplay_id", start=self.next_id())
            attempt = new_id()
            keyed.write.parquet(f"{self.root}/songplay/batch={batch}/attempt={attempt}")
            rejects.write.parquet(f"{self.root}/rejects/batch={batch}/attempt={attempt}")
            if stop_before_commit:
                return 0
            self.applied.commit(batch, attempt)
        return len(pending)


def latest_user_rows(events: DataFrame) -> DataFrame:
    """One row per user from their latest event: greatest ts, then sessionId, itemInSession,
    level, first name, last name and gender (NULL lowest)."""
    rows = events.where(
        F.col("userId").isNotNull() & F.col("firstName").isNotNull()
        & F.col("lastName").isNotNull() & F.col("level").isNotNull()
    ).select(
        F.col("userId").cast("string").alias("user_id"),
        F.struct(
            F.col("ts"), F.col("sessionId"), F.col("itemInSession"), F.col("level"),
            F.col("firstName"), F.col("lastName"), F.col("gender"),
        ).alias("_o"),
    )
    return _collapse(rows)


def _collapse(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("user_id").agg(F.max("_o").alias("_o"))
    return best.select("user_id", "_o")


def _users_view(state: DataFrame) -> DataFrame:
    return state.select(
        "user_id",
        F.col("_o.firstName").alias("first_name"),
        F.col("_o.lastName").alias("last_name"),
        F.col("_o.gender").alias("gender"),
        F.col("_o.level").alias("level"),
        epoch_ms_to_timestamp(F.col("_o.ts")).alias("updated_at"),
    )


class CurrentUsers:
    """One current row per user, merged batch by batch (update changed, insert new).

    The merge keeps, per user, the latest event by a total order, so merging is associative,
    commutative and idempotent: any batches, in any order, rerun any number of times, give
    the same table. Each merge writes a new version and commits it with a marker.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.versions = CommitLog(spark, f"{self.root}/_versions", "version string")

    def _state(self) -> DataFrame | None:
        versions = [r[0] for r in self.versions.read().collect()]
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/v={max(versions)}")

    def merge(self, events: DataFrame) -> str:
        incoming = latest_user_rows(events)
        current = self._state()
        merged = incoming if current is None else _collapse(current.unionByName(incoming))
        version = new_id()
        merged.write.parquet(f"{self.root}/v={version}")
        self.versions.commit(version)
        return version

    def table(self) -> DataFrame:
        state = self._state()
        if state is None:
            return self.spark.createDataFrame(
                [], "user_id string, first_name string, last_name string, gender string, "
                    "level string, updated_at timestamp_ntz")
        return _users_view(state)


class SongplayByDay:
    """The fact stored in one folder per play date; writing dates replaces only those dates.

    Each write puts its dates under new version folders and commits (date, version) markers;
    readers take the latest committed version of each date and read only those folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.manifest = CommitLog(spark, f"{self.root}/_manifest", "play_date date, version string")

    def write(self, songplay: DataFrame) -> str:
        version = new_id()
        dated = songplay.withColumn("play_date", F.to_date("start_time")).withColumn("v", F.lit(version))
        # Append mode only adds files: data/play_date=D/v=<version>/...
        # Days with many plays are split over several tasks and files.
        dated.hint("rebalance", "play_date").write.mode("append").partitionBy("play_date", "v").parquet(
            f"{self.root}/data"
        )
        dates = dated.select("play_date").distinct().withColumn("version", F.lit(version))
        self.manifest.append(dates)
        return version

    def current(self) -> list[tuple]:
        """(date, version) of each date's latest write: one row per stored date."""
        rows = self.manifest.read().groupBy("play_date").agg(F.max("version").alias("version")).collect()
        return [(r[0], r[1]) for r in rows]

    def read(self, dates: list | None = None) -> DataFrame:
        """The stored fact, or only the given dates, reading only their current folders."""
        picks = [(d, v) for d, v in self.current() if dates is None or d in dates]
        if not picks:
            return self.spark.createDataFrame([], "play_date date")
        paths = [f"{self.root}/data/play_date={d.isoformat()}/v={v}" for d, v in picks]
        return self.spark.read.option("basePath", f"{self.root}/data").parquet(*paths).drop("v")
