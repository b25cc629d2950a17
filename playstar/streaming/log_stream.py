"""Streaming over event-log files as they land.

The source is Spark's file stream: new files under a folder are picked up oldest first, each
line parsed by the same strict rules as the batch staging load. Sinks are written with
``foreachBatch`` into one folder per micro-batch attempt plus a commit marker, so a batch that
Spark replays after a failure never shows up twice, and a restart from the checkpoint resumes
from the last committed progress.

* :func:`start_songplay_stream` - the songplay fact, matched to a static catalogue.
* :func:`start_hourly_plays_stream` - plays and listeners per hour of event time, with a
  watermark for late lines; the sink keeps per-(hour, user) counts and
  :func:`hourly_plays` folds them into the final table.
* :func:`start_session_stream` - activity sessions closed by 30 minutes of silence, with
  session windows; :func:`sessions` resolves merged sessions into the final table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstar.functions.timeparts import epoch_ms_to_timestamp
from playstar.operators.commits import CommitLog
from playstar.operators.keys import assign_identity
from playstar.plans import star_schema as star
from playstar.plans.model import STAGING_EVENTS, STAGING_SONGS
from playstar.sources.json_records import bindings_by_path_list, parse_records

LATENESS = "7 days"
SESSION_GAP = "1800001 milliseconds"  # more than 30 minutes of silence ends a session


def event_stream(spark: SparkSession, source: str, paths: list[str], files_per_trigger: int | None = None) -> DataFrame:
    """Parsed event lines of files arriving under ``source`` (any depth): the 18 staging
    columns plus ``_reason`` (NULL for accepted lines), ``_blank``, file path and line text."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.load(source).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
    return parse_records(
        lines, "line", bindings_by_path_list(STAGING_EVENTS.schema, paths),
        byte_limits=STAGING_EVENTS.byte_limits, keep=["file_path", "line"],
    )


class BatchSink:
    """Per-batch folders under ``root`` with a commit log; replays never double rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.commits = CommitLog(spark, f"{self.root}/_commits", "batch long, attempt string, next_id long")

    def write(self, name: str, df: DataFrame, batch_id: int, attempt: str) -> None:
        df.write.parquet(f"{self.root}/{name}/batch={batch_id}/attempt={attempt}")

    def commit(self, batch_id: int, attempt: str, next_id: int = 0) -> None:
        """Make an attempt's rows count; ``next_id`` is the first surrogate key it left unused."""
        self.commits.commit(batch_id, attempt, next_id)

    def first_id(self, batch_id: int) -> int:
        """Where a batch's surrogate keys start: after those of all batches before it."""
        if batch_id == 0:
            return 0
        commits = self.commits.read().where(F.col("batch") < batch_id)
        return commits.agg(F.max("next_id")).first()[0] or 0

    def read(self, name: str) -> DataFrame:
        """Rows of the first committed attempt of every batch."""
        first = self.commits.read().groupBy("batch").agg(F.min("attempt").alias("attempt"))
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        return rows.join(first, ["batch", "attempt"], "left_semi")


def start_songplay_stream(spark: SparkSession, source: str, paths: list[str], songs: DataFrame,
                          sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    out = BatchSink(spark, sink)
    catalogue = songs.select(*STAGING_SONGS.column_names)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        attempt = uuid.uuid4().hex
        events = batch.where(~F.col("_blank") & F.col("_reason").isNull()).select(*STAGING_EVENTS.column_names)
        rows, rejects = star.songplay_rows(events, catalogue)
        first = out.first_id(batch_id)
        keyed = assign_identity(rows, "songplay_id", start=first)
        out.write("songplay", keyed, batch_id, attempt)
        out.write("rejects", rejects, batch_id, attempt)
        out.write("quarantine", batch.where(F.col("_reason").isNotNull()).select(
            "file_path", "line", F.col("_reason").alias("reason")), batch_id, attempt)
        out.commit(batch_id, attempt, first + keyed.count())
        batch.unpersist()

    writer = event_stream(spark, source, paths).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def songplay_table(spark: SparkSession, sink: str) -> DataFrame:
    return BatchSink(spark, sink).read("songplay").drop("batch", "attempt")


def _plays_with_time(parsed: DataFrame) -> DataFrame:
    # Watermarks need an absolute TIMESTAMP; windows align to the epoch, so an hour window is
    # a UTC clock hour whatever the session time zone. Results go back to wall-clock NTZ.
    ok = parsed.where(~F.col("_blank") & F.col("_reason").isNull() & F.col("ts").isNotNull())
    return ok.select("userId", "page", "ts", F.timestamp_millis(F.col("ts")).alias("event_time"))


def start_hourly_plays_stream(spark: SparkSession, source: str, paths: list[str], sink: str,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    out = BatchSink(spark, sink)
    plays = _plays_with_time(event_stream(spark, source, paths)).where(F.col("page") == "NextSong")
    counts = plays.withWatermark("event_time", LATENESS).groupBy(
        F.window("event_time", "1 hour"), "userId"
    ).agg(F.count(F.lit(1)).alias("plays"))

    def each(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        start_ms = F.unix_millis(F.col("window.start"))
        rows = batch.select(epoch_ms_to_timestamp(start_ms).alias("window_start"), "userId", "plays",
                            F.lit(batch_id).alias("emitted"))
        out.write("counts", rows, batch_id, attempt)
        out.commit(batch_id, attempt)

    writer = counts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_plays(spark: SparkSession, sink: str) -> DataFrame:
    """Final per-hour table: the latest count of each (hour, user), folded per hour."""
    counts = BatchSink(spark, sink).read("counts")
    latest = counts.groupBy("window_start", "userId").agg(F.max(F.struct("emitted", "plays")).alias("_l"))
    return latest.groupBy("window_start").agg(
        F.sum("_l.plays").cast("bigint").alias("plays"), F.count("userId").alias("listeners")
    )


GAP_MS = 1_800_000
_SESSION_OUT = "userId int, start_ms long, end_ms long, events long, plays long"
_SESSION_STATE = "sessions string"


def _session_updater(gap_ms: int):
    """The per-user state function, built as a closure so it travels to Python workers by
    value (workers need not have this library installed)."""

    def merge(frame):
        # Merge (start_ms, end_ms, events, plays) intervals closer than the gap, vectorised.
        import numpy as np

        frame = frame.sort_values(["start_ms", "end_ms"], kind="mergesort").reset_index(drop=True)
        reach = np.maximum.accumulate(frame["end_ms"].to_numpy())
        prev_reach = np.concatenate([[np.iinfo(np.int64).min // 2], reach[:-1]])
        frame["_sid"] = np.cumsum(frame["start_ms"].to_numpy() - prev_reach > gap_ms)
        return frame.groupby("_sid", sort=True).agg(
            start_ms=("start_ms", "min"), end_ms=("end_ms", "max"),
            events=("events", "sum"), plays=("plays", "sum"),
        ).reset_index(drop=True)

    def update(key, batches, state):
        # Fold new rows into the user's open sessions, emit those that changed, and forget
        # sessions once the watermark has passed their end plus the gap.
        import json

        import pandas as pd

        open_sessions = pd.DataFrame(
            json.loads(state.get[0]) if state.exists else [],
            columns=["start_ms", "end_ms", "events", "plays"],
        )
        if not state.hasTimedOut:
            new = pd.concat(list(batches), ignore_index=True)
            rows = pd.DataFrame({
                "start_ms": new["ts"].astype("int64"), "end_ms": new["ts"].astype("int64"),
                "events": 1, "plays": (new["page"] == "NextSong").astype("int64"),
            })
            before = set(open_sessions.itertuples(index=False, name=None))
            open_sessions = merge(pd.concat([open_sessions, rows], ignore_index=True))
            changed = [row not in before for row in open_sessions.itertuples(index=False, name=None)]
            yield open_sessions[changed].assign(userId=key[0])[["userId", "start_ms", "end_ms", "events", "plays"]]
        # No later row can reach a session that ended a gap before the watermark.
        open_sessions = open_sessions[open_sessions["end_ms"] + gap_ms >= state.getCurrentWatermarkMs()]
        if open_sessions.empty:
            state.remove()
            return
        state.update((json.dumps(open_sessions.astype("int64").values.tolist()),))
        state.setTimeoutTimestamp(int(open_sessions["end_ms"].max()) + gap_ms + 1)

    return update


def start_session_stream(spark: SparkSession, source: str, paths: list[str], sink: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Gap sessions per user with state kept until lateness passes (custom stateful
    operator: Spark's session windows cannot emit updates before the watermark closes
    them)."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    out = BatchSink(spark, sink)
    rows = _plays_with_time(event_stream(spark, source, paths)).where(F.col("userId").isNotNull())
    sessions_df = rows.withWatermark("event_time", LATENESS).groupBy("userId").applyInPandasWithState(
        _session_updater(GAP_MS), _SESSION_OUT, _SESSION_STATE, "update", GroupStateTimeout.EventTimeTimeout
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        rows = batch.select(
            "userId",
            epoch_ms_to_timestamp(F.col("start_ms")).alias("session_start"),
            epoch_ms_to_timestamp(F.col("end_ms")).alias("session_end"),
            "events", "plays", F.lit(batch_id).alias("emitted"),
        )
        out.write("sessions", rows, batch_id, attempt)
        out.commit(batch_id, attempt)

    writer = sessions_df.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def sessions(spark: SparkSession, sink: str) -> DataFrame:
    """Final sessions: the latest version of each session, minus sessions a later batch
    merged into a larger one.

    Final sessions of a user are disjoint, so a row is stale exactly when another row (with
    an earlier start) reaches at least to its end: a running maximum of ``session_end`` over
    the user's earlier-starting rows finds it, with no pairing of rows.
    """
    rows = BatchSink(spark, sink).read("sessions")
    latest = rows.groupBy("userId", "session_start").agg(
        F.max(F.struct("emitted", "session_end", "events", "plays")).alias("_l")
    ).select("userId", "session_start", F.col("_l.session_end").alias("session_end"),
             F.col("_l.events").alias("events"), F.col("_l.plays").alias("plays"))
    w = Window.partitionBy("userId").orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    marked = latest.withColumn("_reach", F.max("session_end").over(w))
    final = marked.where(F.col("_reach").isNull() | (F.col("_reach") < F.col("session_end")))
    return final.select(
        F.col("userId").alias("user_id"), "session_start", "session_end",
        F.col("events").cast("bigint").alias("events"), F.col("plays").cast("bigint").alias("plays"),
    )
