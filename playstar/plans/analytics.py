"""Listening analytics over the staging events (``E``), the songplay fact (``P``) and the
catalogue (``S``).

Every report is a declarative DataFrame plan: filters and projections reach the scan, counts
and distinct counts aggregate partially before their shuffle, and ordered logic (sessions,
streaks, runs) goes through the block-wise operators in :mod:`playstar.operators.sequences`
so a very active user does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.functions.timeparts import epoch_ms_to_date, epoch_ms_to_timestamp
from playstar.operators.sequences import gap_sessions, islands
from playstar.operators.star import first_per_key, rank_top

NEXT_SONG = "NextSong"
SESSION_GAP_MS = 1_800_000


def _signed_in(e: DataFrame) -> DataFrame:
    return e.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())


def _is_play() -> Column:
    return F.col("page") == F.lit(NEXT_SONG)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# -- activity --------------------------------------------------------------------------------

def daily_active_users(e: DataFrame) -> DataFrame:
    return (
        _signed_in(e)
        .groupBy(epoch_ms_to_date("ts").alias("event_date"))
        .agg(
            F.countDistinct("userId").alias("active_users"),
            F.count(F.lit(1)).alias("events"),
            _count_if(_is_play()).alias("plays"),
        )
    )


def approx_daily_active_users(e: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per day: a fixed-size sketch per group instead of the distinct set."""
    return (
        _signed_in(e)
        .groupBy(epoch_ms_to_date("ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("userId", rsd).cast("double").alias("approx_active_users"),
        )
    )


def monthly_active_users(e: DataFrame) -> DataFrame:
    rows = _signed_in(e).select("userId", F.trunc(epoch_ms_to_date("ts"), "month").alias("month_start"))
    user_months = rows.distinct()
    active = user_months.groupBy("month_start").agg(F.count(F.lit(1)).alias("active_users"))
    first = user_months.groupBy("userId").agg(F.min("month_start").alias("month_start"))
    new = first.groupBy("month_start").agg(F.count(F.lit(1)).alias("new_users"))
    return active.join(new, "month_start", "left").select(
        "month_start", "active_users", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users")
    )


def rolling_7day_active_users(e: DataFrame) -> DataFrame:
    """Each distinct (user, day) counts toward that day and the six following days."""
    user_days = _signed_in(e).select("userId", epoch_ms_to_date("ts").alias("d")).distinct()
    span = user_days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    daily = user_days.groupBy(F.col("d").alias("event_date")).agg(F.count(F.lit(1)).alias("active_users_1d"))
    spread = user_days.select(
        "userId", F.explode(F.sequence(F.col("d"), F.date_add("d", 6))).alias("event_date")
    ).distinct()
    weekly = spread.groupBy("event_date").agg(F.count(F.lit(1)).alias("active_users_7d"))
    return (
        calendar.join(daily, "event_date", "left")
        .join(weekly, "event_date", "left")
        .select(
            "event_date",
            F.coalesce("active_users_1d", F.lit(0)).cast("bigint").alias("active_users_1d"),
            F.coalesce("active_users_7d", F.lit(0)).cast("bigint").alias("active_users_7d"),
        )
    )


def weekly_retention_cohorts(e: DataFrame) -> DataFrame:
    d = epoch_ms_to_date("ts")
    # The Monday on or before the date (dayofweek: Sunday = 1 ... Saturday = 7).
    monday = F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))
    user_weeks = _signed_in(e).select("userId", monday.alias("wk")).distinct()
    cohort = user_weeks.groupBy("userId").agg(F.min("wk").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = user_weeks.join(cohort, "userId").select(
        "cohort_week", (F.datediff("wk", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        active.groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("users"))
        .join(sizes, "cohort_week")
    )


def page_event_counts(e: DataFrame) -> DataFrame:
    return e.groupBy("page", "auth").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("userId").alias("users"),
        F.countDistinct("sessionId").alias("sessions"),
    )


def error_rate_daily(e: DataFrame) -> DataFrame:
    return (
        e.where(F.col("ts").isNotNull() & F.col("status").isNotNull())
        .groupBy(epoch_ms_to_date("ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"), _count_if(F.col("status") >= 400).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("events"))
    )


PLATFORM_RULES = [  # first match wins: (substring of the user agent, platform)
    ("iPhone", "iPhone"),
    ("iPad", "iPad"),
    ("Macintosh", "Mac"),
    ("Windows", "Windows"),
    ("Linux", "Linux"),
]


def platform_of(agent: Column) -> Column:
    out = F.lit("other")
    for needle, name in reversed(PLATFORM_RULES):
        out = F.when(agent.contains(needle), F.lit(name)).otherwise(out)
    return out


def user_agent_platforms(e: DataFrame) -> DataFrame:
    return (
        e.where(F.col("userId").isNotNull() & F.col("userAgent").isNotNull())
        .groupBy(platform_of(F.col("userAgent")).alias("platform"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            _count_if(_is_play()).alias("plays"),
            F.countDistinct("userId").alias("users"),
        )
    )


def gender_level_split(e: DataFrame) -> DataFrame:
    return e.where(F.col("userId").isNotNull()).groupBy("gender", "level").agg(
        F.countDistinct("userId").alias("users")
    )


# -- plays ------------------------------------------------------------------------------------

def _plays(e: DataFrame) -> DataFrame:
    return e.where(_is_play())


def plays_per_user(e: DataFrame) -> DataFrame:
    return (
        _signed_in(_plays(e))
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("song").alias("distinct_songs"),
            F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
            epoch_ms_to_timestamp(F.min("ts")).alias("first_play"),
            epoch_ms_to_timestamp(F.max("ts")).alias("last_play"),
        )
    )


def repeat_listens(e: DataFrame) -> DataFrame:
    return (
        _signed_in(_plays(e))
        .where(F.col("song").isNotNull())
        .groupBy(F.col("userId").alias("user_id"), "song")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            epoch_ms_to_timestamp(F.min("ts")).alias("first_play"),
            epoch_ms_to_timestamp(F.max("ts")).alias("last_play"),
        )
        .where(F.col("plays") >= 2)
    )


def user_top_artist(e: DataFrame) -> DataFrame:
    rows = _plays(e).where(F.col("userId").isNotNull() & F.col("artist").isNotNull())
    per_artist = rows.groupBy("userId", "artist").agg(F.count(F.lit(1)).alias("plays"))
    totals = per_artist.groupBy("userId").agg(F.sum("plays").alias("_total"))
    # Most plays first, then the smallest artist: min over (-plays, artist).
    best = per_artist.select("userId", (-F.col("plays")).alias("_neg"), "artist", "plays")
    best = first_per_key(best, "userId", ["_neg", "artist"])
    return best.join(totals, "userId").select(
        F.col("userId").alias("user_id"),
        "artist",
        "plays",
        (F.col("plays") / F.col("_total")).alias("share"),
    )


def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, probs: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: the value at 1-based position ceil(p * n).

    Values are counted first, then added up per whole number, so that no task has to order more
    than the values between two whole numbers.
    """
    unit = F.floor(value).alias("_unit")
    counted = df.groupBy(group, value, unit).agg(F.count(F.lit(1)).alias("_c"))
    units = counted.groupBy(group, "_unit").agg(F.sum("_c").alias("_u"))
    upto = Window.partitionBy(group).orderBy("_unit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = units.select(group, "_unit", (F.sum("_u").over(upto) - F.col("_u")).alias("_before"), F.sum("_u").over(Window.partitionBy(group)).alias("_n"))
    within = Window.partitionBy(group, "_unit").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.join(before, [group, "_unit"]).select(group, value, "_n", (F.col("_before") + F.sum("_c").over(within)).alias("_cum"))
    picks = []
    for name, p in probs.items():
        rank = F.ceil(F.lit(p) * F.col("_n"))
        # first value whose cumulative count reaches the rank
        picks.append(F.min(F.when(F.col("_cum") >= rank, F.struct("_cum", value)))[value].alias(name))
    return cum.groupBy(group).agg(F.first("_n").alias("n"), *picks)


def play_length_percentiles(e: DataFrame) -> DataFrame:
    rows = _plays(e).where(F.col("length").isNotNull() & F.col("level").isNotNull())
    pct = nearest_rank_percentiles(rows, "level", "length", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    means = rows.groupBy("level").agg(F.avg("length").alias("mean_length"))
    return pct.join(means, "level").select(
        "level", F.col("n").alias("plays"), "p50", "p90", "p99", "mean_length"
    )


# -- sessions ---------------------------------------------------------------------------------

def sessions_summary(e: DataFrame) -> DataFrame:
    rows = _signed_in(e).where(F.col("sessionId").isNotNull())
    return rows.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("session_start"),
        epoch_ms_to_timestamp(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        _count_if(_is_play()).alias("plays"),
        ((F.max("ts") - F.min("ts")) / 1000.0).alias("duration_seconds"),
        F.coalesce(F.sum(F.when(_is_play(), F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
    )


def sessions_by_inactivity_gap(e: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    sessions = gap_sessions(
        _signed_in(e),
        key="userId",
        ts_ms="ts",
        gap_ms=gap_ms,
        measures={"events": F.lit(1), "plays": F.when(_is_play(), 1).otherwise(0)},
    )
    return sessions.select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("session_start_ms").alias("session_start"),
        epoch_ms_to_timestamp("session_end_ms").alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        F.col("plays").cast("bigint").alias("plays"),
    )


def listening_streaks(e: DataFrame) -> DataFrame:
    """Gaps and islands over (user, day) counts: one row per user and day, so a user's
    window holds at most one row per calendar day of the span."""
    days = (
        _signed_in(_plays(e))
        .groupBy("userId", epoch_ms_to_date("ts").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("userId").orderBy("d")
    grp = F.date_sub(F.col("d"), F.row_number().over(w).cast("int"))
    return (
        days.withColumn("_g", grp)
        .groupBy("userId", "_g")
        .agg(
            F.min("d").alias("streak_start"),
            F.max("d").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.sum("n").alias("plays"),
        )
        .select(F.col("userId").alias("user_id"), "streak_start", "streak_end", "days", "plays")
    )


def user_level_history(e: DataFrame) -> DataFrame:
    rows = e.where(F.col("userId").isNotNull() & F.col("level").isNotNull()).select(
        "userId", "ts", "sessionId", "itemInSession", "level"
    )
    numbered = islands(
        rows,
        keys=["userId"],
        order=["ts", "sessionId", "itemInSession", "level"],
        block=F.coalesce(F.floor(F.col("ts") / F.lit(86_400_000)), F.lit(-(2**62))),
        carry=["level"],
        starts=lambda cur, prev: cur["level"] != prev["level"],
    )
    first = F.min(F.struct("ts", "sessionId", "itemInSession"))
    last = F.max(F.struct("ts", "sessionId", "itemInSession"))
    return numbered.groupBy("userId", "_island", "level").agg(
        first["ts"].alias("_from"), last["ts"].alias("_to"), F.count(F.lit(1)).alias("events")
    ).select(
        F.col("userId").cast("string").alias("user_id"),
        "level",
        epoch_ms_to_timestamp("_from").alias("valid_from"),
        epoch_ms_to_timestamp("_to").alias("valid_to"),
        "events",
    )


def attribute_logged_out_events(e: DataFrame) -> DataFrame:
    users = (
        e.where(F.col("sessionId").isNotNull() & F.col("userId").isNotNull())
        .groupBy("sessionId")
        .agg(F.countDistinct("userId").alias("_n"), F.min("userId").alias("_u"))
    )
    anon = e.where(F.col("userId").isNull() & F.col("sessionId").isNotNull())
    return anon.join(users, "sessionId", "left").select(
        F.col("sessionId").alias("session_id"),
        "ts",
        "page",
        "auth",
        F.when(F.col("_n") == 1, F.col("_u")).alias("attributed_user_id"),
    )


def song_transitions(e_dedup: DataFrame, min_count: int = 2) -> DataFrame:
    rows = e_dedup.where(
        _is_play() & F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
        & F.col("song").isNotNull() & F.col("ts").isNotNull()
    )
    w = Window.partitionBy("userId", "sessionId").orderBy("ts", "itemInSession", "song")
    pairs = rows.select(
        "userId", "sessionId", F.col("song").alias("from_song"), F.lead("song").over(w).alias("to_song")
    ).where(F.col("to_song").isNotNull())
    return (
        pairs.groupBy("from_song", "to_song")
        .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("userId", "sessionId").alias("sessions"))
        .where(F.col("transitions") >= min_count)
    )


# -- lifecycle ----------------------------------------------------------------------------------

def upgrade_funnel(e: DataFrame) -> DataFrame:
    rows = _signed_in(e)
    per_user = rows.groupBy("userId").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("_first_view"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("_last_submit"),
    ).where(F.col("_first_view").isNotNull())
    return (
        per_user.groupBy(F.trunc(epoch_ms_to_date("_first_view"), "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            _count_if(F.col("_last_submit") >= F.col("_first_view")).alias("converted"),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("viewers"))
    )


def churned_users(e: DataFrame) -> DataFrame:
    rows = _signed_in(e)
    confirm = rows.where(F.col("page") == "Cancellation Confirmation").select(
        "userId", "ts", "level", "registration"
    )
    # Churn row: smallest ts, then greatest level. Cancellation rows are few per user.
    w = Window.partitionBy("userId").orderBy(F.col("ts").asc(), F.col("level").desc_nulls_last())
    churn = confirm.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    plays = (
        rows.where(_is_play())
        .select("userId", F.col("ts").alias("_pts"))
        .join(churn.select("userId", F.col("ts").alias("_cts")), "userId")
        .where(F.col("_pts") < F.col("_cts"))
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return churn.join(plays, "userId", "left").select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("churn_time"),
        "level",
        F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
        F.floor((F.col("ts") - F.col("registration")) / F.lit(86_400_000)).cast("int").alias("days_registered"),
    )


# -- songplay fact reports ----------------------------------------------------------------------

def plays_by_hour(p: DataFrame) -> DataFrame:
    return p.groupBy(F.hour("start_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def plays_by_weekday(p: DataFrame) -> DataFrame:
    return p.groupBy((F.dayofweek("start_time") - 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def plays_by_level_daily(p: DataFrame) -> DataFrame:
    return p.groupBy(F.to_date("start_time").alias("play_date"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def _top(p: DataFrame, key: str, n: int) -> DataFrame:
    counts = p.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    return rank_top(counts, [F.col("plays").desc(), F.col(key).asc()], n)


def top_songs(p: DataFrame, s: DataFrame, n: int = 10) -> DataFrame:
    top = _top(p, "song_id", n)
    # Titles only for the n ranked ids: a bounded broadcast of the top rows.
    titles = s.join(F.broadcast(top.select("song_id")), "song_id").groupBy("song_id").agg(
        F.min("title").alias("title")
    )
    return top.join(titles, "song_id", "left").select("rank", "song_id", "title", "plays", "listeners")


def top_artists(p: DataFrame, s: DataFrame, n: int = 10) -> DataFrame:
    top = _top(p, "artist_id", n)
    names = s.join(F.broadcast(top.select("artist_id")), "artist_id").groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name")
    )
    return top.join(names, "artist_id", "left").select("rank", "artist_id", "artist_name", "plays", "listeners")


def top_locations(p: DataFrame, n: int = 10) -> DataFrame:
    return _top(p, "location", n).select("rank", "location", "plays", "listeners")


def approx_distinct_listeners_per_song(p: DataFrame, precision: int = 14) -> DataFrame:
    """Exact plays and estimated listeners; a sketch stays small and near exact for small songs."""
    return p.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("double").alias("approx_listeners"),
    )


# -- catalogue ----------------------------------------------------------------------------------

def catalogue_by_year(song: DataFrame) -> DataFrame:
    return song.groupBy("year").agg(
        F.countDistinct("song_id").alias("songs"),
        F.countDistinct("artist_id").alias("artists"),
        F.avg("duration").alias("avg_duration"),
    )


def artist_catalogue_stats(song: DataFrame, s: DataFrame) -> DataFrame:
    stats = song.groupBy("artist_id").agg(
        F.countDistinct("song_id").alias("songs"),
        F.avg("duration").alias("avg_duration"),
        F.min(F.when(F.col("year") > 0, F.col("year"))).alias("first_year"),
        F.max(F.when(F.col("year") > 0, F.col("year"))).alias("last_year"),
    )
    names = s.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.min("artist_name").alias("name")
    )
    return stats.join(names, "artist_id", "left").select(
        "artist_id", "name", "songs", "avg_duration", "first_year", "last_year"
    )


# -- approximate, one pass -----------------------------------------------------------------------

def approx_heavy_hitter_titles(e: DataFrame, report_share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Titles above ``report_share`` of plays and none below half of it, found in one pass; counts
    are off by a few ``1 / tracked`` of all plays at most."""
    plays = _plays(e).where(F.col("song").isNotNull())
    most = int(2 / report_share)
    found = plays.agg(F.count("*").alias("_n"), F.expr(f"approx_top_k(song, {most}, {tracked})").alias("_top"))
    titles = found.select("_n", F.inline("_top"))
    return titles.where(F.col("count") >= 0.75 * report_share * F.col("_n")).select(F.col("item").alias("song"), F.col("count").cast("double").alias("approx_plays"))


def approx_session_length_quantiles(e: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: float = 0.01) -> DataFrame:
    from playstar.operators.sketches import relative_quantiles

    return relative_quantiles(sessions_summary(e), "duration_seconds", list(probs), accuracy)
