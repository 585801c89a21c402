"""Per-client viewing behavior: sessions, binge runs and unfinished content."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lag, lit, struct, when

from playtally.functions.numbers import watched_tenths
from playtally.functions.times import (
    DAY,
    floor_to_interval,
    with_event_second,
    to_timestamp,
)
from playtally.operators.plays import (
    filter_known_client_and_content,
    filter_numbered_episodes,
    filter_known_clients,
    to_playback_intervals,
)
from playtally.scaling.joins import skew_safe_join
from playtally.scaling.ordered import PRECEDING_ROWS_FRAME, top_k_per_key
from playtally.sources.scratch import checkpoint

_VIEWER_SEASON_KEY = ("client_id", "series_title", "season")


def viewing_sessions(playbacks: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Sessionize each client's plays, splitting on inactivity longer than ``idle_seconds``.

    Plays that start in the same time slot of that length always share a session, so session
    boundaries are computed over slots rather than plays. By default, even a shared account has
    at most 48 slots per day.
    """
    slot = floor_to_interval(col("second"), max(idle_seconds, 1)).alias("slot")
    plays = to_playback_intervals(filter_known_clients(playbacks)).select("*", slot)
    sum_exprs = [F.sum(name).alias(name) for name in ("plays", "watched_seconds")]
    client_window = Window.partitionBy("client_id").orderBy("slot")
    max_previous_end = F.max("end").over(
        client_window.rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    is_new_session = max_previous_end.isNull() | (
        col("start") - idle_seconds > max_previous_end
    )
    slots = checkpoint(
        plays.withColumn("plays", lit(1))
        .groupBy("client_id", "slot")
        .agg(F.min("second").alias("start"), F.max("end").alias("end"), *sum_exprs)
        .withColumn("opening", when(is_new_session, col("start")))
        .withColumn("session", F.max("opening").over(client_window))
    )
    session_keys = ["client_id", "session"]
    slot_keys = ["client_id", "slot"]
    content_counts = (
        skew_safe_join(
            plays.select(*slot_keys, "content_id"),
            slots.select(*slot_keys, "session"),
            slot_keys,
            "inner",
        )
        .groupBy(session_keys)
        .agg(count_distinct("content_id").alias("contents"))
    )
    sessions = slots.groupBy(session_keys).agg(
        to_timestamp(F.max("end")).alias("session_end"), *sum_exprs
    )
    return sessions.join(content_counts, session_keys).select(
        "client_id",
        to_timestamp(col("session")).alias("session_start"),
        "session_end",
        "plays",
        "contents",
        "watched_seconds",
    )


def _merge_adjacent_runs(
    runs: DataFrame, scope: Column, max_gap_seconds: int, across_days: bool
) -> DataFrame:
    """Merge each run into the previous run in the same ``scope`` if it continues that run."""
    scope_window = Window.partitionBy(*_VIEWER_SEASON_KEY, "scope").orderBy(
        "started", "first_episode"
    )
    is_continuation = (
        col("first_episode") == lag("last_episode").over(scope_window) + 1
    ) & (col("started") - lag("last_started").over(scope_window) <= max_gap_seconds)
    if across_days:
        day = floor_to_interval(col("started"), DAY)
        is_continuation &= day != lag(day).over(scope_window)
    return (
        runs.withColumn("scope", scope)
        .withColumn("opens", when(is_continuation, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(scope_window))
        .groupBy(*_VIEWER_SEASON_KEY, "scope", "run")
        .agg(
            F.min("started").alias("started"),
            F.min("first_episode").alias("first_episode"),
            F.max("last_started").alias("last_started"),
            F.max("last_episode").alias("last_episode"),
        )
    )


def binge_runs(
    playbacks: DataFrame, max_gap_seconds: int = 7200, min_episodes: int = 3
) -> DataFrame:
    """Find runs of consecutive episodes in a season, started at most ``max_gap_seconds`` apart.

    Runs are first built per day. Only a day's first and last runs can span midnight, so only
    those two are considered for merging with the client's other days.
    """
    plays = (
        with_event_second(filter_numbered_episodes(playbacks))
        .select(*_VIEWER_SEASON_KEY, "second", "episode")
        .distinct()
        .withColumnsRenamed({"second": "started", "episode": "first_episode"})
        .withColumns(
            {"last_started": col("started"), "last_episode": col("first_episode")}
        )
    )
    daily_runs = _merge_adjacent_runs(
        plays,
        floor_to_interval(col("started"), DAY),
        max_gap_seconds,
        across_days=False,
    )
    daily_run_count = F.max("run").over(
        Window.partitionBy(*_VIEWER_SEASON_KEY, "scope")
    )
    is_interior_run = (col("run") > 1) & (col("run") < daily_run_count)
    runs = _merge_adjacent_runs(
        daily_runs,
        when(is_interior_run, col("scope")),
        max_gap_seconds,
        across_days=True,
    )
    return runs.select(
        *_VIEWER_SEASON_KEY,
        to_timestamp(col("started")).alias("started"),
        "first_episode",
        to_timestamp(col("last_started")).alias("last_started"),
        (col("last_episode") - col("first_episode") + 1).cast("long").alias("episodes"),
    ).filter(col("episodes") >= min_episodes)


def continue_watching(playbacks: DataFrame, k: int = 5) -> DataFrame:
    """Return each client's ``k`` most recent content items whose latest play stopped before 90%."""
    has_progress_data = col("watched_seconds").isNotNull() & (
        col("duration_seconds") > 0
    )
    unfinished = (
        with_event_second(
            filter_known_client_and_content(playbacks).filter(has_progress_data)
        )
        .groupBy("client_id", "content_id")
        .agg(
            F.max(struct("second", "watched_seconds", "duration_seconds")).alias(
                "latest"
            )
        )
        .select("client_id", "content_id", "latest.*")
        .filter((col("watched_seconds") > 0) & (watched_tenths() < 9))
    )
    return top_k_per_key(
        unfinished, ["client_id"], [desc("second"), "content_id"], k
    ).select(
        "client_id",
        "place",
        "content_id",
        to_timestamp(col("second")).alias("last_played"),
        "watched_seconds",
        "duration_seconds",
    )
