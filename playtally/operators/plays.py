"""Playback table filters and transformations shared by reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, try_add

from playtally.functions.ids import is_non_empty
from playtally.functions.times import DAY, floor_to_interval, with_event_second
from playtally.operators.catalog import EPISODE
from playtally.scaling.ordered import with_previous_row

_MAX_LONG = 2**63 - 1


def filter_known_clients(playbacks: DataFrame) -> DataFrame:
    """Return the playbacks whose client id is neither null nor empty."""
    return playbacks.filter(is_non_empty("client_id"))


def filter_known_client_and_content(playbacks: DataFrame) -> DataFrame:
    """Return the playbacks with a non-empty client id and a non-null content id."""
    return filter_known_clients(playbacks).filter(col("content_id").isNotNull())


def distinct_content_viewers(playbacks: DataFrame) -> DataFrame:
    """Return the distinct (``content_id``, ``client_id``) pairs where both ids are known."""
    return (
        filter_known_client_and_content(playbacks)
        .select("content_id", "client_id")
        .distinct()
    )


def to_playback_intervals(playbacks: DataFrame) -> DataFrame:
    """Convert timestamped playbacks with watch time to half-open intervals ``[second, end)``."""
    end = coalesce(try_add("second", "watched_seconds"), lit(_MAX_LONG))
    return with_event_second(playbacks.filter(col("watched_seconds") > 0)).withColumn(
        "end", end
    )


def filter_numbered_episodes(playbacks: DataFrame) -> DataFrame:
    """Return known clients' episode plays with digit-only season and episode, cast to integers."""
    number_columns = ("season", "episode")
    episodes = filter_known_clients(playbacks).filter(
        (col("content_type") == EPISODE) & col("series_title").isNotNull()
    )
    for name in number_columns:
        episodes = episodes.filter(col(name).rlike(r"\A[0-9]{1,9}\z"))
    return episodes.withColumns(
        {name: col(name).try_cast("int") for name in number_columns}
    )


def count_transitions(playbacks: DataFrame) -> DataFrame:
    """Count, as ``weight``, how often a client played ``source`` and then a different ``target``.

    Plays are deduplicated by client, time and content. Ties in time are broken by content id.
    """
    plays = (
        with_event_second(filter_known_client_and_content(playbacks))
        .select("client_id", "second", "content_id")
        .distinct()
    )
    day = floor_to_interval(col("second"), DAY)
    return (
        with_previous_row(plays, ["client_id"], ["second", "content_id"], day)
        .select(
            col("previous.content_id").alias("source"),
            col("content_id").alias("target"),
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
