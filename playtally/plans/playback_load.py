"""Daily writes and date-range backfills for the playback table."""

from datetime import date
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from playtally.functions.numbers import total
from playtally.operators.days import explode_by_date
from playtally.operators.playbacks import join_segments, to_playbacks
from playtally.sources.scratch import materialize
from playtally.sources.tables import StoredTable


class WriteMode(StrEnum):
    """Whether a write overwrites the day's partition or appends to it."""

    REPLACE_DAY = "replace_day"
    APPEND = "append"


class WriteStats(NamedTuple):
    """Row count and total watch time added by a write."""

    playbacks_written: int
    watched_seconds: int


def compute_daily_totals(playbacks: DataFrame) -> DataFrame:
    """Return the playback count and total ``watched_seconds`` per ``event_date``."""
    return playbacks.groupBy("event_date").agg(
        count("*").alias("playbacks"), total("watched_seconds").alias("watched_seconds")
    )


def _read_day_stats(table: StoredTable, day: date) -> WriteStats:
    return WriteStats(
        *table.read([(day,)]).agg(count("*"), total("watched_seconds")).first()
    )


def write_playbacks(
    playbacks: DataFrame,
    table: StoredTable,
    day: date,
    mode: WriteMode = WriteMode.REPLACE_DAY,
) -> WriteStats:
    """Write ``playbacks`` to the ``day`` partition. Other partitions are not read or written."""
    dated_playbacks = playbacks.withColumn("event_date", lit(day))
    if WriteMode(mode) is WriteMode.REPLACE_DAY:
        table.replace(dated_playbacks, [(day,)])
        return _read_day_stats(table, day)
    stats_before = _read_day_stats(table, day)
    table.append(dated_playbacks)
    return WriteStats(
        *(
            new - old
            for new, old in zip(_read_day_stats(table, day), stats_before, strict=True)
        )
    )


def backfill(
    manifests: DataFrame,
    segments: DataFrame,
    catalog: DataFrame,
    table: StoredTable,
    start_date: date,
    end_date: date,
    force: bool = False,
) -> DataFrame:
    """Rebuild the playback partitions from ``start_date`` through ``end_date`` in a single pass.

    A day with manifests but no segments is treated as expired, and rebuilding it would erase
    its watch time. It is skipped with status ``refused`` unless ``force`` is set. Returns one row
    per day with its status, request counts, and partition totals after the backfill.
    """
    if start_date > end_date:
        raise ValueError(f"the range {start_date} to {end_date} is empty")
    segments_expired = (col("manifests_found") > 0) & (col("segments_found") == 0)
    status = when(segments_expired & ~lit(force), "refused").otherwise("written")
    daily_status = materialize(
        _count_requests_per_date(manifests, segments, start_date, end_date).select(
            "target_date", status.alias("status"), "manifests_found", "segments_found"
        )
    )
    status_by_date = dict(daily_status.select("target_date", "status").collect())
    dates_to_write = [
        day for day, day_status in status_by_date.items() if day_status == "written"
    ]

    requests = explode_by_date(manifests).filter(
        col("target_date").isin(dates_to_write)
    )
    playbacks = to_playbacks(join_segments(requests, segments), catalog, "target_date")
    table.replace(
        playbacks.withColumnRenamed("target_date", "event_date"),
        [(day,) for day in dates_to_write],
    )

    daily_totals = compute_daily_totals(table.read([(day,) for day in status_by_date]))
    daily_totals = daily_totals.withColumnRenamed("event_date", "target_date")
    return daily_status.join(daily_totals, "target_date", "left").fillna(0)


def _count_requests_per_date(
    manifests: DataFrame, segments: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    target_date = explode(sequence(lit(start_date), lit(end_date))).alias("target_date")
    daily_counts = manifests.sparkSession.range(1).select(target_date)
    for count_column, log_df in {
        "manifests_found": manifests,
        "segments_found": segments,
    }.items():
        requests = explode_by_date(log_df).filter(
            col("target_date").between(start_date, end_date)
        )
        request_counts = requests.groupBy("target_date").agg(
            count("*").alias(count_column)
        )
        daily_counts = daily_counts.join(request_counts, "target_date", "left")
    return daily_counts.fillna(0)
