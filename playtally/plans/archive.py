"""Compact archival of old log partitions, from which playbacks can still be rebuilt.

Manifests are archived unchanged, while segments are aggregated to counts per manifest id and day.
Archived rows are tagged with a batch number (the ``move`` column) and become visible only once the
source log commits that batch's delete. Each row is therefore always visible in exactly one of the
log and the archive.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DateType, IntegerType, LongType

from playtally import schemas
from playtally.functions.times import RETENTION_DAYS, run_dates
from playtally.operators.days import filter_day, explode_by_date
from playtally.operators.playbacks import to_playbacks
from playtally.plans.playback_load import compute_daily_totals
from playtally.scaling.joins import (
    skew_safe_join,
    semi_join_on_date,
    filter_possible_matches,
)
from playtally.session import run_concurrently
from playtally.sources.scratch import checkpoint
from playtally.sources.tables import StoredTable, empty_dataframe
from playtally.sources.warehouse import Warehouse

_SEGMENT_COUNTS_SCHEMA = schemas.build_schema(
    "manifest_id", segment_count=LongType(), event_date=DateType(), move=IntegerType()
)


class _LogArchive(NamedTuple):
    log: StoredTable
    table: StoredTable
    condense: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        committed_batches = len(self.log.changes("archive-"))
        return self.table.read().filter(col("move") < committed_batches).drop("move")

    def move(self, cutoff_date: date) -> int:
        log, table = self.log, self.table
        expired_counts = log.count_by_partition(
            log.read().filter(col("event_date") <= cutoff_date)
        )
        if expired_counts:
            batch_id = len(log.changes("archive-"))
            uncommitted = table.count_by_partition(
                table.read().filter(col("move") == batch_id)
            )
            batch = self.condense(log.read(expired_counts)).withColumn(
                "move", lit(batch_id)
            )
            table.replace(batch, uncommitted)
            log.replace(
                empty_dataframe(log.spark, log.schema),
                expired_counts,
                f"archive-{batch_id}",
            )
        return sum(expired_counts.values())


def archive_logs(
    warehouse: Warehouse, run_date: date, retention_days: int = RETENTION_DAYS
) -> dict[str, int]:
    """Archive rows that are at least ``retention_days`` old and return the row count per log.

    Rows with a null date stay in the log. Late-arriving rows are archived under their event date
    by the next run.
    """
    cutoff_date = run_dates(run_date, retention_days).purge_date
    archives = {
        "manifests": _manifest_archive(warehouse),
        "segments": _segment_archive(warehouse),
    }
    tasks = (partial(archive.move, cutoff_date) for archive in archives.values())
    return dict(zip(archives, run_concurrently(warehouse.spark, *tasks), strict=True))


def rebuild_playbacks(warehouse: Warehouse, catalog: DataFrame, day: date) -> DataFrame:
    """Rebuild the playbacks for ``day``, with the same result as if nothing had been archived."""
    return to_playbacks(
        _with_segment_counts(filter_day(read_all_manifests(warehouse), day), warehouse),
        catalog,
    )


def build_archive_report(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Report each log's row count, the playback count and the watch time per archived day."""
    manifests, segments = (
        get_archive(warehouse).read().groupBy("event_date")
        for get_archive in (_manifest_archive, _segment_archive)
    )
    daily_counts = checkpoint(
        manifests.agg(count("*").alias("manifests_archived")).join(
            segments.agg(F.sum("segment_count").alias("segments_archived")),
            "event_date",
            "full",
        )
    )
    exploded = explode_by_date(read_all_manifests(warehouse)).withColumn(
        "event_date", col("target_date")
    )
    playbacks = to_playbacks(
        _with_segment_counts(semi_join_on_date(exploded, daily_counts), warehouse),
        catalog,
        "event_date",
    )
    return daily_counts.join(
        compute_daily_totals(playbacks), "event_date", "left"
    ).fillna(0)


def read_all_manifests(warehouse: Warehouse) -> DataFrame:
    """Return the union of live and archived manifests, which never overlap."""
    return warehouse.manifests.read().unionByName(_manifest_archive(warehouse).read())


def archive_tables(warehouse: Warehouse) -> tuple[StoredTable, StoredTable]:
    """Return the manifest and segment count archive tables, including uncommitted batches."""
    return _manifest_archive(warehouse).table, _segment_archive(warehouse).table


def _manifest_archive(warehouse: Warehouse) -> _LogArchive:
    log = warehouse.manifests
    schema = schemas.extend_schema(log.schema, move=IntegerType())
    table = warehouse.table("archived_manifests", schema, *log.partition_by, "move")
    return _LogArchive(log, table, lambda manifests: manifests)


def _segment_archive(warehouse: Warehouse) -> _LogArchive:
    def count_segments(df: DataFrame) -> DataFrame:
        return df.groupBy("manifest_id", "event_date").agg(
            count("*").alias("segment_count")
        )

    table = warehouse.table(
        "archived_segments", _SEGMENT_COUNTS_SCHEMA, "event_date", "move"
    )
    return _LogArchive(warehouse.segments, table, count_segments)


def _with_segment_counts(manifests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``segment_count`` to each manifest, counting both live and archived segments."""
    live_segments = warehouse.segments.read().select(
        "manifest_id", lit(1).alias("segment_count")
    )
    segments = live_segments.union(
        _segment_archive(warehouse).read().select(live_segments.columns)
    )
    counts = (
        filter_possible_matches(segments, manifests, "manifest_id")
        .groupBy("manifest_id")
        .agg(F.sum("segment_count").alias("segment_count"))
    )
    return skew_safe_join(manifests, counts, "manifest_id").fillna(0, "segment_count")
