"""Delete expired segments and orphan manifests, rewriting only the affected log partitions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from playtally.functions.times import RETENTION_DAYS, run_dates
from playtally.operators.cleanup import RetentionMode, is_expired, is_orphan
from playtally.operators.days import exclude_day
from playtally.operators.playbacks import join_day_segments
from playtally.sources.scratch import materialize
from playtally.sources.tables import Partition, StoredTable


def expire_segments(
    log: StoredTable,
    run_date: date,
    retention_days: int = RETENTION_DAYS,
    mode: RetentionMode = RetentionMode.EXACT,
    change_id: str | None = None,
) -> int:
    """Delete the segments that expire on ``run_date`` and return the number deleted.

    Expired date partitions are counted from their file footers and truncated. Only the small
    partitions of resent requests are read and rewritten. The deleted row count is recorded in the
    log's journal under ``change_id``.
    """
    purge_date = run_dates(run_date, retention_days).purge_date
    event_date = col("event_date")
    is_resent = col("several_dates")
    partition_expired = (
        event_date == purge_date
        if RetentionMode(mode) is RetentionMode.EXACT
        else event_date <= purge_date
    )
    row_expired = is_expired(purge_date, mode)

    segments = log.read()
    to_delete = segments.filter(~is_resent & partition_expired).unionByName(
        segments.filter(is_resent & row_expired)
    )
    deleted_counts = log.count_by_partition(to_delete)
    if deleted_counts:
        retained = log.read(deleted_counts).filter(is_resent & ~row_expired)
        log.replace(retained, deleted_counts, change_id, sum(deleted_counts.values()))
    return sum(deleted_counts.values())


@dataclass(frozen=True)
class OrphanPurge:
    """A planned, not yet applied delete of one day's orphan (unplayed) manifests."""

    log: StoredTable
    day: date
    kept: DataFrame
    """The day's retained manifests, with their ``segment_count``."""
    found: int
    deleted: int
    partitions: list[Partition]

    def survivors(self, partitions: list[Partition] | None = None) -> DataFrame:
        """Return the rows left after the delete, in the whole log or the day's ``partitions``."""
        other_days = exclude_day(self.log.read(partitions), self.day)
        return other_days.unionByName(self.kept.drop("segment_count"))

    def apply(self, change_id: str | None = None) -> None:
        """Delete the orphans from the stored log and record their count under ``change_id``."""
        if self.deleted:
            self.log.replace(
                self.survivors(self.partitions),
                self.partitions,
                change_id,
                self.deleted,
            )


def plan_orphan_purge(log: StoredTable, segments: DataFrame, day: date) -> OrphanPurge:
    """Plan the purge by joining the manifests for ``day`` to segments of any date in one pass."""
    joined = materialize(join_day_segments(log.read(), segments, day))
    partition_counts = (
        joined.groupBy(*log.partition_by)
        .agg(count("*").alias("found"), count_if(is_orphan()).alias("orphans"))
        .collect()
    )
    return OrphanPurge(
        log,
        day,
        kept=joined.filter(~is_orphan()),
        found=sum(row.found for row in partition_counts),
        deleted=sum(row.orphans for row in partition_counts),
        partitions=[
            tuple(row[name] for name in log.partition_by) for row in partition_counts
        ],
    )


def delete_orphans(log: StoredTable, segments: DataFrame, day: date) -> OrphanPurge:
    """Delete the orphan manifests for ``day``. The result holds the found and deleted counts."""
    purge = plan_orphan_purge(log, segments, day)
    purge.apply()
    return purge
