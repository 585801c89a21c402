"""Warehouse table definitions: schemas, locations and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructType

from playtally import schemas
from playtally.functions.times import event_day, contains_multiple_dates
from playtally.sources.tables import StoredTable

RUN_AUDIT = schemas.build_schema(
    run_date=DateType(),
    segments_deleted=LongType(),
    manifests_found=LongType(),
    manifests_deleted=LongType(),
    content_loaded=LongType(),
    content_rejected=LongType(),
    playbacks_written=LongType(),
    watched_seconds=LongType(),
)

RUN_REPORTS = schemas.build_schema(run_date=DateType(), report=StringType())


def by_day(rows: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column, which is null for rows without a date."""
    return rows.withColumn("event_date", event_day())


def by_log_partition(requests: DataFrame) -> DataFrame:
    """Add the log partition columns ``event_date`` and ``several_dates``.

    The nightly job selects every row that references a given date, and a resent request
    references two. Partitioning those few rows separately lets the job prune most data from
    other days and expire a day without scanning it.
    """
    return by_day(requests).withColumn("several_dates", contains_multiple_dates())


@dataclass(frozen=True)
class Warehouse:
    """A deployment's tables, each stored at ``root/NAME`` unless overridden in ``locations``."""

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str, schema: StructType, *partition_by: str) -> StoredTable:
        """Return the named table, which reads as empty until its first write."""
        location = self.locations.get(name, f"{self.root}/{name}")
        return StoredTable(self.spark, location, schema, partition_by)

    def daily_table(self, name: str, schema: StructType) -> StoredTable:
        """Return a table with an ``event_date`` partition column added to ``schema``."""
        return self.table(
            name, schemas.extend_schema(schema, event_date=DateType()), "event_date"
        )

    def _log(self, name: str, schema: StructType) -> StoredTable:
        log_schema = schemas.extend_schema(
            schema, event_date=DateType(), several_dates=BooleanType()
        )
        return self.table(name, log_schema, "event_date", "several_dates")

    @property
    def manifests(self) -> StoredTable:
        """The log of playback start requests."""
        return self._log("manifests", schemas.MANIFESTS)

    @property
    def segments(self) -> StoredTable:
        """The log of media segment requests."""
        return self._log("segments", schemas.SEGMENTS)

    @property
    def catalog(self) -> StoredTable:
        """The content metadata."""
        return self.table("catalog", schemas.CATALOG)

    @property
    def quarantine(self) -> StoredTable:
        """Content IDs whose metadata document was rejected on the latest load attempt."""
        return self.table("quarantine", schemas.REJECTS)

    @property
    def playbacks(self) -> StoredTable:
        """Watch time by viewer and content, partitioned by the date it is attributed to."""
        return self.daily_table("playbacks", schemas.PLAYBACKS)

    @property
    def run_audit(self) -> StoredTable:
        """Metrics for completed nightly runs, with one row per run date."""
        return self.table("run_audit", RUN_AUDIT)

    @property
    def loaded_content(self) -> StoredTable:
        """The content IDs loaded by each nightly run."""
        schema = schemas.build_schema("content_id", run_date=DateType())
        return self.table("loaded_content", schema, "run_date")

    @property
    def run_reports(self) -> StoredTable:
        """The JSON report of every reported run, including failed runs."""
        return self.table("run_reports", RUN_REPORTS)
