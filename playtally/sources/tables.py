"""Parquet tables with atomic, crash-safe commits.

A table's location contains ``rows/``, a standard partitioned Parquet directory that any tool can
read, and ``journal/``. Spark cannot safely overwrite data that a query is reading, or update
several partitions atomically. Each change is therefore fully staged and recorded in the journal
before it is published. Pending changes are recovered on the next access, so jobs never see a
partial commit. Only one job may use a table at a time.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playtally.session import run_concurrently, setting
from playtally.sources.folders import HadoopPath, TemporaryFolder

Partition = tuple
"""The values of a table's partition columns, in order: dates, booleans, integers or None."""

_SMALL_FILE_BYTES = 4 * 2**20
# Concurrent writers let a task keep one file open per partition, which avoids a sort.
_MAX_OPEN_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "40")
# Stripping the task prefix and counter suffix from a Spark file name leaves the write ID.
_TASK_AND_COUNTER_PATTERN = re.compile(r"^part-\d+-|[-.]c\d+\..*$")


class BatchChangeId(NamedTuple):
    """Idempotency key for a micro-batch write. Batch numbers are unique only per checkpoint."""

    stream: str
    checkpoint: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number}"


class CheckpointMismatch(RuntimeError):
    """Raised when a stream writes to a table that it populated under a different checkpoint."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _journal_entry_name(change: str) -> str:
    return f"change-{quote(change, safe='')}.json"


@dataclass(frozen=True)
class StoredTable:
    """A journaled Parquet table at ``location``. ``schema`` includes the ``partition_by`` columns.

    Files are sorted by ``sort_by`` so that filters on those columns can skip most Parquet pages.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    rebalances: bool = True

    def keeping_layout(self) -> StoredTable:
        """Return a copy of this table that writes without a shuffle, unless ``sort_by`` is set.

        Use it when the input is already balanced and each task covers only a few table partitions.
        """
        return replace(self, rebalances=bool(self.sort_by))

    def exists(self) -> bool:
        """Return whether data has ever been written to this table."""
        self._finish_pending()
        return self._path("rows").exists()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others."""
        self._finish_pending()
        partition_dirs = [""] if partitions is None else map(self._folder, partitions)
        return self._scan(self._path("rows"), partition_dirs)

    def count(self) -> int:
        """Return the row count from the Parquet footers."""
        return self.read().count()

    def count_by_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Return the row count of ``df`` for each table partition present in it."""
        counts = df.groupBy(*self.partition_by).count().collect()
        return {tuple(row[:-1]): row[-1] for row in counts}

    def create(self, df: DataFrame) -> StoredTable:
        """Create the table from ``df``. Fails if the table already exists."""
        self._writer(self._clustered(df)).parquet(self._path("rows").location)
        return self

    def append(
        self, df: DataFrame, change: BatchChangeId | str | None = None, tally: int = 0
    ) -> bool:
        """Append ``df`` atomically. See :meth:`replace` for ``change`` and ``tally``."""
        return self._apply(df, [], change, tally)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
        change: BatchChangeId | str | None = None,
        tally: int = 0,
    ) -> bool:
        """Overwrite ``partitions``, or the whole table, with ``df``, which may read this table.

        Listed partitions that receive no rows are truncated; rows for other partitions are
        appended. Passing a ``change`` ID makes the write idempotent: repeating it is a no-op that
        returns False. ``tally`` is a caller-supplied count committed atomically with the change.
        """
        self._finish_pending()
        if partitions is None:
            return self._apply(df, self._leaves(self._path("rows")), change, tally)
        return self._apply(df, list(map(self._folder, partitions)), change, tally)

    def changes(self, prefix: str) -> list[str]:
        """Return the committed change IDs that start with ``prefix``."""
        self._finish_pending()
        entries = self._path("journal/done").names(f"change-{quote(prefix, safe='')}*")
        return [
            unquote(entry.removeprefix("change-").removesuffix(".json"))
            for entry in entries
        ]

    def tally(self, prefix: str) -> int:
        """Sum the tallies of the committed changes whose IDs start with ``prefix``."""
        entry_paths = (
            self._path(f"journal/done/{_journal_entry_name(name)}")
            for name in self.changes(prefix)
        )
        return sum(json.loads(path.read_text())["tally"] for path in entry_paths)

    def compact(
        self,
        partitions: Iterable[Partition],
        max_writes: int = 32,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact any of ``partitions`` with small files from more than ``max_writes`` writes.

        ``merge`` collapses superseded rows. When it is given, a partition over ``max_writes`` is
        also compacted once appends have doubled its size. This bounds write amplification to a
        constant multiple of the appended data.
        """
        to_compact = []
        for partition in partitions:
            file_sizes = self._path(f"rows/{self._folder(partition)}").file_sizes()
            bytes_by_write = Counter()
            for name, size in file_sizes.items():
                bytes_by_write[_TASK_AND_COUNTER_PATTERN.sub("", name)] += size
            if len(bytes_by_write) > max_writes and (
                bytes_by_write.total() < len(file_sizes) * _SMALL_FILE_BYTES
                or (merge and bytes_by_write.total() > 2 * max(bytes_by_write.values()))
            ):
                to_compact.append(partition)
        if to_compact:
            self.replace(
                merge(self.read(to_compact)) if merge else self.read(to_compact),
                to_compact,
            )

    def _apply(
        self,
        df: DataFrame,
        overwrite_dirs: list[str],
        change: BatchChangeId | str | None,
        tally: int,
    ) -> bool:
        self._finish_pending()
        if isinstance(change, BatchChangeId):
            self._require_checkpoint(change)
        staging_id = uuid4().hex
        entry = _journal_entry_name(str(change or staging_id))
        if self._path(f"journal/done/{entry}").exists():
            return False
        staging_dir = TemporaryFolder(
            self.spark, f"{self.location}/journal/staged/{staging_id}"
        )
        try:
            self._stage(df, staging_dir.location)
        except Exception:
            staging_dir.remove()
            raise
        truncate_dirs = sorted(
            path for path in set(overwrite_dirs) if self._path(f"rows/{path}").names()
        )
        record = {"stage": staging_id, "emptied": truncate_dirs, "tally": tally}
        self._path(f"journal/pending/{entry}").write_text(json.dumps(record))
        self._finish_pending()
        staging_dir.remove()
        return True

    def _stage(self, df: DataFrame, location: str) -> None:
        if self.rebalances:
            self._writer(self._clustered(df)).parquet(location, "append")
        else:
            with setting(df.sparkSession, *_MAX_OPEN_WRITERS_CONF):
                self._writer(df.select(self.schema.names)).parquet(location, "append")

    def _require_checkpoint(self, change: BatchChangeId) -> None:
        """Record the stream's checkpoint on its first write and reject any other afterwards.

        With a new checkpoint, batches would be skipped as already committed or duplicate rows.
        """
        checkpoint_marker = self._path(f"journal/streams/{change.stream}")
        if not checkpoint_marker.exists():
            checkpoint_marker.write_text(change.checkpoint)
        if checkpoint_marker.read_text() != change.checkpoint:
            raise CheckpointMismatch(
                f"{self.location} was filled by the stream {change.stream} under another "
                "checkpoint; restore that checkpoint, or start with a new table"
            )

    def _finish_pending(self) -> None:
        pending_dir = self._path("journal/pending")
        for entry in pending_dir.names():
            record = json.loads((pending_dir / entry).read_text())
            self._publish(record["stage"], record["emptied"])
            (pending_dir / entry).move_to(self._path(f"journal/done/{entry}"))

    def _publish(self, staging_id: str, truncate_dirs: list[str]) -> None:
        """Truncate the overwritten partitions, then move the staged files in. Safe to retry."""
        source = self._path(f"journal/staged/{staging_id}")
        target = self._path("rows")
        if truncate_dirs and not (source / "_emptied").exists():
            run_concurrently(
                self.spark,
                *(partial(self._write_nothing, target / p) for p in truncate_dirs),
            )
            (source / "_emptied").write_text("")
        for partition_dir in self._leaves(source):
            for name in (source / partition_dir).names():
                (source / f"{partition_dir}/{name}").move_to(
                    target / f"{partition_dir}/{name}"
                )

    def _write_nothing(self, partition_path: HadoopPath) -> None:
        """Truncate a partition. A partitioned write avoids leaving an empty data file behind."""
        writer = (
            self.spark.range(0).withColumn("part", lit(0)).write.partitionBy("part")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            partition_path.location, "overwrite"
        )

    def _scan(self, base_path: HadoopPath, partition_dirs: Iterable[str]) -> DataFrame:
        paths = [
            path.location
            for path in (base_path / name for name in set(partition_dirs))
            if path.exists()
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", base_path.location
        )
        return reader.parquet(*paths).select(self.schema.names)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for writing, and sort it if ``sort_by`` is set.

        Rebalancing evens out file sizes by splitting large partitions and coalescing small ones.
        """
        df = df.select(self.schema.names).hint("rebalance", *self.partition_by)
        sort_cols = [*self.partition_by, *self.sort_by]
        return df.sortWithinPartitions(sort_cols) if self.sort_by else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(*self.partition_by)

    @cached_property
    def _root(self) -> HadoopPath:
        return HadoopPath(self.spark, self.location)

    def _path(self, relative_path: str) -> HadoopPath:
        return self._root / relative_path

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else str(value).lower()}"
            for name, value in zip(self.partition_by, partition, strict=True)
        )

    def _leaves(self, base_path: HadoopPath) -> list[str]:
        """List leaf partition directories relative to ``base_path``; ``[""]`` if unpartitioned."""
        partition_dirs = [""]
        for _ in self.partition_by:
            partition_dirs = [
                f"{parent}/{name}".lstrip("/")
                for parent in partition_dirs
                for name in (base_path / parent).names()
            ]
        return partition_dirs
