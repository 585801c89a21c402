"""Merge-on-read tables backed by an append-only changelog."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playtally.sources.scratch import materialize
from playtally.sources.tables import BatchChangeId, StoredTable


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read view of the changelog stored in ``changes``."""

    changes: StoredTable
    merge: Callable[[DataFrame], DataFrame]
    """Reduces the changes in any set of complete partitions to a smaller, equivalent set."""
    present: Callable[[DataFrame], DataFrame] = lambda merged_df: merged_df
    """Transforms merged changes into the rows returned to readers."""

    def read(self) -> DataFrame:
        """Return the current rows as of the latest committed micro-batch."""
        return self.present(self.merge(self.changes.read()))

    def append(self, df: DataFrame, change: BatchChangeId) -> None:
        """Append a micro-batch idempotently, then compact the affected partitions if needed."""
        df = materialize(df, self.changes.spark)
        self.changes.append(df, change)
        self.changes.compact(self.changes.count_by_partition(df), merge=self.merge)
