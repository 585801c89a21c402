"""The audit record for a nightly run, which stays accurate across interruptions and retries."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playtally.sources.warehouse import Warehouse


class RunAudit:
    """Collects the metrics for one attempt at a run date.

    A retried delete or load skips work that is already committed. Those row counts are therefore
    recorded in each table's journal, atomically with the change, and summed across all attempts.
    """

    def __init__(self, warehouse: Warehouse, run_date: date) -> None:
        self._warehouse = warehouse
        self._run_date = run_date
        self._figures: dict[str, object] = {"run_date": run_date}
        self.change = f"run-{run_date}-{uuid4().hex}"

    def note(self, **counts: int) -> None:
        """Record counts that are fully recomputed on every attempt."""
        self._figures |= counts

    def list_content(self, content_ids: DataFrame) -> None:
        """Add the ids about to be loaded to the run date's ``loaded_content``, deduplicated."""
        table = self._warehouse.loaded_content
        partitions = [(self._run_date,)]
        new_rows = content_ids.withColumn("run_date", lit(self._run_date))
        table.replace(
            table.read(partitions).unionByName(new_rows).distinct(), partitions
        )

    def finish(self, manifests_kept: int) -> None:
        """Write the audit row to mark the run date as complete, unless it already has one."""
        warehouse = self._warehouse
        run_id = f"run-{self._run_date}"
        orphan_count = warehouse.manifests.tally(run_id)
        self.note(
            segments_deleted=warehouse.segments.tally(run_id),
            content_loaded=warehouse.catalog.tally(run_id),
            manifests_deleted=orphan_count,
            manifests_found=manifests_kept + orphan_count,
        )
        columns = [
            lit(self._figures.get(field.name)).cast(field.dataType).alias(field.name)
            for field in warehouse.run_audit.schema
        ]
        warehouse.run_audit.append(
            warehouse.spark.range(0, 1, 1, 1).select(columns), run_id
        )
