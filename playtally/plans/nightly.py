"""Nightly pipeline: expire segments, delete orphan manifests, load content, write playbacks.

There is no transaction across tables. Instead, each write is atomic and, under the default
policy, idempotent, so rerunning the same date recovers from a failure at any stage.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playtally.functions.times import RETENTION_DAYS, date_range, run_dates
from playtally.operators.catalog import missing_content
from playtally.operators.cleanup import RetentionMode, is_expired
from playtally.operators.days import filter_day
from playtally.operators.playbacks import require_integer_lengths, to_playbacks
from playtally.plans.audit import RunAudit
from playtally.plans.catalog_load import OnError, prepare_load, write_catalog_load
from playtally.plans.deletes import OrphanPurge, expire_segments, plan_orphan_purge
from playtally.plans.playback_load import WriteMode, write_playbacks
from playtally.plans.summary import (
    RunOutcome,
    run_summary,
    summary_json,
    warehouse_sizes,
)
from playtally.sources.objects import ObjectStore
from playtally.sources.scratch import scratch_scope
from playtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class SegmentsExpired(RuntimeError):
    """The target day has manifests but no segments, so a run would delete them all as orphans."""


@dataclass(frozen=True)
class RunPolicy:
    """Run settings for invalid input handling, playback write mode and segment retention."""

    on_error: OnError = OnError.QUARANTINE
    strict_lengths: bool = False
    write_mode: WriteMode = WriteMode.REPLACE_DAY
    force: bool = False
    """Run even if the target day's segments have expired."""
    retention: RetentionMode = RetentionMode.EXACT
    retention_days: int = RETENTION_DAYS
    list_ids: bool = False
    """List the loaded ids in the summary instead of counting them. They must fit in one row."""


REPEATABLE = RunPolicy()
"""Quarantines invalid documents, gives invalid lengths null watch time, and overwrites the day."""

STRICT = RunPolicy(
    OnError.ABORT,
    strict_lengths=True,
    write_mode=WriteMode.APPEND,
    force=True,
    list_ids=True,
)
"""Loads content all-or-nothing, fails on invalid lengths, and appends. Reruns add duplicates."""


def _log_table_written(table: str) -> None:
    log.info("nightly run: %s written", table)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


class NightlyRun:
    """A single attempt of the nightly pipeline for a given run date and warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        routes: DataFrame,
        store: ObjectStore,
        run_date: date,
        policy: RunPolicy = REPEATABLE,
    ) -> None:
        self._warehouse = warehouse
        self._routes = routes
        self._store = store
        self._policy = policy
        self._audit = RunAudit(warehouse, run_date)
        self.outcome = RunOutcome(*run_dates(run_date, policy.retention_days))
        self.report: DataFrame | None = None

    def run(
        self, after_write: Callable[[str], None] = _log_table_written
    ) -> RunOutcome:
        """Run all stages, calling ``after_write`` with each table's name after its stage completes.

        Orphan manifests are filtered out up front but deleted last, so a run that fails on an
        invalid segment length leaves both manifests and playbacks unchanged.
        """
        if not self._policy.force:
            self._require_segments()
        self._expire_segments()
        after_write("segments")
        purge = self._find_orphans()
        self._load_content(purge)
        after_write("catalog")
        self._write_playbacks(purge)
        after_write("playbacks")
        self._delete_orphans(purge)
        after_write("manifests")
        self._audit.finish(manifests_kept=purge.found - purge.deleted)
        return self.outcome

    def run_and_report(self) -> DataFrame:
        """Call :meth:`run`, append the JSON report to ``run_reports`` and return the summary row.

        The JSON report is also available as ``report``. If the run fails, the report records the
        error and the partial counts, and the exception is re-raised.
        """
        try:
            self.run()
        except Exception as error:
            self.outcome.run_error = _format_error(error)
            raise
        finally:
            table_sizes = warehouse_sizes(self._warehouse)
            summary = run_summary(
                self._warehouse.spark, self.outcome, table_sizes, self._policy.list_ids
            )
            self.report = summary_json(summary, self.outcome)
            self._warehouse.run_reports.append(self.report)
        return summary

    def _require_segments(self) -> None:
        day = self.outcome.target_date
        expiry_condition = is_expired(self.outcome.purge_date, self._policy.retention)
        if (
            filter_day(self._warehouse.segments.read(), day)
            .filter(~expiry_condition)
            .isEmpty()
            and not filter_day(self._warehouse.manifests.read(), day).isEmpty()
        ):
            raise SegmentsExpired(
                f"{day} has manifests but no segments; force the run to go on"
            )

    def _expire_segments(self) -> None:
        policy = self._policy
        outcome = self.outcome
        segments = self._warehouse.segments
        outcome.segments_deleted = expire_segments(
            segments,
            outcome.run_date,
            policy.retention_days,
            policy.retention,
            self._audit.change,
        )

    def _find_orphans(self) -> OrphanPurge:
        segments = self._warehouse.segments.read()
        purge = plan_orphan_purge(
            self._warehouse.manifests, segments, self.outcome.target_date
        )
        self.outcome.manifests_found = purge.found
        return purge

    def _load_content(self, purge: OrphanPurge) -> None:
        outcome = self.outcome
        on_error = self._policy.on_error
        missing_ids = missing_content(purge.survivors(), self._warehouse.catalog.read())
        try:
            load = prepare_load(missing_ids, self._routes, self._store, on_error)
        except (PySparkException, Py4JJavaError) as error:
            # In ABORT mode, an object store outage is like any other load error: nothing is loaded.
            if on_error != OnError.ABORT:
                raise
            outcome.catalog_error = _format_error(error)
            return
        if load.loaded:
            self._audit.list_content(load.loaded_ids)
        write_catalog_load(self._warehouse, load, self._audit.change)
        outcome.record_load(load)
        self._audit.note(content_rejected=sum(load.rejects.values()))

    def _write_playbacks(self, purge: OrphanPurge) -> None:
        warehouse, policy = self._warehouse, self._policy
        if policy.strict_lengths:
            require_integer_lengths(purge.kept)
        playbacks = to_playbacks(purge.kept, warehouse.catalog.read())
        write_stats = write_playbacks(
            playbacks, warehouse.playbacks, purge.day, policy.write_mode
        )
        self.outcome.playbacks_written = write_stats.playbacks_written
        self._audit.note(**write_stats._asdict())

    def _delete_orphans(self, purge: OrphanPurge) -> None:
        purge.apply(self._audit.change)
        self.outcome.manifests_deleted = purge.deleted


def catch_up(
    warehouse: Warehouse,
    routes: DataFrame,
    store: ObjectStore,
    first: date,
    last: date,
    policy: RunPolicy = REPEATABLE,
    after_write: Callable[[str], None] = _log_table_written,
) -> DataFrame:
    """Run every date from ``first`` through ``last`` that has no audit row yet, in order.

    Runs are forced, so they proceed even if segments have expired. Returns the audit rows for
    the date range.
    """
    in_range = col("run_date").between(first, last)
    completed_dates = {
        row.run_date for row in warehouse.run_audit.read().filter(in_range).collect()
    }
    forced_policy = replace(policy, force=True)
    for run_date in date_range(first, last):
        if run_date not in completed_dates:
            with scratch_scope():
                NightlyRun(warehouse, routes, store, run_date, forced_policy).run(
                    after_write
                )
    return warehouse.run_audit.read().filter(in_range)
