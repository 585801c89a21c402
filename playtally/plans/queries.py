"""Dry runs of the jobs: each runs on a scratch copy of a snapshot and returns the result."""

from contextlib import suppress
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playtally import schemas
from playtally.functions.times import RETENTION_DAYS
from playtally.operators.catalog import (
    fetch_and_validate_content,
    missing_content,
    select_rejected,
)
from playtally.operators.cleanup import RetentionMode
from playtally.operators.playbacks import daily_playbacks
from playtally.plans import (
    catalog_load,
    deletes,
    ingest,
    nightly,
    playback_load,
    repairs,
)
from playtally.plans.archive import archive_logs, build_archive_report
from playtally.plans.bootstrap import NIGHTLY_TABLES, create_scratch_warehouse
from playtally.plans.client_totals import merge_client_totals, totals_table
from playtally.plans.erasure import (
    find_operator_clients,
    erase_clients,
    build_erasure_report,
)
from playtally.plans.statements import (
    export_statements,
    monthly_statements,
    read_statements,
)
from playtally.scaling.joins import skew_safe_join
from playtally.sources.scratch import materialize, create_scratch_folder
from playtally.sources.snapshot import DEFAULT_DAY, DEFAULT_RUN_DATE, Snapshot

DEFAULT_DEPARTING_OPERATOR = "qentacable"


class _SimulatedCrash(Exception):
    """Raised between two writes to simulate a killed process."""


def _create_scratch_run(
    snapshot: Snapshot, run_date: date, policy: nightly.RunPolicy
) -> nightly.NightlyRun:
    warehouse = create_scratch_warehouse(snapshot, *NIGHTLY_TABLES)
    return nightly.NightlyRun(
        warehouse, snapshot.routes, snapshot.store, run_date, policy
    )


def daily_run(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the summary of a strict nightly run (all-or-nothing content load, append mode)."""
    return _create_scratch_run(
        Snapshot(spark, folder), run_date, nightly.STRICT
    ).run_and_report()


def run_summary(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the summary of an idempotent nightly run, which quarantines invalid content."""
    return _create_scratch_run(
        Snapshot(spark, folder), run_date, nightly.REPEATABLE
    ).run_and_report()


def summary_json(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the JSON report of a strict nightly run, including any catalog load error."""
    run = _create_scratch_run(Snapshot(spark, folder), run_date, nightly.STRICT)
    run.run_and_report()
    return run.report


def daily_run_restart(
    spark: SparkSession,
    folder: str,
    run_date: date = DEFAULT_RUN_DATE,
    stop_after: str = "catalog",
) -> DataFrame:
    """Return the target day's playbacks after a simulated crash, a restart and one more rerun."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, *NIGHTLY_TABLES)
    create_run = partial(
        nightly.NightlyRun, warehouse, snapshot.routes, snapshot.store, run_date
    )

    def simulate_crash(table: str) -> None:
        if table == stop_after:
            raise _SimulatedCrash

    with suppress(_SimulatedCrash):
        create_run().run(after_write=simulate_crash)
    create_run().run()
    day = create_run().run().target_date
    return warehouse.playbacks.read([(day,)]).select(schemas.PLAYBACKS.names)


def daily_run_catch_up(
    spark: SparkSession, folder: str, last: date = DEFAULT_RUN_DATE, nights: int = 5
) -> DataFrame:
    """Catch up on the missed nightly runs through ``last`` and return their audit rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, *NIGHTLY_TABLES)
    first = last - timedelta(nights - 1)
    return nightly.catch_up(warehouse, snapshot.routes, snapshot.store, first, last)


def log_ingest_by_day(spark: SparkSession, folder: str, loads: int = 2) -> DataFrame:
    """Ingest the manifest and segment logs and return daily volumes. Ingestion is idempotent."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot)
    for _ in range(loads):
        ingest.ingest_logs(
            warehouse, snapshot.path("manifests"), snapshot.path("segments")
        )
    return ingest.summarize_log_volumes(warehouse)


def segment_retention(
    spark: SparkSession,
    folder: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete the purge date's segments and summarize the remaining segments per manifest id."""
    segments_table = create_scratch_warehouse(
        Snapshot(spark, folder), "segments"
    ).segments
    deletes.expire_segments(segments_table, run_date, days)
    return (
        segments_table.read()
        .groupBy("manifest_id")
        .agg(
            count("*").alias("segments_left"),
            F.min("event_time").alias("least_time"),
            F.max("event_time").alias("greatest_time"),
        )
    )


def segment_retention_through(
    spark: SparkSession,
    folder: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return daily segment counts before and after deleting all days through the purge date."""
    segments_table = create_scratch_warehouse(
        Snapshot(spark, folder), "segments"
    ).segments

    def count_by_date(count_column: str) -> DataFrame:
        return (
            segments_table.read()
            .groupBy("event_date")
            .agg(count("*").alias(count_column))
        )

    counts_before = materialize(count_by_date("segments_before"))
    deletes.expire_segments(segments_table, run_date, days, RetentionMode.THROUGH)
    deleted_count = col("segments_before") - col("segments_left")
    return (
        skew_safe_join(
            counts_before,
            count_by_date("segments_left"),
            "event_date",
            match_nulls=True,
        )
        .fillna(0)
        .select(
            "event_date",
            "segments_before",
            deleted_count.alias("segments_deleted"),
            "segments_left",
        )
    )


def orphan_manifest_purge(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the manifest table after deleting the day's requests with no matching segment."""
    snapshot = Snapshot(spark, folder)
    manifests_table = create_scratch_warehouse(snapshot, "manifests").manifests
    deletes.delete_orphans(manifests_table, snapshot.segments, day)
    return manifests_table.read().select(schemas.MANIFESTS.names)


def manifest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined manifests, which would fail or distort a run, with all reasons."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot)
    _, quarantine_table = ingest.split_manifests(
        warehouse, snapshot.manifests, snapshot.routes
    )
    return quarantine_table.read()


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the missing content and return the newly inserted catalog rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, "catalog")
    load = catalog_load.refresh_catalog(
        warehouse, snapshot.manifests, snapshot.routes, snapshot.store
    )
    return skew_safe_join(
        warehouse.catalog.read(), load.loaded_ids, "content_id", "left_semi"
    )


def append_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Append the missing content and return the full catalog."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, "catalog")
    catalog_load.refresh_catalog(
        warehouse, snapshot.manifests, snapshot.routes, snapshot.store
    )
    return warehouse.catalog.read()


def catalog_refresh_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine missing content that can't be loaded and return it with its first error reason."""
    snapshot = Snapshot(spark, folder)
    quarantine_table = create_scratch_warehouse(snapshot).quarantine
    missing_ids = missing_content(snapshot.manifests, snapshot.catalog)
    validation_results = fetch_and_validate_content(
        missing_ids, snapshot.routes, snapshot.store
    )
    return quarantine_table.create(select_rejected(validation_results)).read()


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current documents and return the catalog with each row's merge ``action``."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, "catalog")
    actions = catalog_load.upsert_catalog(
        warehouse, snapshot.manifests, snapshot.routes, snapshot.store
    )
    return skew_safe_join(warehouse.catalog.read(), actions, "content_id").fillna(
        "kept", "action"
    )


def write_playbacks(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Append the day's playbacks and return the playback table's daily totals."""
    snapshot = Snapshot(spark, folder)
    table = create_scratch_warehouse(snapshot, "playbacks").playbacks
    playbacks = daily_playbacks(
        snapshot.manifests, snapshot.segments, snapshot.catalog, day
    )
    playback_load.write_playbacks(playbacks, table, day, playback_load.WriteMode.APPEND)
    return playback_load.compute_daily_totals(table.read())


def playbacks_backfill(
    spark: SparkSession,
    folder: str,
    last: date = DEFAULT_DAY,
    days: int = 8,
    force: bool = False,
) -> DataFrame:
    """Backfill ``days`` days of playbacks through ``last`` and return the result for each day."""
    snapshot = Snapshot(spark, folder)
    table = create_scratch_warehouse(snapshot, "playbacks").playbacks
    first = last - timedelta(days - 1)
    return playback_load.backfill(
        snapshot.manifests,
        snapshot.segments,
        snapshot.catalog,
        table,
        first,
        last,
        force,
    )


def playback_metadata_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the playback table after backfilling missing metadata from the current catalog."""
    snapshot = Snapshot(spark, folder)
    table = create_scratch_warehouse(snapshot, "playbacks").playbacks
    repairs.repair_metadata(table, snapshot.catalog)
    return table.read().select(schemas.PLAYBACKS.names)


def playback_rerun_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate loads and return each day's inferred load count and remaining totals."""
    return repairs.repair_reruns(
        create_scratch_warehouse(Snapshot(spark, folder), "playbacks").playbacks
    )


def client_totals_merge(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY, merges: int = 2
) -> DataFrame:
    """Return each client's lifetime totals after merging in ``day``. The merge is idempotent."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot)
    historical_playbacks = snapshot.playbacks.withColumn(
        "event_date", lit(None).cast("date")
    )
    merge_client_totals(warehouse, historical_playbacks)
    playbacks = daily_playbacks(
        snapshot.manifests, snapshot.segments, snapshot.catalog, day
    )
    for _ in range(merges):
        merge_client_totals(warehouse, playbacks, day)
    return totals_table(warehouse).read()


def client_erasure(
    spark: SparkSession, folder: str, mso: str = DEFAULT_DEPARTING_OPERATOR
) -> DataFrame:
    """Erase an operator's clients and report the deleted and remaining data per table and day."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, "manifests", "segments", "playbacks")
    clients = find_operator_clients(snapshot.manifests, snapshot.playbacks, mso)
    return build_erasure_report(warehouse, erase_clients(warehouse, clients))


def log_archive(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE, runs: int = 2
) -> DataFrame:
    """Archive the logs and report rows moved and playbacks rebuilt per day. Reruns are no-ops."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, "manifests", "segments")
    for _ in range(runs):
        archive_logs(warehouse, run_date)
    return build_archive_report(warehouse, snapshot.catalog)


def channel_monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Export each channel's monthly statements to CSV and read them back."""
    export_path = create_scratch_folder(spark)
    export_statements(
        monthly_statements(Snapshot(spark, folder).playbacks), export_path
    )
    return read_statements(spark, export_path)
