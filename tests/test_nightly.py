"""End-to-end tests of nightly runs against a row-by-row reference implementation."""

import json
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from playtally import schemas
from playtally.functions.times import date_range
from playtally.operators.playbacks import InvalidSegmentLength
from playtally.plans import queries as jobs
from playtally.plans.audit import RunAudit
from playtally.plans.bootstrap import import_snapshot
from playtally.plans.nightly import (
    STRICT,
    NightlyRun,
    RunPolicy,
    SegmentsExpired,
    catch_up,
)
from playtally.sources.objects import ObjectFolder
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import StoredTable
from tests.awkward import ROUTES, make_document
from tests.brute_force import ReferenceService
from tests.stops import SimulatedCrash, stop_at
from tests.support import assert_rows_equal, rows, write_snapshot

RUN_DATE, DAY = date(2024, 3, 2), date(2024, 3, 1)


def open_run(warehouse, folder):
    """Import the snapshot into the warehouse and return a NightlyRun factory for it."""
    snapshot = Snapshot(warehouse.spark, folder)
    import_snapshot(snapshot, warehouse)
    return partial(NightlyRun, warehouse, snapshot.routes, snapshot.store)


def crash_after_write(table_name, times=1):
    written_tables = []

    def after_write(written_table):
        written_tables.append(written_table)
        if written_tables.count(table_name) == times:
            raise SimulatedCrash

    return after_write


def inject_table_failure(table, method, error=SimulatedCrash):
    """Patch a StoredTable method to raise for the given table only."""
    original_method = getattr(StoredTable, method)

    def failing_method(self, *args):
        if self.location == table.location:
            raise error
        return original_method(self, *args)

    return patch.object(StoredTable, method, failing_method)


def assert_matches_uninterrupted_run(warehouse, folder):
    reference = ReferenceService(folder)
    expected = reference.run(RUN_DATE)
    assert_rows_equal(
        warehouse.segments.read().select(schemas.SEGMENTS.names), reference.segments
    )
    assert_rows_equal(
        warehouse.manifests.read().select(schemas.MANIFESTS.names), reference.manifests
    )
    assert_rows_equal(warehouse.catalog.read(), reference.catalog)
    assert_rows_equal(
        warehouse.loaded_content.read(),
        [(id_, RUN_DATE) for id_ in expected["loaded_ids"]],
    )
    assert_rows_equal(
        warehouse.quarantine.read(), reference.rejects(reference.missing())
    )
    assert_rows_equal(
        warehouse.playbacks.read([(DAY,)]).drop("event_date"), expected["written"]
    )
    audit_df = warehouse.run_audit.read()
    assert_rows_equal(audit_df, [[expected[name] for name in audit_df.columns]])


def write_minimal_snapshot(folder, length="6", segment_time="2024-03-01 10:00:01"):
    """Write a snapshot with one played and one unplayed manifest.

    Its only XML document declares a different content ID from the one used to look it up.
    """
    common_fields = ("2024-03-01 10:00:00", "XA", "cable", "tv", "c=u1")
    return write_snapshot(
        folder,
        manifests=[
            ("played", *common_fields, "i=AAAAAA13a", length),
            ("unplayed", *common_fields, "i=x", "6s"),
        ],
        segments=[("played", segment_time), ("old", "2024-02-28 10:00:00")],
        routes=ROUTES,
        xml_objects=[
            ("bucket-a", "R&D/AAAAAA13a/AAAAAA13a.xml", make_document("other"))
        ],
    )


@pytest.mark.parametrize(
    ("query", "strict"), [(jobs.daily_run, True), (jobs.run_summary, False)]
)
def test_summary_counts_every_stage(spark, awkward, query, strict):
    expected = ReferenceService(awkward).run(RUN_DATE, strict)
    summary_df = query(spark, awkward)
    assert_rows_equal(summary_df, [[expected[name] for name in summary_df.columns]])


def test_report_lists_summary_fields_in_order_then_catalog_error(spark, small):
    expected = ReferenceService(small).run(RUN_DATE, strict=True)
    report = json.loads(jobs.summary_json(spark, small).first().report)
    assert report.popitem()[1].startswith("batch discarded")
    assert (
        list(report) == [name for name in expected if name in report]
        and len(report) == 13
    )
    assert report == json.loads(
        json.dumps({name: expected[name] for name in report}, default=str)
    )


def test_strict_run_stores_declared_id_and_appends_duplicates_on_rerun(
    warehouse, tmp_path
):
    make_run = open_run(warehouse, write_minimal_snapshot(tmp_path / "snapshot"))
    assert make_run(RUN_DATE, STRICT).run_and_report().first().loaded_ids == [
        "AAAAAA13a"
    ]
    make_run(RUN_DATE, STRICT).run()
    assert rows(warehouse.catalog.read().select("content_id")) == [("other",)] * 2
    assert (
        rows(warehouse.playbacks.read().select("title", "watched_seconds"))
        == [(None, 6)] * 2
    )


def test_invalid_segment_length_fails_strict_run_and_is_reported(warehouse, tmp_path):
    make_run = open_run(
        warehouse, write_minimal_snapshot(tmp_path / "snapshot", length="6.0")
    )
    with pytest.raises(InvalidSegmentLength):
        make_run(RUN_DATE, STRICT).run_and_report()
    report = json.loads(warehouse.run_reports.read().first().report)
    assert "'6.0'" in report["run_error"]
    row_counts = [
        report[f"{table}_rows"]
        for table in ("segment", "manifest", "catalog", "playback")
    ]
    assert row_counts == [1, 2, 1, 0]
    assert warehouse.run_audit.read().isEmpty()


def test_strict_run_continues_when_object_store_is_unreachable(
    spark, warehouse, tmp_path
):
    snapshot = Snapshot(spark, write_minimal_snapshot(tmp_path / "snapshot"))
    import_snapshot(snapshot, warehouse)
    unreachable_store = ObjectFolder("unreachable://store")
    result = NightlyRun(
        warehouse, snapshot.routes, unreachable_store, RUN_DATE, STRICT
    ).run()
    assert "unreachable" in result.catalog_error and result.playbacks_written == 1


def test_day_with_expired_segments_is_rejected_before_any_write(warehouse, tmp_path):
    folder = write_minimal_snapshot(
        tmp_path / "snapshot", length="6.0", segment_time="2024-03-02 00:00:01"
    )
    make_run = open_run(warehouse, folder)
    with pytest.raises(SegmentsExpired):
        make_run(RUN_DATE).run()
    assert warehouse.segments.read().count() == warehouse.manifests.read().count() == 2
    make_run(RUN_DATE, RunPolicy(force=True)).run()
    assert rows(warehouse.playbacks.read().select("watched_seconds")) == [(None,)]


def test_run_recovers_from_a_crash_after_each_write(warehouse, awkward):
    make_run = open_run(warehouse, awkward)
    for table_name in ("segments", "catalog", "playbacks", "manifests"):
        with pytest.raises(SimulatedCrash):
            make_run(RUN_DATE).run(crash_after_write(table_name))
    make_run(RUN_DATE).run()
    assert_matches_uninterrupted_run(warehouse, awkward)


def test_run_recovers_from_a_crash_during_each_write(warehouse, awkward):
    make_run = open_run(warehouse, awkward)
    for table_name in ("segments", "catalog", "playbacks", "manifests"):
        with pytest.raises(SimulatedCrash), inject_table_failure(
            getattr(warehouse, table_name), "_publish"
        ):
            make_run(RUN_DATE).run()
    with pytest.raises(SimulatedCrash), stop_at(RunAudit, "note"):
        make_run(RUN_DATE).run()
    make_run(RUN_DATE).run()
    assert_matches_uninterrupted_run(warehouse, awkward)


def test_catalog_write_error_propagates_even_in_strict_mode(warehouse, tmp_path):
    make_run = open_run(warehouse, write_minimal_snapshot(tmp_path / "snapshot"))
    disk_full_patch = inject_table_failure(
        warehouse.catalog, "_publish", PySparkException("no space left")
    )
    with pytest.raises(PySparkException, match="no space"), disk_full_patch:
        make_run(RUN_DATE, STRICT).run(crash_after_write("catalog"))


def test_daily_run_restart_returns_same_playbacks_as_single_run(spark, awkward):
    assert_rows_equal(
        jobs.daily_run_restart(spark, awkward),
        ReferenceService(awkward).run(RUN_DATE)["written"],
    )


def test_catch_up_matches_sequential_nightly_runs(spark, awkward):
    reference = ReferenceService(awkward)
    expected_runs = [
        reference.run(run_date) for run_date in date_range(date(2024, 2, 27), RUN_DATE)
    ]
    audit_df = jobs.daily_run_catch_up(spark, awkward)
    assert_rows_equal(
        audit_df, [[run[name] for name in audit_df.columns] for run in expected_runs]
    )


def test_catch_up_resumes_from_first_incomplete_run(spark, warehouse, tmp_path):
    snapshot = Snapshot(spark, write_minimal_snapshot(tmp_path / "snapshot"))
    import_snapshot(snapshot, warehouse)
    run_catch_up = partial(
        catch_up, warehouse, snapshot.routes, snapshot.store, DAY, RUN_DATE
    )
    with pytest.raises(SimulatedCrash):
        run_catch_up(after_write=crash_after_write("segments", times=2))
    written_tables = []
    audit_df = run_catch_up(after_write=written_tables.append)
    assert written_tables == ["segments", "catalog", "playbacks", "manifests"]
    assert_rows_equal(
        audit_df.select("run_date", "playbacks_written"), [(DAY, 0), (RUN_DATE, 1)]
    )
