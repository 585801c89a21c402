"""Idempotency tests for ingestion, repairs, merges and exports."""

import csv
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list

from playtally import schemas
from playtally.operators.queries import daily_playbacks
from playtally.plans.archive import (
    archive_logs,
    build_archive_report,
    rebuild_playbacks,
)
from playtally.plans.bootstrap import import_snapshot
from playtally.plans.client_totals import (
    correct_day,
    ledger_table,
    merge_client_totals,
    totals_table,
)
from playtally.plans.erasure import erase_clients
from playtally.plans.ingest import ingest_logs, summarize_log_volumes, split_manifests
from playtally.plans.repairs import repair_metadata, repair_reruns
from playtally.plans.statements import STATEMENTS, export_statements, read_statements
from playtally.session import setting
from playtally.sources.snapshot import SchemaMismatch, Snapshot
from playtally.sources.tables import StoredTable
from playtally.sources.warehouse import Warehouse, by_day, by_log_partition
from tests.awkward import EDGE_CASE_STRINGS
from tests.stops import SimulatedCrash, stop_at
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    list_input_files,
    make_df,
    rows,
    write_snapshot,
)

JANUARY = date(2024, 1, 5)
MARCH = date(2024, 3, 1)


def make_playbacks_df(spark, *records):
    row_dicts = [
        {"client_id": c, "event_time": time, "watched_seconds": s}
        for c, time, s in records
    ]
    return make_df(spark, row_dicts, schemas.PLAYBACKS)


def test_ingest_loads_each_file_once(warehouse, empty, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    records = [("m", "2024-03-01 10:00:00"), ("m", "2024-03-01 10:00:00"), (None, "-")]
    for name in ("first", "second", "second"):
        pq.write_table(
            make_arrow_table(records, schemas.SEGMENTS), input_dir / f"{name}.parquet"
        )
        ingest_logs(warehouse, f"{empty}/manifests.parquet", str(input_dir))
    assert_rows_equal(
        summarize_log_volumes(warehouse),
        [("segments", date(2024, 3, 1), 4, 1, 0), ("segments", None, 2, 0, 2)],
    )


def test_ingest_skips_loaded_files_across_equivalent_paths_and_warehouses(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    empty_dir = tmp_path / "nothing"
    for folder in (input_dir, empty_dir):
        folder.mkdir()
    pq.write_table(
        make_arrow_table([("first", None)], schemas.SEGMENTS),
        input_dir / "a [1].parquet",
    )
    with pytest.raises(SimulatedCrash), stop_at(StoredTable, "append"):
        ingest_logs(warehouse, str(empty_dir), str(input_dir))
    for input_path in (str(input_dir), input_dir.as_uri(), f"{empty_dir}/../inbox/"):
        ingest_logs(warehouse, str(empty_dir), input_path)
    pq.write_table(
        make_arrow_table([("second", None)], schemas.SEGMENTS), input_dir / "b.parquet"
    )
    new_warehouse = Warehouse(
        spark, str(tmp_path / "new"), {"segments": warehouse.segments.location}
    )
    ingest_logs(new_warehouse, str(empty_dir), str(input_dir))
    assert_rows_equal(
        warehouse.segments.read().select("manifest_id"), [("first",), ("second",)]
    )


def test_ingest_writes_nothing_on_schema_mismatch(warehouse, awkward, tmp_path):
    pq.write_table(pa.table({"manifest_id": [1]}), tmp_path / "segments.parquet")
    with pytest.raises(
        SchemaMismatch, match="manifest_id is bigint.*event_time is absent"
    ):
        ingest_logs(
            warehouse,
            f"{awkward}/manifests.parquet",
            str(tmp_path / "segments.parquet"),
        )
    assert not Path(warehouse.root).exists()


def test_one_invalid_file_rejects_the_whole_batch(warehouse, tmp_path):
    manifests_dir = tmp_path / "no manifests"
    segments_dir = tmp_path / "new segments"
    for input_dir in (manifests_dir, segments_dir):
        input_dir.mkdir()
    pq.write_table(
        make_arrow_table([("m", None)], schemas.SEGMENTS), segments_dir / "a.parquet"
    )
    pq.write_table(pa.table({"manifest_id": ["m"]}), segments_dir / "b.parquet")
    with pytest.raises(SchemaMismatch, match="b.parquet: event_time is absent"):
        ingest_logs(warehouse, str(manifests_dir), str(segments_dir))
    assert warehouse.segments.read().isEmpty()


def test_split_manifests_preserves_all_rows(spark, warehouse, awkward):
    snapshot = Snapshot(spark, awkward)
    valid, invalid = split_manifests(warehouse, snapshot.manifests, snapshot.routes)
    assert_rows_equal(
        valid.read().union(invalid.read().drop("reasons")), snapshot.manifests
    )


def test_metadata_repair_is_idempotent(spark, warehouse, awkward):
    snapshot = Snapshot(spark, awkward)
    table = import_snapshot(snapshot, warehouse, "playbacks").playbacks
    assert repair_metadata(table, snapshot.catalog) > 0
    repaired_files = list_input_files(table)
    assert repair_metadata(table, snapshot.catalog) == 0
    assert list_input_files(table) == repaired_files


def test_rerun_repair_rewrites_only_partitions_with_duplicate_loads(
    spark, warehouse, awkward
):
    table = import_snapshot(Snapshot(spark, awkward), warehouse, "playbacks").playbacks
    unaffected_files = list_input_files(table, (date(2024, 1, 7),), (None,))
    assert (date(2024, 1, 8), 3) in rows(
        repair_reruns(table).select("event_date", "loads")
    )
    assert list_input_files(table, (date(2024, 1, 7),), (None,)) == unaffected_files
    assert (
        repair_reruns(table).filter("loads > 1 OR rows_before != rows_after").isEmpty()
    )


def test_interrupted_or_repeated_merge_applies_batch_exactly_once(spark, warehouse):
    initial_df = make_playbacks_df(
        spark, ("old", "2024-01-05", 10), ("", "-", 1), ("x", "-", 0)
    )
    merge_client_totals(warehouse, initial_df, JANUARY)
    batch_df = make_playbacks_df(
        spark, ("old", "2024-03-01", 5), ("old", "2024-03-01", 5), ("new", "-", 7)
    )
    for publishes_before_crash in range(2):
        with pytest.raises(SimulatedCrash), stop_at(
            StoredTable, "_publish", publishes_before_crash
        ):
            merge_client_totals(warehouse, batch_df, MARCH)
    assert not merge_client_totals(warehouse, batch_df, MARCH)
    expected = [("old", 3, 20, JANUARY, MARCH), ("new", 1, 7, None, None)]
    assert_rows_equal(totals_table(warehouse).read(), expected)


def test_replacing_or_retracting_a_merged_day_corrects_totals(spark, warehouse):
    totals = totals_table(warehouse)
    correct_day(warehouse, JANUARY, make_playbacks_df(spark, ("old", "2024-01-05", 10)))
    correct_day(
        warehouse,
        MARCH,
        make_playbacks_df(spark, ("old", "2024-03-01", 5), ("gone", "-", 1)),
    )
    corrected_df = make_playbacks_df(
        spark, ("old", "2024-03-01", 8), ("new", "2024-03-01", 2)
    )
    assert [correct_day(warehouse, MARCH, corrected_df) for _ in range(2)] == [
        True,
        False,
    ]
    assert_rows_equal(
        totals.read(), [("old", 2, 18, JANUARY, MARCH), ("new", 1, 2, MARCH, MARCH)]
    )
    assert correct_day(warehouse, MARCH, make_playbacks_df(spark))
    assert_rows_equal(totals.read(), [("old", 1, 10, JANUARY, JANUARY)])


def test_erasure_recovers_from_a_crash_during_each_write(spark, warehouse, tmp_path):
    manifest_clients = [
        ("own", "c=gone"),
        ("shared", "x=gone"),
        ("shared", "c=stays"),
        (None, "c=gone"),
    ]
    folder = write_snapshot(
        tmp_path / "snapshot",
        manifests=[
            {"manifest_id": m, "client_raw": c}
            for m, c in [*manifest_clients, ("blank", "c=")]
        ],
        segments=[
            (manifest_id, "2024-03-01")
            for manifest_id in ("own", "shared", "blank", None)
        ],
        playback_history=[
            {"client_id": c, "watched_seconds": 6} for c in ("gone", "stays", "")
        ],
    )
    import_snapshot(Snapshot(spark, folder), warehouse)
    clients_df = make_df(
        spark, [("gone",), ("gone",), ("",), (None,)], "client_id string"
    )
    for publishes_before_crash in (0, 1, 1):
        with pytest.raises(SimulatedCrash), stop_at(
            StoredTable, "_publish", publishes_before_crash
        ):
            erase_clients(warehouse, clients_df)
    assert erase_clients(warehouse, clients_df).isEmpty()
    assert_rows_equal(
        warehouse.manifests.read().select("client_raw"), [("c=stays",), ("c=",)]
    )
    assert_rows_equal(
        warehouse.segments.read().select("manifest_id"),
        [("shared",), ("blank",), (None,)],
    )
    remaining_df = warehouse.playbacks.read().select("client_id", "watched_seconds")
    assert_rows_equal(remaining_df, [(None, 6), ("stays", 6), ("", 6)])


def test_erasure_preserves_file_grouping_and_row_order_of_other_clients(
    spark, warehouse
):
    def get_clients_by_file():
        identified_df = warehouse.playbacks.read().filter("client_id IS NOT NULL")
        return rows(
            identified_df.groupBy("_metadata.file_name").agg(collect_list("client_id"))
        )

    for prefix in "abc":
        records = [
            {"client_id": client} for client in (f"{prefix}2", "gone", f"{prefix}1")
        ]
        warehouse.playbacks.append(by_day(make_df(spark, records, schemas.PLAYBACKS)))
    before = dict(get_clients_by_file())
    with setting(spark, "spark.sql.files.openCostInBytes", "1g"):
        report_df = erase_clients(
            warehouse, make_df(spark, [("gone",)], "client_id string")
        )
    assert_rows_equal(report_df, [(None, 3, "playback_history")])
    assert sorted(dict(get_clients_by_file()).values()) == sorted(
        tuple(client for client in clients if client != "gone")
        for clients in before.values()
    )
    assert warehouse.playbacks.count() == 9


def test_erasure_removes_client_from_archive_and_totals(spark, warehouse, tmp_path):
    manifest_records = [
        ("own", "gone", JANUARY),
        ("shared", "stays", JANUARY),
        ("shared", "gone", MARCH),
    ]
    folder = write_snapshot(
        tmp_path / "snapshot",
        manifests=[
            {
                "manifest_id": m,
                "client_raw": f"c={c}",
                "event_time": str(d),
                "segment_seconds": "6",
            }
            for m, c, d in manifest_records
        ],
        segments=[(manifest_id, str(day)) for manifest_id, _, day in manifest_records],
    )
    catalog_df = import_snapshot(Snapshot(spark, folder), warehouse).catalog.read()
    archive_logs(warehouse, MARCH)
    merge_client_totals(
        warehouse, rebuild_playbacks(warehouse, catalog_df, JANUARY), JANUARY
    )

    clients_df = make_df(spark, [("gone",)], "client_id string")
    january_rows = [
        (JANUARY, 1, n)
        for n in ("archived_manifests", "archived_segments", "client_ledger")
    ]
    expected = [*january_rows, (None, 1, "client_totals"), (MARCH, 1, "manifests")]
    assert_rows_equal(erase_clients(warehouse, clients_df), expected)
    rebuilt_df = rebuild_playbacks(warehouse, catalog_df, JANUARY)
    for remaining_df in (
        rebuilt_df,
        totals_table(warehouse).read(),
        ledger_table(warehouse).read(),
    ):
        assert_rows_equal(
            remaining_df.select("client_id", "watched_seconds"), [("stays", 12)]
        )
    assert erase_clients(warehouse, clients_df).isEmpty()


def test_archive_stores_each_row_once_after_crash_and_late_arriving_data(
    spark, warehouse, small
):
    snapshot = Snapshot(spark, small)
    run_date = date(2024, 3, 4)
    import_snapshot(snapshot, warehouse, "manifests")

    def append_batch(batch_index):
        batch_df = snapshot.segments.filter(
            f"pmod(hash(event_time), 3) = {batch_index}"
        )
        warehouse.segments.append(by_log_partition(batch_df))

    append_batch(0)
    with pytest.raises(SimulatedCrash), stop_at(StoredTable, "_publish"):
        archive_logs(warehouse, run_date)
    for batch_index in (1, 2):
        append_batch(batch_index)
        archive_logs(warehouse, run_date)
    assert archive_logs(warehouse, run_date) == {"manifests": 0, "segments": 0}

    archived_counts = (
        build_archive_report(warehouse, snapshot.catalog).groupBy().sum().first()
    )
    for count, name in zip(archived_counts, ("manifests", "segments"), strict=False):
        assert (
            count + getattr(warehouse, name).read().count()
            == getattr(snapshot, name).count()
        )
    rebuilt_df = rebuild_playbacks(warehouse, snapshot.catalog, MARCH)
    assert_rows_equal(rebuilt_df, daily_playbacks(spark, small))


def test_statements_round_trip_through_csv_and_overwrite_previous_export(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_STRINGS,
        "lone\rreturn",
        '"',
        '""',
        ",",
        "\n",
        "\ufeffmark",
        "nul\0",
        "x" * 100_000,
    ]
    records = [
        (text or "unknown", "2024-01", text, text, text, 1, 2, 3) for text in texts
    ]
    (tmp_path / "notes.txt").write_text("kept")
    export_statements(
        make_df(spark, [("gone", "2023-12", *records[0][2:])], STATEMENTS),
        str(tmp_path),
    )
    export_statements(make_df(spark, records, STATEMENTS), str(tmp_path))
    assert_rows_equal(read_statements(spark, str(tmp_path)), records)

    assert len(list(tmp_path.glob("*/for_month=2024-01"))) == len(
        {record[0] for record in records}
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"
    titles = []
    for path in tmp_path.glob("*/*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            titles += [record["title"] for record in csv.DictReader(file)]
    assert sorted(titles) == sorted(text or "" for text in texts)
