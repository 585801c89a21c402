"""Tests for the playback rollup, segment retention and orphan deletion on a hand-computed day."""

from datetime import date

import pytest

from playtally import schemas
from playtally.operators import queries
from playtally.operators.cleanup import RetentionMode, purge_orphans, purge_segments
from playtally.operators.days import filter_day
from playtally.operators.playbacks import InvalidSegmentLength, daily_playbacks
from playtally.plans.deletes import delete_orphans, expire_segments
from playtally.plans.playback_load import (
    WriteMode,
    backfill,
    compute_daily_totals,
    write_playbacks,
)
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import StoredTable
from playtally.sources.warehouse import by_log_partition
from tests.stops import SimulatedCrash, stop_at
from tests.support import (
    assert_rows_equal,
    list_input_files,
    make_df,
    get_physical_plan,
    rows,
)

RUN_DATE, DAY = date(2024, 3, 2), date(2024, 3, 1)

MANIFESTS = [
    ("m1", "2024-03-01 10:00:00", "c=u1", "i=A", "6"),
    ("unplayed", "2024-03-01 10:05:00", "c=u2", "i=E", "6"),
    ("m3", "2024-03-01 23:59:58", "c=u3", "i=B", "10"),
    ("m4", "2024-03-01 11:00:00", "c=u4", "i=A", "6"),
    ("m5", "2024-03-01 11:00:00", "c=u4", "i=A", "6"),
    ("m6", "2024-03-01 11:00:00", "x=u4", "i=A", "6"),
    ("m7", "2024-03-01 12:00:00", "c=u5", "i=A", "4"),
    ("m7", "2024-03-01 12:00:00", "c=u5", "i=A", "4"),
    ("m8", "2024-03-01 13:00:00", "c=u6", "i=C", "6"),
    (None, "2024-03-01 14:00:00", "c=u7", "i=A", "6"),
    ("m9", "[2024-03-01T15:00]", "c=u8", "i=D", None),
    ("m10", "2024-02-29 09:00:00", "c=u9", "i=F", "6.0"),
    ("m11", "2024-02-28 09:00:00", "c=u9", "i=A", "6"),
    ("resent", "2024-02-29 09:00:00 resent 2024-03-01", "c=u9", "i=A", "6"),
]

SEGMENTS = [
    *[
        ("m1", "2024-03-01 10:00:01"),
        ("m1", "2024-03-01 10:00:07"),
        ("m1", "2024-03-01 10:00:07"),
    ],
    *[
        ("m3", "2024-03-02 00:00:01"),
        ("m3", "2024-03-02 00:00:11"),
        ("m4", "2024-03-01 11:00:01"),
    ],
    *[
        ("m5", "2024-03-01 11:00:01"),
        ("m5", "2024-03-01 11:00:07"),
        ("m6", "2024-03-01 11:00:01"),
    ],
    *[
        ("m7", "2024-03-01 12:00:01"),
        ("m7", "2024-03-01 12:00:05"),
        ("m8", "2024-03-01 13:00:01"),
    ],
    *[(None, "2024-03-01 14:00:01"), ("m9", None), ("m11", "2024-02-28 09:00:01")],
    ("old", "2024-02-27 08:00:00"),
    ("old", "2024-02-27 08:00:00 resent 2024-02-28"),
    ("old", "2024-02-27 08:00:00 resent 2024-03-01"),
    ("old", "0000-00-00 resent 2024-02-28"),
]


@pytest.fixture(scope="module")
def manifests(spark):
    columns = (
        "manifest_id",
        "event_time",
        "client_raw",
        "content_raw",
        "segment_seconds",
    )
    return make_df(
        spark,
        [dict(zip(columns, m, strict=True)) for m in MANIFESTS],
        schemas.MANIFESTS,
    )


@pytest.fixture(scope="module")
def segments(spark):
    return make_df(spark, SEGMENTS, schemas.SEGMENTS)


@pytest.fixture(scope="module")
def catalog(spark):
    titles = [("A", "Alpha"), ("C", "Gamma"), ("C", "Gamma"), ("C", "Gamma II")]
    return make_df(
        spark, [{"content_id": c, "title": t} for c, t in titles], schemas.CATALOG
    )


def test_daily_playbacks_match_hand_computed_values(manifests, segments, catalog):
    played_df = purge_orphans(manifests, segments, DAY)
    playbacks_df = daily_playbacks(played_df, segments, catalog, DAY, strict=True)
    assert playbacks_df.schema.simpleString() == schemas.PLAYBACKS.simpleString()
    assert_rows_equal(
        playbacks_df.select("client_id", "content_id", "title", "watched_seconds"),
        [
            ("u1", "A", "Alpha", 18),  # Duplicate segments are counted.
            ("u3", "B", None, 20),  # Segments after midnight are counted.
            (
                "u4",
                "A",
                "Alpha",
                18,
            ),  # Manifests that differ only in ID are aggregated together.
            (
                "u4",
                "A",
                "Alpha",
                6,
            ),  # A different client prefix forms a separate group.
            ("u5", "A", "Alpha", 16),  # A duplicate manifest doubles the watch time.
            ("u6", "C", "Gamma", 12),  # A duplicate catalog row doubles the watch time.
            (
                "u6",
                "C",
                "Gamma II",
                6,
            ),  # A conflicting catalog row yields an extra playback.
            (
                "u7",
                "A",
                "Alpha",
                0,
            ),  # A manifest with a null ID is kept but joins to no segments.
            ("u8", "D", None, None),  # A null segment length yields null watch time.
        ],
    )


def test_non_integer_segment_length_raises_only_in_strict_mode(
    manifests, segments, catalog
):
    inputs = (manifests, segments, catalog, date(2024, 2, 29))
    assert_rows_equal(
        daily_playbacks(*inputs).select("watched_seconds"), [(None,), (0,)]
    )
    with pytest.raises(InvalidSegmentLength, match="m10.*'6.0'"):
        daily_playbacks(*inputs, strict=True)


def test_rollup_of_stored_logs_prunes_partitions_and_columns(
    warehouse, manifests, segments, catalog
):
    stored_manifests_df = warehouse.manifests.create(by_log_partition(manifests)).read()
    stored_segments_df = warehouse.segments.create(by_log_partition(segments)).read()
    plan = get_physical_plan(
        daily_playbacks(stored_manifests_df, stored_segments_df, catalog, DAY)
    )
    assert "PartitionFilters: [((event_date" in plan
    assert "ReadSchema: struct<manifest_id:string>" in plan
    assert "Python" not in plan and "NestedLoop" not in plan
    assert_rows_equal(
        filter_day(stored_manifests_df, DAY).select(manifests.columns),
        filter_day(manifests, DAY),
    )


@pytest.mark.parametrize(
    ("mode", "expired"), [(RetentionMode.EXACT, 3), (RetentionMode.THROUGH, 5)]
)
def test_retention_deletes_from_storage_and_is_idempotent(
    spark, warehouse, segments, mode, expired
):
    table = warehouse.segments.create(by_log_partition(segments))
    recent_files = list_input_files(table, (DAY, False))
    assert expire_segments(table, RUN_DATE, mode=mode) == expired
    on_disk_df = spark.read.parquet(f"{table.location}/rows").select(segments.columns)
    assert_rows_equal(on_disk_df, purge_segments(segments, RUN_DATE, mode=mode))
    assert expire_segments(table, RUN_DATE, mode=mode) == 0
    assert list_input_files(table, (DAY, False)) == recent_files


def test_delete_orphans_reports_counts_and_is_idempotent(
    warehouse, manifests, segments
):
    table = warehouse.manifests.create(by_log_partition(manifests))
    results = [delete_orphans(table, segments, DAY) for _ in range(2)]
    assert [(result.found, result.deleted) for result in results] == [(12, 2), (10, 0)]
    assert_rows_equal(
        table.read().select(manifests.columns), purge_orphans(manifests, segments, DAY)
    )


def test_delete_orphans_empties_a_day_with_only_orphans(warehouse, manifests, segments):
    table = warehouse.manifests.create(by_log_partition(manifests))
    assert delete_orphans(table, segments, date(2024, 2, 29)).deleted == 2
    assert filter_day(table.read(), date(2024, 2, 29)).isEmpty()


def test_write_playbacks_appends_overwrites_or_clears_a_partition(
    warehouse, manifests, segments, catalog
):
    table = warehouse.playbacks
    other_day = date(2024, 1, 1)
    playbacks_df = daily_playbacks(manifests, segments, catalog, DAY)
    write_playbacks(playbacks_df, table, other_day)
    for mode, expected_copies in [
        (WriteMode.APPEND, 1),
        (WriteMode.APPEND, 2),
        (WriteMode.REPLACE_DAY, 1),
    ]:
        assert write_playbacks(playbacks_df, table, DAY, mode) == (11, 96)
        assert table.read([(DAY,)]).count() == 11 * expected_copies
    assert write_playbacks(playbacks_df.limit(0), table, DAY) == (0, 0)
    assert rows(compute_daily_totals(table.read())) == [(other_day, 11, 96)]


def test_backfill_rejects_an_expired_day_unless_forced(
    warehouse, manifests, segments, catalog
):
    table = warehouse.playbacks
    expired_day = date(2024, 2, 29)
    write_playbacks(
        daily_playbacks(manifests, segments, catalog, DAY), table, expired_day
    )
    stored_manifests_df = warehouse.manifests.create(by_log_partition(manifests)).read()
    rebuilt_row = (DAY, "written", 12, 12, 11, 96)
    assert_rows_equal(
        backfill(stored_manifests_df, segments, catalog, table, expired_day, DAY),
        [(expired_day, "refused", 2, 0, 11, 96), rebuilt_row],
    )
    assert_rows_equal(
        backfill(
            stored_manifests_df, segments, catalog, table, expired_day, DAY, force=True
        ),
        [(expired_day, "written", 2, 0, 2, 0), rebuilt_row],
    )


def test_warehouse_queries_prune_partitions_and_see_interrupted_write_as_atomic(
    spark, warehouse, manifests, segments, catalog
):
    warehouse.manifests.create(by_log_partition(manifests))
    warehouse.catalog.create(catalog)
    segments_table = warehouse.segments.create(by_log_partition(segments))
    with pytest.raises(SimulatedCrash), stop_at(StoredTable, "_publish"):
        expire_segments(segments_table, RUN_DATE)
    retained_df = purge_segments(segments, RUN_DATE)
    assert_rows_equal(Snapshot(spark, warehouse.root).segments, retained_df)

    playbacks_df = queries.daily_playbacks(spark, warehouse.root)
    assert "PartitionFilters: [((event_date" in get_physical_plan(playbacks_df)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(playbacks_df)
    assert_rows_equal(
        playbacks_df, daily_playbacks(manifests, retained_df, catalog, DAY)
    )
    assert queries.filter_day(spark, warehouse.root).columns == manifests.columns
