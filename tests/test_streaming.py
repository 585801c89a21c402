"""Test that streaming results are independent of event order, micro-batching and restarts."""

from contextlib import suppress
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playtally import schemas
from playtally.definitions import get_sql_definition
from playtally.sources.feeds import LogFeeds
from playtally.sources.folders import TemporaryFolder
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import StoredTable
from playtally.sources.warehouse import Warehouse
from playtally.streaming import queries
from playtally.streaming.bursts import segment_bursts, start_segment_bursts
from playtally.streaming.catalog import start_catalog_refresh
from playtally.streaming.charts import hourly_chart, start_hourly_chart
from playtally.streaming.failed_starts import failed_starts, start_failed_starts
from playtally.streaming.playbacks import live_playbacks, start_playbacks
from playtally.streaming.segment_dedup import distinct_segments, start_segment_dedup
from playtally.streaming.segment_load import segment_load, start_segment_load
from tests.brute_force import ReferenceService
from tests.stops import stop_at
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    list_input_files,
    make_df,
    rows,
)

NUM_DELIVERIES = 3


@pytest.fixture
def feeds(spark, tmp_path):
    for log_name in ("manifests", "segments"):
        (tmp_path / log_name).mkdir()
    return LogFeeds(spark, str(tmp_path / "manifests"), str(tmp_path / "segments"))


@pytest.fixture
def replay(warehouse, awkward, tmp_path):
    """Replay the logs in out-of-order batches, simulating two crashes during the second batch."""

    def run(start_job, *inputs, **options):
        start_query = partial(start_job, warehouse, *inputs, **options)
        for batch_index in range(NUM_DELIVERIES):
            for log_name in ("manifests", "segments"):
                table = pq.read_table(f"{awkward}/{log_name}.parquet")
                batch = table.take(list(range(batch_index, len(table), NUM_DELIVERIES)))
                pq.write_table(batch, tmp_path / log_name / f"{batch_index}.parquet")
            if batch_index == 1:
                with pytest.raises(StreamingQueryException), stop_at(
                    StoredTable, "_publish"
                ):
                    start_query().awaitTermination()
                with suppress(StreamingQueryException), stop_at(
                    TemporaryFolder, "remove"
                ):
                    start_query().awaitTermination()
            else:
                start_query().awaitTermination()

    return run


def write_source_file(source_dir, schema, *records):
    file_index = len(list(Path(source_dir).iterdir()))
    pq.write_table(
        make_arrow_table(records, schema), Path(source_dir, f"{file_index}.parquet")
    )


def assert_compaction_preserves_rows(live_table):
    rows_before = rows(live_table.read())
    changes = live_table.changes
    partition_counts = changes.count_by_partition(changes.read())
    changes.compact(partition_counts, max_writes=1, merge=live_table.merge)
    assert changes.read().count() < sum(partition_counts.values())
    assert_rows_equal(live_table.read(), rows_before)


def test_playbacks(spark, warehouse, feeds, replay, awkward):
    catalog = Snapshot(spark, awkward).catalog
    replay(start_playbacks, feeds.manifests, feeds.segments, lambda: catalog)
    result = live_playbacks(warehouse).read().select(schemas.PLAYBACKS.names)
    assert_matches_sql(result, get_sql_definition(queries.stream_playbacks), awkward)
    assert_compaction_preserves_rows(live_playbacks(warehouse))


def test_segment_load(warehouse, feeds, replay, awkward):
    replay(start_segment_load, feeds.segments)
    result = segment_load(warehouse).read()
    assert_matches_sql(result, get_sql_definition(queries.stream_segment_load), awkward)


def test_segment_dedup(warehouse, feeds, replay, awkward):
    replay(start_segment_dedup, feeds.segments)
    result = distinct_segments(warehouse).read().drop("event_date")
    assert_rows_equal(result, set(ReferenceService(awkward).segments))


def test_segment_dedup_is_stateless_and_reads_only_affected_partitions(
    warehouse, feeds
):
    def run_batch(*records):
        write_source_file(feeds.segments_source, schemas.SEGMENTS, *records)
        query = start_segment_dedup(warehouse, feeds.segments)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators

    table = distinct_segments(warehouse)
    event_time = "2024-03-01 10:00:00"
    old_row = ("m", "2024-02-01")
    first_rows = [("m", event_time), (None, event_time), ("-", None), (None, None)]
    run_batch(old_row, *first_rows, *first_rows)
    (file,) = Path(table.location).glob("rows/event_date=2024-02-01/*.parquet")
    original_bytes = file.read_bytes()
    # Deliberately corrupt the file so that any batch reading this partition fails.
    file.write_bytes(bytes(len(original_bytes)))
    second_rows = [("m", event_time.replace(" ", "T")), (None, "-")]
    run_batch(*first_rows, *second_rows, *second_rows)
    file.write_bytes(original_bytes)
    assert_rows_equal(
        table.read().drop("event_date"), [old_row, *first_rows, *second_rows]
    )


def test_bursts(warehouse, feeds, replay, awkward):
    replay(start_segment_bursts, feeds.segments)
    result = segment_bursts(warehouse).read().drop("event_date")
    assert_matches_sql(
        result, get_sql_definition(queries.stream_segment_bursts), awkward
    )
    assert_compaction_preserves_rows(segment_bursts(warehouse))


def test_failed_starts(warehouse, feeds, replay, awkward):
    replay(start_failed_starts, feeds.manifests, feeds.segments)
    result = failed_starts(warehouse).read().drop("event_date")
    assert_matches_sql(
        result, get_sql_definition(queries.stream_failed_starts), awkward
    )
    assert_compaction_preserves_rows(failed_starts(warehouse))


def test_hourly_chart(spark, warehouse, feeds, replay, awkward):
    replay(
        start_hourly_chart, feeds.manifests, lambda: Snapshot(spark, awkward).catalog
    )
    result = hourly_chart(warehouse).read()
    assert_matches_sql(
        result, get_sql_definition(queries.stream_hourly_top_content), awkward
    )


def test_catalog_refresh(spark, warehouse, feeds, replay, awkward):
    snapshot = Snapshot(spark, awkward)
    reference = ReferenceService(awkward)
    warehouse.catalog.create(snapshot.catalog)
    replay(start_catalog_refresh, feeds.manifests, snapshot.routes, snapshot.store)
    assert_rows_equal(
        warehouse.catalog.read(), reference.catalog + reference.loadable()
    )
    assert_rows_equal(
        warehouse.quarantine.read(), reference.rejects(reference.missing())
    )
    assert_rows_equal(
        queries.stream_catalog_refresh(spark, awkward), warehouse.catalog.read()
    )


def test_running_stream_retracts_alert_when_segment_arrives_late(warehouse, feeds):
    def ingest_and_count_alerts(source_dir, schema, event_time):
        # Spark ignores dot-prefixed files, so it never reads a partially written file.
        temp_file = Path(source_dir, ".draft")
        pq.write_table(
            make_arrow_table([{"manifest_id": "m", "event_time": event_time}], schema),
            temp_file,
        )
        temp_file.rename(Path(source_dir, "delivery.parquet"))
        query.processAllAvailable()
        return failed_starts(warehouse).read().count()

    query = start_failed_starts(
        warehouse, feeds.manifests, feeds.segments, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert (
            ingest_and_count_alerts(
                feeds.manifests_source, schemas.MANIFESTS, "2024-03-01 23:59:30"
            )
            == 1
        )
        assert (
            ingest_and_count_alerts(
                feeds.segments_source, schemas.SEGMENTS, "2024-03-02 00:00:30"
            )
            == 0
        )
    finally:
        query.stop()


def test_late_request_merges_two_bursts_across_midnight(warehouse, feeds):
    bursts_per_batch = []
    for batch_index, times in enumerate(
        [["03-01 23:57:00", "03-02 00:01:00"], ["03-01 23:59:00"]]
    ):
        batch = make_arrow_table(
            [("m", f"2024-{time}") for time in times], schemas.SEGMENTS
        )
        pq.write_table(batch, Path(feeds.segments_source, f"{batch_index}.parquet"))
        start_segment_bursts(warehouse, feeds.segments).awaitTermination()
        result = segment_bursts(warehouse).read()
        bursts_per_batch.append(rows(result.select(F.day("event_date"), "requests")))
    assert [sorted(bursts) for bursts in bursts_per_batch] == [
        [(1, 1), (2, 1)],
        [(2, 3)],
    ]


def test_batch_writes_only_affected_ids_and_uses_latest_catalog(
    spark, warehouse, feeds
):
    def run_and_list_files():
        query = start_playbacks(
            warehouse, feeds.manifests, feeds.segments, warehouse.catalog.read
        )
        query.awaitTermination()
        return set(list_input_files(live_playbacks(warehouse).changes))

    ids = ["hot", *(f"m{n}" for n in range(20))]
    days = ["2024-03-01", "2024-03-02"]
    manifests = [
        (m, f"{day} 10:00:00", *"xyz", f"c={m}", "i=A", "6")
        for m in ids
        for day in days
    ]
    write_source_file(feeds.manifests_source, schemas.MANIFESTS, *manifests)
    write_source_file(
        feeds.segments_source, schemas.SEGMENTS, *((m, None) for m in ids)
    )
    warehouse.catalog.create(make_df(spark, [{"content_id": "B"}], schemas.CATALOG))
    files_before = run_and_list_files()
    warehouse.catalog.replace(
        make_df(spark, [{"content_id": "A", "title": "New"}], schemas.CATALOG)
    )
    write_source_file(feeds.segments_source, schemas.SEGMENTS, ("hot", None))
    files_after = run_and_list_files()

    assert files_before < files_after and live_playbacks(
        warehouse
    ).read().count() == len(manifests)
    written = spark.read.parquet(*(files_after - files_before)).select(
        "client_id", "title", "watched_seconds"
    )
    assert_rows_equal(written, [("hot", "New", 12)] * 2)


def test_rejects_new_checkpoint_for_existing_table(spark, warehouse, feeds, tmp_path):
    write_source_file(
        feeds.segments_source, schemas.SEGMENTS, ("m", "2024-03-01 10:00:00")
    )
    start_segment_bursts(warehouse, feeds.segments).awaitTermination()
    locations = {"segment_bursts": segment_bursts(warehouse).changes.location}
    new_warehouse = Warehouse(spark, str(tmp_path / "new"), locations)
    with pytest.raises(StreamingQueryException, match="under another checkpoint"):
        start_segment_bursts(new_warehouse, feeds.segments).awaitTermination()
