"""Queries that replay a snapshot's full logs through each streaming job in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from playtally import schemas
from playtally.plans.bootstrap import create_scratch_warehouse
from playtally.sources.feeds import LogFeeds
from playtally.sources.snapshot import Snapshot
from playtally.sources.warehouse import Warehouse
from playtally.streaming.bursts import segment_bursts, start_segment_bursts
from playtally.streaming.catalog import start_catalog_refresh
from playtally.streaming.charts import hourly_chart, start_hourly_chart
from playtally.streaming.failed_starts import failed_starts, start_failed_starts
from playtally.streaming.playbacks import live_playbacks, start_playbacks
from playtally.streaming.segment_dedup import distinct_segments, start_segment_dedup
from playtally.streaming.segment_load import segment_load, start_segment_load


def _set_up_replay(
    spark: SparkSession, folder: str, *tables_to_copy: str
) -> tuple[Snapshot, LogFeeds, Warehouse]:
    snapshot = Snapshot(spark, folder)
    feeds = LogFeeds(spark, snapshot.path("manifests"), snapshot.path("segments"))
    return snapshot, feeds, create_scratch_warehouse(snapshot, *tables_to_copy)


def stream_playbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the playbacks for all dates, built incrementally from manifests and segments."""
    snapshot, feeds, warehouse = _set_up_replay(spark, folder)
    query = start_playbacks(
        warehouse, feeds.manifests, feeds.segments, lambda: snapshot.catalog
    )
    query.awaitTermination()
    return live_playbacks(warehouse).read().select(schemas.PLAYBACKS.names)


def stream_segment_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count segment requests and active playbacks per five-minute window."""
    _, feeds, warehouse = _set_up_replay(spark, folder)
    start_segment_load(warehouse, feeds.segments).awaitTermination()
    return segment_load(warehouse).read()


def stream_segment_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count segment requests per manifest ID and date after deduplicating redeliveries."""
    _, feeds, warehouse = _set_up_replay(spark, folder)
    start_segment_dedup(warehouse, feeds.segments).awaitTermination()
    deduplicated_df = distinct_segments(warehouse).read()
    return deduplicated_df.groupBy("manifest_id", "event_date").agg(
        count("*").alias("requests")
    )


def stream_segment_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each manifest ID's segment requests into bursts with no gap over two minutes."""
    _, feeds, warehouse = _set_up_replay(spark, folder)
    start_segment_bursts(warehouse, feeds.segments).awaitTermination()
    return segment_bursts(warehouse).read().drop("event_date")


def stream_failed_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each manifest request not followed by a segment within a minute."""
    _, feeds, warehouse = _set_up_replay(spark, folder)
    start_failed_starts(warehouse, feeds.manifests, feeds.segments).awaitTermination()
    return failed_starts(warehouse).read().drop("event_date")


def stream_catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog after loading each missing content item on its first request."""
    snapshot, feeds, warehouse = _set_up_replay(spark, folder, "catalog")
    query = start_catalog_refresh(
        warehouse, feeds.manifests, snapshot.routes, snapshot.store
    )
    query.awaitTermination()
    return warehouse.catalog.read()


def stream_hourly_top_content(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most requested content items per hour."""
    snapshot, feeds, warehouse = _set_up_replay(spark, folder)
    start_hourly_chart(
        warehouse, feeds.manifests, lambda: snapshot.catalog
    ).awaitTermination()
    return hourly_chart(warehouse).read()
