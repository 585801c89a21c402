"""Streaming playbacks, with watch time updated incrementally as segment requests arrive."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from playtally import schemas
from playtally.functions.times import HOUR, event_second
from playtally.operators.playbacks import (
    PLAYBACK_KEY,
    count_segments,
    project_playbacks,
)
from playtally.scaling.joins import skew_safe_join
from playtally.sources.feeds import start_foreach_batch
from playtally.sources.scratch import materialize
from playtally.sources.tables import BatchChangeId
from playtally.sources.warehouse import Warehouse, by_day
from playtally.streaming.live import LiveTable

# Key columns that distinguish playbacks but are not part of the output schema.
_RAW_KEY = ("client_raw", "content_raw", "segment_seconds")
_SEEN_MANIFESTS = schemas.extend_schema(schemas.MANIFESTS, hour=LongType())
_PLAYBACK_VERSIONS = StructType(
    [
        *schemas.PLAYBACKS,
        *schemas.build_schema(*_RAW_KEY, "manifest_id", batch=LongType()),
    ]
)


def live_playbacks(warehouse: Warehouse) -> LiveTable:
    """Return the table of current playbacks. A manifest appears once its ID has a segment.

    Rows are stored per manifest ID and versioned by the micro-batch that last updated them.
    """
    return LiveTable(
        warehouse.daily_table("live_playbacks", _PLAYBACK_VERSIONS),
        _get_latest_versions,
        _merge_across_manifest_ids,
    )


def start_playbacks(
    warehouse: Warehouse,
    manifests: DataFrame,
    segments: DataFrame,
    read_catalog: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream that updates :func:`live_playbacks`, rereading the catalog per micro-batch.

    Manifests and segments can arrive in either order with unbounded delay, so Spark's state store
    holds each manifest ID's segment count and the hours of its manifest requests. A micro-batch
    reads back only the manifests from those hours and appends playbacks only for its own IDs.
    """
    manifests_table = replace(
        warehouse.daily_table("live_manifests", _SEEN_MANIFESTS), sort_by=("hour",)
    )
    playbacks_table = live_playbacks(warehouse)

    manifests = by_day(manifests).withColumn(
        "hour", zeroifnull(floor(event_second() / HOUR))
    )
    totals_df = (
        manifests.select("manifest_id", struct("event_date", "hour").alias("place"))
        .unionByName(segments.select("manifest_id"), allowMissingColumns=True)
        .groupBy("manifest_id")
        .agg(
            count_if(isnull("place")).alias("segment_count"),
            collect_set("place").alias("places"),
        )
    )

    def process_batch(batch_df: DataFrame, change: BatchChangeId) -> None:
        updates_df = materialize(batch_df, warehouse.spark)
        manifests_table.append(updates_df.filter(isnull("segment_count")), change)
        segment_counts_df = updates_df.filter(col("segment_count") > 0).select(
            totals_df.columns
        )
        date_hours = segment_counts_df.select(inline("places")).distinct().collect()
        partitions = {(day,) for day, _ in date_hours}
        hours = {hour for _, hour in date_hours}

        stored_manifests_df = manifests_table.read(partitions).filter(
            col("hour").isin(hours)
        )
        joined_df = skew_safe_join(
            stored_manifests_df,
            segment_counts_df.drop("places"),
            "manifest_id",
            "inner",
        )
        group_cols = ("manifest_id", "event_date")
        playbacks_df = project_playbacks(
            count_segments(joined_df, read_catalog(), *group_cols),
            *_RAW_KEY,
            *group_cols
        )
        playbacks_table.append(
            playbacks_df.withColumn("batch", lit(change.number).cast("long")), change
        )
        manifests_table.compact(partitions)

    stream_df = manifests.unionByName(totals_df, allowMissingColumns=True)
    return start_foreach_batch(
        stream_df.filter(isnotnull("manifest_id")),
        warehouse,
        "playbacks",
        process_batch,
        every,
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_batch = F.max("batch").over(
        Window.partitionBy("event_date", "manifest_id", *PLAYBACK_KEY)
    )
    return (
        versions.withColumn("newest", latest_batch)
        .filter("batch = newest")
        .drop("newest")
    )


def _merge_across_manifest_ids(latest: DataFrame) -> DataFrame:
    """Merge rows that differ only in manifest ID into one playback, summing their watch time."""
    group_cols = latest.drop("manifest_id", "batch", "watched_seconds").columns
    merged_df = latest.groupBy(group_cols).agg(
        F.sum("watched_seconds").alias("watched_seconds")
    )
    return merged_df.select(*schemas.PLAYBACKS.names, "event_date")
