"""Alerts for manifest requests that are not followed by a segment request within a minute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    stack,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from playtally.functions.times import (
    MINUTE,
    floor_to_interval,
    with_event_second,
    to_day,
    to_epoch_seconds,
    to_timestamp,
)
from playtally.scaling.copies import repeat_rows
from playtally.scaling.joins import skew_safe_join
from playtally.schemas import build_schema
from playtally.sources.feeds import start_foreach_batch
from playtally.sources.scratch import materialize
from playtally.sources.tables import BatchChangeId
from playtally.sources.warehouse import Warehouse
from playtally.streaming.live import LiveTable

_ALERTS = build_schema(
    "manifest_id",
    requested_at=TimestampNTZType(),
    country=StringType(),
    mso=StringType(),
    device=StringType(),
    copies=LongType(),
)
_MINUTE_KEY = ["manifest_id", "minute"]


def failed_starts(warehouse: Warehouse) -> LiveTable:
    """Return the table with one alert per manifest row that has not started, partitioned by date.

    Alerts are stored with a signed ``copies`` count, where a negative value is a retraction.
    """
    return LiveTable(
        warehouse.daily_table("failed_starts", _ALERTS),
        _get_active_alerts,
        lambda alerts_df: repeat_rows(alerts_df, col("copies")).drop("copies"),
    )


def start_failed_starts(
    warehouse: Warehouse,
    manifests: DataFrame,
    segments: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream that updates :func:`failed_starts`.

    An alert is raised as soon as a manifest arrives with no segment in the following minute, and
    retracted if one arrives later. Spark's state store holds bitmaps of the seconds with segment
    requests, keyed by manifest ID and minute.
    """
    alerts_table = failed_starts(warehouse)
    second = col("second")
    manifests, segments = (
        with_event_second(df.dropna(subset="manifest_id"))
        for df in (manifests, segments)
    )
    bitmaps_df = _build_segment_bitmaps(manifests, segments)
    starts_df = manifests.withColumns(
        {
            "requested_at": to_timestamp(second),
            "copies": lit(1),
            "event_date": to_day(second),
        }
    ).select(alerts_table.changes.schema.names)

    def process_batch(batch_df: DataFrame, change: BatchChangeId) -> None:
        updates_df = materialize(batch_df, warehouse.spark)
        updated_bitmaps_df = updates_df.filter(isnotnull("minute")).select(
            bitmaps_df.columns
        )
        new_starts_df = updates_df.filter(isnull("minute")).select(starts_df.columns)
        partitions = (
            updated_bitmaps_df.select(to_day(col("minute"))).distinct().collect()
        )
        resolved_df = _filter_starts_by_outcome(
            alerts_table.changes.read(partitions), updated_bitmaps_df, started=True
        )
        retractions_df = resolved_df.withColumn("copies", -col("copies"))
        new_alerts_df = _filter_starts_by_outcome(
            new_starts_df, updated_bitmaps_df, started=False
        )
        alerts_table.append(
            _get_active_alerts(new_alerts_df.unionByName(retractions_df)), change
        )

    # Union into one stream so that both logs advance together under a single checkpoint.
    stream_df = starts_df.unionByName(bitmaps_df, allowMissingColumns=True)
    return start_foreach_batch(
        stream_df, warehouse, "failed_starts", process_batch, every
    )


def _second_bitmask(second: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(second, MINUTE).cast("int")
    )


def _build_segment_bitmaps(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Build segment bitmaps for each manifest ID and minute that has a manifest request.

    ``own`` has one bit set per second with a segment request in that minute, and ``next`` covers
    the following minute.
    """
    minute = floor_to_interval(col("second"), MINUTE)
    bitmask = _second_bitmask(col("second"))
    empty_mask = expr("0L")
    stacked_masks = stack(
        lit(2), minute, bitmask, empty_mask, minute - MINUTE, empty_mask, bitmask
    )
    return (
        segments.select("manifest_id", stacked_masks.alias("minute", "own", "next"))
        .union(manifests.select("manifest_id", minute, empty_mask, empty_mask))
        .groupBy(_MINUTE_KEY)
        .agg(
            bit_or("own").alias("own"),
            bit_or("next").alias("next"),
            bool_or(col("own") + col("next") == 0).alias("has_start"),
        )
        .filter("has_start")
    )


def _filter_starts_by_outcome(
    starts_df: DataFrame, bitmaps_df: DataFrame, started: bool
) -> DataFrame:
    """Return the starts with a segment within 60 seconds, or without one if ``started`` is False."""
    second = to_epoch_seconds(col("requested_at"))
    has_segment = (col("own") >= _second_bitmask(second)) | (
        col("next") % (2 * _second_bitmask(second)) > 0
    )
    keyed_starts_df = starts_df.withColumn("minute", floor_to_interval(second, MINUTE))
    joined_df = skew_safe_join(keyed_starts_df, bitmaps_df, _MINUTE_KEY, "inner")
    return joined_df.filter(has_segment == started).select(starts_df.columns)


def _get_active_alerts(changes_df: DataFrame) -> DataFrame:
    net_counts_df = changes_df.groupBy(changes_df.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    return net_counts_df.filter(col("copies") != 0)
