"""Gap-based sessionization of each playback's segment requests into bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from playtally.functions.times import to_day, to_epoch_seconds, to_timestamp
from playtally.operators.minutes import (
    first_request_second,
    last_request_second,
    aggregate_segments_by_minute,
)
from playtally.scaling.ordered import PRECEDING_ROWS_FRAME
from playtally.schemas import build_schema
from playtally.sources.feeds import start_foreach_batch
from playtally.sources.tables import BatchChangeId
from playtally.sources.warehouse import Warehouse
from playtally.streaming.live import LiveTable

MAX_GAP_SECONDS = 120

_BURSTS = build_schema(
    "manifest_id",
    first_time=TimestampNTZType(),
    last_time=TimestampNTZType(),
    requests=LongType(),
)


def segment_bursts(warehouse: Warehouse) -> LiveTable:
    """Return the table of bursts, including open ones, partitioned by end date."""
    return LiveTable(warehouse.daily_table("segment_bursts", _BURSTS), _merge_bursts)


def start_segment_bursts(
    warehouse: Warehouse, segments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that updates :func:`segment_bursts`.

    A late request can extend a burst or merge two. Merging is order-independent, so each
    micro-batch appends its own bursts without reading the existing ones.
    """
    bursts_table = segment_bursts(warehouse)

    def process_batch(batch_df: DataFrame, change: BatchChangeId) -> None:
        minutes_df = aggregate_segments_by_minute(batch_df).withColumns(
            {
                "first_time": to_timestamp(first_request_second()),
                "last_time": to_timestamp(last_request_second()),
            }
        )
        bursts_table.append(_merge_bursts(minutes_df), change)

    valid_df = segments.filter(isnotnull("manifest_id"))
    return start_foreach_batch(
        valid_df, warehouse, "segment_bursts", process_batch, every
    )


def _merge_bursts(pieces: DataFrame) -> DataFrame:
    """Merge per-minute aggregates or partial bursts by manifest ID. Intervals may overlap."""
    pieces = pieces.withColumns(
        {bound: to_epoch_seconds(col(f"{bound}_time")) for bound in ("first", "last")}
    )
    manifest_window = Window.partitionBy("manifest_id").orderBy("first", "last")
    gap = col("first") - F.max("last").over(
        manifest_window.rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    return (
        pieces.withColumn(
            "opening", when(gap.isNull() | (gap > MAX_GAP_SECONDS), col("first"))
        )
        .withColumn("burst", F.max("opening").over(manifest_window))
        .groupBy("manifest_id", "burst")
        .agg(
            to_timestamp(col("burst")).alias("first_time"),
            to_timestamp(F.max("last")).alias("last_time"),
            F.sum("requests").alias("requests"),
            to_day(F.max("last")).alias("event_date"),
        )
        .drop("burst")
    )
