"""Segment delivery load in five-minute tumbling windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from playtally.functions.times import (
    MINUTE,
    floor_to_interval,
    with_event_second,
    to_timestamp,
)
from playtally.schemas import build_schema
from playtally.sources.feeds import start_foreach_batch
from playtally.sources.scratch import materialize
from playtally.sources.tables import BatchChangeId, StoredTable
from playtally.sources.warehouse import Warehouse

WINDOW_SECONDS = 5 * MINUTE

_SEGMENT_LOAD = build_schema(
    window_start=TimestampNTZType(), requests=LongType(), active_manifests=LongType()
)


def segment_load(warehouse: Warehouse) -> StoredTable:
    """Return the table of segment request counts and distinct manifest ID counts per window."""
    return warehouse.table("segment_load", _SEGMENT_LOAD)


def start_segment_load(
    warehouse: Warehouse, segments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that updates :func:`segment_load`.

    Spark's state store holds the manifest IDs seen in each window.
    """
    load_table = segment_load(warehouse)
    window_start = to_timestamp(floor_to_interval(col("second"), WINDOW_SECONDS)).alias(
        "window_start"
    )
    requests_df = with_event_second(segments).select(window_start, "manifest_id")
    manifest_increments_df = (
        requests_df.dropna().dropDuplicates().select("window_start", lit(0), lit(1))
    )
    increments_df = requests_df.select("window_start", lit(1), lit(0)).union(
        manifest_increments_df
    )

    def sum_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").agg(
            *(F.sum(c).alias(c) for c in _SEGMENT_LOAD.names[1:])
        )

    def process_batch(batch_df: DataFrame, change: BatchChangeId) -> None:
        batch_totals_df = materialize(sum_by_window(batch_df), warehouse.spark)
        load_table.replace(
            sum_by_window(batch_totals_df.unionByName(load_table.read())), change=change
        )

    return start_foreach_batch(
        increments_df.toDF(*_SEGMENT_LOAD.names),
        warehouse,
        "segment_load",
        process_batch,
        every,
    )
