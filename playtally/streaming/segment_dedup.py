"""Streaming deduplication of retried or redelivered segment requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit, struct
from pyspark.sql.streaming import StreamingQuery

from playtally import schemas
from playtally.scaling.joins import filter_possible_matches
from playtally.scaling.sizing import estimate_task_count
from playtally.sources.feeds import start_foreach_batch
from playtally.sources.tables import BatchChangeId, StoredTable
from playtally.sources.warehouse import Warehouse, by_day


def distinct_segments(warehouse: Warehouse) -> StoredTable:
    """Return the segment table, unique by manifest ID and raw timestamp and partitioned by date."""
    return warehouse.daily_table("distinct_segments", schemas.SEGMENTS)


def start_segment_dedup(
    warehouse: Warehouse, segments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that appends previously unseen requests to :func:`distinct_segments`.

    Requests are deduplicated against the target table, so executors hold no state between
    micro-batches. Duplicates share an event date, so each micro-batch scans only the date
    partitions for which it has requests.
    """
    segments_table = distinct_segments(warehouse)

    def process_batch(batch_df: DataFrame, change: BatchChangeId) -> None:
        incoming_df = by_day(batch_df).select(segments_table.schema.names)
        partition_counts = segments_table.count_by_partition(incoming_df)
        new_df = _deduplicate_new_requests(
            incoming_df,
            segments_table.read(partition_counts),
            estimate_task_count(sum(partition_counts.values())),
        )
        segments_table.keeping_layout().append(new_df, change)
        segments_table.compact(partition_counts)

    return start_foreach_batch(
        segments, warehouse, "distinct_segments", process_batch, every
    )


def _deduplicate_new_requests(
    incoming_df: DataFrame, existing_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not in ``existing_df``.

    A single range shuffle on date, manifest ID and time both co-locates duplicates and balances
    the output for writing. Existing rows are prefiltered with a Bloom-style filter, so only
    possible matches are shuffled.
    """
    key_cols = ["event_date", *schemas.SEGMENTS.names]
    request_key = struct(*schemas.SEGMENTS.names).alias("request")
    candidates_df = filter_possible_matches(
        existing_df.select(*key_cols, request_key),
        incoming_df.select(request_key),
        "request",
    )
    return (
        incoming_df.select(*key_cols, lit(True).alias("is_new"))
        .union(candidates_df.select(*key_cols, lit(False)))
        .repartitionByRange(num_partitions, *key_cols)
        .groupBy(key_cols)
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
    )
