"""Streaming top-k ranking of the most requested content per hour."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampNTZType

from playtally.functions.ids import is_non_empty, strip_prefix
from playtally.functions.times import (
    HOUR,
    floor_to_interval,
    with_event_second,
    to_timestamp,
)
from playtally.scaling.joins import skew_safe_join
from playtally.scaling.ordered import top_k_per_key
from playtally.schemas import build_schema
from playtally.sources.feeds import start_foreach_batch
from playtally.sources.scratch import materialize
from playtally.sources.tables import BatchChangeId, StoredTable
from playtally.sources.warehouse import Warehouse

CHART_SIZE = 5

_CHART = build_schema(
    hour_start=TimestampNTZType(),
    place=IntegerType(),
    content_id=StringType(),
    title=StringType(),
    requests=LongType(),
)


def hourly_chart(warehouse: Warehouse) -> StoredTable:
    """Return the table of the five most requested content items per hour."""
    return warehouse.table("hourly_chart", _CHART)


def start_hourly_chart(
    warehouse: Warehouse,
    manifests: DataFrame,
    read_catalog: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream that updates :func:`hourly_chart`.

    Spark's state store holds a request count per hour and content ID. Counts only increase, so
    the new top k can be computed from the previous top k and the updated counts.
    """
    chart_table = hourly_chart(warehouse)
    hour_start = to_timestamp(floor_to_interval(col("second"), HOUR)).alias(
        "hour_start"
    )
    counts_df = (
        with_event_second(manifests)
        .withColumn("content_id", strip_prefix("content_raw"))
        .filter(is_non_empty("content_id"))
        .groupBy(hour_start, "content_id")
        .agg(count("*").alias("requests"))
    )

    def process_batch(batch_df: DataFrame, change: BatchChangeId) -> None:
        # State only advances when the batch is consumed, so materialize it even if already committed.
        candidates_df = (
            materialize(batch_df, warehouse.spark)
            .unionByName(chart_table.read().select(batch_df.columns))
            .groupBy("hour_start", "content_id")
            .agg(F.max("requests").alias("requests"))
        )
        top_k_df = top_k_per_key(
            candidates_df, ["hour_start"], [desc("requests"), "content_id"], CHART_SIZE
        )
        titles_df = (
            read_catalog().groupBy("content_id").agg(F.max("title").alias("title"))
        )
        chart_table.replace(
            skew_safe_join(top_k_df, titles_df, "content_id"), change=change
        )

    return start_foreach_batch(
        counts_df, warehouse, "hourly_chart", process_batch, every
    )
