"""Streaming sources for Parquet logs, and micro-batch processing with ``foreachBatch``."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.sources.folders import HadoopPath
from playtally.sources.scratch import scratch_scope
from playtally.sources.tables import BatchChangeId
from playtally.sources.warehouse import Warehouse


def stream_table(
    spark: SparkSession,
    source: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``source`` as a stream that processes each file once."""
    reader = spark.readStream.schema(schema)
    # By default, Spark skips files much older than the newest. Late-arriving files must be read.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopPath(spark, source).is_file():
        # File streams require a directory or a glob, so wrap a single file name in a glob.
        directory, separator, filename = source.rpartition("/")
        source = f"{directory}{separator}{{{filename}}}"
    return reader.parquet(source).select(schema.names)


@dataclass(frozen=True)
class LogFeeds:
    """Streaming sources for the manifest and segment request logs."""

    spark: SparkSession
    manifests_source: str
    segments_source: str
    files_per_batch: int | None = None

    @property
    def manifests(self) -> DataFrame:
        """The stream of manifest requests."""
        source = self.manifests_source
        return stream_table(self.spark, source, schemas.MANIFESTS, self.files_per_batch)

    @property
    def segments(self) -> DataFrame:
        """The stream of segment requests."""
        source = self.segments_source
        return stream_table(self.spark, source, schemas.SEGMENTS, self.files_per_batch)


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, BatchChangeId], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, change_id)`` for each micro-batch.

    The checkpoint is stored in the warehouse under ``name``. After a restart, the unfinished
    batch is replayed with the same ``change_id``, which tables use to make writes idempotent. The
    query triggers every ``trigger_interval`` if set, or else processes available data and stops.
    """
    checkpoint_dir = HadoopPath(warehouse.spark, f"{warehouse.root}/checkpoints/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((checkpoint_dir / "metadata").read_text())["id"]
        with scratch_scope():
            batch_handler(batch_df, BatchChangeId(name, query_id, batch_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir.location)
        .outputMode("update")
        .trigger(**trigger)
        .start()
    )
