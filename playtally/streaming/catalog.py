"""Streaming catalog refresh that loads content metadata on first request."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.catalog import missing_content
from playtally.plans.catalog_load import load_content
from playtally.scaling.joins import find_new_rows
from playtally.sources.feeds import start_foreach_batch
from playtally.sources.objects import ObjectStore
from playtally.sources.tables import BatchChangeId
from playtally.sources.warehouse import Warehouse


def start_catalog_refresh(
    warehouse: Warehouse,
    manifests: DataFrame,
    routes: DataFrame,
    store: ObjectStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream that updates the warehouse's catalog and quarantine tables.

    Only content IDs absent from both tables are fetched. Each ID is therefore validated once,
    and a micro-batch replayed after a restart processes only the remaining IDs.
    """

    def process_batch(batch_df: DataFrame, _: BatchChangeId) -> None:
        missing_df = missing_content(batch_df, warehouse.catalog.read())
        new_df = find_new_rows(missing_df, warehouse.quarantine.read(), ["content_id"])
        load_content(warehouse, new_df, routes, store)

    return start_foreach_batch(
        manifests.select("content_raw"),
        warehouse,
        "catalog_refresh",
        process_batch,
        every,
    )
