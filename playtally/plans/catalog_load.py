"""Sync the stored catalog with the suppliers' documents."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, isnull, struct, when

from playtally import schemas
from playtally.operators.catalog import (
    select_accepted,
    distinct_content,
    fetch_and_validate_content,
    missing_content,
    select_rejected,
)
from playtally.scaling.joins import skew_safe_join
from playtally.sources.objects import ObjectStore
from playtally.sources.scratch import materialize
from playtally.sources.tables import StoredTable
from playtally.sources.warehouse import Warehouse


class OnError(StrEnum):
    """How a catalog load handles rejected documents."""

    QUARANTINE = "quarantine"
    """Quarantine the rejected documents and load the rest."""

    ABORT = "abort"
    """Load nothing. A document with a mismatched id is not rejected and is stored as is."""


@dataclass(frozen=True)
class CatalogLoad:
    """Validation results for a batch of content. Counts are of distinct ids, including null."""

    verdicts: DataFrame
    sought: int
    rejects: dict[str, int]
    """The number of rejected ids per reason."""
    error: str | None
    """The reason the whole batch was discarded, or ``None`` if it was not."""

    @property
    def loaded(self) -> int:
        """The number of documents to load into the catalog."""
        return 0 if self.error else self.sought - sum(self.rejects.values())

    @property
    def rows(self) -> DataFrame:
        """The catalog rows to load."""
        return select_accepted(self._loadable())

    @property
    def loaded_ids(self) -> DataFrame:
        """The requested ``content_id`` of each document to load."""
        return self._loadable().select("content_id")

    def _loadable(self) -> DataFrame:
        return (
            self.verdicts.limit(0)
            if self.error
            else self.verdicts.filter(isnull("reason"))
        )


def prepare_load(
    content_ids: DataFrame, routes: DataFrame, store: ObjectStore, on_error: OnError
) -> CatalogLoad:
    """Fetch the documents for the distinct ``content_ids`` once and validate them for loading."""
    abort_on_error = OnError(on_error) is OnError.ABORT
    validated = materialize(
        fetch_and_validate_content(
            content_ids, routes, store, match_ids=not abort_on_error
        )
    )
    counts = dict(validated.groupBy("reason").count().collect())
    reject_counts = {reason: counts[reason] for reason in sorted(filter(None, counts))}
    summary = ", ".join(f"{count} {reason}" for reason, count in reject_counts.items())
    error = f"batch discarded: {summary}" if abort_on_error and reject_counts else None
    return CatalogLoad(validated, sum(counts.values()), reject_counts, error)


def record_rejects(quarantine: StoredTable, validated: DataFrame) -> None:
    """Upsert rejected ids into the quarantine with their latest reasons; remove accepted ids."""
    existing = quarantine.read()
    if quarantine.exists():
        matched = skew_safe_join(
            existing, validated, "content_id", "left_semi", match_nulls=True
        )
        row_counts = (
            matched.unionByName(select_rejected(validated))
            .groupBy(existing.columns)
            .count()
        )
        if row_counts.filter(col("count") == 1).isEmpty():
            return
    unmatched = skew_safe_join(
        existing, validated, "content_id", "left_anti", match_nulls=True
    )
    quarantine.replace(unmatched.unionByName(select_rejected(validated)))


def write_catalog_load(
    warehouse: Warehouse, load: CatalogLoad, change_id: str | None = None
) -> None:
    """Write a prepared load, recording its row count in the catalog journal under ``change_id``."""
    if load.sought:
        record_rejects(warehouse.quarantine, load.verdicts)
    if load.loaded:
        warehouse.catalog.append(load.rows, change_id, load.loaded)


def load_content(
    warehouse: Warehouse,
    content_ids: DataFrame,
    routes: DataFrame,
    store: ObjectStore,
    on_error: OnError = OnError.QUARANTINE,
) -> CatalogLoad:
    """Append the valid documents for the distinct ``content_ids`` and quarantine the other ids."""
    load = prepare_load(content_ids, routes, store, on_error)
    write_catalog_load(warehouse, load)
    return load


def refresh_catalog(
    warehouse: Warehouse,
    manifests: DataFrame,
    routes: DataFrame,
    store: ObjectStore,
    on_error: OnError = OnError.QUARANTINE,
) -> CatalogLoad:
    """Load content requested in ``manifests`` but missing from the catalog (append-only)."""
    missing_ids = missing_content(manifests, warehouse.catalog.read())
    return load_content(warehouse, missing_ids, routes, store, on_error)


def upsert_catalog(
    warehouse: Warehouse, manifests: DataFrame, routes: DataFrame, store: ObjectStore
) -> DataFrame:
    """Upsert exactly one row for each existing or requested id that has a valid document.

    All other rows are left unchanged. Returns the ``action`` per accepted ``content_id``:
    ``inserted``, ``updated`` or ``unchanged``.
    """
    catalog = warehouse.catalog.read()
    candidate_ids = (
        catalog.select("content_id")
        .union(distinct_content(manifests))
        .dropna()
        .distinct()
    )
    validated = materialize(fetch_and_validate_content(candidate_ids, routes, store))
    updates = select_accepted(validated)
    actions = materialize(_classify_merge_actions(catalog, updates))
    record_rejects(warehouse.quarantine, validated)
    unmatched = skew_safe_join(catalog, updates, "content_id", "left_anti")
    warehouse.catalog.replace(unmatched.unionByName(updates))
    return actions


def _classify_merge_actions(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    metadata = struct(*schemas.METADATA_COLUMNS)
    existing = catalog.groupBy("content_id").agg(
        F.count("*").alias("copies"), any_value(metadata).alias("listed_metadata")
    )
    action = (
        when(col("copies").isNull(), "inserted")
        .when((col("copies") == 1) & (col("listed_metadata") == metadata), "unchanged")
        .otherwise("updated")
    )
    return updates.join(existing, "content_id", "left").select(
        "content_id", action.alias("action")
    )
