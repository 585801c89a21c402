"""Bootstrap a permanent or scratch warehouse from existing tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from playtally.session import run_concurrently
from playtally.sources.scratch import create_scratch_folder
from playtally.sources.snapshot import Snapshot
from playtally.sources.warehouse import Warehouse, by_day, by_log_partition

_TABLE_LAYOUTS = {
    "manifests": by_log_partition,
    "segments": by_log_partition,
    "catalog": lambda catalog: catalog,
    "playbacks": by_day,
}

NIGHTLY_TABLES = tuple(_TABLE_LAYOUTS)


def import_tables(tables: Mapping[str, DataFrame], warehouse: Warehouse) -> Warehouse:
    """Create ``tables``, keyed by :data:`NIGHTLY_TABLES` name, in a warehouse that lacks them."""
    tasks = [
        partial(getattr(warehouse, name).create, _TABLE_LAYOUTS[name](df))
        for name, df in tables.items()
    ]
    run_concurrently(warehouse.spark, *tasks)
    return warehouse


def import_snapshot(
    snapshot: Snapshot, warehouse: Warehouse, *table_names: str
) -> Warehouse:
    """Validate the schemas of the given tables (all four by default), then import them."""
    validated = Snapshot(snapshot.spark, snapshot.folder, verify=True)
    tables = {name: getattr(validated, name) for name in table_names or NIGHTLY_TABLES}
    return import_tables(tables, warehouse)


def create_scratch_warehouse(snapshot: Snapshot, *table_names: str) -> Warehouse:
    """Create a warehouse in scratch space with copies of the given tables from ``snapshot``."""
    warehouse = Warehouse(snapshot.spark, create_scratch_folder(snapshot.spark))
    return (
        import_snapshot(snapshot, warehouse, *table_names) if table_names else warehouse
    )
