"""Erase client data from the logs and derived tables while preserving reported watch time."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from playtally.functions.ids import is_non_empty, strip_prefix
from playtally.plans.archive import read_all_manifests, archive_tables
from playtally.plans.client_totals import ledger_table, totals_table
from playtally.scaling.joins import (
    skew_safe_join,
    filter_possible_matches,
    filter_definite_non_matches,
)
from playtally.sources.scratch import checkpoint, materialize
from playtally.sources.tables import StoredTable
from playtally.sources.warehouse import Warehouse


def find_operator_clients(
    manifests: DataFrame, playbacks: DataFrame, mso: str
) -> DataFrame:
    """Return each distinct ``client_id`` with a manifest or playback for the operator ``mso``."""
    manifest_clients = manifests.select(
        strip_prefix("client_raw").alias("client_id"), "mso"
    )
    all_clients = manifest_clients.union(playbacks.select(manifest_clients.columns))
    return all_clients.filter(col("mso") == mso).select("client_id").distinct()


def erase_clients(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Erase the data for every non-null, non-empty ``client_id`` in ``clients``.

    Deletes their manifests, and the segments of manifest ids used by no other client, from both
    the logs and the archive. Their totals are also deleted, and their playbacks are kept with a
    null ``client_id``. Only affected partitions are rewritten. Manifests are deleted last because
    they link clients to segments, so an interrupted run can be retried with the same list.

    Returns the ``rows_erased`` by this call per ``table_name`` and ``event_date``.
    """
    clients = clients.filter(is_non_empty("client_id")).select("client_id").distinct()
    clients = materialize(clients.withColumn("erased", lit(True)))

    def drop_flagged(df: DataFrame) -> DataFrame:
        return df.filter(isnull("erased"))

    def anonymize_flagged(df: DataFrame) -> DataFrame:
        return df.withColumn("client_id", when(isnull("erased"), col("client_id")))

    log_client_id = strip_prefix("client_raw")
    manifest_ids = materialize(
        skew_safe_join(
            read_all_manifests(warehouse).withColumn("client_id", log_client_id),
            clients,
            "client_id",
        )
        .groupBy("manifest_id")
        .agg(bool_and(isnotnull("erased")).alias("erased"))
        .filter("erased")
    )
    by_manifest = col("manifest_id"), manifest_ids.withColumnRenamed(
        "manifest_id", "key"
    )
    by_client = col("client_id"), clients.withColumnRenamed("client_id", "key")
    by_log_client = log_client_id, clients.withColumnRenamed("client_id", "key")
    archived_manifests, archived_segments = archive_tables(warehouse)
    steps = {
        "segments": (warehouse.segments, *by_manifest, drop_flagged),
        "archived_segments": (archived_segments, *by_manifest, drop_flagged),
        "playback_history": (warehouse.playbacks, *by_client, anonymize_flagged),
        "client_ledger": (ledger_table(warehouse), *by_client, drop_flagged),
        "client_totals": (totals_table(warehouse), *by_client, drop_flagged),
        "archived_manifests": (archived_manifests, *by_log_client, drop_flagged),
        "manifests": (warehouse.manifests, *by_log_client, drop_flagged),
    }
    counts = [
        _rewrite_affected_partitions(*step).withColumn("table_name", lit(name))
        for name, step in steps.items()
    ]
    return reduce(DataFrame.union, counts)


def build_erasure_report(warehouse: Warehouse, erased_counts: DataFrame) -> DataFrame:
    """Combine :func:`erase_clients` output with each day's remaining row and distinct id counts."""
    id_columns = {
        "manifests": "manifest_id",
        "segments": "manifest_id",
        "playback_history": "client_id",
    }
    remaining_counts = (
        table.read()
        .groupBy(lit(name).alias("table_name"), "event_date")
        .agg(
            count("*").alias("rows_left"),
            count_distinct(id_columns[name]).alias("ids_left"),
        )
        for name, table in _erasable_tables(warehouse).items()
    )
    metrics = erased_counts.unionByName(
        reduce(DataFrame.union, remaining_counts), allowMissingColumns=True
    ).fillna(0)
    sums = (
        F.sum(name).alias(name) for name in ("rows_erased", "rows_left", "ids_left")
    )
    return metrics.groupBy("table_name", "event_date").agg(*sums)


def _erasable_tables(warehouse: Warehouse) -> dict[str, StoredTable]:
    return {
        "manifests": warehouse.manifests,
        "segments": warehouse.segments,
        "playback_history": warehouse.playbacks,
    }


def _rewrite_affected_partitions(
    table: StoredTable, join_key: Column, erasure_keys: DataFrame, erase_fn: Callable
) -> DataFrame:
    """Apply ``erase_fn`` to the partitions that contain a ``join_key`` in ``erasure_keys``.

    Only rows that pass a Bloom-style pre-filter are joined. All other rows are copied to the new
    files without a shuffle. Returns the number of matching rows per day.
    """

    def join_candidates(df: DataFrame) -> DataFrame:
        return skew_safe_join(
            filter_possible_matches(df, erasure_keys, "key"), erasure_keys, "key"
        )

    flagged = join_candidates(table.read().withColumn("key", join_key)).filter("erased")
    counts = checkpoint(
        flagged.groupBy(*table.partition_by).count().filter(col("count") > 0)
    )
    partitions = [tuple(row[:-1]) for row in counts.collect()]
    if partitions:
        df = table.read(partitions).withColumn("key", join_key)
        columns = table.schema.names
        unaffected = filter_definite_non_matches(df, erasure_keys, "key").select(
            columns
        )
        scrubbed = (
            erase_fn(join_candidates(df))
            .select(columns)
            .hint("rebalance", *table.partition_by)
        )
        table.keeping_layout().replace(unaffected.union(scrubbed), partitions)
    event_date = col("event_date") if table.partition_by else lit(None).cast("date")
    return counts.groupBy(event_date.alias("event_date")).agg(
        F.sum("count").alias("rows_erased")
    )
