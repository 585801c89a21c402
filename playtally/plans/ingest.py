"""Ingest raw request logs into the warehouse."""

import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, least, lit, size
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from playtally import schemas
from playtally.operators.validation import with_fault_reasons
from playtally.session import run_concurrently
from playtally.sources.scratch import materialize
from playtally.sources.snapshot import require_columns
from playtally.sources.tables import StoredTable
from playtally.sources.warehouse import Warehouse, by_log_partition

FAULTY_MANIFESTS = schemas.extend_schema(
    schemas.MANIFESTS, reasons=ArrayType(StringType())
)

_LOADED_FILES = schemas.build_schema("path", load=IntegerType())


def ingest_logs(
    warehouse: Warehouse, manifests_source: str, segments_source: str
) -> None:
    """Append both sources to their logs, partitioned by day, without cleaning or deduplication.

    Each log tracks the fully qualified paths of its ingested files, so a rerun loads only new
    files, regardless of how the source path is written or which warehouse accesses the log.
    Neither log is written unless both sources have their declared columns, and a single file with
    missing columns blocks all new files for its log.
    """
    logs = [
        (warehouse.manifests, manifests_source, schemas.MANIFESTS),
        (warehouse.segments, segments_source, schemas.SEGMENTS),
    ]
    for _, source, schema in logs:
        require_columns(warehouse.spark, source, schema)
    run_concurrently(warehouse.spark, *(partial(_load, *log) for log in logs))


def _load(table: StoredTable, source: str, schema: StructType) -> None:
    """Append the new files in ``source`` to ``table``.

    File paths are recorded before the append, but count as loaded only once it commits.
    """
    spark = table.spark
    batch_id = len(table.changes("load-"))
    file_registry = StoredTable(
        spark, f"{table.location}/loaded_files", _LOADED_FILES, ("load",)
    )
    source_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    loaded_files = file_registry.read().filter(col("load") < batch_id)
    new_files = materialize(
        source_files.select("path").join(loaded_files, "path", "left_anti")
    )
    paths = [_escape_glob(row.path) for row in new_files.collect()]
    if not paths:
        return
    df = spark.read.schema(schema).parquet(*paths)
    # A missing column reads as null, so only files with an all-null column need a schema check.
    min_non_null_count = least(*map(count, schema.names)).alias("filled")
    for file_stats in (
        df.groupBy("_metadata.file_path")
        .agg(min_non_null_count)
        .filter("filled = 0")
        .collect()
    ):
        require_columns(spark, _escape_glob(unquote(file_stats.file_path)), schema)
    file_registry.replace(new_files.withColumn("load", lit(batch_id)), [(batch_id,)])
    table.append(by_log_partition(df), f"load-{batch_id}")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def summarize_log_volumes(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct manifest ids and null manifest ids per stored log and day."""
    logs = {"manifests": warehouse.manifests, "segments": warehouse.segments}
    manifests, segments = (
        table.read().select(lit(name).alias("log_name"), "event_date", "manifest_id")
        for name, table in logs.items()
    )
    return (
        manifests.unionByName(segments)
        .groupBy("log_name", "event_date")
        .agg(
            count("*").alias("requests"),
            count_distinct("manifest_id").alias("manifest_ids"),
            count_if(col("manifest_id").isNull()).alias("without_id"),
        )
    )


def split_manifests(
    warehouse: Warehouse, manifests: DataFrame, routes: DataFrame
) -> tuple[StoredTable, StoredTable]:
    """Write valid and invalid ``manifests`` to separate tables and return them in that order."""
    valid_table = warehouse.table("usable_manifests", schemas.MANIFESTS)
    invalid_table = warehouse.table("faulty_manifests", FAULTY_MANIFESTS)
    validated = with_fault_reasons(manifests, routes)
    valid_table.replace(validated.filter(size("reasons") == 0))
    invalid_table.replace(validated.filter(size("reasons") > 0))
    return valid_table, invalid_table
