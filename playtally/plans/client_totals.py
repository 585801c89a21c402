"""Lifetime totals per client, maintained incrementally without rescanning old playbacks.

A ledger records each merged day's contribution to each client's totals. A merge first appends new
entries and reversals of stale ones to the ledger, then applies only that delta to the totals.
Merging a day is therefore idempotent, and re-merging an overwritten day corrects the totals.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, IntegerType, LongType

from playtally.functions.ids import is_non_empty
from playtally.functions.times import event_day
from playtally.schemas import build_schema, extend_schema
from playtally.sources.scratch import checkpoint
from playtally.sources.tables import StoredTable
from playtally.sources.warehouse import Warehouse

CLIENT_TOTALS = build_schema(
    "client_id",
    plays=LongType(),
    watched_seconds=LongType(),
    first_day=DateType(),
    last_day=DateType(),
)


def totals_table(warehouse: Warehouse) -> StoredTable:
    """Return the totals table, which has one row per client."""
    return warehouse.table("client_totals", CLIENT_TOTALS)


def merge_client_totals(
    warehouse: Warehouse, playbacks: DataFrame, day: date | None = None
) -> bool:
    """Replace the contribution of ``day`` with ``playbacks``; return whether the totals changed.

    If ``day`` is omitted, ``playbacks`` is treated as the full history and attributed to days by
    its ``event_date`` column. Only playbacks with a client id and positive watch time are counted.
    An interrupted merge is completed first.
    """
    totals = totals_table(warehouse)
    ledger = ledger_table(warehouse)
    merge_id = len(ledger.changes("merge-"))
    if len(totals.changes("merge-")) < merge_id:
        _apply(
            ledger.read().filter(col("merge") == merge_id - 1), merge_id - 1, warehouse
        )

    dated_playbacks = playbacks.withColumn("event_date", lit(day)) if day else playbacks
    plays = dated_playbacks.filter(
        is_non_empty("client_id") & (col("watched_seconds") > 0)
    ).withColumns({"plays": lit(1), "first_day": event_day(), "last_day": event_day()})
    target_entries = _aggregate_client_totals(plays, "event_date").withColumn(
        "sign", lit(1)
    )
    reversals = (
        ledger.read(day and [(day,)]).drop("merge").withColumn("sign", -col("sign"))
    )
    entries = checkpoint(
        _net_ledger_entries(target_entries.unionByName(reversals)).withColumn(
            "merge", lit(merge_id)
        )
    )
    if entries.isEmpty():
        return False
    ledger.append(entries, f"merge-{merge_id}")
    return _apply(entries, merge_id, warehouse)


def correct_day(warehouse: Warehouse, day: date, playbacks: DataFrame) -> bool:
    """Overwrite ``day`` with ``playbacks`` and merge it. An empty DataFrame retracts the day."""
    warehouse.playbacks.replace(playbacks.withColumn("event_date", lit(day)), [(day,)])
    return merge_client_totals(warehouse, warehouse.playbacks.read([(day,)]), day)


def ledger_table(warehouse: Warehouse) -> StoredTable:
    """Return the ledger of contributions per client and day, stored as entries and reversals."""
    schema = extend_schema(
        CLIENT_TOTALS, sign=LongType(), merge=IntegerType(), event_date=DateType()
    )
    location = f"{totals_table(warehouse).location}/ledger"
    return StoredTable(warehouse.spark, location, schema, ("event_date",))


def _aggregate_client_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy("client_id", *group_cols).agg(
        F.sum("plays").alias("plays"),
        F.sum("watched_seconds").alias("watched_seconds"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def _net_ledger_entries(entries: DataFrame) -> DataFrame:
    """Net entries against their reversals and drop those that cancel out."""
    netted = entries.groupBy(*CLIENT_TOTALS.names, "event_date").agg(
        F.sum("sign").alias("sign")
    )
    return netted.filter(col("sign") != 0)


def _apply(entries: DataFrame, merge_id: int, warehouse: Warehouse) -> bool:
    """Apply ledger entries to the totals.

    Min and max dates can't be subtracted, so clients with a reversal are recomputed from the ledger.
    """
    totals = totals_table(warehouse)
    revised_clients = entries.filter("sign < 0").select("client_id")
    subtotals = totals.read().unionByName(entries.select(CLIENT_TOTALS.names))
    if not revised_clients.isEmpty():
        net_entries = _net_ledger_entries(
            ledger_table(warehouse)
            .read()
            .join(revised_clients, "client_id", "left_semi")
        )
        subtotals = subtotals.join(revised_clients, "client_id", "left_anti").union(
            net_entries.select(subtotals.columns)
        )
    return totals.replace(
        _aggregate_client_totals(subtotals), change=f"merge-{merge_id}"
    )
