"""Approximate distinct viewers per channel over any period, from stored daily sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
)
from pyspark.sql.types import BinaryType, DateType, LongType

from playtally.functions.times import with_event_date, week_start
from playtally.operators.plays import filter_known_clients
from playtally.schemas import build_schema
from playtally.sources.scratch import checkpoint
from playtally.sources.tables import StoredTable
from playtally.sources.warehouse import Warehouse

DAILY_REACH = build_schema(
    "channel", event_date=DateType(), plays=LongType(), sketch=BinaryType()
)

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
_SKETCH_PRECISION = 14


def reach_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of HyperLogLog sketches, with one row per channel and day."""
    return warehouse.table("daily_reach", DAILY_REACH)


def store_daily_reach(table: StoredTable, playbacks: DataFrame) -> None:
    """Build sketches for the days in ``playbacks`` and overwrite the stored rows for those days."""
    new_sketches = checkpoint(
        with_event_date(filter_known_clients(playbacks))
        .groupBy("channel", "event_date")
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("client_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    table.replace(
        table.read()
        .join(new_sketches, "event_date", "left_anti")
        .unionByName(new_sketches)
    )


def reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Compute exact plays and estimated viewers per channel by day, week, month and all time."""
    period_starts = {
        "day": col("event_date"),
        "week": week_start("event_date"),
        "month": trunc("event_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("channel", "plays", "sketch", inline(array(*periods)))
        .groupBy("channel", "grain", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("viewers"),
        )
    )
