"""Repair jobs for the playback table. Each rewrites only the affected date partitions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from playtally import schemas
from playtally.operators.playbacks import get_unambiguous_catalog_rows
from playtally.plans.playback_load import compute_daily_totals
from playtally.scaling.copies import repeat_rows
from playtally.scaling.joins import skew_safe_join
from playtally.sources.scratch import materialize
from playtally.sources.tables import StoredTable

# Euclid's algorithm needs at most this many steps for 64-bit integers.
_MAX_GCD_STEPS = 92


def repair_metadata(table: StoredTable, catalog: DataFrame) -> int:
    """Backfill playbacks whose metadata columns are all null and return the updated row count.

    Content that is missing from the catalog or has conflicting catalog rows is skipped.
    """
    lacks_metadata = reduce(and_, map(isnull, schemas.METADATA_COLUMNS))
    metadata_lookup = materialize(
        get_unambiguous_catalog_rows(catalog).filter(~lacks_metadata)
    )

    missing_counts = (
        table.read().filter(lacks_metadata).groupBy("event_date", "content_id").count()
    )
    repairable_counts = (
        skew_safe_join(missing_counts, metadata_lookup, "content_id", "inner")
        .groupBy("event_date")
        .sum("count")
    )
    counts_by_partition = {
        (day,): row_count for day, row_count in repairable_counts.collect()
    }
    if counts_by_partition:
        playbacks = table.read(counts_by_partition)
        enriched = skew_safe_join(
            playbacks.filter(lacks_metadata).drop(*schemas.METADATA_COLUMNS),
            metadata_lookup,
            "content_id",
        )
        table.replace(
            playbacks.filter(~lacks_metadata).union(enriched.select(playbacks.columns)),
            counts_by_partition,
        )
    return sum(counts_by_partition.values())


def _array_gcd(numbers: Column) -> Column:
    """Return the greatest common divisor of an array of positive integers."""

    def euclid_step(pair: Column, _: Column) -> Column:
        return when(pair[1] == 0, pair).otherwise(array(pair[1], pair[0] % pair[1]))

    steps = sequence(lit(1), lit(_MAX_GCD_STEPS))
    return F.reduce(
        numbers,
        lit(0).cast("long"),
        lambda acc, x: F.reduce(steps, array(acc, x), euclid_step)[0],
    )


def repair_reruns(table: StoredTable) -> DataFrame:
    """Remove duplicates caused by appending a day more than once, keeping legitimate duplicates.

    If a day was loaded n times, each distinct row's count is a multiple of n, so ``loads`` is
    inferred as the greatest common divisor of those counts. Returns one row per date from the
    earliest partition to the latest; 0 loads indicates a skipped run.
    """

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(df.columns).agg(count("*").alias("copies"))

    # collect_set stays small: a day with n rows has fewer than sqrt(2n) distinct counts.
    daily_loads = materialize(
        count_occurrences(table.read().filter(col("event_date").isNotNull()))
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("rows_before"),
            _array_gcd(collect_set("copies")).alias("loads"),
        )
    )
    duplicated_partitions = [
        (row.event_date,) for row in daily_loads.filter(col("loads") > 1).collect()
    ]
    if duplicated_partitions:
        row_counts = skew_safe_join(
            count_occurrences(table.read(duplicated_partitions)),
            daily_loads,
            "event_date",
        )
        copies_to_keep = call_function("div", col("copies"), col("loads"))
        table.replace(repeat_rows(row_counts, copies_to_keep), duplicated_partitions)

    date_sequence = sequence(F.min("event_date"), F.max("event_date"))
    date_spine = daily_loads.agg(date_sequence.alias("span")).select(
        explode("span").alias("event_date")
    )
    totals_after = compute_daily_totals(table.read()).withColumnRenamed(
        "playbacks", "rows_after"
    )
    return (
        date_spine.join(daily_loads, "event_date", "left")
        .join(totals_after, "event_date", "left")
        .fillna(0)
    )
