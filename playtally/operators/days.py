"""Filter log rows by the dates in their ``event_time``.

A raw log has only ``event_time``. A stored log also has the partition columns ``event_date``
and ``several_dates``, which these functions use for partition pruning when present.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, when

from playtally.functions.times import (
    extract_dates,
    event_day,
    contains_date,
    contains_multiple_dates,
)


def _has_date_columns(log: DataFrame) -> bool:
    return {"event_date", "several_dates"} <= set(log.columns)


def filter_day(log: DataFrame, day: date) -> DataFrame:
    """Return the rows whose ``event_time`` contains ``day`` anywhere."""
    if _has_date_columns(log):
        log = log.filter((col("event_date") == day) | col("several_dates"))
    return log.filter(contains_date(day))


def exclude_day(log: DataFrame, day: date) -> DataFrame:
    """Return the rows that don't match ``day``, including those without a timestamp."""
    if not _has_date_columns(log):
        return log.filter(~contains_date(day))
    has_multiple_dates = col("several_dates")
    single_date_rows = log.filter(
        ~has_multiple_dates & ~col("event_date").eqNullSafe(day)
    )
    return single_date_rows.unionByName(
        log.filter(has_multiple_dates & ~contains_date(day))
    )


def explode_by_date(log: DataFrame) -> DataFrame:
    """Explode each row into one row per calendar date in its ``event_time``, as ``target_date``."""
    if _has_date_columns(log):
        has_multiple_dates = col("several_dates")
        single_date_rows = log.filter(~has_multiple_dates).withColumn(
            "target_date", col("event_date")
        )
        multi_date_rows = log.filter(has_multiple_dates).withColumn(
            "target_date", explode(extract_dates())
        )
        exploded = single_date_rows.unionByName(multi_date_rows)
    else:
        dates = when(contains_multiple_dates(), extract_dates()).otherwise(
            array(event_day())
        )
        exploded = log.withColumn("target_date", explode(dates))
    return exploded.filter(col("target_date").isNotNull())


def count_manifests(manifests: DataFrame, day: date) -> DataFrame:
    """Return a single row with ``manifests_found``, the number of requests that match ``day``."""
    return filter_day(manifests, day).agg(count("*").alias("manifests_found"))
