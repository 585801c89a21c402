"""Nightly deletion rules for expired segments and orphan manifests (those with no segments)."""

from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from playtally.functions.times import (
    RETENTION_DAYS,
    event_day,
    contains_date,
    run_dates,
)
from playtally.operators.days import exclude_day, filter_day
from playtally.scaling.joins import skew_safe_join


class RetentionMode(StrEnum):
    """Policy that determines which segments expire."""

    EXACT = "exact"
    """Expire segments that match the purge date. A skipped run leaves its day unpurged."""

    THROUGH = "through"
    """Also expire segments dated before the purge date."""


def is_expired(purge_date: date, mode: RetentionMode) -> Column:
    """Return whether a segment has expired. Never null, so rows without a timestamp are kept."""
    if RetentionMode(mode) is RetentionMode.EXACT:
        return contains_date(purge_date)
    return contains_date(purge_date) | coalesce(event_day() < purge_date, lit(False))


def purge_segments(
    segments: DataFrame,
    run_date: date,
    days: int = RETENTION_DAYS,
    mode: RetentionMode = RetentionMode.EXACT,
) -> DataFrame:
    """Return the segments that remain after applying the retention policy for ``run_date``."""
    return segments.filter(~is_expired(run_dates(run_date, days).purge_date, mode))


def is_orphan() -> Column:
    """Return whether a manifest has a non-null id and a ``segment_count`` of 0.

    Null ids can't be joined to segments, so those manifests may still have been played.
    """
    return isnotnull("manifest_id") & (col("segment_count") == 0)


def orphan_ids(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the distinct non-null manifest ids that have no segments on any date."""
    requested_ids, played_ids = (
        log.select("manifest_id").dropna().distinct() for log in (manifests, segments)
    )
    return requested_ids.join(played_ids, "manifest_id", "left_anti")


def orphan_manifests(manifests: DataFrame, ids: DataFrame, day: date) -> DataFrame:
    """Return the orphan manifests to delete: rows that match ``day`` and have an id in ``ids``."""
    return skew_safe_join(filter_day(manifests, day), ids, "manifest_id", "left_semi")


def purge_orphans(manifests: DataFrame, segments: DataFrame, day: date) -> DataFrame:
    """Remove the orphan manifests for ``day``, keeping null ids and orphans from other days."""
    day_manifests = filter_day(manifests, day)
    non_orphans = skew_safe_join(
        day_manifests, orphan_ids(day_manifests, segments), "manifest_id", "left_anti"
    )
    return exclude_day(manifests, day).unionByName(non_orphans)
