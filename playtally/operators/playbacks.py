"""Build playbacks with metadata and watch time from manifest and segment requests.

Duplicate segment, manifest and catalog rows all multiply the watch time. They are carried as
counts, though, so no join fans out over segments or duplicate rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playtally import schemas
from playtally.functions.ids import strip_prefix
from playtally.functions.numbers import parse_segment_length, watched_seconds
from playtally.operators.days import filter_day
from playtally.scaling.joins import (
    skew_safe_join,
    filter_possible_matches,
    with_key_count,
)

# Grouping key: manifests that match on these raw columns are one playback, regardless of their ids.
PLAYBACK_KEY = tuple(name for name in schemas.MANIFESTS.names if name != "manifest_id")

# The part of that key that is retained in the stored playback table.
START_KEY = ("event_time", "country", "mso", "device", "client_id", "content_id")


class InvalidSegmentLength(ValueError):
    """Raised when a manifest's ``segment_seconds`` is neither null nor an integer."""


def require_integer_lengths(manifests: DataFrame) -> None:
    """Raise :class:`InvalidSegmentLength` if any non-null ``segment_seconds`` isn't an integer."""
    invalid = manifests.filter(
        col("segment_seconds").isNotNull() & parse_segment_length().isNull()
    )
    example = invalid.select("manifest_id", "segment_seconds").first()
    if example:
        raise InvalidSegmentLength(
            f"manifest {example.manifest_id} has segment_seconds {example.segment_seconds!r}"
        )


def with_stripped_ids(manifests: DataFrame) -> DataFrame:
    """Add ``client_id`` and ``content_id``: the raw values without their prefixes."""
    return manifests.withColumns(
        {
            "client_id": strip_prefix("client_raw"),
            "content_id": strip_prefix("content_raw"),
        }
    )


def count_segments_per_manifest(segments: DataFrame) -> DataFrame:
    """Count segments per ``manifest_id``. Partial aggregation keeps hot keys cheap to shuffle."""
    return segments.groupBy("manifest_id").agg(count("*").alias("segment_count"))


def join_segments(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each manifest's ``segment_count`` across all dates, or 0 if it has no segments."""
    return skew_safe_join(
        manifests, count_segments_per_manifest(segments), "manifest_id"
    ).fillna(0, "segment_count")


def join_day_segments(
    manifests: DataFrame, segments: DataFrame, day: date
) -> DataFrame:
    """Apply :func:`join_segments` to the manifests that match ``day``.

    Segments are prefiltered by those manifests' ids before they are counted, but never by date.
    """
    day_manifests = filter_day(manifests, day)
    return join_segments(
        day_manifests, filter_possible_matches(segments, day_manifests, "manifest_id")
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Return the distinct catalog rows with a non-null id, and their row counts as ``copies``."""
    rows_with_id = catalog.filter(col("content_id").isNotNull())
    return rows_with_id.groupBy(schemas.CATALOG.names).agg(count("*").alias("copies"))


def get_unambiguous_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Return one catalog row for each content id that has no conflicting rows."""
    versions = with_key_count(deduplicate_catalog(catalog), "content_id", "versions")
    return versions.filter(col("versions") == 1).select(schemas.CATALOG.names)


def join_catalog(manifests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join manifests to the catalog on ``content_id``, with one row per catalog version.

    ``copies`` is the number of identical catalog rows for that version. Unmatched content counts
    as one copy with null metadata.
    """
    requests = manifests.withColumn("content_id", strip_prefix("content_raw"))
    return skew_safe_join(requests, deduplicate_catalog(catalog), "content_id").fillna(
        1, "copies"
    )


def count_segments(
    manifest_counts: DataFrame, catalog: DataFrame, *extra_keys: str
) -> DataFrame:
    """Sum ``segment_count`` from :func:`join_segments` per playback key and catalog version."""
    group_keys = [*PLAYBACK_KEY, *extra_keys]
    totals = manifest_counts.groupBy(group_keys).agg(
        F.sum("segment_count").alias("segment_count")
    )
    segment_count = col("segment_count") * col("copies")
    return join_catalog(totals, catalog).select(
        *group_keys, *schemas.METADATA_COLUMNS, segment_count.alias("segment_count")
    )


def project_playbacks(playback_counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Project the output of :func:`count_segments` onto the playback table schema.

    Id prefixes and the segment length are dropped, so the result can contain duplicate rows.
    """
    seconds = watched_seconds(col("segment_count"), "segment_seconds")
    playbacks = with_stripped_ids(playback_counts).withColumn(
        "watched_seconds", seconds
    )
    return playbacks.select(*schemas.PLAYBACKS.names, *extra_keys)


def to_playbacks(
    manifest_counts: DataFrame, catalog: DataFrame, *extra_keys: str
) -> DataFrame:
    """Build playbacks from manifests that already have a ``segment_count``.

    ``extra_keys`` are additional grouping columns, which are passed through to the output.
    """
    return project_playbacks(
        count_segments(manifest_counts, catalog, *extra_keys), *extra_keys
    )


def daily_playbacks(
    manifests: DataFrame,
    segments: DataFrame,
    catalog: DataFrame,
    day: date,
    strict: bool = False,
) -> DataFrame:
    """Build playbacks for the manifests that match ``day``, including segments after midnight.

    A non-integer segment length yields null watch time, or with ``strict`` raises
    :class:`InvalidSegmentLength`.
    """
    if strict:
        require_integer_lengths(filter_day(manifests, day))
    return to_playbacks(join_day_segments(manifests, segments, day), catalog)
