"""Read-only queries that run each step of the nightly job against a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub

from playtally.functions import ids, numbers, times
from playtally.operators import catalog, cleanup, days, documents, playbacks
from playtally.sources.snapshot import DEFAULT_DAY, DEFAULT_RUN_DATE, Snapshot


def daily_playbacks(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY, strict: bool = False
) -> DataFrame:
    """Return one day's playbacks with their client, content metadata and watch time."""
    snapshot = Snapshot(spark, folder)
    return playbacks.daily_playbacks(
        snapshot.manifests_of(day), snapshot.segments, snapshot.catalog, day, strict
    )


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest log and validate it against its declared schema."""
    return Snapshot(spark, folder, verify=True).manifests


def filter_day(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Return the manifests whose time field contains ``day`` at any position."""
    return Snapshot(spark, folder).manifests_of(day)


def count_manifests(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Count the manifests whose time field contains ``day``."""
    return days.count_manifests(Snapshot(spark, folder).manifests_of(day), day)


def run_dates(spark: SparkSession, folder: str) -> DataFrame:
    """List the nightly runs needed to cover the manifest log, with dates and manifest counts."""
    manifests_by_date = days.explode_by_date(Snapshot(spark, folder).manifests)
    run_date = date_add("target_date", 1)
    return (
        manifests_by_date.groupBy("target_date")
        .agg(count("*").alias("manifests_found"))
        .select(
            run_date.alias("run_date"),
            "target_date",
            date_sub(run_date, times.RETENTION_DAYS).alias("purge_date"),
            "manifests_found",
        )
    )


def purge_segments(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the segments that would remain after the retention purge on ``run_date``."""
    return cleanup.purge_segments(Snapshot(spark, folder).segments, run_date)


def orphan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest ids that have no segments, across all dates."""
    snapshot = Snapshot(spark, folder)
    return cleanup.orphan_ids(snapshot.manifests, snapshot.segments)


def orphan_manifests(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the manifests that the orphan purge for ``day`` would delete."""
    snapshot = Snapshot(spark, folder)
    manifests = snapshot.manifests_of(day)
    return cleanup.orphan_manifests(
        manifests, cleanup.orphan_ids(manifests, snapshot.segments), day
    )


def purge_orphans(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the manifests that would remain after the orphan purge for ``day``."""
    snapshot = Snapshot(spark, folder)
    return cleanup.purge_orphans(snapshot.manifests, snapshot.segments, day)


def strip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manifest's client id and content id with their prefixes removed."""
    return Snapshot(spark, folder).manifests.select(
        "manifest_id",
        ids.strip_prefix("client_raw").alias("client_id"),
        ids.strip_prefix("content_raw").alias("content_id"),
    )


def join_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Join each manifest to its segment count."""
    snapshot = Snapshot(spark, folder)
    return playbacks.join_segments(snapshot.manifests, snapshot.segments)


def watched_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each manifest's watch time as segment count times segment length."""
    seconds = numbers.watched_seconds(col("segment_count"), "segment_seconds")
    return join_segments(spark, folder).select(
        "manifest_id",
        "segment_seconds",
        "segment_count",
        seconds.alias("watched_seconds"),
    )


def join_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Join each manifest to every catalog version of its content and that version's row count."""
    snapshot = Snapshot(spark, folder)
    return playbacks.join_catalog(snapshot.manifests, snapshot.catalog)


def count_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Count segments per playback across all dates, grouped by raw key and metadata."""
    return playbacks.count_segments(
        join_segments(spark, folder), Snapshot(spark, folder).catalog
    )


def project_playbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the playbacks for the entire manifest log, with no date filter."""
    return playbacks.project_playbacks(count_segments(spark, folder))


def distinct_content(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct requested content ids."""
    return catalog.distinct_content(Snapshot(spark, folder).manifests)


def missing_content(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested content ids that are missing from the catalog."""
    snapshot = Snapshot(spark, folder)
    return catalog.missing_content(snapshot.manifests, snapshot.catalog)


def channel_code(spark: SparkSession, folder: str) -> DataFrame:
    """Count requested content ids and requests per channel code, including unknown codes."""
    return (
        catalog.count_content_requests(Snapshot(spark, folder).manifests)
        .groupBy(ids.channel_code("content_id").alias("code"))
        .agg(count("*").alias("contents"), F.sum("requests").alias("requests"))
    )


def route_content(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the expected document location for each requested content id."""
    return catalog.route_content(
        distinct_content(spark, folder), Snapshot(spark, folder).routes
    )


def object_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document object key for each content id in the catalog."""
    snapshot = Snapshot(spark, folder)
    catalog_ids = snapshot.catalog.select("content_id").distinct()
    return catalog.route_content(catalog_ids, snapshot.routes).select(
        "content_id", "object_key"
    )


def fetch_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch and decode the documents for missing, routable content from the object table."""
    snapshot = Snapshot(spark, folder)
    routed = catalog.route_content(missing_content(spark, folder), snapshot.routes)
    return documents.fetch_objects(routed, snapshot.store)


def xml_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each stored document's raw fields, distinguishing missing from empty elements."""
    return documents.extract_document_fields(Snapshot(spark, folder).objects)


def xml_child_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields directly under the root element of each parsed document."""
    parsed = xml_field_extract(spark, folder).filter(col("status") == "ok")
    return parsed.select("bucket", "object_key", *documents.CHILD_ELEMENTS)


def xml_first_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each parsed document's first title, series title, genre and rating at any depth."""
    parsed = xml_field_extract(spark, folder).filter(col("status") == "ok")
    return parsed.select("bucket", "object_key", *documents.NESTED_ELEMENTS)


def apply_content_type(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each document's series, season and episode according to its content type."""
    fields = catalog.apply_content_type(xml_field_extract(spark, folder))
    return fields.select(
        "bucket", "object_key", "content_type", *catalog.EPISODE_COLUMNS
    )


def duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's raw duration and its parsed value in seconds."""
    seconds = numbers.parse_duration_seconds("duration").alias("duration_seconds")
    return xml_field_extract(spark, folder).select(
        "bucket", "object_key", "duration", seconds
    )
