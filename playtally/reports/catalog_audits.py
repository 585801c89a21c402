"""Data quality checks for the catalog and its source documents in the object store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    equal_null,
    length,
    lit,
    nullif,
    regexp_extract,
    size,
    struct,
    when,
)

from playtally import schemas
from playtally.functions.ids import strip_prefix
from playtally.functions.numbers import parse_duration_seconds, total
from playtally.functions.times import event_day
from playtally.operators.catalog import (
    select_accepted,
    count_content_requests,
    distinct_content,
    fetch_and_validate_content,
    route_content,
    filter_not_in_catalog,
)
from playtally.operators.documents import extract_document_fields
from playtally.operators.playbacks import deduplicate_catalog
from playtally.scaling.joins import skew_safe_join
from playtally.sources.objects import ObjectStore
from playtally.sources.scratch import materialize

_DOCUMENT_KEY_PATTERN = r"(?s)\A.+/([^/]+)/\1\.xml\z"
_STRAY_COLON_PATTERN = r"\A:|::|:\z"


def missing_content_worklist(
    manifests: DataFrame, catalog: DataFrame, routes: DataFrame
) -> DataFrame:
    """List content missing from the catalog with its location, request count and first date."""
    request_stats = manifests.groupBy(
        strip_prefix("content_raw").alias("content_id")
    ).agg(count("*").alias("requests"), F.min(event_day()).alias("first_day"))
    return route_content(filter_not_in_catalog(request_stats, catalog), routes).select(
        "content_id", "code", "bucket", "object_key", "requests", "first_day"
    )


def duplicate_listings(catalog: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return duplicate catalog ids with their conflicting columns and request counts."""
    # Wrap each column in a struct so that min and max don't ignore nulls.
    differing_columns = [
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in schemas.METADATA_COLUMNS
    ]
    return (
        deduplicate_catalog(catalog)
        .groupBy("content_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            array_compact(array(*differing_columns)).alias("differing"),
        )
        .filter(col("copies") > 1)
        .join(count_content_requests(manifests), "content_id", "left")
        .fillna(0, "requests")
    )


def object_store_audit(
    objects: DataFrame, routes: DataFrame, catalog: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Classify each object by whether a catalog load could find it and whether it is referenced."""
    content_id = nullif(regexp_extract("object_key", _DOCUMENT_KEY_PATTERN, 1), lit(""))
    inventory = objects.select(
        struct("bucket", "object_key").alias("place"),
        content_id.alias("content_id"),
        length("body").cast("long").alias("size_bytes"),
    )
    referenced_content = (
        catalog.select("content_id", lit(True).alias("listed"))
        .unionByName(distinct_content(manifests).withColumn("listed", lit(False)))
        .groupBy("content_id")
        .agg(F.max("listed").alias("listed"))
    )
    status = (
        when(col("content_id").isNull(), "not_document")
        .when(col("bucket").isNull(), "unroutable")
        .when(col("place") != struct("bucket", "object_key"), "misplaced")
        .when(col("listed"), "listed")
        .when(~col("listed"), "wanted")
        .otherwise("unused")
    )
    return skew_safe_join(
        route_content(inventory, routes), referenced_content, "content_id"
    ).select("place.*", "content_id", "size_bytes", status.alias("status"))


def duration_texts(objects: DataFrame) -> DataFrame:
    """Parse each distinct duration to seconds and label it ``clean``, ``repaired`` or ``invalid``."""
    parse_status = (
        when(col("duration_seconds").isNull(), "invalid")
        .when(col("duration_text").rlike(_STRAY_COLON_PATTERN), "repaired")
        .otherwise("clean")
    )
    return (
        extract_document_fields(objects)
        .filter((col("status") == "ok") & ~array_contains("absent", "duration"))
        .groupBy(col("duration").alias("duration_text"))
        .agg(count("*").alias("documents"))
        .withColumn("duration_seconds", parse_duration_seconds("duration_text"))
        .select(
            "duration_text",
            "duration_seconds",
            parse_status.alias("verdict"),
            "documents",
        )
    )


def stale_playbacks(
    playbacks: DataFrame, routes: DataFrame, store: ObjectStore
) -> DataFrame:
    """Count playbacks whose stored metadata differs from the current source document.

    Results are grouped by content id and set of ``differing`` columns. Playbacks with all-null
    metadata and content without a valid document are excluded.
    """
    metadata_columns = list(schemas.METADATA_COLUMNS)
    stored_metadata = materialize(
        playbacks.dropna(how="all", subset=metadata_columns)
        .groupBy(schemas.CATALOG.names)
        .agg(
            count("*").alias("plays"), total("watched_seconds").alias("watched_seconds")
        )
    )
    validation_results = fetch_and_validate_content(
        stored_metadata.select("content_id").distinct(), routes, store
    )
    current_metadata = select_accepted(validation_results).select(
        "content_id", struct(metadata_columns).alias("current")
    )
    differing_columns = [
        when(~equal_null(name, f"current.{name}"), name) for name in metadata_columns
    ]
    return (
        skew_safe_join(stored_metadata, current_metadata, "content_id", "inner")
        .groupBy(
            "content_id", array_compact(array(*differing_columns)).alias("differing")
        )
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("watched_seconds").alias("watched_seconds"),
        )
        .filter(size("differing") > 0)
    )
