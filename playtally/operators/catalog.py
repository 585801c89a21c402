"""Find content missing from the catalog and validate its metadata documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    isnull,
    length,
    lit,
    size,
    when,
)

from playtally import schemas
from playtally.functions.ids import channel_code, object_key, strip_prefix
from playtally.functions.numbers import parse_duration_seconds
from playtally.operators.documents import ELEMENTS, parse_documents
from playtally.scaling.joins import skew_safe_join
from playtally.sources.objects import ObjectStore
from playtally.sources.scratch import materialize

# Supported content types, the episode-only columns, and their placeholder value for movies.
MOVIE, EPISODE = "movie", "episode"
EPISODE_COLUMNS = ("series_title", "season", "episode")
NOT_APPLICABLE = "na"


def count_content_requests(manifests: DataFrame) -> DataFrame:
    """Count ``requests`` per ``content_id``. Null ids form a single group."""
    content_id = strip_prefix("content_raw").alias("content_id")
    return manifests.groupBy(content_id).agg(count("*").alias("requests"))


def distinct_content(manifests: DataFrame) -> DataFrame:
    """Return the distinct requested ``content_id`` values, including null."""
    return count_content_requests(manifests).select("content_id")


def filter_not_in_catalog(ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter the distinct ``ids`` to those not in the catalog. A null id is always kept."""
    # Avoid an anti join: Spark may push it below the aggregation that produced ``ids``, where it
    # would run on every request.
    catalog_ids = (
        catalog.select("content_id").distinct().withColumn("_listed", lit(True))
    )
    return (
        ids.join(catalog_ids, "content_id", "left")
        .filter(isnull("_listed"))
        .drop("_listed")
    )


def missing_content(manifests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct content ids that were requested on any date but aren't in the catalog."""
    return filter_not_in_catalog(distinct_content(manifests), catalog)


def route_content(ids: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each ``content_id``'s ``code``, and the ``bucket`` and ``object_key`` of its document.

    The last two are null if no route matches the code, or the id is too short to contain one.
    """
    ids_with_code = ids.withColumn("code", channel_code("content_id"))
    return (
        skew_safe_join(ids_with_code, routes.filter(length("code") == 2), "code")
        .withColumn("object_key", object_key("folder", "content_id"))
        .drop("folder")
    )


def apply_content_type(fields: DataFrame) -> DataFrame:
    """Set series, season and episode to ``na`` for movies and to null for unknown types."""
    content_type = col("content_type")
    return fields.withColumns(
        {
            name: when(content_type == MOVIE, NOT_APPLICABLE).when(
                content_type == EPISODE, col(name)
            )
            for name in EPISODE_COLUMNS
        }
    )


def _reject_reason(match_ids: bool) -> Column:
    content_type = col("content_type")
    absent = col("absent")
    episode_tags = lit([ELEMENTS[name] for name in EPISODE_COLUMNS])
    missing_required = when(content_type == EPISODE, absent).otherwise(
        array_except(absent, episode_tags)
    )
    reason = (
        when(col("bucket").isNull(), "unroutable")
        .when(col("status").isNull(), "missing_object")
        .when(col("status") != "ok", col("status"))
        .when(size(missing_required) > 0, "missing_field")
        .when(
            content_type.isNull() | ~content_type.isin(MOVIE, EPISODE), "unknown_type"
        )
        .when(col("duration_seconds").isNull(), "bad_duration")
    )
    if match_ids:
        return reason.when(
            ~col("external_id").eqNullSafe(col("content_id")), "id_mismatch"
        )
    return reason


def fetch_and_validate_content(
    ids: DataFrame, routes: DataFrame, store: ObjectStore, match_ids: bool = True
) -> DataFrame:
    """Locate, fetch, parse and validate the document of each of the distinct ``ids``.

    Returns one row per id, with the first rejection ``reason``, or null if it is valid. If
    ``match_ids`` is false, a document whose id differs from the requested one is accepted.
    """
    locations = materialize(
        route_content(ids.select("content_id"), routes).drop("code")
    )
    fields = parse_documents(store.get(locations).select("content_id", "body"))
    return (
        apply_content_type(locations.join(fields, "content_id", "left"))
        .withColumn("duration_seconds", parse_duration_seconds("duration"))
        .withColumn("reason", _reject_reason(match_ids))
        .select(*schemas.REJECTS.names, "external_id", *schemas.METADATA_COLUMNS)
    )


def select_accepted(validation_results: DataFrame) -> DataFrame:
    """Return catalog rows for the accepted documents, keyed by each document's ``external_id``."""
    return validation_results.filter(col("reason").isNull()).select(
        col("external_id").alias("content_id"), *schemas.METADATA_COLUMNS
    )


def select_rejected(validation_results: DataFrame) -> DataFrame:
    """Return the rejected ids with their document locations and rejection reasons."""
    return validation_results.filter(col("reason").isNotNull()).select(
        schemas.REJECTS.names
    )
