"""Explicit schemas for every table that the jobs read or write."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with nullable ``columns`` appended."""
    return StructType(
        [
            *schema,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def build_schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    """Build a schema of nullable string columns, followed by columns of the given types."""
    return extend_schema(
        StructType(), **dict.fromkeys(string_columns, StringType()), **typed_columns
    )


MANIFESTS = build_schema(
    "manifest_id",
    "event_time",
    "country",
    "mso",
    "device",
    "client_raw",
    "content_raw",
    "segment_seconds",
)

SEGMENTS = build_schema("manifest_id", "event_time")

_METADATA_TEXT_COLUMNS = (
    "content_type",
    "channel",
    "title",
    "series_title",
    "release_year",
    "season",
    "episode",
    "genre",
    "rating",
)

METADATA_COLUMNS = (*_METADATA_TEXT_COLUMNS, "duration_seconds")

CATALOG = build_schema(
    "content_id", *_METADATA_TEXT_COLUMNS, duration_seconds=LongType()
)

PLAYBACKS = build_schema(
    "event_time",
    "country",
    "mso",
    "device",
    "client_id",
    "content_id",
    *_METADATA_TEXT_COLUMNS,
    duration_seconds=LongType(),
    watched_seconds=LongType(),
)

ROUTES = build_schema("code", "bucket", "folder")

OBJECTS = build_schema("bucket", "object_key", body=BinaryType())

REJECTS = build_schema("content_id", "bucket", "object_key", "reason")
