"""Column expressions for client IDs, content IDs and derived object keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    count_distinct,
    lit,
    nullif,
    substr,
    substring,
)


def strip_prefix(raw_id: Column | str) -> Column:
    """Strip the two-character log prefix from an ID. Shorter values become empty strings."""
    return substr(raw_id, lit(3))


def channel_code(content_id: Column | str) -> Column:
    """Extract characters 7 and 8 of a content ID, the lookup key for its document's route."""
    return substring(content_id, 7, 2)


def object_key(folder: Column | str, content_id: Column | str) -> Column:
    """Build the object key ``folder/id/id.xml``, or null if either input is null."""
    return concat(folder, lit("/"), content_id, lit("/"), content_id, lit(".xml"))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the value is neither null nor empty. The result is never null."""
    return coalesce(text, lit("")) != ""


def count_distinct_viewers() -> Column:
    """Aggregate: count distinct ``client_id`` values, excluding nulls and empty strings."""
    return count_distinct(nullif("client_id", lit("")))
