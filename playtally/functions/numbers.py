"""Column expressions for segment lengths, durations, watch time and other metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_extract,
    try_add,
    try_multiply,
    when,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DURATION_PART_PATTERN = r"\p{IsWhite_Space}*+([+-]?[0-9]++)\p{IsWhite_Space}*+"
_DURATION_PATTERN = rf"\A:*+{_DURATION_PART_PATTERN}:++{_DURATION_PART_PATTERN}:++{_DURATION_PART_PATTERN}:*+\z"


def parse_segment_length(text: Column | str = "segment_seconds") -> Column:
    """Parse seconds per segment as a 32-bit integer, or null. Allows a sign and outer spaces."""
    return regexp_extract(text, _INTEGER_PATTERN, 0).try_cast("int")


def min_segment_length(text: Column | str = "segment_seconds") -> Column:
    """Aggregate: return the minimum positive segment length to resolve conflicting manifest rows."""
    length = parse_segment_length(text)
    return F.min(when(length > 0, length)).cast("long")


def watched_seconds(segment_count: Column, segment_seconds: Column | str) -> Column:
    """Compute watch time as segment count times segment length, not capped at content duration."""
    return segment_count.cast("long") * parse_segment_length(segment_seconds)


def parse_duration_seconds(text: Column | str) -> Column:
    """Parse an ``H:M:S`` string into seconds, ignoring extra colons.

    Each part is an integer of any size or sign, so ``00:90:00`` is 5400. Returns null if there
    are not exactly three parts or the total overflows 64 bits.
    """
    hours, minutes, seconds = (
        regexp_extract(text, _DURATION_PATTERN, group).try_cast("decimal(38,0)")
        for group in (1, 2, 3)
    )
    minutes = try_add(try_multiply(hours, lit(60)), minutes)
    return try_add(try_multiply(minutes, lit(60)), seconds).try_cast("long")


def watched_tenths(
    watched: Column | str = "watched_seconds",
    duration: Column | str = "duration_seconds",
) -> Column:
    """Return the whole tenths (0 to 10) watched of a positive duration, using exact arithmetic."""
    clamped = least(greatest(watched, lit(0)), duration)
    return call_function("div", clamped.cast("decimal(20,0)") * 10, duration)


def jaccard_similarity(
    intersection_size: str, left_size: str, right_size: str
) -> Column:
    """Compute the Jaccard similarity of two sets from their sizes and intersection size."""
    return col(intersection_size) / (
        col(left_size) + col(right_size) - col(intersection_size)
    )


def total(values: Column | str) -> Column:
    """Aggregate: sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))
