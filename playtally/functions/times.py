"""Parsing of the logs' ``event_time``, a free-text column with no time zone.

The column is interpreted in three ways:

* It *contains* every date that occurs anywhere in it. The nightly job filters rows this way.
* Its *event date* is the first ``YYYY-MM-DD``, if that is a valid calendar date.
* Its *timestamp* is the first ``YYYY-MM-DD HH:MM:SS`` (space or ``T`` separator), if valid.

Timestamps are handled as whole epoch seconds in the log's wall-clock time, so results never
depend on the session time zone.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    substr,
    trunc,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

RETENTION_DAYS = 3

_MONTH_DAY_PATTERN = r"-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d"
_ANY_DATE_PATTERN = rf"(?=(\d{{4}}{_MONTH_DAY_PATTERN}))"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class RunDates(NamedTuple):
    """A nightly run's date, the date it aggregates and the date whose segments it purges."""

    run_date: date
    target_date: date
    purge_date: date


def run_dates(run_date: date, retention_days: int = RETENTION_DAYS) -> RunDates:
    """Derive the target and purge dates for ``run_date``."""
    return RunDates(
        run_date, run_date - timedelta(1), run_date - timedelta(retention_days)
    )


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _parse_event_time(
    suffix_pattern: str, width: int, separators: dict[int, bytes], data_type: str
) -> Column:
    """Cast the first match of a year plus ``suffix_pattern`` in ``event_time`` to ``data_type``.

    Nearly all values start with the match, so a fast path uses the prefix when the separators are
    in the expected positions and the cast succeeds. Checking those bytes takes a third of the
    time of the regex fallback. Year 0000 is treated as invalid.
    """
    event_time = col("event_time")
    raw_bytes = event_time.cast("binary")
    prefix_matches = raw_bytes.substr(width, 1).between(
        b"0", b"9"
    ) & ~event_time.startswith("0000")
    for position, separator in separators.items():
        prefix_matches &= raw_bytes.substr(position, 1) == separator
    return coalesce(
        when(
            prefix_matches,
            raw_bytes.substr(1, width).cast("string").try_cast(data_type),
        ),
        regexp_extract(
            event_time, rf"0000{suffix_pattern}|(\d{{4}}{suffix_pattern})", 1
        ).try_cast(data_type),
    )


def event_day() -> Column:
    """Parse the event date from ``event_time``, or null if it is missing or invalid."""
    return _parse_event_time(_MONTH_DAY_PATTERN, 10, {5: b"-", 8: b"-"}, "date")


def event_second() -> Column:
    """Parse the timestamp in ``event_time`` as epoch seconds, or null if missing or invalid."""
    separators = {5: b"-", 14: b":", 17: b":"}
    return to_epoch_seconds(
        _parse_event_time(
            _MONTH_DAY_PATTERN + _TIME_PATTERN, 19, separators, "timestamp_ntz"
        )
    )


def contains_date(day: date) -> Column:
    """Return whether ``day`` occurs anywhere in ``event_time``. Null input gives false, not null."""
    event_time = col("event_time")
    return event_time.isNotNull() & event_time.contains(day.isoformat())


def contains_multiple_dates() -> Column:
    """Return whether ``event_time`` contains more than one ``YYYY-MM-DD``, as resent requests do."""
    event_time = col("event_time")
    has_extra_hyphen = substr(event_time, lit(9)).contains("-")
    return (
        event_time.isNotNull()
        & has_extra_hyphen
        & (regexp_count(event_time, lit(_ANY_DATE_PATTERN)) > 1)
    )


def extract_dates() -> Column:
    """Extract the distinct dates in ``event_time``. Invalid dates become null elements."""
    date_strings = regexp_extract_all(
        "event_time", lit(f"(?!0000){_ANY_DATE_PATTERN}"), 1
    )
    return array_distinct(date_strings).try_cast("array<date>")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch seconds."""
    return (timestamp - F.expr(_EPOCH)).cast("long")


def to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``."""
    return F.expr(_EPOCH) + epoch_seconds.cast("interval second")


def to_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))


def floor_to_interval(epoch_seconds: Column, interval_seconds: int) -> Column:
    """Round ``epoch_seconds`` down to a multiple of ``interval_seconds``."""
    return epoch_seconds - pmod(epoch_seconds, lit(interval_seconds))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def year_month(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return day.cast("string").substr(1, 7)


def _with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name`` and drop rows where it is null, evaluating it only once.

    Spark inlines a projected column's expression into every filter on that column. Producing the
    column with a generator (``explode``) prevents this.
    """
    return df.withColumn(name, explode(array(expr))).filter(col(name).isNotNull())


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, dropping rows without a valid event date."""
    return _with_non_null_column(df, "event_date", event_day())


def with_event_second(df: DataFrame) -> DataFrame:
    """Add ``second`` (epoch seconds), dropping rows without a valid timestamp."""
    return _with_non_null_column(df, "second", event_second())
