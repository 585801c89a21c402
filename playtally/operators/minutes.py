"""Aggregate segment requests by minute, keeping one-second precision in a bitmask.

A stuck or shared player can account for a third of the log. Partial aggregation before the shuffle
reduces it to at most 1,440 rows per day, so its timeline fits in a single window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    concat,
    count,
    isnotnull,
    lag,
    length,
    lit,
    pmod,
    split,
    transform,
    when,
)

from playtally.functions.times import MINUTE, event_second, floor_to_interval


def _second_of_minute(second: Column) -> Column:
    return pmod(second, lit(MINUTE)).cast("int")


def _lowest_set_bit(bits: Column) -> Column:
    return when(bits != 0, bit_count(bits.bitwiseAND(-bits) - 1))


def aggregate_segments_by_minute(
    segments: DataFrame, keep_untimed: bool = False
) -> DataFrame:
    """Aggregate ``requests`` and ``bits`` per ``manifest_id`` and ``minute`` (its first second).

    Bit n of the ``bits`` mask is set if a request arrived in second n of the minute. With
    ``keep_untimed``, requests without a timestamp are counted under a null minute.
    """
    second = col("second")
    second_bit = call_function(
        "shiftleft", lit(1).cast("long"), _second_of_minute(second)
    )
    minutes = (
        segments.withColumn("second", event_second())
        .groupBy("manifest_id", floor_to_interval(second, MINUTE).alias("minute"))
        .agg(count("*").alias("requests"), bit_or(second_bit).alias("bits"))
    )
    return minutes if keep_untimed else minutes.filter(isnotnull("bits"))


def first_request_second() -> Column:
    """Return the second of a minute's first request, or null if it has none."""
    return col("minute") + _lowest_set_bit(col("bits"))


def last_request_second() -> Column:
    """Return the second of a minute's last request."""
    return col("minute") + length(F.bin("bits")) - 1


def next_request_second(second: Column) -> Column:
    """Return the first request time at or after ``second`` in the same minute, or null if none."""
    return second + _lowest_set_bit(
        call_function("shiftright", col("bits"), _second_of_minute(second))
    )


def with_request_gaps(minutes: DataFrame) -> DataFrame:
    """Add ``gaps``: for each distinct request time in a minute, the seconds since the previous one.

    The first request of each manifest id has a null gap.
    """
    window = Window.partitionBy("manifest_id").orderBy("minute")
    first_gap = first_request_second() - lag(last_request_second()).over(window)
    # In the bitmask, each run of zeros between two ones is the idle time between two requests.
    zero_runs = F.slice(split(F.bin("bits"), "1"), 2, bit_count("bits") - 1)
    inner_gaps = transform(zero_runs, lambda zeros: length(zeros).cast("long") + 1)
    return minutes.withColumn("gaps", concat(array(first_gap), inner_gaps))
