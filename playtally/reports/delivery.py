"""Delivery quality reports: failed starts, startup delay, stalls and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from playtally.functions.numbers import min_segment_length, total
from playtally.functions.times import (
    MINUTE,
    with_event_date,
    event_day,
    floor_to_interval,
    with_event_second,
)
from playtally.operators.minutes import (
    first_request_second,
    next_request_second,
    aggregate_segments_by_minute,
    with_request_gaps,
)
from playtally.scaling.joins import skew_safe_join, semi_join_on_date
from playtally.scaling.ordered import PRECEDING_ROWS_FRAME
from playtally.scaling.quantiles import percentile, with_ranks
from playtally.sources.scratch import materialize


def failed_start_rates(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the share of manifests with no segment requests, per day, operator and device.

    Days with no segments are excluded: their segments have expired, so every start would
    appear to have failed.
    """
    segment_days = materialize(
        segments.select("manifest_id", event_day().alias("event_date")).distinct()
    )
    started_ids = (
        segment_days.select("manifest_id").distinct().withColumn("started", lit(True))
    )
    group_keys = ["event_date", "mso", "device"]
    requests = semi_join_on_date(
        with_event_date(manifests.filter(isnotnull("manifest_id"))), segment_days
    )
    failed_count = total(when(isnull("started"), col("count")))
    return (
        skew_safe_join(
            requests.groupBy("manifest_id", *group_keys).count(),
            started_ids,
            "manifest_id",
        )
        .groupBy(group_keys)
        .agg(F.sum("count").alias("requests"), failed_count.alias("failed"))
        .withColumn("failed_rate", col("failed") / col("requests"))
    )


def _compute_startup_delays(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``delay``, the seconds from each manifest to the next segment request with its id.

    Manifests with no timestamp or no subsequent segment are dropped.

    This is an as-of join. Manifest minutes are merged into each id's segment timeline, where a
    window finds the first request in any later minute. The rest is an equi-join on id and minute.
    """
    second = col("second")
    starts = with_event_second(manifests).withColumn(
        "minute", floor_to_interval(second, MINUTE)
    )
    manifest_minutes = starts.select("manifest_id", "minute", lit(True).alias("asked"))
    later_minutes_window = (
        Window.partitionBy("manifest_id")
        .orderBy(desc("minute"))
        .rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    timeline = (
        aggregate_segments_by_minute(segments)
        .join(manifest_minutes.distinct(), ["manifest_id", "minute"], "full")
        .withColumn(
            "later_request", F.min(first_request_second()).over(later_minutes_window)
        )
        .filter(col("asked"))
    )
    delay = coalesce(next_request_second(second), "later_request") - second
    matched = skew_safe_join(starts, timeline, ["manifest_id", "minute"], "inner")
    return matched.withColumn("delay", delay).filter(isnotnull("delay"))


def startup_delay(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute exact percentiles of the time to first segment, per operator and device."""
    group_keys = ["mso", "device"]
    histogram = (
        _compute_startup_delays(manifests, segments)
        .groupBy(*group_keys, "delay")
        .count()
    )
    return (
        with_ranks(histogram, group_keys, "delay", "count")
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("starts"),
            percentile("delay", 50).alias("p50_seconds"),
            percentile("delay", 95).alias("p95_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def playback_stalls(
    manifests: DataFrame, segments: DataFrame, max_stall_seconds: int = 120
) -> DataFrame:
    """Count stalls and pauses per manifest id from the gaps between its segment requests.

    A gap longer than twice the segment length is a stall, or a pause if it also exceeds
    ``max_stall_seconds``.
    """
    segment_lengths = (
        manifests.groupBy("manifest_id")
        .agg(min_segment_length().alias("length"))
        .dropna()
    )
    gap = col("gap")
    segment_length = col("length")
    is_stall = (gap > 2 * segment_length) & (gap <= max_stall_seconds)
    is_pause = (gap > 2 * segment_length) & (gap > max_stall_seconds)
    return (
        with_request_gaps(aggregate_segments_by_minute(segments))
        .join(segment_lengths, "manifest_id")
        .select("manifest_id", "length", explode("gaps").alias("gap"))
        .groupBy("manifest_id")
        .agg(
            count("*").alias("moments"),
            count_if(is_stall).alias("stalls"),
            total(when(is_stall, gap - segment_length)).alias("stall_seconds"),
            count_if(is_pause).alias("pauses"),
            F.max(gap).alias("longest_gap"),
        )
    )


def heavy_manifests(segments: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Find manifest ids with at least ``1 / threshold_divisor`` of a day's segments, in one pass.

    Uses a fixed-size frequent-items sketch instead of an exact count per id. Its error is less
    than half the threshold, so no qualifying id is missed and no id below half the threshold is
    returned.
    """
    sketch = call_function(
        "approx_top_k",
        col("manifest_id"),
        lit(2 * threshold_divisor),
        lit(12 * threshold_divisor),
    )
    return (
        with_event_date(segments.filter(isnotnull("manifest_id")))
        .groupBy("event_date")
        .agg(sketch.alias("frequent"), count("*").alias("day_requests"))
        .select(
            "event_date",
            inline("frequent").alias("manifest_id", "requests"),
            "day_requests",
        )
        .filter(col("requests") * threshold_divisor >= col("day_requests") * 0.75)
    )
