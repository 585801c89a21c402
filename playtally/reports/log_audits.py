"""Data quality checks on the request logs and the watch time derived from them."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    left,
    lit,
    row_number,
    try_multiply,
    unix_date,
    when,
    zeroifnull,
)

from playtally import schemas
from playtally.functions.ids import channel_code, strip_prefix
from playtally.functions.numbers import min_segment_length, total, watched_seconds
from playtally.functions.times import with_event_date, event_day, contains_date
from playtally.operators.days import filter_day, explode_by_date
from playtally.operators.playbacks import (
    START_KEY,
    count_segments_per_manifest,
    with_stripped_ids,
)
from playtally.scaling.joins import skew_safe_join, semi_join_on_date
from playtally.sources.scratch import materialize


def _count_segments_per_id(segments: DataFrame) -> DataFrame:
    return (
        segments.filter(isnotnull("manifest_id"))
        .groupBy("manifest_id", "event_time")
        .agg(count("*").alias("copies"))
        .withColumn("day", event_day())
        .groupBy("manifest_id")
        .agg(
            F.sum("copies").alias("segment_rows"),
            count("*").alias("distinct_segments"),
            F.min("day").alias("first_segment_day"),
            F.max("day").alias("last_segment_day"),
        )
    )


def _with_catalog_row_count(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``catalog_rows``, the catalog join fan-out that multiplies a ``content_id``'s watch time."""
    catalog_counts = catalog.groupBy("content_id").agg(count("*").alias("catalog_rows"))
    return skew_safe_join(requests, catalog_counts, "content_id").fillna(
        1, "catalog_rows"
    )


def reconcile(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Label each manifest id as ``matched``, ``orphan`` (no segments) or ``stray`` (no manifest)."""
    manifest_counts = (
        manifests.filter(isnotnull("manifest_id"))
        .groupBy("manifest_id")
        .agg(count("*").alias("manifest_rows"))
    )
    joined = manifest_counts.join(
        _count_segments_per_id(segments), "manifest_id", "full"
    ).fillna(0)
    status = (
        when(col("segment_rows") == 0, "orphan")
        .when(col("manifest_rows") == 0, "stray")
        .otherwise("matched")
    )
    return joined.select("manifest_id", status.alias("status"), *joined.columns[1:])


def late_manifests(manifests: DataFrame, playbacks: DataFrame) -> DataFrame:
    """Return distinct manifests that have no playback although their day was already rolled up."""
    distinct_manifests = materialize(
        with_event_date(manifests)
        .groupBy(*schemas.MANIFESTS.names, "event_date")
        .agg(count("*").alias("copies"))
    )
    # Playback history is far longer than the log, so filter by date to avoid shuffling most of it.
    playback_starts = semi_join_on_date(
        with_event_date(playbacks), distinct_manifests
    ).select(*START_KEY, "event_date")
    playback_starts = materialize(playback_starts.distinct())
    requests = with_stripped_ids(semi_join_on_date(distinct_manifests, playback_starts))
    late_requests = skew_safe_join(
        requests, playback_starts, START_KEY, "left_anti", match_nulls=True
    )
    return late_requests.select(*schemas.MANIFESTS.names, "copies")


def watch_time_inflation(
    manifests: DataFrame, segments: DataFrame, catalog: DataFrame, day: date
) -> DataFrame:
    """Compare reported and deduplicated watch time per operator for ``day``."""
    requests = materialize(
        filter_day(manifests, day)
        .groupBy(schemas.MANIFESTS.names)
        .agg(count("*").alias("manifest_copies"))
        .withColumn("content_id", strip_prefix("content_raw"))
    )
    # If the day's ids are small enough to broadcast, Spark applies the semi-join before the shuffle.
    manifest_ids = requests.select("manifest_id").distinct()
    segment_counts = skew_safe_join(
        _count_segments_per_id(segments), manifest_ids, "manifest_id", "left_semi"
    )
    requests = _with_catalog_row_count(requests, catalog)
    inflated_count = col("segment_rows") * col("manifest_copies") * col("catalog_rows")
    reported_seconds, deduplicated_seconds = (
        total(watched_seconds(segment_count, "segment_seconds"))
        for segment_count in (inflated_count, col("distinct_segments"))
    )
    return (
        skew_safe_join(requests, segment_counts, "manifest_id")
        .groupBy("mso")
        .agg(
            reported_seconds.alias("reported_seconds"),
            deduplicated_seconds.alias("single_seconds"),
        )
        .withColumn("excess_seconds", col("reported_seconds") - col("single_seconds"))
    )


def runaway_manifests(
    manifests: DataFrame, segments: DataFrame, catalog: DataFrame, factor: int = 2
) -> DataFrame:
    """Find manifest ids whose watch time exceeds ``factor`` times their content's max duration."""
    manifest_contents = manifests.groupBy(
        "manifest_id", strip_prefix("content_raw").alias("content_id")
    ).agg(min_segment_length().alias("length"))
    durations = (
        catalog.filter(col("duration_seconds") > 0)
        .groupBy("content_id")
        .agg(F.max("duration_seconds").alias("duration_seconds"))
    )
    segment_counts = skew_safe_join(
        manifest_contents, count_segments_per_manifest(segments), "manifest_id", "inner"
    )
    watch_time = col("segment_count") * col("length")
    return (
        skew_safe_join(segment_counts, durations, "content_id", "inner")
        .filter(watch_time > try_multiply("duration_seconds", lit(factor)))
        .select(
            "manifest_id",
            "content_id",
            col("segment_count").alias("segment_rows"),
            watch_time.alias("watched_seconds"),
            "duration_seconds",
            (watch_time / col("duration_seconds")).alias("times_over"),
        )
    )


def watch_time_by_segment_day(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Break down the watch time attributed to each manifest day by segment request day."""
    manifest_days = manifests.groupBy("manifest_id").agg(
        F.min(event_day()).alias("manifest_day"), min_segment_length().alias("length")
    )
    daily_segment_counts = segments.groupBy(
        "manifest_id", event_day().alias("segment_day")
    ).agg(count("*").alias("requests"))
    return (
        daily_segment_counts.join(manifest_days, "manifest_id")
        .groupBy("manifest_day", "segment_day")
        .agg(
            count("*").alias("manifest_ids"),
            F.sum("requests").alias("segment_rows"),
            total(col("requests") * col("length")).alias("watched_seconds"),
        )
    )


def retention_loss(
    manifests: DataFrame,
    segments: DataFrame,
    catalog: DataFrame,
    playbacks: DataFrame,
    purge_date: date,
) -> DataFrame:
    """Compute the watch time that days not yet rolled up would lose by purging ``purge_date``.

    After missed nightly runs, retention can purge data before it is rolled up. Backfill any day
    listed here before the next run, as its ``expiring_seconds`` can't be recovered afterwards.
    """
    segment_counts = segments.groupBy("manifest_id").agg(
        count("*").alias("watched"),
        count_if(contains_date(purge_date)).alias("expiring"),
    )
    rolled_up_dates = (
        with_event_date(playbacks)
        .select(col("event_date").alias("target_date"))
        .distinct()
    )
    content_id = strip_prefix("content_raw").alias("content_id")
    group_keys = ["manifest_id", "target_date", "segment_seconds", content_id]
    requests = _with_catalog_row_count(
        explode_by_date(manifests).groupBy(group_keys).count(), catalog
    )
    manifest_count = col("count")
    fan_out = manifest_count * col("catalog_rows")
    sum_exprs = [
        total(watched_seconds(fan_out * col(name), "segment_seconds")).alias(
            f"{name}_seconds"
        )
        for name in ("watched", "expiring")
    ]
    affected_days = (
        skew_safe_join(requests, segment_counts, "manifest_id", "inner")
        .groupBy("target_date")
        .agg(
            total(when(col("expiring") > 0, manifest_count)).alias(
                "manifests_affected"
            ),
            *sum_exprs,
        )
        .filter(col("manifests_affected") > 0)
    )
    return skew_safe_join(affected_days, rolled_up_dates, "target_date", "left_anti")


def feed_drift(manifests: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Profile each manifest field per day and measure its ``drift`` from the preceding days.

    A new upstream prefix, route code or segment length raises no error but distorts playbacks.
    Drift is the total variation distance: the share of the day's rows that would have to change
    value to match the baseline distribution, treating null as a value. It is null when there is
    no baseline.
    """
    fields = {
        name: col(name) for name in ("country", "mso", "device", "segment_seconds")
    } | {
        "client_prefix": left("client_raw", lit(2)),
        "content_prefix": left("content_raw", lit(2)),
        "code": channel_code(strip_prefix("content_raw")),
    }
    profile_keys = ["event_date", "field_name"]
    row_count = col("rows")
    value_counts = materialize(
        with_event_date(manifests)
        .withColumns(fields)
        .unpivot("event_date", list(fields), "field_name", "value")
        .groupBy(*profile_keys, "value")
        .agg(count("*").alias("rows"))
    )
    date_window = Window.orderBy(unix_date("event_date"))
    field_window = date_window.partitionBy("field_name")
    value_window = date_window.partitionBy("field_name", "value")
    daily_totals = (
        value_counts.groupBy(profile_keys)
        .agg(F.sum(row_count).alias("requests"))
        .withColumn(
            "baseline",
            F.sum("requests").over(field_window.rangeBetween(-baseline_days, -1)),
        )
    )
    counts_with_baseline = value_counts.withColumns(
        {
            "before": zeroifnull(
                F.sum(row_count).over(value_window.rangeBetween(-baseline_days, -1))
            ),
            "is_new": isnotnull("value") & (row_number().over(value_window) == 1),
        }
    )
    share_delta = row_count / col("requests") - col("before") / col("baseline")
    return (
        skew_safe_join(counts_with_baseline, daily_totals, profile_keys, "inner")
        .groupBy(*profile_keys, "requests")
        .agg(
            total(when(isnull("value"), row_count)).alias("null_rows"),
            count("value").alias("distinct_values"),
            count_if("is_new").alias("new_values"),
            F.sum(when(share_delta < 0, 0.0).otherwise(share_delta)).alias("drift"),
        )
    )
