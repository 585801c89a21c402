"""Anomaly scoring of manifest ids by how far their segment requests deviate from human viewing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    pmod,
    reduce,
    struct,
    try_divide,
    when,
)

from playtally.functions.ids import count_distinct_viewers
from playtally.functions.numbers import min_segment_length
from playtally.functions.times import DAY, HOUR, MINUTE
from playtally.operators.minutes import aggregate_segments_by_minute
from playtally.operators.playbacks import with_stripped_ids
from playtally.sources.scratch import materialize

# Fallback segment length when no manifest provides one. Kept short to avoid false positives.
_DEFAULT_SEGMENT_SECONDS = 2


def _anomaly_signals() -> dict[str, tuple[Column, float]]:
    """Return the signals of automated traffic, each with its minimum meaningful difference."""
    return {
        "endurance": (col("active_minutes"), 10),
        "all_hours": (col("clock_hours"), 2),
        "pace": (col("pace"), 0.25),
        "repeats": (col("repeats") / (col("moments") + 10), 0.5),
        "shared_id": (greatest("clients", "countries", lit(1)), 1),
        "no_manifest": ((col("manifest_rows") == 0).cast("int"), 1),
    }


def score_abnormal_players(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the anomaly ``score``, ``main_signal`` and features of each manifest id with segments.

    Restreams and probes run continuously, scrapers fetch faster than real time, and stuck
    players repeat requests. Each signal's excess over the median is scaled by the gap between the
    median and the 95th percentile, so the baseline comes from the logs themselves. The score sums
    ``log2(1 + excess^2)``, the surprisal under a heavy-tailed distribution, and is 0 for a
    typical id.
    """
    features = materialize(_build_behaviour_features(manifests, segments))
    signals = _anomaly_signals()
    baselines = features.agg(
        *(percentile_approx(value, [0.5, 0.95]) for value, _ in signals.values())
    )
    surprisals = []
    for (name, (value, min_scale)), baseline in zip(
        signals.items(), baselines.first(), strict=True
    ):
        median, p95 = baseline or (0, 0)
        excess = greatest((value - median) / max(p95 - median, min_scale), lit(0.0))
        surprisals.append(
            struct(log2(1 + excess**2).alias("bits"), lit(name).alias("name"))
        )
    return (
        features.withColumn("surprises", array(*surprisals))
        .withColumn("score", reduce("surprises.bits", lit(0.0), lambda acc, x: acc + x))
        .withColumn(
            "main_signal", when(col("score") > 0, array_max("surprises")["name"])
        )
        .select("manifest_id", "score", "main_signal", *features.columns[1:])
    )


def _build_behaviour_features(manifests: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate request behaviour features per manifest id.

    ``moments`` counts the distinct seconds with a request, and ``repeats`` the additional requests
    in those seconds. ``pace`` is the seconds of media fetched per second of the active minutes.
    """
    minute = col("minute")
    active_seconds = bit_count("bits")
    hour_of_day = (pmod(minute, lit(DAY)) / HOUR).cast("int")
    hour_bit = call_function("shiftleft", lit(1), hour_of_day)
    manifest_stats = (
        with_stripped_ids(manifests)
        .groupBy("manifest_id")
        .agg(
            count("*").alias("manifest_rows"),
            count_distinct_viewers().alias("clients"),
            count_distinct("country").alias("countries"),
            min_segment_length().alias("length"),
        )
    )
    media_seconds = col("moments") * coalesce("length", lit(_DEFAULT_SEGMENT_SECONDS))
    return (
        aggregate_segments_by_minute(
            segments.filter(isnotnull("manifest_id")), keep_untimed=True
        )
        .groupBy("manifest_id")
        .agg(
            F.sum("requests").alias("segment_rows"),
            F.sum(active_seconds).alias("moments"),
            F.sum(col("requests") - active_seconds).alias("repeats"),
            count(minute).alias("active_minutes"),
            bit_count(bit_or(hour_bit)).alias("clock_hours"),
        )
        .join(manifest_stats, "manifest_id", "left")
        .withColumn("pace", try_divide(media_seconds, col("active_minutes") * MINUTE))
        .drop("length")
        .fillna(0)
    )
